"""Spark-native analytics for on-chain prediction markets.

The package turns decoded chain tables (order fills, token registrations,
token transfers and raw logs) plus market catalogues into daily market,
platform and trader-cohort reports.  Every report is a composition of
DataFrame operators that run on stock Apache Spark:

* ``marketlens.functions``  column expressions (hex keys, amounts, days, names)
* ``marketlens.operators``  reusable table operators (dedupe, as-of join, ...)
* ``marketlens.sources``    readers and writers (chain tables, JSON pages, CSV)
* ``marketlens.plans``      the reports, as functions from DataFrames to DataFrames
* ``marketlens.streaming``  incremental versions of the reports on a fill feed
* ``marketlens.jobs``       one ``(spark, data_dir)`` entry point per report
"""

__version__ = "0.1.0"
