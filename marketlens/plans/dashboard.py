"""The dashboard's stored daily series, brought up to any date.

Stored are facts per day, which never depend on other days, and the first day of
each trader.  A refresh to a later date reads the events of the new days
only.  The series with their running values are small and follow from the
facts; they replace those stored before in one step.  Reports read them instead of events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import cohorts, platforms
from marketlens.sources.published import PublishedTables

# The measures of each stored series.
MEASURES = {"activity": platforms.ACTIVITY_COLUMNS, "fees": ["Daily_Fee", "Cumulative_Fee"], "tvl": ["tvl"], "balance": ["balance"]}

# Daily facts of the events from one day (or from the start) to another, both included: tables ``activity`` and
# ``traders`` (as from platforms), ``fees``, ``tvl`` and the cohorts' ``flows``.
Facts = Callable[[dt.date | None, dt.date], Mapping[str, DataFrame]]


def _long(series: str, df: DataFrame, name: str, day: str) -> DataFrame:
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES[series]])
    return df.select(F.lit(series).alias("series"), F.col(name).alias("name"), F.col(day).alias("day"), F.inline(measures))


def series_from_facts(spark: SparkSession, facts: PublishedTables, specs: Sequence[cohorts.CohortSpec], as_of: dt.date) -> DataFrame:
    """All series in long form; activity and fees end the day before ``as_of``, balances on it."""
    activity = platforms.with_running_activity(facts.read("activity"), platforms.new_traders(facts.read("traders")))
    balances = cohorts.cohort_balance_daily(spark, facts.read("flows").where(F.col("day") <= F.lit(as_of)), specs, as_of)
    return reduce(DataFrame.unionByName, [
        _long("activity", activity.where(F.col("Day") < F.lit(as_of)), "platform", "Day"),
        _long("fees", platforms.with_running_fees(facts.read("fees")).where(F.col("Day") < F.lit(as_of)), "platform", "Day"),
        _long("tvl", platforms.with_running_tvl(facts.read("tvl")).where(F.col("day") <= F.lit(as_of)), "platform", "day"),
        _long("balance", balances, "category", "day")])


def refresh(spark: SparkSession, folder: str, facts_of: Facts, specs: Sequence[cohorts.CohortSpec], as_of: dt.date,
            rebuild: bool = False) -> DataFrame:
    """Bring the stored series to ``as_of``, later or earlier than before, and return them.

    ``rebuild`` reads all events again: after events arrived late for stored days, or wallets joined a cohort.
    """
    facts, series = PublishedTables(spark, f"{folder}/facts"), PublishedTables(spark, f"{folder}/series")
    log = facts.log()
    stored = None if rebuild or not log else max(dt.date.fromisoformat(row.name) for row in log)
    if stored is None or stored < as_of:
        new = facts.begin()
        for table, df in facts_of(stored and stored + dt.timedelta(1), as_of).items():
            new.write(table, df)
        facts.publish(new, [str(as_of)], replace=stored is None)
    now = series.begin()
    now.write("series", series_from_facts(spark, facts, specs, as_of))
    series.publish(now, [str(as_of)], replace=True)
    return series.read("series")


def stored_series(spark: SparkSession, folder: str, series: str, name: str = "platform", day: str = "Day") -> DataFrame:
    """One stored series with a column per measure, in the form that the cross-platform reports take."""
    rows = PublishedTables(spark, f"{folder}/series").read("series").where(F.col("series") == series)
    return rows.groupBy(F.col("name").alias(name), F.col("day").alias(day)).agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in MEASURES[series]])
