"""Time-series operators on daily, per-platform or per-cohort series.

All windows here run after daily aggregation, so each window partition is
one platform's or cohort's days: a few hundred rows per task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Running sum with a RANGE frame: rows sharing an ``order`` value share the total."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(value).over(w))


def series_delta(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Change from the previous row of the same series; NULL on the first row."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(out, F.col(value) - F.lag(value).over(w))


def date_spine(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    An empty frame when ``start`` is after ``end``.
    """
    start = _as_date(start)
    end = _as_date(end)
    base = spark.range(1).select(F.lit(start).alias("_s"), F.lit(end).alias("_e"))
    return (base.where(F.col("_s") <= F.col("_e"))
            .select(F.explode(F.sequence("_s", "_e", F.expr("interval 1 day"))).alias(name)))


def complete_days(df: DataFrame, day: str, as_of=None) -> DataFrame:
    """Drop the unfinished day ``as_of`` and anything later (default: today)."""
    bound = F.current_date() if as_of is None else F.lit(_as_date(as_of))
    return df.where(F.col(day) < bound)


def since_start_date(df: DataFrame, day: str, start) -> DataFrame:
    """Keep rows on or after ``start``."""
    return df.where(F.col(day) >= F.lit(_as_date(start)))


def _as_date(x):
    if isinstance(x, dt.datetime):
        return x.date()
    if isinstance(x, dt.date):
        return x
    return dt.date.fromisoformat(str(x))
