"""Row selection: newest row per key and ranked top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(c) -> Column:
    return F.col(c).desc() if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the first row of each key group under ``order`` (newest first by convention).

    ``order`` holds column names (sorted descending) or ordering Columns for
    explicit directions and NULL placement.  Spark plans this as a
    ``WindowGroupLimit`` on both sides of the shuffle, so each task keeps
    only one row per key before exchanging data.
    """
    w = Window.partitionBy(*keys).orderBy(*[_order(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k in each group under ``order``, with their rank."""
    w = Window.partitionBy(*groups).orderBy(*[_order(c) for c in order])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
