"""Approximate and sampled views of large tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_BUCKETS = 1_000_000


DEFAULT_LG_K = 14


def approx_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; the rank error is at most n / ``accuracy``."""
    q = F.percentile_approx(col, list(probs), accuracy)
    return df.groupBy(*keys).agg(F.count("*").cast("bigint").alias("count"), q.alias("_q")).select(
        *keys, "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def bernoulli_sample(df: DataFrame, identity: Sequence[str], fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its identity.

    The decision depends only on the seed and the row's identity, so reruns,
    retries after a lost executor and different partitionings keep exactly
    the same rows.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in identity]), F.lit(HASH_BUCKETS))
    return df.where(bucket < F.lit(int(round(fraction * HASH_BUCKETS))))


def frequent_items(df: DataFrame, keys: Sequence[str], item: str, min_share: float, alias: str = "count",
                   tracked: int = 8192) -> DataFrame:
    """Values of a binary column that hold a share of their group's rows, found in one pass with bounded memory.

    Reports every item with at least ``min_share`` of the rows and none below
    half of that.  Each task keeps at most ``tracked`` counters per group,
    and their sketches merge by aggregation; an estimated count is off by at
    most about ``4 / tracked`` of the group's rows.
    """
    limit = 0.75 * min_share
    most = math.ceil(1 / limit) + 1  # so many items can reach the limit
    sketched = df.select(*keys, F.hex(item).alias("_item")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k(_item, {most}, {tracked})").alias("_top"))
    return (sketched.select(*keys, "_n", F.inline("_top").alias("_item", alias)).where(F.col(alias) >= limit * F.col("_n"))
            .select(*keys, F.unhex("_item").alias(item), alias))
