"""Daily trade metrics: notional, volume, distinct trades and distinct users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trade_metrics(trades: DataFrame, keys: Sequence[str], notional: str = "notional",
                  tx: str = "evt_tx_hash", maker: str = "maker", taker: str = "taker") -> DataFrame:
    """Fused aggregate of notional, distinct transactions and distinct users per group.

    Each fill is exploded into its maker and taker legs; the notional is
    summed on the maker leg only, and both exact distinct counts are taken
    in the same aggregation.  The fills are read once, and Spark's distinct
    rewrite aggregates partially on ``(keys, tx)`` and ``(keys, wallet)``
    before the final per-group merge, so a hot market or wallet is
    combined map-side instead of landing in one task.

    Returns ``keys`` plus ``notional_sum``, ``trades`` and ``users``.
    """
    legs = trades.select(*keys, notional, tx,
                         F.posexplode(F.array(F.col(maker), F.col(taker))).alias("_leg", "_wallet"))
    return legs.groupBy(*keys).agg(
        F.sum(F.when(F.col("_leg") == 0, F.col(notional))).alias("notional_sum"),
        F.countDistinct(tx).alias("trades"),
        F.countDistinct("_wallet").alias("users"),
    )


def distinct_traders(trades: DataFrame, keys: Sequence[str], maker: str = "maker",
                     taker: str = "taker", alias: str = "users") -> DataFrame:
    """Exact count of distinct makers and takers together per group."""
    legs = trades.select(*keys, F.explode(F.array(F.col(maker), F.col(taker))).alias("_wallet"))
    return legs.groupBy(*keys).agg(F.countDistinct("_wallet").alias(alias))
