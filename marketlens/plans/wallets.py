"""Wallet graphs built from stablecoin transfers: ownership clusters and central counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.graph import connected_components, pagerank, undirected_edges
from marketlens.sources.platforms import PlatformDirectory

ZERO_ADDRESS = bytes(20)


def wallet_clusters(spark: SparkSession, transfers: DataFrame, traders: DataFrame,
                    directory: PlatformDirectory) -> DataFrame:
    """Trading wallets grouped into clusters of addresses linked by transfers.

    Links skip the zero address and every platform contract, which would
    otherwise join unrelated wallets through shared infrastructure.
    """
    excluded = [ZERO_ADDRESS, *directory.all_addresses()]
    links = transfers.where(~F.col("from").isin(*excluded) & ~F.col("to").isin(*excluded))
    edges = undirected_edges(links.select(F.col("from").alias("src"), F.col("to").alias("dst")))
    wallets = traders.select(F.col("wallet").alias("id")).distinct()
    labels = connected_components(spark, wallets, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    member = labels.join(wallets.withColumn("_trader", F.lit(1)), "id", "left")
    trader_counts = member.groupBy("label").agg(F.sum(F.coalesce("_trader", F.lit(0))).alias("traders_in_cluster"))
    out = (wallets.join(labels, "id").join(sizes, "label").join(trader_counts, "label"))
    return out.select(F.col("id").alias("wallet"), F.col("label").alias("cluster_id"),
                      F.col("cluster_size").cast("bigint").alias("cluster_size"),
                      F.col("traders_in_cluster").cast("bigint").alias("traders_in_cluster"))


def wallet_pagerank(spark: SparkSession, transfers: DataFrame, damping: float = 0.85,
                    tol: float = 1e-6) -> DataFrame:
    """PageRank of addresses on the money-flow graph weighted by summed transfer amounts."""
    edges = (transfers.where((F.col("from") != F.col("to")) & F.col("amount_usd").isNotNull()
                             & (F.col("amount_usd") > 0))
             .select(F.col("from").alias("src"), F.col("to").alias("dst"), F.col("amount_usd").alias("weight")))
    return pagerank(spark, edges, damping, tol)
