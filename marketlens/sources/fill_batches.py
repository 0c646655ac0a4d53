"""Loading daily fill batches into a fills table that reports read as it is.

An event may be delivered again, in its own batch or in later ones; its earliest
delivery counts.  All batches that wait are loaded in one pass and published
together, so a reader sees each of them whole or not at all, and a load
after a stop starts from the last publication.  With the fills goes a log of
what each batch changed on which day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import utc_day
from marketlens.operators.select import latest_per_key
from marketlens.plans.trading import counted_fills
from marketlens.schemas import EVENT_KEYS, ORDER_FILLS
from marketlens.sources.platforms import PlatformDirectory
from marketlens.sources.published import PublishedTables

_KEYS = list(EVENT_KEYS["order_fills"])


def first_deliveries(batches: DataFrame) -> DataFrame:
    """One row per event: that of its earliest batch, and there the one that landed first."""
    ties = F.xxhash64(*batches.columns).asc()
    return latest_per_key(batches, _KEYS, [F.col("ingest_date").asc(), F.col("ingested_at").asc(), ties])


def restated_days(fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Per batch, platform and day: the counted fills it brought, and the day's figures with them.

    ``fills`` has one row per event.  A transaction or wallet counts from the
    first batch that brings it to the day, so the figures are running sums.
    """
    counted = counted_fills(fills, directory).withColumnRenamed("day", "Day")
    days = ["platform", "Day"]
    brought = counted.groupBy(*days, "ingest_date").agg(F.count(F.lit(1)).alias("new_fills"), F.sum("notional").alias("new_notional"))
    ids = F.array(F.struct(F.lit("trade").alias("kind"), F.col("evt_tx_hash").alias("id")),
                  F.struct(F.lit("user").alias("kind"), F.col("maker").alias("id")),
                  F.struct(F.lit("user").alias("kind"), F.col("taker").alias("id")))
    new = (counted.select(*days, "ingest_date", F.inline(ids)).groupBy(*days, "kind", "id").agg(F.min("ingest_date").alias("ingest_date"))
           .groupBy(*days, "ingest_date").agg(F.count_if(F.col("kind") == "trade").alias("trades"), F.count_if(F.col("kind") == "user").alias("users")))
    so_far = Window.partitionBy(*days).orderBy("ingest_date")  # one row per batch
    return (brought.join(new, [*days, "ingest_date"], "left").select(
        "ingest_date", *days, "new_fills", "new_notional", F.sum("new_notional").over(so_far).alias("Notional_Volume"),
        F.coalesce(F.sum("trades").over(so_far), F.lit(0)).alias("Daily_Trades"),
        F.coalesce(F.sum("users").over(so_far), F.lit(0)).alias("Daily_Users")))


def load_fill_batches(spark: SparkSession, feed: DataFrame, directory: PlatformDirectory, folder: str) -> PublishedTables:
    """Load the batches of ``feed`` that aren't loaded yet; ``fills`` and ``restatements`` are the tables.

    ``fills`` has the columns of ``order_fills``, ``ingest_date`` and ``Day``, the UTC date of the block, by which
    it is laid out.
    """
    store = PublishedTables(spark, folder)
    loaded = {row.name for row in store.log()}
    waiting = [row[0] for row in feed.select("ingest_date").distinct().collect() if str(row[0]) not in loaded]  # one a day
    if not waiting:
        return store
    columns = ["ingest_date", *ORDER_FILLS.names]
    new = first_deliveries(feed.where(F.col("ingest_date").isin(waiting)).select(*columns))
    known = store.read("fills")
    if known is not None:
        new = new.join(known.select(*_KEYS), _KEYS, "left_anti")
    load = store.begin()
    new = load.write("fills", new.withColumn("Day", utc_day("evt_block_time")), by="Day")
    # Only days that the new fills touch are computed again, and only their folders are read.
    all_fills = new if known is None else new.unionByName(known.join(new.select("Day").distinct(), "Day", "left_semi"))
    load.write("restatements", restated_days(all_fills, directory).where(F.col("ingest_date").isin(waiting)))
    store.publish(load, sorted(map(str, waiting)))
    return store
