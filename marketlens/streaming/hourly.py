"""Hourly fills per platform from a fill feed that is read in landing order.

An event is on time if it lands at most ``allowance`` after its block.  Block
times drive the watermark, so an hour is written once, when no event on
time can be missing any more; until then its counts and the identities of its
events are state of the stream.  Events that land too late go to a table of
their own.  Every row on time moves the watermark, whichever contract it is from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.sides import side_by_sentinel
from marketlens.sources.platforms import PlatformDirectory

_EVENT = ["evt_tx_hash", "evt_index"]
_SIDES = ["contract_address", "makerAssetId", "takerAssetId", "makerAmountFilled", "takerAmountFilled"]


def hourly_fills(spark: SparkSession, feed: DataFrame, directory: PlatformDirectory, work_dir: str, allowance: str = "24 hours") -> DataFrame:
    """Consume everything available on the feed, then return the closed hours with their too-late events.

    Columns: ``platform``, ``hour``, ``fills`` and ``notional`` of events on time, and ``late_fills``.
    Called again with the same ``work_dir``, it goes on where it stopped.
    """
    on_time = F.col("ingested_at") <= F.col("evt_block_time") + F.expr(f"interval {allowance}")
    # A watermark needs a timestamp with a zone; seconds since the epoch are the same in every session's zone.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    clock = F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, F.col("evt_block_time"))).alias("clock")
    events = feed.select(*_EVENT, *_SIDES, "evt_block_time", clock, on_time.alias("on_time")).withWatermark("clock", allowance)
    # Tied to the clock, the platform can't be tested before the row has moved the watermark.
    platform = F.when(F.col("clock").isNotNull(), directory.platform_of("contract_address"))
    known = events.withColumn("platform", platform).where("platform is not null")
    hours = (side_by_sentinel(known.where("on_time")).dropDuplicates([*_EVENT, "clock"])
             .groupBy("platform", F.window("clock", "1 hour").alias("window"))
             .agg(F.count(F.lit(1)).alias("fills"), F.coalesce(F.sum("notional"), F.lit(0.0)).alias("notional"))
             .select("platform", F.timestamp_add("SECOND", F.unix_seconds("window.start"), epoch).alias("hour"), "fills", "notional"))
    late = known.where("not on_time").select("platform", F.date_trunc("hour", "evt_block_time").cast("timestamp_ntz").alias("hour"), *_EVENT)
    for name, rows in (("hours", hours), ("late", late)):
        (rows.writeStream.format("parquet").option("path", f"{work_dir}/{name}").option("checkpointLocation", f"{work_dir}/checkpoints/{name}")
         .trigger(availableNow=True).start().awaitTermination())
    closed = spark.read.schema(hours.schema).parquet(f"{work_dir}/hours")
    too_late = (spark.read.schema(late.schema).parquet(f"{work_dir}/late").distinct()  # a late event may be delivered twice
                .groupBy("platform", "hour").agg(F.count(F.lit(1)).alias("late_fills")))
    return closed.join(too_late, ["platform", "hour"], "full").select(
        "platform", "hour", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("fills", "notional", "late_fills")])
