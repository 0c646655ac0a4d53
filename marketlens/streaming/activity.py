"""Daily reports maintained from an event feed (fills or transfers) read as a stream.

Each micro-batch (``foreachBatch``) adds its events to an event store laid
out by day, recomputes the report for the days that occur in the batch from
all their events so far, writes those rows, and last of all records which
days they replace.  Readers see the rows of each day's newest record.

Nothing is lost or counted twice, and nothing is deleted: every write goes to
a fresh folder, the event store is read with repeated events once, and a
batch replayed after a stop recomputes all of its days, whether or not its
events were stored before.  Source offsets live in the streaming checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import utc_day
from marketlens.plans import cohorts, markets, platforms
from marketlens.session import save_table
from marketlens.sources.platforms import PlatformDirectory

EVENT_COLUMNS = ["evt_tx_hash", "evt_index", "evt_block_time", "contract_address", "maker", "taker",
                 "makerAssetId", "takerAssetId", "makerAmountFilled", "takerAmountFilled"]

TRANSFER_COLUMNS = ["tx_hash", "evt_index", "block_time", "block_number", "from", "to", "amount_usd"]

# A report over events, one row per event; its rows carry the date ``Day``.
Report = Callable[[DataFrame], DataFrame]


def apply_batch(spark: SparkSession, batch: DataFrame, epoch: int, work_dir: str, report: Report,
                columns: Sequence[str] = EVENT_COLUMNS, time: str = "evt_block_time") -> None:
    """Store one micro-batch of events and replace the report's rows of its days.

    ``columns`` are those that the report needs, among them the event's
    identity and its ``time``.
    """
    attempt = f"a{uuid.uuid4().hex}"
    place = f"epoch={epoch}/attempt={attempt}"
    incoming = batch.select(*columns, utc_day(time).alias("Day")).distinct()
    (incoming.hint("rebalance", F.col("Day")).write.partitionBy("Day")
     .parquet(f"{work_dir}/events/{place}"))

    schema = incoming.schema.add("epoch", "long").add("attempt", "string")
    events = spark.read.schema(schema).parquet(f"{work_dir}/events")
    days = events.where((F.col("epoch") == epoch) & (F.col("attempt") == attempt)).select("Day").distinct()
    landed = events.join(days, "Day", "left_semi").select(*columns).distinct()
    report(landed).write.parquet(f"{work_dir}/rows/{place}")
    days.write.parquet(f"{work_dir}/days/{place}")


def read_report(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current rows of the maintained report."""
    newest = (spark.read.parquet(f"{work_dir}/days").groupBy("Day")
              .agg(F.max(F.struct("epoch", "attempt")).alias("_newest")).select("Day", "_newest.*"))
    rows = spark.read.parquet(f"{work_dir}/rows")
    return rows.join(newest, ["Day", "epoch", "attempt"], "left_semi").drop("epoch", "attempt")


def maintain(spark: SparkSession, feed: DataFrame, work_dir: str, report: Report,
             columns: Sequence[str] = EVENT_COLUMNS, time: str = "evt_block_time") -> DataFrame:
    """Consume everything available on the event feed, then return the maintained rows.

    Called again with the same ``work_dir``, it goes on where it stopped.
    """
    query = (feed.writeStream
             .foreachBatch(lambda batch, epoch: apply_batch(spark, batch, epoch, work_dir, report, columns, time))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_report(spark, work_dir)


def platform_activity(spark: SparkSession, feed: DataFrame, directory: PlatformDirectory, work_dir: str) -> DataFrame:
    """Notional, volume, trades and users per platform and day, kept current from the feed."""
    fills = feed.where(directory.is_role("contract_address", "exchange"))
    return maintain(spark, fills, work_dir, lambda events: platforms.daily_activity(
        platforms.counted_fills(events, directory)))


def market_daily(spark: SparkSession, feed: DataFrame, registrations: DataFrame, metadata: DataFrame,
                 directory: PlatformDirectory, work_dir: str, platform: str = "halcyon") -> DataFrame:
    """The sentinel venue's daily market report, kept current from the feed."""
    fills = feed.where(directory.is_role("contract_address", "exchange", platform))
    return maintain(spark, fills, work_dir, lambda events: markets.market_daily_sentinel(
        events, registrations, metadata, directory, platform))


def cohort_flows(spark: SparkSession, feed: DataFrame, members: DataFrame, specs: Sequence[cohorts.CohortSpec],
                 directory: PlatformDirectory, work_dir: str) -> DataFrame:
    """Signed collateral flows per trader cohort, day and direction, kept current from a transfer feed.

    ``members`` (``category``, ``wallet``) are fixed when the stream starts.
    """
    members = save_table(members, "cohort_members")
    transfers = feed.where(cohorts.token_transfer_window(specs, directory.collateral()))
    flows = maintain(spark, transfers, work_dir, lambda events: cohorts.signed_daily_flows(
        cohorts.cohort_transfers(events, members, specs)).withColumnRenamed("day", "Day"), TRANSFER_COLUMNS, "block_time")
    return flows.select("category", F.col("Day").alias("day"), "direction", "flow")
