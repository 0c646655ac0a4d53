"""Alerts written once for every large transfer of a trading wallet, as transfers stream in.

The stream keeps the identities of the large transfers it has seen, so a
copy that arrives in a later batch raises no second alert.  That state, the
offsets and the written files are checkpointed together: a restarted stream
neither repeats nor misses an alert.  Only transfers above the threshold
enter the state, which stays small beside the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import flows
from marketlens.session import save_table
from marketlens.sources.platforms import PlatformDirectory

ALERT_COLUMNS = ["tx_hash", "evt_index", "block_time", "from", "to", "amount_usd"]


def whale_alerts(spark: SparkSession, feed: DataFrame, traders: DataFrame, directory: PlatformDirectory, work_dir: str,
                 threshold: float = flows.WHALE_USD) -> DataFrame:
    """Consume everything available on the transfer feed, then return all alerts written so far.

    ``traders`` (``platform``, ``wallet``) are fixed when the stream starts.
    Called again with the same ``work_dir``, it goes on where it stopped.
    """
    traders = save_table(traders, "whale_alerts")
    large = (feed.where((F.col("contract_address") == F.lit(directory.collateral())) & (F.col("amount_usd") >= threshold))
             .select(*ALERT_COLUMNS).dropDuplicates(["tx_hash", "evt_index"]))
    alerts = flows.whale_transfers(large, traders, threshold)
    query = (alerts.writeStream.format("parquet").option("path", f"{work_dir}/alerts")
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(f"{work_dir}/alerts")
