"""Loading raw chain tables into clean, de-duplicated tables partitioned by block date.

Each load reads the source with its declared schema, splits off invalid rows
into a quarantine table together with the first rule they break, keeps one
row per event identity and writes the result partitioned by block date.

Every run writes into a fresh folder under the session's shared checkpoint
folder and is committed by Spark's job commit protocol (``_SUCCESS``), so a
stopped run leaves no half-visible table and a rerun, or a resumed run,
produces the same rows with no event twice.  Downstream jobs read the
committed folder with ``ChainTables(..., deduplicated=True)``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import EVENT_LOGS, ORDER_FILLS, TOKEN_TRANSFERS
from marketlens.session import new_work_dir
from marketlens.sources.platforms import PlatformDirectory

# Base-10 digits without sign or leading zeros; '0' itself is valid.
CANONICAL_NUMBER = r"^(0|[1-9][0-9]*)\z"


@dataclass(frozen=True)
class IngestResult:
    table: str
    quarantine: str

    def read(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        return spark.read.parquet(self.table).select(*columns)


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, broken in rules:
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def _null_rules(columns: Sequence[str]) -> list[tuple[str, Column]]:
    return [(f"null_{c}", F.col(f"`{c}`").isNull()) for c in columns]


def _number_rule(c: str, nullable: bool = False) -> tuple[str, Column]:
    bad = ~F.col(c).rlike(CANONICAL_NUMBER)
    if nullable:
        bad = F.col(c).isNotNull() & bad
    return (f"bad_number_{c}", bad)


def fill_rules() -> list[tuple[str, Column]]:
    required = [f.name for f in ORDER_FILLS.fields if f.name != "fee"]
    rules = _null_rules(required)
    rules += [_number_rule(c) for c in ("makerAssetId", "takerAssetId", "makerAmountFilled", "takerAmountFilled")]
    rules.append(_number_rule("fee", nullable=True))
    rules.append(("date_mismatch", F.col("evt_block_date") != F.to_date("evt_block_time")))
    return rules


def transfer_rules() -> list[tuple[str, Column]]:
    required = [f.name for f in TOKEN_TRANSFERS.fields if f.name != "amount_usd"]
    rules = _null_rules(required)
    rules.append(_number_rule("amount_raw"))
    rules.append(("bad_amount_usd", F.col("amount_usd").isNotNull()
                  & ((F.col("amount_usd") < 0) | F.isnan("amount_usd")
                     | (F.abs("amount_usd") == F.lit(float("inf"))))))
    rules.append(("date_mismatch", F.col("block_date") != F.to_date("block_time")))
    return rules


def log_rules() -> list[tuple[str, Column]]:
    return _null_rules(["block_time", "block_number", "tx_hash", "log_index", "contract_address", "topic0", "data"])


def split_valid(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Rows breaking no rule, and the others with the first rule they break in ``reason``."""
    tagged = df.withColumn("_reason", _first_failure(rules))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return valid, bad


def write_partitioned(df: DataFrame, keys: Sequence[str], date_col: str, path: str) -> None:
    """One row per identity, written partitioned by ``date_col`` in few files a day."""
    (df.dropDuplicates(list(keys)).hint("rebalance", F.col(date_col))
     .write.mode("errorifexists").partitionBy(date_col).parquet(path))


def _run(spark, job, df, rules, keys, date_col, columns) -> DataFrame:
    root = new_work_dir(spark, job)
    result = IngestResult(os.path.join(root, "table"), os.path.join(root, "quarantine"))
    valid, bad = split_valid(df, rules)
    bad.write.mode("errorifexists").parquet(result.quarantine)
    write_partitioned(valid, keys, date_col, result.table)
    return result.read(spark, columns)


def ingest_order_fills(spark: SparkSession, source: str, directory: PlatformDirectory) -> DataFrame:
    """Load raw fills: quarantine invalid rows, keep one row per event, tag the platform.

    A contract listed under several platforms is tagged with the first of
    them by name, so the table keeps one row per event.
    """
    raw = spark.read.schema(ORDER_FILLS).parquet(source)
    tagged = raw.withColumn("platform", directory.platform_of("contract_address"))
    columns = [f.name for f in ORDER_FILLS.fields] + ["platform"]
    return _run(spark, "ingest_order_fills", tagged, fill_rules(), ["evt_tx_hash", "evt_index"],
                "evt_block_date", columns)


def ingest_token_transfers(spark: SparkSession, source: str) -> DataFrame:
    """Load raw transfers: quarantine invalid rows and keep one row per event."""
    raw = spark.read.schema(TOKEN_TRANSFERS).parquet(source)
    columns = [f.name for f in TOKEN_TRANSFERS.fields]
    return _run(spark, "ingest_token_transfers", raw, transfer_rules(), ["tx_hash", "evt_index"], "block_date",
                columns)


def ingest_event_logs(spark: SparkSession, source: str) -> DataFrame:
    """Load raw logs byte for byte: quarantine rows missing a required field, one row per log."""
    raw = spark.read.schema(EVENT_LOGS).parquet(source).withColumn("block_date", F.to_date("block_time"))
    columns = [f.name for f in EVENT_LOGS.fields] + ["block_date"]
    return _run(spark, "ingest_event_logs", raw, log_rules(), ["tx_hash", "log_index"], "block_date", columns)
