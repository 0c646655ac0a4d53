"""Declared schemas of the input tables.

Reading with a declared schema (rather than trusting file footers) pins the
types every operator relies on: 256-bit token ids and raw amounts stay
base-10 text, addresses and hashes stay binary and block times are
``timestamp_ntz`` holding UTC.
"""

from pyspark.sql import types as T

_B = T.BinaryType()
_S = T.StringType()
_L = T.LongType()
_NTZ = T.TimestampNTZType()
_D = T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLATFORM_CONTRACTS = _struct(
    ("platform", _S), ("role", _S), ("contract_address", _B), ("label", _S), ("event_topic", _B)
)

TOKEN_REGISTRATIONS = _struct(
    ("contract_address", _B), ("evt_block_time", _NTZ), ("evt_block_number", _L),
    ("evt_index", _L), ("evt_tx_hash", _B), ("conditionId", _B), ("token0", _S), ("token1", _S),
)

MARKET_METADATA = _struct(
    ("market_id", _L), ("condition_id", _S), ("title", _S), ("title_short", _S),
    ("create_time", _NTZ), ("status", _S), ("category", _S),
)

CATALOGUE_PAGES = _struct(("page", T.IntegerType()), ("fetched_at", _NTZ), ("body", _S))

ORDER_FILLS = _struct(
    ("evt_block_time", _NTZ), ("evt_block_date", _D), ("evt_block_number", _L), ("evt_index", _L),
    ("evt_tx_hash", _B), ("contract_address", _B), ("maker", _B), ("taker", _B),
    ("makerAssetId", _S), ("takerAssetId", _S), ("makerAmountFilled", _S), ("takerAmountFilled", _S),
    ("fee", _S), ("ingested_at", _NTZ),
)

FILL_BATCHES = T.StructType([T.StructField("ingest_date", _D, True), *ORDER_FILLS.fields])

TOKEN_TRANSFERS = _struct(
    ("block_time", _NTZ), ("block_date", _D), ("block_number", _L), ("tx_hash", _B),
    ("evt_index", _L), ("contract_address", _B), ("from", _B), ("to", _B),
    ("amount_raw", _S), ("amount_usd", T.DoubleType()), ("ingested_at", _NTZ),
)

EVENT_LOGS = _struct(
    ("block_time", _NTZ), ("block_number", _L), ("tx_hash", _B), ("log_index", _L),
    ("contract_address", _B), ("topic0", _B), ("topic1", _B), ("topic2", _B), ("topic3", _B),
    ("data", _B),
)

TABLE_SCHEMAS = {
    "platform_contracts": PLATFORM_CONTRACTS,
    "token_registrations": TOKEN_REGISTRATIONS,
    "market_metadata": MARKET_METADATA,
    "catalogue_pages": CATALOGUE_PAGES,
    "order_fills": ORDER_FILLS,
    "fill_batches": FILL_BATCHES,
    "token_transfers": TOKEN_TRANSFERS,
    "event_logs": EVENT_LOGS,
}

# Event identity of each chain table: rows equal on these columns are copies
# of one re-delivered event.
EVENT_KEYS = {
    "order_fills": ("evt_tx_hash", "evt_index"),
    "token_transfers": ("tx_hash", "evt_index"),
    "event_logs": ("tx_hash", "log_index"),
    "token_registrations": ("evt_tx_hash", "evt_index"),
}

# Block-time column of each event table, used for day bucketing.
BLOCK_TIME = {
    "order_fills": "evt_block_time",
    "token_transfers": "block_time",
    "event_logs": "block_time",
    "token_registrations": "evt_block_time",
}
