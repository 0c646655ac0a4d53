"""Daily market reports and the token-to-market lookups behind them.

Two venues identify the collateral side of a fill differently:

* the *sentinel* venue marks collateral with asset id ``'0'`` and names
  markets from a versioned metadata table (newest version wins for all
  history);
* the *registry* venue finds the collateral side as the asset that is not
  a registered outcome token, and fixes each fill's market as of the
  fill's block from the token registrations, naming it from a paged
  catalogue.

Both end in the same fused daily aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import (
    condition_key_unpadded,
    day_start,
    display_name,
    hex_text,
    raw_to_units,
    utc_day,
)
from marketlens.operators.joins import asof_join, validity_intervals
from marketlens.operators.metrics import trade_metrics
from marketlens.operators.select import latest_per_key
from marketlens.operators.sides import COLLATERAL_ASSET_ID, side_by_registry, side_by_sentinel, unpivot_tokens
from marketlens.session import save_table
from marketlens.sources.platforms import PlatformDirectory

FILL_COLUMNS = ["evt_block_time", "evt_block_date", "evt_block_number", "evt_index", "evt_tx_hash", "contract_address",
                "maker", "taker", "makerAssetId", "takerAssetId", "makerAmountFilled", "takerAmountFilled"]

REPORT_COLUMNS = ["Notional_Volume", "Volume", "Daily_Trades", "Daily_Users"]


# ---------------------------------------------------------------------------
# Sentinel venue: versioned metadata, newest name for all history
# ---------------------------------------------------------------------------

def latest_market_metadata(metadata: DataFrame) -> DataFrame:
    """Newest metadata row per normalized condition key, with its display name.

    Ties on ``create_time`` go to the greatest name (NULL lowest), then the
    greatest market id, then the greatest title, then the greatest short title.
    """
    named = (metadata.where(F.col("condition_id").isNotNull())
             .withColumn("condition_key", condition_key_unpadded("condition_id"))
             .withColumn("market_name", display_name("title_short", "title")))
    newest = latest_per_key(named, ["condition_key"], [
        F.col("create_time").desc(), F.col("market_name").desc_nulls_last(),
        F.col("market_id").desc(), F.col("title").desc_nulls_last(),
        F.col("title_short").desc_nulls_last()])
    return newest.select("condition_key", "market_id", "title", "title_short", "create_time", "market_name")


def token_market_map(registrations: DataFrame, metadata: DataFrame, directory: PlatformDirectory,
                     platform: str = "halcyon") -> DataFrame:
    """Every outcome token of a platform mapped to the display name of its newest market.

    Tokens keep their text as registered.  A token linked to several
    conditions takes the one whose newest metadata is the newest (ties:
    greatest name, NULL lowest).
    """
    regs = (registrations.where(directory.is_role("contract_address", "exchange", platform))
            .select(hex_text("conditionId").alias("condition_key"),
                    F.explode(F.array("token0", "token1")).alias("token")))
    latest = latest_market_metadata(metadata).select("condition_key", "create_time", "market_name")
    linked = regs.join(latest, "condition_key", "inner")
    newest = latest_per_key(linked, ["token"], [F.col("create_time").desc(),
                                                F.col("market_name").desc_nulls_last()])
    return newest.select("token", "market_name")


def fills_sentinel_side(fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Every fill with its outcome token, notional and volume, the ``'0'`` side being collateral.

    One row per fill: a contract listed under several platforms is tagged
    with the first of them by name.
    """
    sided = side_by_sentinel(fills.withColumn("platform", directory.platform_of("contract_address")))
    return sided.select("evt_tx_hash", "evt_index", "platform", utc_day("evt_block_time").alias("day"),
                        "maker", "taker", "token_id", "notional", (F.col("notional") / 2).alias("volume"))


def market_daily_sentinel(fills: DataFrame, registrations: DataFrame, metadata: DataFrame,
                          directory: PlatformDirectory, platform: str = "halcyon",
                          since="2025-01-01") -> DataFrame:
    """Daily notional, volume, trades and users per market of the sentinel venue.

    ``fills`` must hold one row per event (see ``ChainTables.events``).
    Fills without a collateral side, with a token that maps to no market, or
    whose newest market has no usable title are dropped.  Markets are keyed
    by name, so conditions sharing a name merge.
    """
    day_col = F.col("evt_block_date") if "evt_block_date" in fills.columns else F.to_date("evt_block_time")
    venue = fills.where(directory.is_role("contract_address", "exchange", platform)
                        & (day_col >= F.lit(since).cast("date")))
    sided = side_by_sentinel(venue).where(F.col("token_id").isNotNull())
    names = (token_market_map(registrations, metadata, directory, platform)
        .where(F.col("market_name").isNotNull()))
    labelled = sided.join(names, sided["token_id"] == names["token"], "inner")
    daily = trade_metrics(labelled.select(utc_day("evt_block_time").alias("Day"),
                                          F.col("market_name").alias("Market"),
                                          "notional", "evt_tx_hash", "maker", "taker"),
                          ["Day", "Market"])
    return _report_columns(daily, ["Day", "Market"])


def _report_columns(daily: DataFrame, keys) -> DataFrame:
    return daily.select(*keys,
                        F.col("notional_sum").alias("Notional_Volume"),
                        (F.col("notional_sum") / 2).alias("Volume"),
                        F.col("trades").cast("bigint").alias("Daily_Trades"),
                        F.col("users").cast("bigint").alias("Daily_Users"))


def order_daily_report(df: DataFrame) -> DataFrame:
    """Report order: newest day first, then largest notional."""
    return df.orderBy(F.col("Day").desc(), F.col("Notional_Volume").desc())


# ---------------------------------------------------------------------------
# Registry venue: token registry, as-of condition, paged catalogue
# ---------------------------------------------------------------------------

def token_registry(registrations: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """One row per token registration and slot, with platform, canonical token id and hex condition.

    An exchange that several platforms list counts for the first one by name.
    """
    regs = registrations.select(
        "contract_address", hex_text("conditionId").alias("condition_hex"), "evt_block_number",
        "evt_block_time", "token0", "token1")
    slots = unpivot_tokens(regs.withColumn("platform", directory.platform_of("contract_address")))
    return (slots.select("platform", "contract_address", "token_id", "condition_hex",
                         F.col("outcome").cast("int").alias("outcome"), "evt_block_number", "evt_block_time")
            .dropDuplicates(["platform", "contract_address", "token_id", "condition_hex", "evt_block_number",
                             "outcome"]))


def registered_tokens(registrations: DataFrame, directory: PlatformDirectory,
                      platform: str = "meridian") -> DataFrame:
    """Every outcome token ever registered by a platform's exchanges, whatever the block."""
    regs = registrations.where(directory.is_role("contract_address", "exchange", platform))
    return unpivot_tokens(regs.select("token0", "token1")).select("token_id").distinct()


def _registration_points(registrations: DataFrame, directory: PlatformDirectory, platform=None,
                         with_platform: bool = False) -> DataFrame:
    regs = registrations.where(directory.is_role("contract_address", "exchange", platform))
    regs = regs.select("contract_address", hex_text("conditionId").alias("condition_hex"), "evt_block_number",
                       "token0", "token1")
    cols = ["condition_hex", "evt_block_number", "token0", "token1"]
    if with_platform:
        regs = directory.with_platform(regs, "contract_address", platforms=platform)
        cols.insert(0, "platform")
    return unpivot_tokens(regs.select(*cols)).drop("outcome")


def token_condition_intervals(registrations: DataFrame, directory: PlatformDirectory,
                              platform: str = "meridian") -> DataFrame:
    """Block ranges during which each condition is a token's current registration."""
    points = _registration_points(registrations, directory, platform)
    return validity_intervals(points, ["token_id"], "evt_block_number", "condition_hex")


def fills_registry_side(fills: DataFrame, registrations: DataFrame, directory: PlatformDirectory,
                        platform: str = "meridian") -> DataFrame:
    """Fills of the registry venue with exactly one registered side."""
    venue = fills.where(directory.is_role("contract_address", "exchange", platform))
    tokens = registered_tokens(registrations, directory, platform)
    sided = side_by_registry(venue, tokens)
    return sided.select("evt_tx_hash", "evt_index", "evt_block_number",
                        day_start("evt_block_time").alias("day"), "maker", "taker", "token_id",
                        "notional", (F.col("notional") / 2).alias("volume"))


def fills_asof_condition(fills: DataFrame, registrations: DataFrame, directory: PlatformDirectory,
                         platform: str = "meridian") -> DataFrame:
    """Registry-sided fills with the condition of their token as of the fill's block (NULL if none)."""
    sided = fills_registry_side(fills, registrations, directory, platform)
    intervals = token_condition_intervals(registrations, directory, platform)
    return asof_join(sided, intervals, ["token_id"], "evt_block_number", "condition_hex", "left")


def market_daily_registry(fills: DataFrame, registrations: DataFrame, listings: DataFrame,
                          directory: PlatformDirectory, platform: str = "meridian") -> DataFrame:
    """Daily notional, volume, trades and users per catalogue question of the registry venue.

    ``listings`` is the catalogue snapshot (``condition_hex``, ``question``).
    Each listing of a fill's condition yields one labelled row, so a market
    listed twice counts twice in the sums (not in distinct counts).  Trades
    and users are NULL for the NULL question.
    """
    sided = fills_registry_side(fills, registrations, directory, platform)
    intervals = token_condition_intervals(registrations, directory, platform)
    placed = asof_join(sided, intervals, ["token_id"], "evt_block_number", "condition_hex", "inner")
    labels = listings.select("condition_hex", F.col("question").alias("Question"))
    labelled = placed.join(labels, "condition_hex", "inner")
    daily = trade_metrics(labelled.select(F.col("day").alias("Day"), "Question", "notional",
                                          "evt_tx_hash", "maker", "taker"), ["Day", "Question"])
    masked = (daily.withColumn("trades", F.when(F.col("Question").isNotNull(), F.col("trades")))
              .withColumn("users", F.when(F.col("Question").isNotNull(), F.col("users"))))
    return _report_columns(masked, ["Day", "Question"])


# ---------------------------------------------------------------------------
# All venues: sentinel side, as-of condition per platform
# ---------------------------------------------------------------------------

def market_fills_all_platforms(fills: DataFrame, registrations: DataFrame,
                               directory: PlatformDirectory) -> DataFrame:
    """Fills of all platforms with token, notional, block time and as-of condition."""
    sided = side_by_sentinel(directory.with_first_platform(fills, "contract_address"))
    sided = sided.where(F.col("token_id").isNotNull() & (F.col("token_id") != F.lit("0")))
    points = _registration_points(registrations, directory, None, with_platform=True)
    intervals = validity_intervals(points, ["platform", "token_id"], "evt_block_number", "condition_hex")
    placed = asof_join(sided, intervals, ["platform", "token_id"], "evt_block_number", "condition_hex",
                       "inner")
    return placed.select("platform", utc_day("evt_block_time").alias("day"), "evt_block_time",
                         "condition_hex", "token_id", "evt_tx_hash", "evt_index", "maker", "taker", "notional")


def market_daily_all_platforms(fills: DataFrame, registrations: DataFrame,
                               directory: PlatformDirectory) -> DataFrame:
    """Daily notional, fills, trades and users per platform and condition."""
    placed = market_fills_all_platforms(fills, registrations, directory)
    legs = placed.select("platform", "day", "condition_hex", "notional", "evt_tx_hash",
                         F.posexplode(F.array("maker", "taker")).alias("_leg", "_wallet"))
    return legs.groupBy("platform", "day", "condition_hex").agg(
        F.sum(F.when(F.col("_leg") == 0, F.col("notional"))).alias("notional"),
        F.count(F.when(F.col("_leg") == 0, F.lit(1))).cast("bigint").alias("fills"),
        F.countDistinct("evt_tx_hash").cast("bigint").alias("trades"),
        F.countDistinct("_wallet").cast("bigint").alias("users"))


def market_odds_daily(fills: DataFrame, registrations: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Implied probability of every condition at the end of each day, carried over days without fills.

    A fill of the condition's first token implies its price, one of the second
    token the rest to one.  The token's registration as of the fill's block
    tells which of them it is.
    """
    maker_pays = F.col("makerAssetId") == COLLATERAL_ASSET_ID
    shares = raw_to_units(F.when(maker_pays, F.col("takerAmountFilled")).otherwise(F.col("makerAmountFilled")))
    priced = (side_by_sentinel(directory.with_first_platform(fills, "contract_address"))
              .where(maker_pays != (F.col("takerAssetId") == COLLATERAL_ASSET_ID)).where(shares > 0)
              .withColumn("price", F.col("notional") / shares))
    named = directory.with_platform(registrations, "contract_address").select(
        "platform", "evt_block_number", hex_text("conditionId").alias("condition_hex"), "evt_index", "evt_tx_hash",
        "token0", "token1")
    points = unpivot_tokens(named).withColumn("registered", F.struct(
        "condition_hex", "evt_index", "evt_tx_hash", (F.col("outcome") == 0).alias("is_first")))
    intervals = validity_intervals(points, ["platform", "token_id"], "evt_block_number", "registered")
    placed = asof_join(priced, intervals, ["platform", "token_id"], "evt_block_number", "registered", "inner")
    implied = F.when(F.col("registered.is_first"), F.col("price")).otherwise(1 - F.col("price"))
    daily = save_table(placed.groupBy("platform", "registered.condition_hex", utc_day("evt_block_time").alias("day")).agg(
        F.max_by(implied, F.struct("evt_block_number", "evt_index", "evt_tx_hash")).alias("probability"),
        F.count(F.lit(1)).alias("fills")), "market_odds")
    last_days = daily.groupBy("platform").agg(F.max("day").alias("last_day"))
    next_day = F.lead("day").over(Window.partitionBy("platform", "condition_hex").orderBy("day"))
    until = F.coalesce(F.date_sub("next_day", 1), "last_day")
    return (daily.withColumn("next_day", next_day).join(last_days, "platform")
            .select("platform", "condition_hex", F.col("day").alias("traded_on"), "probability", "fills",
                    F.explode(F.sequence("day", until)).alias("day"))
            .select("platform", "condition_hex", "day", "probability",
                    F.when(F.col("day") == F.col("traded_on"), F.col("fills")).otherwise(0).alias("fills")))
