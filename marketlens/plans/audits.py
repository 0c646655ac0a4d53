"""Data-quality audits: why report rows drop out, re-delivered events, late arrivals, registry conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import condition_key_unpadded, display_name, epoch_seconds, utc_day
from marketlens.operators.joins import asof_join
from marketlens.operators.sides import registry_flags, side_by_sentinel
from marketlens.plans import markets
from marketlens.sources.platforms import PlatformDirectory


def sentinel_drop_audit(fills: DataFrame, registrations: DataFrame, metadata: DataFrame,
                        directory: PlatformDirectory, platform: str = "halcyon", since="2025-01-01") -> DataFrame:
    """Fills and notional per day and the first rule that drops them from the sentinel report."""
    day_col = F.col("evt_block_date") if "evt_block_date" in fills.columns else F.to_date("evt_block_time")
    venue = fills.where(directory.is_role("contract_address", "exchange", platform)
                        & (day_col >= F.lit(since).cast("date")))
    sided = side_by_sentinel(venue)
    names = (markets.token_market_map(registrations, metadata, directory, platform)
                                 .withColumn("_mapped", F.lit(True)))
    joined = sided.join(names, sided["token_id"] == names["token"], "left")
    reason = (F.when(F.col("token_id").isNull(), "no_collateral_side")
              .when(F.col("_mapped").isNull(), "unmapped_token")
              .when(F.col("market_name").isNull(), "blank_name")
              .otherwise("kept"))
    return (joined.groupBy(utc_day("evt_block_time").alias("day"), reason.alias("reason"))
            .agg(F.count("*").cast("bigint").alias("fills"), F.sum("notional").alias("notional")))


def registry_drop_audit(fills: DataFrame, registrations: DataFrame, listings: DataFrame,
                        directory: PlatformDirectory, platform: str = "meridian") -> DataFrame:
    """Fills per day by the first rule that drops them from the registry report, with listing counts."""
    venue = fills.where(directory.is_role("contract_address", "exchange", platform))
    tokens = markets.registered_tokens(registrations, directory, platform)
    flagged = registry_flags(venue, tokens)
    one_side = F.col("maker_registered") != F.col("taker_registered")
    with_token = flagged.withColumn(
        "token_id", F.when(one_side, F.when(F.col("maker_registered"), F.col("makerAssetId"))
                           .otherwise(F.col("takerAssetId"))))
    intervals = markets.token_condition_intervals(registrations, directory, platform)
    placed = asof_join(with_token, intervals, ["token_id"], "evt_block_number", "condition_hex", "left")
    per_key = (listings.groupBy("condition_hex").agg(
        F.count("*").alias("_listings"), F.count(F.when(F.col("question").isNull(), 1)).alias("_null_q")))
    labelled = placed.join(per_key, "condition_hex", "left")
    reason = (F.when(F.col("maker_registered") & F.col("taker_registered"), "both_registered")
              .when(~F.col("maker_registered") & ~F.col("taker_registered"), "none_registered")
              .when(F.col("condition_hex").isNull(), "before_registration")
              .when(F.col("_listings").isNull(), "not_in_catalogue")
              .otherwise("kept"))
    kept = reason == F.lit("kept")
    return (labelled.groupBy(utc_day("evt_block_time").alias("day"), reason.alias("reason")).agg(
        F.count("*").cast("bigint").alias("fills"),
        F.coalesce(F.sum(F.when(kept, F.col("_listings"))), F.lit(0)).cast("bigint").alias("listings"),
        F.count(F.when(kept & (F.col("_null_q") > 0), 1)).cast("bigint").alias("null_question")))


def duplicate_events(df: DataFrame, table_name: str, keys, time_col: str) -> DataFrame:
    """Per UTC day: stored rows, distinct events, extra copies and events whose copies differ."""
    others = [c for c in df.columns if c not in keys]
    per_event = df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.countDistinct(F.struct(*others)).alias("_variants"),
        F.min(utc_day(time_col)).alias("day"))
    return per_event.groupBy("day").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.count("*").cast("bigint").alias("events"),
        F.count(F.when(F.col("_variants") > 1, 1)).cast("bigint").alias("conflicting")
    ).select(F.lit(table_name).alias("table_name"), "day", "rows", "events",
             (F.col("rows") - F.col("events")).alias("extra"), "conflicting")


def arrival_lags(events: DataFrame, table_name: str, time_col: str) -> DataFrame:
    """Per UTC day: events, how many landed over 1 h and 24 h late, the largest lag and the p99 lag.

    The 99th percentile is exact and distributed: events are counted per
    ``(day, lag)`` value and a running count over each day's lag values finds
    the smallest lag with at least 99% of events at or below it.
    """
    lag = epoch_seconds("ingested_at") - epoch_seconds(time_col)
    per_lag = (events.select(utc_day(time_col).alias("day"), lag.alias("lag"))
               .groupBy("day", "lag").agg(F.count("*").alias("n")))
    w_day = Window.partitionBy("day")
    w_run = Window.partitionBy("day").orderBy("lag").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (per_lag.withColumn("_total", F.sum("n").over(w_day))
              .withColumn("_upto", F.sum("n").over(w_run)))
    return marked.groupBy("day").agg(
        F.first("_total").cast("bigint").alias("events"),
        F.sum(F.when(F.col("lag") > 3600, F.col("n")).otherwise(0)).cast("bigint").alias("late_1h"),
        F.sum(F.when(F.col("lag") > 86400, F.col("n")).otherwise(0)).cast("bigint").alias("late_24h"),
        F.max("lag").cast("bigint").alias("max_lag"),
        F.min(F.when(F.col("_upto") >= 0.99 * F.col("_total"), F.col("lag"))).cast("bigint").alias("p99_lag"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def registration_conflicts(registry: DataFrame) -> DataFrame:
    """Tokens registered to more than one condition or in more than one slot."""
    grouped = registry.groupBy("contract_address", "token_id").agg(
        F.first("platform", ignorenulls=True).alias("platform"),
        F.array_sort(F.collect_set("condition_hex")).alias("conditions"),
        F.array_sort(F.collect_set("outcome")).alias("outcomes"),
        F.min("evt_block_number").alias("first_block"), F.max("evt_block_number").alias("last_block"))
    return (grouped.where((F.size("conditions") > 1) | (F.size("outcomes") > 1))
            .select("platform", "contract_address", "token_id", "conditions", "outcomes", "first_block",
                    "last_block"))


def catalogue_coverage(registrations: DataFrame, listings: DataFrame, directory: PlatformDirectory,
                       platform: str = "meridian") -> DataFrame:
    """Registered conditions against catalogue listings: missing, unregistered, duplicated or ok."""
    registered = (registrations.where(directory.is_role("contract_address", "exchange", platform))
                  .select(F.lower(F.hex("conditionId")).alias("condition_hex")).distinct()
                  .withColumn("registered", F.lit(True)))
    listed = listings.groupBy("condition_hex").agg(
        F.count("*").alias("listings"), F.count(F.when(F.col("question").isNull(), 1)).alias("null_questions"))
    both = registered.join(listed, "condition_hex", "full_outer")
    both = (both.withColumn("registered", F.coalesce("registered", F.lit(False)))
            .fillna(0, ["listings", "null_questions"]))
    status = (F.when(F.col("registered") & (F.col("listings") == 0), "missing")
              .when(~F.col("registered"), "unregistered")
              .when(F.col("listings") > 1, "duplicated").otherwise("ok"))
    return both.select("condition_hex", "registered", F.col("listings").cast("bigint").alias("listings"),
                       F.col("null_questions").cast("bigint").alias("null_questions"), status.alias("status"))


def market_metadata_history(metadata: DataFrame) -> DataFrame:
    """Versions of each normalized condition key with validity intervals and a current flag."""
    named = (metadata.where(F.col("condition_id").isNotNull()).distinct()
             .withColumn("condition_key", condition_key_unpadded("condition_id"))
             .withColumn("market_name", display_name("title_short", "title")))
    order = [F.col("create_time").asc(), F.col("market_name").asc_nulls_first(), F.col("market_id").asc(),
             F.col("title").asc_nulls_first(), F.col("title_short").asc_nulls_first(),
             F.col("status").asc_nulls_first(), F.col("category").asc_nulls_first()]
    w = Window.partitionBy("condition_key").orderBy(*order)
    versions = (named.withColumn("version", F.row_number().over(w).cast("int"))
                .withColumn("valid_to", F.lead("create_time").over(w)))
    return versions.select("condition_key", "version", "market_id", "market_name",
                           F.col("create_time").alias("valid_from"), "valid_to",
                           F.lead("version").over(w).isNull().alias("is_current"))


def metadata_name_changes(history: DataFrame) -> DataFrame:
    """Consecutive versions of a condition key whose display name differs (NULL-safe)."""
    w = Window.partitionBy("condition_key").orderBy("version")
    paired = (history.withColumn("old_name", F.lag("market_name").over(w))
              .withColumn("from_version", F.lag("version").over(w)))
    changed = paired.where(F.col("from_version").isNotNull()
                           & ~F.col("old_name").eqNullSafe(F.col("market_name")))
    return changed.select("condition_key", F.col("from_version").cast("int").alias("from_version"), "old_name",
                          F.col("market_name").alias("new_name"), F.col("valid_from").alias("changed_at"))


def token_first_trade_lag(registry: DataFrame, fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Per registered token: first registration block, first trade block, the lag and early fills."""
    first_reg = (registry.where(F.col("platform").isNotNull())
                 .groupBy("platform", "token_id").agg(F.min("evt_block_number").alias("first_registered_block")))
    tagged = directory.with_platform(fills, "contract_address")
    # The collateral's id stands on nearly every fill; counted per block, it brings few rows to the join.
    legs = (tagged.select("platform", "evt_block_number",
                          F.explode(F.array_distinct(F.array("makerAssetId", "takerAssetId"))).alias("token_id"))
            .groupBy("platform", "token_id", "evt_block_number").agg(F.count(F.lit(1)).alias("n")))
    trades = legs.join(first_reg, ["platform", "token_id"])
    stats = trades.groupBy("platform", "token_id").agg(
        F.min("evt_block_number").alias("first_trade_block"),
        F.coalesce(F.sum(F.when(F.col("evt_block_number") < F.col("first_registered_block"), F.col("n"))), F.lit(0)).alias("fills_before"),
        F.sum("n").alias("fills"))
    out = first_reg.join(stats, ["platform", "token_id"], "left").fillna(0, ["fills_before", "fills"])
    return out.select("platform", "token_id", "first_registered_block", "first_trade_block",
                      (F.col("first_trade_block") - F.col("first_registered_block")).alias("lag_blocks"),
                      F.col("fills_before").cast("bigint").alias("fills_before"),
                      F.col("fills").cast("bigint").alias("fills"))
