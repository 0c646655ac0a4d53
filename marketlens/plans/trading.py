"""Trader and market analytics over counted fills.

*Counted fills* are fills of known platforms whose collateral side is
marked by asset id ``'0'`` and whose notional is known.  A fill belongs to
its maker and its taker (a self-trade once, as the maker).  Exact distinct
counts are grouped aggregations that Spark combines map-side, so heavy
wallets and hot markets are reduced before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import hour_start, iso_weekday, raw_to_units, utc_day, week_start
from marketlens.operators.select import top_k_per_group
from marketlens.operators.series import running_total
from marketlens.operators.sides import COLLATERAL_ASSET_ID, side_by_sentinel
from marketlens.session import save_table
from marketlens.sources.platforms import PlatformDirectory


def counted_fills(fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Sentinel-sided fills of known platforms with a notional.

    Columns: platform, day, evt_block_time, evt_block_number, evt_index,
    evt_tx_hash, maker, taker, token_id, notional, plus ``fee`` and ``ingest_date`` when present.
    """
    extra = [name for name in ("fee", "ingest_date") if name in fills.columns]
    sided = side_by_sentinel(directory.with_first_platform(fills, "contract_address"))
    return (sided.where(F.col("notional").isNotNull())
            .select("platform", utc_day("evt_block_time").alias("day"), "evt_block_time", "evt_block_number",
                    "evt_index", "evt_tx_hash", "maker", "taker", "token_id", "notional", *extra))


def wallet_legs(counted: DataFrame, keep: Sequence[str] = ("platform", "day", "notional")) -> DataFrame:
    """One row per fill and participating wallet; a self-trade gives one maker row."""
    legs = F.array(F.struct(F.col("maker").alias("wallet"), F.lit(True).alias("is_maker")),
                   F.struct(F.col("taker").alias("wallet"), F.lit(False).alias("is_maker")))
    return (counted.select(*keep, "maker", "taker", F.inline(legs))
            .where(F.col("is_maker") | (F.col("maker") != F.col("taker")))
            .drop("maker", "taker"))


def wallet_first_trade(counted: DataFrame) -> DataFrame:
    """Per platform and wallet: first and last day, active days, fills, notional and maker fills."""
    legs = wallet_legs(counted)
    return legs.groupBy("platform", "wallet").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.countDistinct("day").cast("bigint").alias("active_days"),
        F.count("*").cast("bigint").alias("fills"),
        F.sum("notional").alias("notional"),
        F.count(F.when(F.col("is_maker"), 1)).cast("bigint").alias("maker_fills"))


def daily_new_traders(counted: DataFrame) -> DataFrame:
    """Per platform and day: active, new and returning wallets, and the running count of wallets."""
    wallet_days = wallet_legs(counted, ("platform", "day")).select("platform", "day", "wallet").distinct()
    w = Window.partitionBy("platform", "wallet")
    marked = wallet_days.withColumn("first_day", F.min("day").over(w))
    daily = marked.groupBy("platform", "day").agg(
        F.count("*").cast("bigint").alias("active"),
        F.count(F.when(F.col("day") == F.col("first_day"), 1)).cast("bigint").alias("new"))
    daily = daily.withColumn("returning", F.col("active") - F.col("new"))
    return (running_total(daily, ["platform"], "day", "new", "cumulative")
            .select("platform", "day", "active", "new", "returning",
                    F.col("cumulative").cast("bigint").alias("cumulative")))


def weekly_retention(counted: DataFrame) -> DataFrame:
    """Share of each weekly cohort (Monday weeks) still trading k weeks later, zeros included."""
    wallet_weeks = (wallet_legs(counted, ("platform", "day"))
                    .select("platform", "wallet", week_start("day").alias("week")).distinct())
    marked = wallet_weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("platform", "wallet")))
    retained = (marked.groupBy("platform", "cohort_week",
                               (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
                .agg(F.count("*").cast("bigint").alias("retained")))
    sizes = (retained.where(F.col("week_offset") == 0)
             .select("platform", "cohort_week", F.col("retained").alias("cohort_size")))
    last_week = wallet_weeks.groupBy("platform").agg(F.max("week").alias("last_week"))
    grid = (sizes.join(last_week, "platform")
            .select("platform", "cohort_week", "cohort_size",
                    F.explode(F.sequence(F.lit(0), (F.datediff("last_week", "cohort_week") / 7).cast("int")))
                    .alias("week_offset")))
    out = grid.join(retained, ["platform", "cohort_week", "week_offset"], "left").fillna(0, ["retained"])
    return out.select("platform", "cohort_week", F.col("week_offset").cast("int").alias("week_offset"),
                      "cohort_size", "retained", F.try_divide("retained", "cohort_size").alias("rate"))


def top_traders(wallets: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` wallets with the largest notional per platform (ties: smaller wallet bytes)."""
    ranked = top_k_per_group(wallets, ["platform"], [F.col("notional").desc_nulls_last(), F.col("wallet").asc()], k)
    return ranked.select("platform", F.col("rank").cast("int").alias("rank"), "wallet", "notional", "fills",
                         F.try_divide("maker_fills", "fills").alias("maker_share"))


def market_maker_share(counted: DataFrame) -> DataFrame:
    """Per platform and day: distinct makers, the top maker by notional and its share."""
    per_maker = counted.groupBy("platform", "day", "maker").agg(F.sum("notional").alias("notional"))
    return (per_maker.groupBy("platform", "day").agg(
        F.count(F.lit(1)).alias("makers"), F.min_by("maker", F.struct(-F.col("notional"), "maker")).alias("top_maker"),
        F.max("notional").alias("top_notional"), F.sum("notional").alias("total"))
        .withColumn("top_share", F.when(F.col("total") != 0, F.col("top_notional") / F.col("total"))).drop("total"))


def self_trade_daily(counted: DataFrame) -> DataFrame:
    """Per platform and day: self-trades (maker = taker), their notional, share and wallets."""
    is_self = F.col("maker") == F.col("taker")
    daily = counted.groupBy("platform", "day").agg(
        F.count(F.when(is_self, 1)).cast("bigint").alias("self_fills"),
        F.coalesce(F.sum(F.when(is_self, F.col("notional"))), F.lit(0.0)).alias("self_notional"),
        F.sum("notional").alias("total"),
        F.countDistinct(F.when(is_self, F.col("maker"))).cast("bigint").alias("wallets"))
    return daily.select("platform", "day", "self_fills", "self_notional",
                        F.when(F.col("total") != 0, F.col("self_notional") / F.col("total")).alias("share"),
                        "wallets")


def wash_trade_pairs(fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Wallet pairs that bought from each other in both directions on one outcome token."""
    sided = side_by_sentinel(directory.with_first_platform(fills, "contract_address"))
    trades = sided.where(F.col("notional").isNotNull() & (F.col("token_id") != F.lit(COLLATERAL_ASSET_ID))
                         & (F.col("maker") != F.col("taker")))
    buyer = F.when(F.col("makerAssetId") == F.lit(COLLATERAL_ASSET_ID), F.col("maker")).otherwise(F.col("taker"))
    pairs = trades.select("platform", "token_id", "notional", "evt_block_time", buyer.alias("buyer"),
                          F.least("maker", "taker").alias("wallet_a"), F.greatest("maker", "taker").alias("wallet_b"))
    grouped = pairs.groupBy("platform", "token_id", "wallet_a", "wallet_b").agg(
        F.count("*").cast("bigint").alias("fills"), F.sum("notional").alias("notional"),
        F.min("evt_block_time").alias("first_at"), F.max("evt_block_time").alias("last_at"),
        F.max((F.col("buyer") == F.col("wallet_a")).cast("int")).alias("_a_bought"),
        F.max((F.col("buyer") == F.col("wallet_b")).cast("int")).alias("_b_bought"))
    return (grouped.where((F.col("_a_bought") == 1) & (F.col("_b_bought") == 1))
            .drop("_a_bought", "_b_bought"))


def priced_fills(fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Fills swapping one outcome token for collateral, with shares, collateral and price."""
    tagged = directory.with_first_platform(fills, "contract_address")
    maker_pays = F.col("makerAssetId") == F.lit(COLLATERAL_ASSET_ID)
    taker_pays = F.col("takerAssetId") == F.lit(COLLATERAL_ASSET_ID)
    one_side = tagged.where(maker_pays != taker_pays)
    coll = raw_to_units(F.when(maker_pays, F.col("makerAmountFilled")).otherwise(F.col("takerAmountFilled")))
    shares = raw_to_units(F.when(maker_pays, F.col("takerAmountFilled")).otherwise(F.col("makerAmountFilled")))
    token = F.when(maker_pays, F.col("takerAssetId")).otherwise(F.col("makerAssetId"))
    buyer = F.when(maker_pays, F.col("maker")).otherwise(F.col("taker"))
    seller = F.when(maker_pays, F.col("taker")).otherwise(F.col("maker"))
    return one_side.select("platform", token.alias("token_id"), "evt_block_time", "evt_block_number",
                           "evt_index", "evt_tx_hash", buyer.alias("buyer"), seller.alias("seller"),
                           shares.alias("shares"), coll.alias("collateral"))


def token_daily_prices(priced: DataFrame) -> DataFrame:
    """Daily volume-weighted price per outcome token, with extremes of single fills."""
    p = priced.where(F.col("shares") != 0).withColumn("price", F.col("collateral") / F.col("shares"))
    daily = p.groupBy("platform", "token_id", utc_day("evt_block_time").alias("day")).agg(
        F.sum("shares").alias("shares"), F.sum("collateral").alias("collateral"),
        F.count("*").cast("bigint").alias("fills"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"))
    return daily.select("platform", "token_id", "day", F.try_divide("collateral", "shares").alias("vwap"),
                        "shares", "collateral", "fills", "min_price", "max_price")


def token_hourly_ohlc(priced: DataFrame) -> DataFrame:
    """Hourly open, high, low and close per outcome token, fills ordered by block, index and hash."""
    p = priced.where(F.col("shares") != 0).withColumn("price", F.col("collateral") / F.col("shares"))
    order = F.struct("evt_block_number", "evt_index", "evt_tx_hash")
    return p.groupBy("platform", "token_id", hour_start("evt_block_time").alias("hour")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("shares").alias("shares"))


def fee_rate_profile(counted: DataFrame) -> DataFrame:
    """Per platform and Monday week: fills, missing and zero fees, fees, notional and fee rate."""
    fee = raw_to_units("fee")
    weekly = counted.groupBy("platform", week_start("day").alias("week")).agg(
        F.count("*").cast("bigint").alias("fills"),
        F.count(F.when(F.col("fee").isNull(), 1)).cast("bigint").alias("null_fee"),
        F.count(F.when(fee == 0, 1)).cast("bigint").alias("zero_fee"),
        F.sum(fee).alias("fees"),
        F.sum(F.when(F.col("fee").isNotNull(), F.col("notional"))).alias("notional"))
    return weekly.withColumn("rate", F.when(F.col("notional") != 0, F.col("fees") / F.col("notional")))


def hourly_activity_profile(counted: DataFrame) -> DataFrame:
    """Fills, notional, distinct wallets and contributing days per platform, weekday and UTC hour."""
    keyed = counted.select("platform", iso_weekday("evt_block_time").alias("weekday"),
                           F.hour("evt_block_time").alias("hour"), "day", "notional", "maker", "taker")
    legs = keyed.select("platform", "weekday", "hour", "day", "notional",
                        F.posexplode(F.array("maker", "taker")).alias("_leg", "wallet"))
    return legs.groupBy("platform", F.col("weekday").cast("int").alias("weekday"),
                        F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.when(F.col("_leg") == 0, 1)).cast("bigint").alias("fills"),
        F.sum(F.when(F.col("_leg") == 0, F.col("notional"))).alias("notional"),
        F.countDistinct("wallet").cast("bigint").alias("wallets"),
        F.countDistinct("day").cast("bigint").alias("days"))


def wallet_token_positions(priced: DataFrame) -> DataFrame:
    """Net shares and net collateral spent per wallet and token; buyers pay collateral."""
    legs = priced.select("platform", "token_id", "shares", "collateral", F.inline(F.array(
        F.struct(F.col("buyer").alias("wallet"), F.lit(1.0).alias("sign")),
        F.struct(F.col("seller").alias("wallet"), F.lit(-1.0).alias("sign")))))
    buy = F.col("sign") > 0
    agg = legs.groupBy("platform", "wallet", "token_id").agg(
        F.sum(F.col("sign") * F.col("shares")).alias("net_shares"),
        F.sum(F.col("sign") * F.col("collateral")).alias("net_spent"),
        F.count("*").cast("bigint").alias("fills"),
        F.sum(F.when(buy, F.col("collateral"))).alias("_bought_coll"),
        F.sum(F.when(buy, F.col("shares"))).alias("_bought_shares"))
    return agg.select("platform", "wallet", "token_id", "net_shares", "net_spent", "fills",
                      F.try_divide("_bought_coll", "_bought_shares").alias("avg_buy_price"))


def rolling_7d_volume(spark, counted: DataFrame) -> DataFrame:
    """Seven-day rolling notional, distinct traders and fills per platform on every calendar day."""
    daily = counted.groupBy("platform", "day").agg(F.sum("notional").alias("notional"),
                                                   F.count("*").alias("fills"))
    bounds = daily.groupBy("platform").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = bounds.select("platform", "_first", "_last",
                             F.explode(F.sequence("_first", "_last", F.expr("interval 1 day"))).alias("day"))
    dense = calendar.join(daily, ["platform", "day"], "left").fillna(0, ["notional", "fills"])
    w = (Window.partitionBy("platform").orderBy(F.datediff("day", F.lit("2000-01-01")))
         .rangeBetween(-6, 0))
    rolled = dense.select("platform", "day", "_first", "_last",
                          F.sum("notional").over(w).alias("notional_7d"),
                          F.sum("fills").over(w).cast("bigint").alias("fills_7d"))
    # Between two trades no more than a week apart a wallet stays active; only spans of activity begin and end.
    trades = Window.partitionBy("platform", "wallet").orderBy("day")
    spans = (wallet_legs(counted, ("platform", "day")).select("platform", "day", "wallet").distinct()
             .withColumn("before", F.lag("day").over(trades)).withColumn("after", F.lead("day").over(trades)))
    begins = F.when(F.coalesce(F.datediff("day", "before"), F.lit(7)) >= 7, F.struct("day", F.lit(1).alias("change")))
    ends = F.when(F.coalesce(F.datediff("after", "day"), F.lit(7)) >= 7,
                  F.struct(F.date_add("day", 7).alias("day"), F.lit(-1).alias("change")))
    changes = (spans.select("platform", F.inline(F.array_compact(F.array(begins, ends))))
               .groupBy("platform", "day").agg(F.sum("change").alias("change")))
    out = rolled.join(changes, ["platform", "day"], "left").fillna(0, ["change"])
    return running_total(out, ["platform"], "day", "change", "traders_7d").select(
        "platform", "day", "notional_7d", F.col("traders_7d").cast("bigint").alias("traders_7d"), "fills_7d")


def top_markets_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` conditions with the most notional per platform and day, with their share."""
    total = daily.withColumn("_total", F.sum("notional").over(Window.partitionBy("platform", "day")))
    ranked = top_k_per_group(total, ["platform", "day"],
                             [F.col("notional").desc_nulls_last(), F.col("condition_hex").asc()], k)
    return ranked.select("platform", "day", F.col("rank").cast("int").alias("rank"), "condition_hex", "notional",
                         F.try_divide("notional", "_total").alias("share"))


def market_concentration(daily: DataFrame) -> DataFrame:
    """Herfindahl index and top share of daily notional across conditions per platform and day."""
    w = Window.partitionBy("platform", "day")
    with_total = daily.withColumn("_total", F.sum("notional").over(w))
    per_day = with_total.groupBy("platform", "day").agg(
        F.count("*").cast("bigint").alias("conditions"),
        F.sum(F.try_divide("notional", "_total") ** 2).alias("hhi"),
        F.max(F.try_divide("notional", "_total")).alias("top_share"),
        F.first("_total").alias("_total"))
    return per_day.where(F.col("_total") > 0).drop("_total")


def market_lifecycle(placed: DataFrame) -> DataFrame:
    """Life summary of each traded condition: first and last trade, days, fills, notional, traders, peak day."""
    legs = placed.select("platform", "condition_hex", "day", "evt_block_time", "notional",
                         F.posexplode(F.array("maker", "taker")).alias("_leg", "wallet"))
    life = legs.groupBy("platform", "condition_hex").agg(
        F.min("evt_block_time").alias("first_trade_at"), F.max("evt_block_time").alias("last_trade_at"),
        F.countDistinct("day").cast("bigint").alias("active_days"),
        F.count(F.when(F.col("_leg") == 0, 1)).cast("bigint").alias("fills"),
        F.sum(F.when(F.col("_leg") == 0, F.col("notional"))).alias("notional"),
        F.countDistinct("wallet").cast("bigint").alias("traders"))
    per_day = placed.groupBy("platform", "condition_hex", "day").agg(F.sum("notional").alias("_n"))
    peak = (top_k_per_group(per_day, ["platform", "condition_hex"], [F.col("_n").desc_nulls_last(),
                                                                     F.col("day").asc()], 1)
            .select("platform", "condition_hex", F.col("day").alias("peak_day")))
    return life.join(peak, ["platform", "condition_hex"], "left")


def trader_migration_weekly(counted: DataFrame) -> DataFrame:
    """Wallets, and their notional before and after, that moved from one home platform to another each week.

    A wallet's home in a week is the platform with most of its fills (ties:
    the greater notional, then the first name), or ``'none'``.  Each wallet
    and week tells where the wallet is, and where it comes from a week later.
    """
    per_platform = (wallet_legs(counted).groupBy("wallet", week_start("day").alias("week"), "platform")
                    .agg(F.count(F.lit(1)).alias("fills"), F.sum("notional").alias("notional")))
    home = F.min(F.struct(-F.col("fills"), -F.col("notional"), F.col("platform").alias("platform")))
    homes = save_table(per_platform.groupBy("wallet", "week").agg(home["platform"].alias("home"),
                                                                  F.sum("notional").alias("notional")), "trader_migration")
    last_week = homes.agg(F.max("week")).first()[0]
    nothing = F.lit(None)
    now = F.struct(F.col("week").alias("in_week"), nothing.cast("string").alias("from"), F.col("home").alias("to"),
                   nothing.cast("double").alias("before"), F.col("notional").alias("after"))
    later = F.struct(F.date_add("week", 7).alias("in_week"), F.col("home").alias("from"), nothing.cast("string").alias("to"),
                     F.col("notional").alias("before"), nothing.cast("double").alias("after"))
    moves = (homes.select("wallet", F.inline(F.array(now, later))).where(F.col("in_week") <= F.lit(last_week))
             .groupBy("wallet", F.col("in_week").alias("week"))
             .agg(*[F.coalesce(F.max(c), F.lit("none")).alias(f"{c}_platform") for c in ("from", "to")],
                  *[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in ("before", "after")]))
    return (moves.groupBy("week", "from_platform", "to_platform")
            .agg(F.count(F.lit(1)).alias("wallets"), F.sum("before").alias("notional_before"),
                 F.sum("after").alias("notional_after")))
