"""Per-platform daily series (activity, fees, TVL) and the cross-platform reports built on them.

The series are computed from raw fills and transfers; the reports stack
them, keep complete days or a start date, and add deltas.  Every window
runs on one platform's daily rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import raw_to_units, utc_day
from marketlens.operators.metrics import trade_metrics
from marketlens.operators.series import (
    complete_days,
    date_spine,
    running_total,
    series_delta,
    since_start_date,
)
from marketlens.operators.sides import side_by_sentinel
from marketlens.sources.platforms import PlatformDirectory

ACTIVITY_COLUMNS = ["Notional_Volume", "Cumulative_Notional_Volume", "Volume", "Cumulative_Volume",
                    "Daily_Trades", "Cumulative_Trades", "Daily_Users", "Cumulative_Users"]


def counted_fills(fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Fills of known platforms with a ``'0'`` side: platform, day, tx, maker, taker and notional."""
    sided = side_by_sentinel(directory.with_platform(fills, "contract_address"))
    return (sided.where(F.col("token_id").isNotNull())
            .select("platform", utc_day("evt_block_time").alias("Day"), "evt_tx_hash", "maker", "taker",
                    "notional"))


def daily_activity(counted: DataFrame) -> DataFrame:
    """Notional, volume, trades and users per platform and day."""
    return trade_metrics(counted, ["platform", "Day"]).select(
        "platform", "Day", F.col("notional_sum").alias("Notional_Volume"), (F.col("notional_sum") / 2).alias("Volume"),
        F.col("trades").cast("bigint").alias("Daily_Trades"), F.col("users").cast("bigint").alias("Daily_Users"))


def activity_series(fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Daily and cumulative notional, volume, trades and users per platform.

    Cumulative users count each wallet once, on the day of its first counted
    fill on that platform.
    """
    counted = counted_fills(fills, directory)
    return with_running_activity(daily_activity(counted), new_traders(first_days(counted)))


def first_days(counted: DataFrame) -> DataFrame:
    """The first ``Day`` of each ``wallet`` on each platform."""
    return (counted.select("platform", "Day", F.explode(F.array("maker", "taker")).alias("wallet"))
            .groupBy("platform", "wallet").agg(F.min("Day").alias("Day")))


def new_traders(first: DataFrame) -> DataFrame:
    """``new_users`` per platform and day; a wallet may come with several days, the first one counts."""
    return (first.groupBy("platform", "wallet").agg(F.min("Day").alias("Day"))
            .groupBy("platform", "Day").agg(F.count("*").alias("new_users")))


def with_running_activity(daily: DataFrame, new: DataFrame) -> DataFrame:
    """Daily activity with its running totals; users add up from the days on which they were new."""
    out = daily.join(new, ["platform", "Day"], "left").fillna(0, ["new_users"])
    out = running_total(out, ["platform"], "Day", "Notional_Volume", "Cumulative_Notional_Volume")
    out = running_total(out, ["platform"], "Day", "Volume", "Cumulative_Volume")
    out = running_total(out, ["platform"], "Day", "Daily_Trades", "Cumulative_Trades")
    out = running_total(out, ["platform"], "Day", "new_users", "Cumulative_Users")
    return out.select("platform", "Day", *[F.col(c).cast("bigint").alias(c) if "Trades" in c or "Users" in c
                                           else F.col(c) for c in ACTIVITY_COLUMNS])


def fee_series(fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Daily and running fees per platform in collateral units (NULL fees add nothing)."""
    return with_running_fees(daily_fees(fills, directory))


def daily_fees(fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Fees per platform and day."""
    venue = directory.with_platform(fills, "contract_address")
    return (venue.groupBy("platform", utc_day("evt_block_time").alias("Day"))
            .agg(F.coalesce(F.sum(raw_to_units("fee")), F.lit(0.0)).alias("Daily_Fee")))


def with_running_fees(daily: DataFrame) -> DataFrame:
    """Daily fees with their running total."""
    return running_total(daily, ["platform"], "Day", "Daily_Fee", "Cumulative_Fee")


def tvl_series(transfers: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Collateral held by each platform's vault at the end of each day with vault transfers."""
    return with_running_tvl(daily_vault_flows(transfers, directory))


def daily_vault_flows(transfers: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Net collateral that moved into each platform's vault per day.

    ``transfers`` must be the collateral token's transfers, one row per
    event.  Vault addresses are few, so each transfer is tagged with
    ``CASE`` expressions rather than a join.
    """
    amount = F.coalesce(F.col("amount_usd"), F.lit(0.0))
    legs = transfers.select(
        utc_day("block_time").alias("day"),
        F.inline(F.array(F.struct(F.col("to").alias("address"), amount.alias("delta")),
                         F.struct(F.col("from").alias("address"), (-amount).alias("delta")))))
    vault_legs = directory.with_platform(legs, "address", "vault")
    return vault_legs.groupBy("platform", "day").agg(F.sum("delta").alias("net"))


def with_running_tvl(daily: DataFrame) -> DataFrame:
    """The collateral held at the end of each day, from daily net flows."""
    return running_total(daily, ["platform"], "day", "net", "tvl").select("platform", "day", "tvl")


def vault_transfer_filter(directory: PlatformDirectory):
    """Predicate keeping collateral transfers into or out of any vault; reaches the scan."""
    return ((F.col("contract_address") == F.lit(directory.collateral()))
            & (directory.is_role("to", "vault") | directory.is_role("from", "vault")))


def platform_activity(series: DataFrame, platforms: Sequence[str], as_of) -> DataFrame:
    """The activity series of the chosen platforms, complete days only, newest first."""
    picked = complete_days(series.where(F.col("platform").isin(*platforms)), "Day", as_of)
    return (picked.select("Day", "platform", *ACTIVITY_COLUMNS)
            .orderBy(F.col("Day").desc(), F.col("platform").asc()))


def platform_fees(series: DataFrame, platforms: Sequence[str], as_of) -> DataFrame:
    """The fee series of the chosen platforms, complete days only, newest first."""
    picked = complete_days(series.where(F.col("platform").isin(*platforms)), "Day", as_of)
    return (picked.select("Day", "platform", "Daily_Fee", "Cumulative_Fee")
            .orderBy(F.col("Day").desc(), F.col("platform").asc()))


def platform_tvl(series: DataFrame, platforms: Sequence[str], start) -> DataFrame:
    """TVL of the chosen platforms from ``start``, with the change since each platform's previous row."""
    picked = since_start_date(series.where(F.col("platform").isin(*platforms)), "day", start)
    with_delta = series_delta(picked, ["platform"], "day", "tvl", "tvl_delta")
    return (with_delta.select("day", "platform", "tvl", "tvl_delta")
            .orderBy(F.col("day").desc(), F.col("platform").asc()))


def platform_market_share(series: DataFrame) -> DataFrame:
    """Each platform's share of the day's combined notional, trades and users."""
    w = Window.partitionBy("Day")
    return series.select(
        "Day", "platform",
        F.try_divide(F.col("Notional_Volume"), F.sum("Notional_Volume").over(w)).alias("notional_share"),
        F.try_divide(F.col("Daily_Trades"), F.sum("Daily_Trades").over(w)).alias("trades_share"),
        F.try_divide(F.col("Daily_Users"), F.sum("Daily_Users").over(w)).alias("users_share"))


def platform_daily_summary(spark, activity: DataFrame, fees: DataFrame, tvl: DataFrame,
                           platforms: Sequence[str], start, end) -> DataFrame:
    """One row per platform and calendar day joining activity, fees and the latest TVL."""
    days = date_spine(spark, start, end, "day")
    calendar = days.select("day", F.explode(F.array(*[F.lit(p) for p in platforms])).alias("platform"))
    act = activity.select("platform", F.col("Day").alias("day"), F.col("Notional_Volume").alias("notional"),
                          F.col("Daily_Trades").alias("trades"), F.col("Daily_Users").alias("users"))
    fee = fees.select("platform", F.col("Day").alias("day"), F.col("Daily_Fee").alias("fees"))
    # Balances from before the calendar carry into it.
    balance = tvl.where(F.col("platform").isin(*platforms)).select("platform", "day", F.col("tvl").alias("_tvl"))
    joined = (calendar.withColumn("_asked", F.lit(True)).join(act, ["platform", "day"], "left").join(fee, ["platform", "day"], "left")
              .join(balance, ["platform", "day"], "full"))
    w = Window.partitionBy("platform").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "platform", "day", F.coalesce("notional", F.lit(0.0)).alias("notional"),
        F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("fees", F.lit(0.0)).alias("fees"),
        F.last("_tvl", ignorenulls=True).over(w).alias("tvl"), "_asked").where("_asked").drop("_asked")


def volume_anomaly_days(series: DataFrame, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose notional departs by ``threshold`` sample deviations from the prior ``window_days`` days."""
    daily = series.select("platform", F.col("Day").alias("day"), F.col("Notional_Volume").alias("notional"))
    bounds = daily.groupBy("platform").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    calendar = bounds.select("platform", F.explode(F.sequence("_first", "_last", F.expr("interval 1 day")))
                             .alias("day"))
    dense = calendar.join(daily, ["platform", "day"], "left").fillna(0.0, ["notional"])
    order = Window.partitionBy("platform").orderBy("day")
    prior = order.rowsBetween(-window_days, -1)
    stats = (dense.withColumn("_idx", F.row_number().over(order))
             .withColumn("mean", F.avg("notional").over(prior))
             .withColumn("std", F.stddev_samp("notional").over(prior)))
    scored = stats.where((F.col("_idx") > window_days) & (F.col("std") > 0)).withColumn(
        "z", F.try_divide(F.col("notional") - F.col("mean"), F.col("std")))
    return scored.where(F.abs("z") >= threshold).select("platform", "day", "notional", "mean", "std", "z")
