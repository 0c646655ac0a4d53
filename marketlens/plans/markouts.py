"""How prices moved after each wallet's trades.

The price some time after a trade is that of the last trade up to then.  It is looked up
within the hour it falls in first; only where that hour has no earlier trade does the last price of the hours
before it count.  So no task holds all trades of a busy token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import hour_start, raw_to_units
from marketlens.plans.pnl import share_trades
from marketlens.session import save_table
from marketlens.sources.platforms import PlatformDirectory

_HOUR = ["platform", "token_id", "hour"]


def later_prices(trades: DataFrame, delays: tuple[int, ...]) -> DataFrame:
    """Every trade once per delay (hours), with the ``later`` price of its token.

    ``trades`` has ``price`` and ``counts``; trades that don't count set prices but get no row.
    """
    moments = F.array(*[F.struct((F.col("evt_block_time") + F.make_dt_interval(F.lit(0), F.lit(hours))).alias("at"),
                                 F.lit(hours).alias("delay")) for hours in (0, *delays)])
    is_price = F.col("delay") == 0
    so_far = (Window.partitionBy(*_HOUR).orderBy("at", F.col("delay") > 0, "evt_index", "evt_tx_hash")
              .rowsBetween(Window.unboundedPreceding, 0))
    order = ["evt_index", "evt_tx_hash"]
    kept = [name for name in trades.columns if name not in ("platform", "token_id", "price", "counts", "evt_block_number", "evt_block_time", *order)]
    # A price needs its place in the order, a later moment what is known of the trade; neither is moved with the other.
    events = (trades.select("*", F.inline(moments)).where(is_price | F.col("counts"))
              .select("platform", "token_id", hour_start("at").alias("hour"), "at", "delay", "price",
                      *[F.when(is_price, F.col(name)).alias(name) for name in order], *[F.when(~is_price, F.col(name)).alias(name) for name in kept]))
    in_hour = F.last(F.when(is_price, F.col("price")), ignorenulls=True).over(so_far)
    earlier = Window.partitionBy("platform", "token_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (events.groupBy(*_HOUR).agg(F.max_by("price", F.when(is_price, F.struct("at", "evt_index", "evt_tx_hash"))).alias("latest"))
             .select(*_HOUR, F.last("latest", ignorenulls=True).over(earlier).alias("before")))
    return (events.withColumn("in_hour", in_hour).where(~is_price).drop(*order).join(hours, _HOUR, "left")
            .withColumn("later", F.coalesce("in_hour", "before")).drop("in_hour", "before", "hour", "at"))


def mark_counting(trades: DataFrame) -> DataFrame:
    """``trades`` with ``counts``: whether the trade is at least 24 hours older than the last one of its platform.

    The few last times are broadcast.  A join by platform would leave all trades of one in a single task.
    """
    ends = trades.groupBy("platform").agg(F.max("evt_block_time").alias("end"))
    day = F.make_dt_interval(F.lit(1))
    return trades.join(F.broadcast(ends), "platform").withColumn("counts", F.col("evt_block_time") + day <= F.col("end")).drop("end")


def trade_markouts(fills: DataFrame, directory: PlatformDirectory) -> DataFrame:
    """Per platform, wallet and role (maker or taker), what its trades had gained after an hour and after a day.

    Trades of the last 24 hours of a platform don't count yet.
    """
    trades = save_table(share_trades(fills, directory, "evt_block_time", "maker")
                        .withColumn("shares", raw_to_units("shares")).withColumn("price", F.col("paid") / F.col("shares")), "markouts")
    gain = (F.col("later") - F.col("price")) * F.col("shares")
    legs = later_prices(mark_counting(trades), (1, 24)).select("platform", "maker", "delay", "paid", F.inline(F.array(
        F.struct(F.col("buyer").alias("wallet"), gain.alias("gain")), F.struct(F.col("seller").alias("wallet"), (-gain).alias("gain")))))
    role = F.when(F.col("wallet") == F.col("maker"), "maker").otherwise("taker")
    after_hour, after_day = F.col("delay") == 1, F.col("delay") == 24
    return legs.groupBy("platform", "wallet", role.alias("role")).agg(
        F.count(F.when(after_hour, 1)).alias("fills"), F.round(F.sum(F.when(after_hour, F.col("paid"))), 2).alias("collateral"),
        F.round(F.sum(F.when(after_hour, F.col("gain"))), 2).alias("gain_1h"),
        F.round(F.sum(F.when(after_day, F.col("gain"))), 2).alias("gain_24h"))
