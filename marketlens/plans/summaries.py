"""Daily summaries of fills that answer questions about any range of days.

A day's summary holds moments, extremes and two sketches: KLL for quantiles
of the notional and HyperLogLog for traders.  Summaries of several days merge
into those of the whole range, so the fills are read once, when they are stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.sketches import DEFAULT_LG_K

# Items that a quantile sketch keeps; the rank error stays under half a percent.
KLL_ITEMS = 800


def daily_summaries(counted: DataFrame) -> DataFrame:
    """One row per platform and day of counted fills."""
    # The notional stands with the maker only, so each fill adds one value and two wallets.
    legs = counted.select("platform", "day", F.inline(F.array(
        F.struct(F.col("maker").alias("wallet"), F.col("notional").alias("notional")),
        F.struct(F.col("taker").alias("wallet"), F.lit(None).cast("double").alias("notional")))))
    return legs.groupBy("platform", "day").agg(
        F.count("notional").alias("fills"), F.avg("notional").alias("mean"), F.var_pop("notional").alias("variance"),
        F.min("notional").alias("min"), F.max("notional").alias("max"),
        F.kll_sketch_agg_double("notional", F.lit(KLL_ITEMS)).alias("sizes"), F.hll_sketch_agg("wallet", DEFAULT_LG_K).alias("traders"))


def stats_of_ranges(spark: SparkSession, summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Statistics per platform for each range of days, both ends included, from daily summaries alone."""
    asked = spark.createDataFrame(sorted(set(ranges)), "first_day date, last_day date").where("first_day <= last_day")
    days = asked.select("*", F.explode(F.sequence("first_day", "last_day", F.expr("interval 1 day"))).alias("day"))
    key = ["platform", "first_day", "last_day"]
    whole = Window.partitionBy(*key)
    found = (summaries.join(days, "day").withColumn("n", F.sum("fills").over(whole))
             .withColumn("whole_mean", F.sum(F.col("mean") * F.col("fills")).over(whole) / F.col("n")))
    # Squared distances from the mean of the range: those within a day, and that of the day's mean.
    squares = F.sum(F.col("fills") * (F.col("variance") + F.pow(F.col("mean") - F.col("whole_mean"), 2)))
    merged = found.groupBy(*key).agg(
        F.sum("fills").alias("fills"), F.max("whole_mean").alias("mean"), squares.alias("squares"), F.min("min").alias("min"),
        F.max("max").alias("max"), F.kll_merge_agg_double("sizes").alias("sizes"), F.hll_union_agg("traders").alias("traders"))
    quantiles = [F.kll_sketch_get_quantile_double("sizes", F.lit(q / 100)).alias(f"p{q}") for q in (25, 50, 75)]
    std = F.when(F.col("fills") > 1, F.sqrt(F.col("squares") / (F.col("fills") - 1)))
    return merged.select(*key, "fills", "mean", std.alias("std"), "min", *quantiles, "max",
                         F.hll_sketch_estimate("traders").cast("double").alias("traders_estimate"))
