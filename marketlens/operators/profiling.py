"""Whole-table profiles: summary statistics, exact quantiles and per-column information."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import save_table

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated between closest ranks (positions ``(n - 1) * p``).

    Returns the ``keys`` and an array ``quantiles`` in the order of ``probs``.
    Null values don't count; a group without others is left out.  Values are
    counted and dealt over tasks by range, the counts of the ranges tell which
    of them hold a wanted rank, and only those are ranked.
    """
    counted = (values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value"))
               .agg(F.count(F.lit(1)).alias("_rows")))
    dealt = save_table(counted.repartitionByRange(*keys, "_value").withColumn("_range", F.spark_partition_id()), "quantiles")

    by_range = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.transform(F.array(*[F.lit(float(p)) for p in probs]), lambda p: (F.col("_n") - 1) * p)
    ranges = (dealt.groupBy(*keys, "_range").agg(F.sum("_rows").alias("_size"))
              .withColumn("_end", F.sum("_size").over(by_range))
              .withColumn("_n", F.sum("_size").over(Window.partitionBy(*keys)))
              .select(*keys, "_range", (F.col("_end") - F.col("_size")).alias("_start"), "_end", position.alias("_at")))
    held = F.exists("_at", lambda at: (F.ceil(at) >= F.col("_start")) & (F.floor(at) < F.col("_end")))
    inside = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (dealt.join(ranges.where(held).drop("_end"), [*keys, "_range"])
              .withColumn("_end", F.col("_start") + F.sum("_rows").over(inside)))

    def value_at(rank):
        return F.max(F.when((F.col("_end") > rank) & (F.col("_end") - F.col("_rows") <= rank), F.col("_value")))

    at = [F.get("_at", F.lit(i)) for i in range(len(probs))]
    found = ranked.groupBy(*keys).agg(
        F.array(*[F.struct(value_at(F.floor(a)).alias("low"), value_at(F.ceil(a)).alias("high"),
                           F.max(a - F.floor(a)).alias("part")) for a in at]).alias("_found"))
    return found.select(*keys, F.transform("_found", lambda q: q["low"] + (q["high"] - q["low"]) * q["part"]).alias("quantiles"))


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of each numeric column, nulls ignored."""
    names = list(columns) if columns is not None else numeric_columns(df)
    values = df.select(F.inline(F.array(*[F.struct(F.lit(name).alias("column"), F.col(name).cast("double").alias("value"))
                                          for name in names])))
    quartiles = exact_quantiles(values, ["column"], "value", [0.25, 0.5, 0.75])
    moments = df.agg(F.array(*[F.struct(
        F.lit(name).alias("column"), F.count(name).alias("count"), F.avg(F.col(name).cast("double")).alias("mean"),
        F.when(F.count(name) > 1, F.stddev_samp(F.col(name).cast("double"))).alias("std"),
        F.min(F.col(name).cast("double")).alias("min"), F.max(F.col(name).cast("double")).alias("max"))
        for name in names]).alias("moments"))
    return (moments.select(F.inline("moments")).join(quartiles, "column", "left")
            .select("column", "count", "mean", "std", "min", *[F.get("quantiles", F.lit(i)).alias(q)
                                                               for i, q in enumerate(("p25", "p50", "p75"))], "max"))


def column_info(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, type name, non-NULL count and the row count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                              F.lit(f.dataType.simpleString()).alias("type"),
                              F.col(f"_c{i}").cast("bigint").alias("non_null")) for i, f in enumerate(fields)])
    return counts.select(F.inline(rows), F.col("_rows").cast("bigint").alias("rows"))
