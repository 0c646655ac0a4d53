"""Mix the sources of a corpus to target weights by a low-discrepancy schedule.

A schedule of slots decides from which source the next block of words comes:
slot ``i`` takes the point ``frac(i * golden ratio)`` and the source whose
share of the cumulative targets holds that point.  Such points cover the unit
interval evenly at every length, so any stretch of the mix has its sources in
proportion.  Within a source, documents stand in a shuffled order, cut into
blocks of equally many words; the source's n-th slot takes its n-th block,
starting over when the source is used up.

Running totals are made in two steps, over buckets of a source's rows and
inside each bucket, so a source with most of the rows is still dealt over
many tasks: of n rows no task needs more than about the root of n together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import pick, store_numbered
from marketlens.session import save_table

GOLDEN = (math.sqrt(5) - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"
# Cells into which the unit interval is cut to look up the source of a point.
_CELLS = 1024


def total_before(df: DataFrame, bucket: Column, order: Sequence[str], value: Column, total: str) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the same ``key`` that stand before this one.

    Rows stand in the order of ``bucket``, then of ``order``.  ``df`` is read twice.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_value", value)
    earlier = (Window.unboundedPreceding, -1)
    starts = (rows.groupBy("key", "_bucket").agg(F.sum("_value").alias("_value"))
              .select("key", "_bucket", F.coalesce(
                  F.sum("_value").over(Window.partitionBy("key").orderBy("_bucket").rowsBetween(*earlier)),
                  F.lit(0)).alias("_start")))
    inside = Window.partitionBy("key", "_bucket").orderBy(*order).rowsBetween(*earlier)
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, ["key", "_bucket"])
            .withColumn(total, F.col("_start") + F.col("_inside")).drop("_bucket", "_value", "_inside", "_start"))


def document_sizes(numbered: DataFrame, text: str, doc_id: str, source: str) -> DataFrame:
    """Words per document of a table with row numbers ``_row``, with a non-null ``key`` for its source and a shuffled ``place``."""
    return (pick(numbered, "_row", doc_id, source, text).toDF("row", "doc_id", "source", "text")
            .select("row", "doc_id", "source",
                    F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("key"),
                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                    F.xxhash64(F.lit("mix"), "doc_id", F.when(F.col("doc_id").isNull(), F.col("row"))).alias("place")))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """One row per source: ``source_size`` and the ``target`` number of words.

    All targets add up to ``share`` of all words, in proportion to the
    weights, which repeat over the sources in code point order, null last.  A
    target stops at ``max_repeats`` times its source; the others take on the
    excess by weight until none is above.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    sources = save_table(
        sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(pattern, (F.row_number().over(ordered) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * float(max_repeats)), "mixing")
    everything, all_weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    wanted = share * (everything or 0)
    level, full_sources = wanted / (all_weights or 1), -1
    while True:
        full = F.col("most") <= F.col("weight") * level
        filled, n, open_weights = sources.agg(F.sum(F.when(full, F.col("most"))), F.count_if(full),
                                              F.sum(F.when(~full, F.col("weight")))).first()
        if n == full_sources or not open_weights:
            break
        level, full_sources = (wanted - (filled or 0)) / open_weights, n
    return sources.withColumn("target", F.least("most", F.col("weight") * level)).drop("most", "weight")


def source_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The mix as slots: ``slot`` (place in the mix), ``key`` and ``turn`` (of this source, from 0).

    Every source with a target has an opening slot before the points begin, so none goes missing.
    """
    spark = sources.sparkSession
    before = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)  # one row per source
    total = sources.agg(F.sum("target")).first()[0] or 0
    slots = math.ceil(total / block_words)
    spans = (sources.where("target >= 1")
             .select("key", (F.coalesce(F.sum("target").over(before), F.lit(0.0)) / (total or 1)).alias("low"),
                     (F.col("target") / (total or 1)).alias("width"))
             .withColumn("high", F.col("low") + F.col("width"))
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS)))))
    points = (spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1.0).alias("point"))
              .withColumn("cell", F.floor(F.col("point") * _CELLS)))
    dealt = points.join(spans, "cell").where("point >= low and point < high").select("slot", "key")
    opening = sources.where("target >= 1").select(F.lit(-1).cast("long").alias("slot"), "key")
    stored = save_table(opening.unionByName(dealt), "mixing")
    return total_before(stored, F.floor(F.col("slot") / max(1, math.isqrt(slots))), ["slot"], F.lit(1), "turn")


def mix_pieces(sizes: DataFrame, sources: DataFrame, schedule: DataFrame, max_repeats: int) -> DataFrame:
    """What fills each slot: ``slot``, ``row`` of the document, its ``lap`` (0 on first use) and how many of its ``words``.

    A source's blocks are as long as its target over its number of slots, so
    that together they make up the target; the last one may be shorter.
    """
    blocks = (schedule.groupBy("key").agg(F.count(F.lit(1)).alias("slots"))
              .join(sources.select("key", "source_size", F.floor("target").alias("words")), "key")
              .select("key", "source_size", F.col("words").alias("end"), F.ceil(F.col("words") / F.col("slots")).alias("block")))
    buckets = max(1, math.isqrt(sizes.count()))
    placed = total_before(sizes, F.pmod("place", F.lit(buckets)), ["place", "doc_id", "row"], F.col("size"), "start")
    laps = F.explode(F.array(*[F.lit(i) for i in range(max_repeats)]))
    pieces = (placed.where("size > 0").join(blocks, "key").withColumn("lap", laps)
              .withColumn("from", F.col("start") + F.col("lap") * F.col("source_size"))
              .withColumn("to", F.least(F.col("from") + F.col("size"), "end")).where(F.col("from") < F.col("to"))
              .withColumn("turn", F.explode(F.sequence(F.expr("`from` div block"), F.expr("(`to` - 1) div block"))))
              .withColumn("words", F.least("to", (F.col("turn") + 1) * F.col("block"))
                          - F.greatest("from", F.col("turn") * F.col("block"))))
    return pieces.select("key", "turn", "row", "lap", "words").join(schedule, ["key", "turn"]).select("slot", "row", "lap", "words")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                block_words: int = 2048, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes, and in which slots.

    Returns one row per document: ``doc_id``, ``source``, ``size`` (words; a
    null text has none), ``source_size``, ``target`` (words of its source),
    ``taken``, which counts repeats and is at most ``max_repeats * size``, and
    ``slots``: each ``slot`` of the mix that holds ``words`` of it, in order.
    Slot -1 opens the mix with a block of every source.
    The words taken of a source add up to its target, rounded down.  Documents
    without a source form one of their own; empty ones are never taken.
    Reruns agree: order and schedule depend on the ids and sizes alone.
    """
    numbered = pick(docs, doc_id, source, text).toDF("doc_id", "source", "text").withColumn("_row", F.monotonically_increasing_id())
    sizes = save_table(document_sizes(numbered, "text", "doc_id", "source"), "mixing")
    sources = save_table(source_targets(sizes, weights, share, max_repeats), "mixing")
    taken = (mix_pieces(sizes, sources, source_schedule(sources, block_words), max_repeats)
             .groupBy("row").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("slot", "words"))).alias("slots")))
    return (sizes.join(taken, "row", "left").join(sources.drop("source"), "key")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
                    F.coalesce("slots", F.array()).alias("slots")))


def repeat_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2,
                     block_words: int = 2048, text: str = "text", doc_id: str = "doc_id", source: str = "source",
                     slot: str | None = None) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, rounded to whole documents.

    ``slot`` names a column to add, with the slot in which each copy begins;
    sorted by it, the documents alternate between sources as scheduled.  Rows
    without an id, or with one that repeats, are documents like any other.
    """
    stored = store_numbered(docs, "mixing")
    sizes = save_table(document_sizes(stored, *(f"_{docs.columns.index(name)}" for name in (text, doc_id, source))), "mixing")
    sources = save_table(source_targets(sizes, weights, share, max_repeats), "mixing")
    # Only the last lap of a source may end within a document; that copy counts from half of its words on.
    copies = (mix_pieces(sizes, sources, source_schedule(sources, block_words), max_repeats)
              .groupBy("row", "lap").agg(F.min("slot").alias("_slot"), F.sum("words").alias("words"))
              .join(sizes.select("row", "size"), "row").where(2 * F.col("words") >= F.col("size"))
              .select(F.col("row").alias("_row"), "_slot"))
    mixed = stored.join(copies, "_row").drop("_row")
    return mixed.drop("_slot").toDF(*docs.columns) if slot is None else mixed.toDF(*docs.columns, slot)
