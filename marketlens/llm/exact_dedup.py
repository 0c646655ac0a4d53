"""Exact deduplication of texts by a tree merge of sorted digest runs.

Every input partition turns its texts into a run of digests.  Runs then
merge in rounds: in each one, ``fan_in`` neighbouring runs are sorted into one by
digest and id.  Equal digests are neighbours there; the first one has the smallest id and
stays, with the number of rows that all of them stand for.  A run is
itself dealt over many tasks by digest, so no task holds a whole run, and
rows that repeat inside a run shrink to one before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import pick
from marketlens.session import save_table

# ASCII white space, as a Java regular expression.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, the digest of the normalised text and a second check of the same text.

    White space is normalised to single spaces; a null text counts as empty.
    ``length`` and ``check`` tell texts apart should their digests ever collide.
    """
    normal = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, " ")
    return (pick(docs, doc_id, text).toDF("doc_id", "text").select("doc_id", normal.alias("text"))
            .select("doc_id", F.unhex(F.sha2(F.col("text"), 256)).alias("digest"),
                    F.length("text").alias("length"), F.xxhash64("text").alias("check")))


def merge_runs(digests: DataFrame, runs: int = 64, fan_in: int = 4) -> DataFrame:
    """One row per distinct text: its smallest ``keep_id`` and ``group_size``.

    ``digests`` is a stored table of :func:`text_digests`.  Its partitions
    form ``runs`` runs, which merge ``fan_in`` at a time until one is left.
    """
    key = ["digest", "length", "check"]
    merged = (digests.withColumn("run", F.pmod(F.spark_partition_id(), F.lit(runs)))
              .groupBy("run", *key).agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    while runs > 1:
        runs = -(-runs // fan_in)
        equal = Window.partitionBy("run", *key).orderBy(F.asc_nulls_last("keep_id"))  # ``fan_in`` rows at most
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .withColumn("place", F.row_number().over(equal))
                  .withColumn("group_size", F.sum("group_size").over(equal.rowsBetween(0, Window.unboundedFollowing)))
                  .where("place = 1").drop("place"))
    return merged.drop("run")


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     runs: int = 64, fan_in: int = 4) -> DataFrame:
    """Per document, the document that stays for its text.

    Returns ``doc_id``, ``keep_id`` (smallest id with an equal text),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256``.
    Null texts equal empty ones.  Rows without an id count in their group and
    stay only if no row of it has an id.  Rows that repeat an id and its text
    get equal results.
    """
    digests = save_table(text_digests(docs, text, doc_id), "exact_dedup")
    merged = save_table(merge_runs(digests, runs, fan_in), "exact_dedup")
    key = ["digest", "length", "check"]
    return (digests.join(merged, key)
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
