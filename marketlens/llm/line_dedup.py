"""Remove boilerplate lines that stand on many sites, keeping one occurrence of each.

How widely a line is spread is the number of distinct sites it occurs on.
Lines that occur often enough get a HyperLogLog sketch of their sites; the
sketches of all tasks merge by aggregation.  Only where the estimate is near
the threshold are the sites counted exactly.  Lines travel as hashes; the
texts move once, to meet the line numbers that go.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import pick
from marketlens.session import save_table

_LINE = ["hash", "check"]
# A document: rows that repeat an id are told apart by their texts.
_DOCUMENT = ["doc_id", "text_hash"]


def document_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", site: str = "source") -> DataFrame:
    """One row per line that isn't blank: its document, ``site``, ``line`` number from 0 and two hashes of the trimmed line."""
    trimmed = F.trim(F.regexp_replace("content", r"[\x09-\x0D]", " "))
    return (pick(docs, doc_id, site, text).toDF("doc_id", "site", "text").where("doc_id is not null")
            .select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(F.col("site").cast("string"), F.lit("")).alias("site"),
                    F.posexplode(F.split("text", "\n")).alias("line", "content"))
            .withColumn("content", trimmed).where("content != ''")
            .select(*_DOCUMENT, "site", "line", F.xxhash64("content").alias("hash"), F.hash("content").alias("check")))


def widespread_lines(lines: DataFrame, min_sites: int, log_buckets: int = 12) -> DataFrame:
    """The lines on at least ``min_sites`` distinct sites, with the place (document and ``line``) of the first one.

    ``lines`` is a stored table of :func:`document_lines`.  A line can't be on
    more sites than it has occurrences, so rare lines need no sketch.
    """
    often = save_table(lines.groupBy(*_LINE).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*_DOCUMENT, "line")).alias("first"))
                       .where(F.col("n") >= min_sites).drop("n"), "line_dedup")
    found = lines.select("site", *_LINE).join(often, _LINE)
    error = 3 * 1.04 / 2 ** (log_buckets / 2)
    spread = save_table(found.groupBy(*_LINE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(log_buckets))).alias("sites")), "line_dedup")
    near = F.col("sites").between(F.floor(F.lit(min_sites * (1 - error))), F.ceil(F.lit(min_sites * (1 + error))))
    counted = (lines.select("site", *_LINE).join(spread.where(near).select(*_LINE), _LINE).distinct()
               .groupBy(*_LINE).agg(F.count(F.lit(1)).alias("sites")))
    wide = spread.where(~near).unionByName(counted).where(F.col("sites") >= min_sites)
    return wide.join(often, _LINE)


def without_lines(text: Column, gone: Column) -> Column:
    """The text without the lines whose numbers are in the sorted array ``gone``, copied stretch by stretch."""
    def join(lines: Column) -> Column:
        def stretch(k: Column) -> Column:
            start = F.when(k == 0, 0).otherwise(F.get(gone, k - 1) + 1)
            end = F.coalesce(F.get(gone, k), F.size(lines))
            return F.slice(lines, start + 1, end - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(gone)), stretch)), "\n")

    return F.transform(F.array(F.split(text, "\n")), join)[0]


def dedup_lines(docs: DataFrame, min_sites: int = 3, text: str = "text", doc_id: str = "doc_id",
                site: str = "source", also: Sequence[str] = ()) -> DataFrame:
    """Documents without boilerplate lines: ``doc_id``, ``text``, ``removed_lines`` and the columns named in ``also``.

    A line that stands on at least ``min_sites`` distinct sites stays only
    where it occurs first, by document id and line number.  Lines are compared
    without surrounding white space; blank ones always stay.  Every document
    stays, if need be with an empty text; a null text stays null.  Documents
    without a site share one.  Rows without an id stay as they are.  Rows that
    repeat an id and its text are one document, and each keeps what it keeps.
    """
    lines = save_table(document_lines(docs, text, doc_id, site), "line_dedup")
    wide = save_table(widespread_lines(lines, min_sites), "line_dedup")
    here = F.struct(*_DOCUMENT, "line")
    gone = (lines.select(*_DOCUMENT, "line", *_LINE).join(wide.select("first", *_LINE), _LINE).where(here != F.col("first"))
            .groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_set("line")).alias("gone")))
    return (pick(docs, doc_id, text, *also).toDF("doc_id", "text", *also).withColumn("text_hash", F.xxhash64("text"))
            .join(gone, _DOCUMENT, "left")
            .select("doc_id", *also, F.when(F.col("gone").isNull(), F.col("text"))
                    .otherwise(without_lines(F.col("text"), F.col("gone"))).alias("text"),
                    F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines")))
