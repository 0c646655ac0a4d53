"""The paged JSON market catalogue.

A catalogue API returns markets a page at a time, each page a JSON document
with ``pagination.totalPages`` and a ``markets`` array.  Pages are stored
one row per page (``page``, ``fetched_at``, ``body``); this module checks
that the snapshot is complete and turns it into one typed row per listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import condition_key_padded

# Stands behind a body when it is parsed, so that text after the body's own end can't go unnoticed.
_END = "end of page"


class IncompleteCatalogue(ValueError):
    """The stored pages do not cover pages 1..totalPages exactly once."""


def parse_page(body: Column) -> Column:
    """The JSON document in ``body`` as a variant; anything but exactly one valid document fails the job.

    No field has a required type here, so a page stays readable when fields
    that no report uses change.
    """
    both = F.parse_json(F.concat(F.lit("["), F.coalesce(body, F.lit("")), F.lit(f', "{_END}"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == F.lit(_END)) & F.try_variant_get(both, "$[2]", "string").isNull()
    return F.when(whole, F.variant_get(both, "$[0]", "variant")).otherwise(
        F.raise_error(F.lit("a catalogue page holds more than one JSON document")))


def check_pages(pages: DataFrame) -> int:
    """Validate page coverage and return ``totalPages`` from page 1.

    ``pages`` has ``page`` and the parsed ``doc``.  Fails unless pages
    1..totalPages are each present exactly once; pages above ``totalPages``
    are ignored, but must be valid as well.
    """
    stated = F.variant_get("doc", "$.pagination.totalPages", "int")
    first = pages.where("page = 1").agg(F.count(F.lit(1)).alias("rows"), F.max(stated).alias("total")).first()
    if not first.rows:
        raise IncompleteCatalogue("page 1 is missing")
    if first.total is None:
        raise IncompleteCatalogue("page 1 has no pagination.totalPages")
    wanted = F.when(F.col("page").between(1, first.total), F.col("page"))
    covered = pages.agg(F.count(wanted).alias("rows"), F.countDistinct(wanted).alias("pages"),
                        F.count(stated).alias("parsed")).first()  # the last one reads every body
    if covered.rows != first.total or covered.pages != first.total:
        raise IncompleteCatalogue(
            f"expected pages 1..{first.total} once each, found {covered.pages} distinct in {covered.rows} rows")
    return first.total


def catalogue_snapshot(pages: DataFrame) -> DataFrame:
    """One typed row per market listing of a complete catalogue snapshot.

    Columns: ``page``, ``position`` (0-based in the page), the raw
    ``condition_id`` and ``question``, the 64-digit ``condition_hex`` key
    and ``fetched_at``.  Listings repeated across pages stay separate rows;
    a missing or empty ``markets`` array gives none.
    """
    parsed = pages.select("page", "fetched_at", parse_page(F.col("body")).alias("doc"))
    total = check_pages(parsed)
    items = (parsed.where(F.col("page").between(1, total))
             .select("page", "fetched_at", F.posexplode(F.variant_get("doc", "$.markets", "array<variant>"))
                     .alias("position", "item")))
    condition_id = F.variant_get("item", "$.condition_id", "string")
    return items.select(F.col("page").cast("int").alias("page"), F.col("position").cast("int").alias("position"),
                        condition_id.alias("condition_id"), condition_key_padded(condition_id).alias("condition_hex"),
                        F.variant_get("item", "$.question", "string").alias("question"), "fetched_at")
