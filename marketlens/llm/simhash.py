"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints are cut into segments, and a table per segment lists the fingerprints by their
value there.  Two fingerprints that differ in few bits differ in even fewer in one of the segments.
So each one enumerates a small Hamming ball around each of its segments, fetches the table
entries of the ball's members, and verifies the distance of the whole fingerprints.

The many near copies of one text share segments, and verifying each with each would take
their number squared.  Fingerprints that meet in such a crowded entry enumerate the ball around the
whole fingerprint instead, of half the distance: two of them within the distance share a
member half way, and an entry holds no more distinct fingerprints than a ball has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import pick, store_numbered
from marketlens.operators.graph import connected_components
from marketlens.session import save_table

HASH_SEED = 42
BITS = 64
# Shingles counted at once; bounds the memory that a very long text takes.
_CHUNK = 1 << 16
SEGMENTS = 2
_WIDTH = BITS // SEGMENTS
# Fingerprints in a table entry that are verified one by one; fuller entries go by whole fingerprints.
CROWDED = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text as an unsigned integer; 0 for a null or blank text.

    Words are what stands between ASCII white space, A-Z in lower case.  Each
    run of ``shingle`` words votes with its XXH64 hash, repeats included; a
    bit is set if more than half of the hashes have it.  Fewer words vote as one run.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), _CHUNK):
        part = hashes[start:start + _CHUNK]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the bits of the unsigned value)."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t, shingle) for t in batch["text"]), dtype=np.uint64, count=len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints.view(np.int64)})

    rows = pick(docs, doc_id, text).toDF("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(read, f"doc_id {kind}, fingerprint long")


def ball_masks(radius: int, bits: int = BITS) -> list[int]:
    """Every pattern of at most ``radius`` set bits among the lowest ``bits``, as signed longs."""
    masks = [sum(1 << b for b in chosen) for n in range(radius + 1) for chosen in combinations(range(bits), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _ball(value: Column, radius: int, bits: int = BITS) -> Column:
    masks = F.array(*[F.lit(m).cast("long") for m in ball_masks(radius, bits)])
    return F.transform(masks, lambda mask: value.bitwiseXOR(mask))


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def crowd_links(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits, an even number, by members half way.

    All fingerprints under a member are near each other; a chain through them links them with few rows.
    """
    table = prints.select("id", F.explode(_ball(F.col("id"), max_distance // 2)).alias("entry"))
    entry = Window.partitionBy("entry").orderBy("id")
    return (table.select(F.lag("id").over(entry).alias("a"), F.col("id").alias("b"))
            .where(_distance("a", "b") <= max_distance))


def _segments(prints: DataFrame) -> DataFrame:
    """Each fingerprint ``id`` once per ``segment``, with the segment's ``value``."""
    parts = F.array(*[F.struct(F.lit(n).alias("segment"), F.shiftrightunsigned("id", n * _WIDTH).bitwiseAND((1 << _WIDTH) - 1).alias("value"))
                      for n in range(SEGMENTS)])
    return prints.select("id", F.inline(parts))


def met_entries(prints: DataFrame, max_distance: int) -> DataFrame:
    """Table entries (``segment``, ``value``, number of ``members``) that each fingerprint ``a`` finds other fingerprints in.

    A ball has many members, which the planner's estimate of the exploded rows leaves out.
    The merge hint keeps it from gathering them on the driver for a broadcast.
    """
    segments = _segments(prints)
    tables = segments.groupBy("segment", "value").agg(F.count("*").alias("members"), F.min("id").alias("one"))
    probes = segments.select(F.col("id").alias("a"), "segment", F.explode(_ball(F.col("value"), max_distance // SEGMENTS, _WIDTH)).alias("value"))
    # Most members of a ball are no entry; entries of one fingerprint met only by itself give nothing either.
    return probes.hint("merge").join(tables, ["segment", "value"]).where("members > 1 or one != a").drop("one")


def near_links(prints: DataFrame, max_distance: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has distinct values in ``id``.  ``max_distance`` must be even.
    Pairs within the distance are connected, if not always directly.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    met = save_table(met_entries(prints, max_distance), "simhash")
    single = met.where(F.col("members") <= crowded).join(_segments(prints).withColumnRenamed("id", "b").hint("merge"), ["segment", "value"])
    crowd = met.where(F.col("members") > crowded).select(F.col("a").alias("id")).distinct()
    return (single.where(F.col("a") != F.col("b")).where(_distance("a", "b") <= max_distance).select("a", "b")
            .unionByName(crowd_links(crowd, max_distance)))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2,
                    text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; the component is named by the smallest id reachable over links.
    Blank and null texts share fingerprint zero, which links like any other.
    Rows that repeat an id are linked each by its own text.  Rows without an id link as well, and
    their component has no name if none of its rows has an id.
    """
    found = save_table(fingerprints(docs, shingle, text, doc_id), "simhash")
    distinct = save_table(found.groupBy(F.col("fingerprint").alias("id")).agg(F.min("doc_id").alias("doc_id")), "simhash")
    labels = connected_components(docs.sparkSession, distinct, near_links(distinct, max_distance))
    labelled = save_table(distinct.join(labels, "id"), "simhash")
    names = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    named = save_table(labelled.join(names, "label").select(F.col("id").alias("fingerprint"), "component_id"), "simhash")
    return (found.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_distance: int = 2,
                     text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without near duplicates: of each component one row stays, that with the smallest id.

    Rows that repeat an id are documents like any other, as are those without
    one; such a row stays only if none of its component has an id.
    """
    key, content = (f"_{docs.columns.index(name)}" for name in (doc_id, text))
    stored = store_numbered(docs, "simhash")
    groups = near_duplicates(stored, shingle, max_distance, content, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col(key).isNull(), F.col(key), F.col("_row"))).alias("first")
    kept = groups.join(stored.select("_row", key), "_row").groupBy("component_id").agg(first).select("first._row")
    return stored.join(kept, "_row", "left_semi").drop("_row").toDF(*docs.columns)
