"""How far the sources of each language differ in the words they use.

Words are counted over all documents.  The words that a language keeps get
numbers, common ones first, and blocks of neighbouring numbers go to tasks.
In a block, the counts of every source form a segment tree.  Trees are
hash-consed: equal subtrees are one node, whichever source or place they
stand in.  Two trees are walked together from their roots; a pair of nodes
that comes up again is not walked twice but counted, so each distinct pair of
counts is priced once.  Rare words, most of a vocabulary, have few
different subtrees and cost next to nothing.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.frames import pick
from marketlens.session import save_table

# A share of 1, as an integer.
SCALE = 10 ** 9
# Levels of a block's segment tree: a task prices 4096 words of all sources at once.
LEVELS = 12
# Letters are all characters outside ASCII, and a-z; everything else becomes a space.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
# Distinct words that a task counts before it hands them on.
_COUNTED = 300_000


def words(text: str | None) -> list[bytes]:
    """The runs of letters in a text, as UTF-8 with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each word by ``lang`` and ``source``; rows of tasks, not yet summed."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[tuple, Counter] = defaultdict(Counter)

        def flush() -> pd.DataFrame:
            rows = [(*group, word.decode("utf-8", "replace"), n, holders[group][word])
                    for group, found in seen.items() for word, n in found.items()]
            seen.clear()
            holders.clear()
            return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                found = words(text)
                seen[lang, source].update(found)
                holders[lang, source].update(set(found))
            if sum(map(len, seen.values())) > _COUNTED:
                yield flush()
        yield flush()

    return docs.mapInPandas(count, "lang string, source string, term string, n long, docs long")


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)``, exact: a long division by thousands that never leaves 64 bits."""
    rest, share = count + 1, np.zeros_like(count)
    for _ in range(3):
        share = share * 1000 + rest * 1000 // total
        rest = rest * 1000 % total
    return share + 1


def surprise(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)^2 / q)``."""
    return (p - q) ** 2 // q


def build_trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hash-consed segment trees over the rows of ``counts`` (a power of two wide).

    Returns each row's root and, from the top level down, the two children of
    every node.  The nodes of the last level are the counts themselves.
    """
    nodes, levels = counts, []
    while nodes.shape[1] > 1:
        pairs = np.stack([nodes[:, ::2].ravel(), nodes[:, 1::2].ravel()], axis=1)
        base = int(pairs.max()) + 1
        if base < 1 << 31:
            distinct, number = np.unique(pairs[:, 0] * base + pairs[:, 1], return_inverse=True)
            children = np.stack([distinct // base, distinct % base], axis=1)
        else:
            children, number = np.unique(pairs, axis=0, return_inverse=True)
        levels.append(children)
        nodes = number.reshape(len(counts), -1)
    return nodes[:, 0], levels[::-1]


def count_pairs(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Walk trees ``a[i]`` and ``b[i]`` together: ``i``, both counts, and how often the pair of counts comes up."""
    which, times = np.arange(len(a)), np.ones(len(a), dtype=np.int64)
    for children in levels:
        which, times = np.tile(which, 2), np.tile(times, 2)
        a, b = children[a].T.ravel(), children[b].T.ravel()
        order = np.lexsort((b, a, which))
        which, a, b, times = which[order], a[order], b[order], times[order]
        new = np.flatnonzero(np.r_[True, (which[1:] != which[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        which, a, b, times = which[new], a[new], b[new], np.add.reduceat(times, new)
    return which, a, b, times


def _price_block(top: int):
    """For one block of one language: the summed surprise of each pair of sources, and each source's most telling words."""
    def price(block: pd.DataFrame) -> pd.DataFrame:
        is_source = block["slot"] < 0
        sources = block[is_source].sort_values("source")
        names, totals = sources["source"].to_numpy(), sources["n"].to_numpy(np.int64)
        found = block[~is_source]
        place = dict(zip(names, range(len(names))))
        row, slot = found["source"].map(place).to_numpy(np.int64), found["slot"].to_numpy(np.int64)
        width = 1 << int(slot.max()).bit_length()
        counts = np.full((len(names), width), 0, dtype=np.int64)
        counts[row, slot] = found["n"]
        roots, levels = build_trees(counts)
        a, b = np.triu_indices(len(names), 1)
        spare = width - len(np.unique(slot))  # slots of no word of this language, priced like words that no source has
        out = []
        for start in range(0, len(a), 256):  # bounds the memory that many sources take
            left, right = a[start:start + 256], b[start:start + 256]
            which, x, y, times = count_pairs(roots[left], roots[right], levels)
            p, q = shares(x, totals[left[which]]), shares(y, totals[right[which]])
            for own, other, f in ((left, right, surprise(p, q)), (right, left, surprise(q, p))):
                value = np.zeros(len(left), dtype=np.int64)
                np.add.at(value, which, f * times)
                nothing = np.zeros(len(left), dtype=np.int64)
                value -= spare * surprise(shares(nothing, totals[own]), shares(nothing, totals[other]))
                out.append(pd.DataFrame({"source": names[own], "part": "pair", "item": names[other], "value": value}))
        p = shares(found["n"].to_numpy(np.int64), totals[row])
        q = shares(found["lang_n"].to_numpy(np.int64), found["lang_total"].to_numpy(np.int64))
        telling = pd.DataFrame({"source": found["source"], "part": "term", "item": found["term"], "value": surprise(p, q)})[p > q]
        telling["key"] = telling["item"].map(lambda t: t.encode("utf-8", "surrogatepass"))
        best = telling.sort_values(["value", "key"], ascending=[False, True]).groupby("source").head(top)
        return pd.concat([*out, best.drop(columns="key")]).assign(lang=block["lang"].iloc[0])[
            ["lang", "source", "part", "item", "value"]]

    return price


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """How the word use of each source differs from the other sources and from all of its language.

    A language keeps the words in at least ``min_docs`` of its documents.  A
    source gives each kept word the smoothed share ``p`` of its words, in
    billionths.  Returns ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank``: for ``part`` "pair", ``item`` is another source of the
    language and ``value`` sums ``floor((p - q)^2 / q)`` over all kept words,
    ``q`` being the other source's share; for "term", ``item`` is a word that
    the source uses more than the whole language does, ``top`` at most.

    Null languages, sources and texts count as empty.  Sources without a kept
    word take part in pairs.  No document needs an id.  Pairs are the result,
    so the sources of one language are taken to be few enough to list in pairs.
    """
    rows = pick(docs, lang, source, text).toDF("lang", "source", "text").select(_text("lang"), _text("source"), "text")
    counts = save_table(word_counts(rows).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")),
                        "divergence")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    # The numbers rise by language and falling count; the high bits are the partition's.
    numbered = save_table(kept.repartitionByRange("lang", F.desc("lang_n"), "term").sortWithinPartitions("lang", F.desc("lang_n"), "term")
                          .withColumn("number", F.monotonically_increasing_id()), "divergence")
    found = save_table(counts.drop("docs").join(numbered, ["lang", "term"])
                       .withColumn("block", F.shiftright("number", LEVELS))
                       .withColumn("slot", F.col("number").bitwiseAND((1 << LEVELS) - 1)).drop("number"), "divergence")

    groups = save_table(rows.select("lang", "source").distinct(), "divergence")
    sizes = numbered.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("lang_n").alias("lang_sum"))
    totals = (groups.join(found.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(sizes, "lang")
              .select("lang", "source", (F.coalesce("n", F.lit(0)) + F.col("kept")).alias("n"),
                      (F.col("lang_sum") + F.col("kept")).alias("lang_total")))
    blocks = numbered.select("lang", F.shiftright("number", LEVELS).alias("block")).distinct()
    # Each block gets one row for every source of its language, with the source's total, besides the counts.
    heads = totals.join(blocks, "lang").select("lang", "block", "source", F.lit(None).cast("string").alias("term"),
                                               F.lit(-1).cast("long").alias("slot"), "n", F.lit(0).cast("long").alias("lang_n"), "lang_total")
    per_lang = sizes.select("lang", (F.col("lang_sum") + F.col("kept")).alias("lang_total"))
    body = found.join(per_lang, "lang").select(*heads.columns)
    priced = save_table(heads.unionByName(body).groupBy("lang", "block").applyInPandas(
        _price_block(top), "lang string, source string, part string, item string, value long"), "divergence")

    pairs = (groups.join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(priced.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")),
                   ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    terms = priced.where("part = 'term'")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.unionByName(terms).withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))
