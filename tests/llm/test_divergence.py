"""Divergence of sources, on documents made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from marketlens.llm.divergence import build_trees, count_pairs, shares, source_divergence
from tests.llm.rows import SCHEMA, odd_texts, prose


def brute_force(rows):
    """The whole result with Python's unbounded integers."""
    terms = {r: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) for r in rows}
    out = []
    for lang in {r[2] or "" for r in rows}:
        docs = [r for r in rows if (r[2] or "") == lang]
        holders = Counter(t for r in docs for t in set(terms[r]))
        kept = {t for t, n in holders.items() if n >= 3}
        groups = defaultdict(Counter)
        for r in docs:
            groups[r[3] or ""].update(t for t in terms[r] if t in kept)
        whole = sum(groups.values(), Counter())

        def p(counts, t):
            return 1 + 10 ** 9 * (counts[t] + 1) // (sum(counts.values()) + len(kept))

        for name, own in groups.items():
            pair = [(-sum((p(own, t) - p(other, t)) ** 2 // p(other, t) for t in kept), o.encode(), o)
                    for o, other in groups.items() if o != name]
            term = [(-((p(own, t) - p(whole, t)) ** 2 // p(whole, t)), t.encode(), t) for t in own if p(own, t) > p(whole, t)]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:200])):
                out += [(lang, name, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return out


def test_divergence_equals_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["w" + "".join(rng.choice("abcdeé漢") for _ in range(4)) for _ in range(9000)]
    texts = odd_texts() + [prose(rng, 40) for _ in range(40)]
    texts += [" ".join(rng.choice(vocabulary[:rng.choice([50, 9000])]) for _ in range(400)) for _ in range(150)]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), 0, "x", "y", "z", "k") for i, t in enumerate(texts)]
    rows.append((None, "unknown tongue", "xx", "only", 0, "x", "y", "z", "k"))
    rows.append((None, "another", "xx", "second", 0, "x", "y", "z", "k"))
    got = [tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()]
    assert sorted(got) == sorted(brute_force(rows))
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trees_share_equal_parts():
    counts = np.zeros((3, 64), dtype=np.int64)
    counts[0, 5], counts[1, 37] = 2, 2
    roots, levels = build_trees(counts)
    assert len(levels[-1]) == 2  # of 96 pairs of neighbours, only (0, 0) and (0, 2) differ
    which, a, b, times = count_pairs(roots[[0, 0]], roots[[1, 2]], levels)
    assert sorted(zip(which.tolist(), a.tolist(), b.tolist(), times.tolist())) == [
        (0, 0, 0, 62), (0, 0, 2, 1), (0, 2, 0, 1), (1, 0, 0, 63), (1, 2, 0, 1)]


def test_shares_of_large_counts():
    count, total = np.array([4 * 10 ** 14, 0, 7]), np.array([10 ** 15 + 7, 10 ** 15 + 7, 9])
    assert shares(count, total).tolist() == [1 + 10 ** 9 * (int(c) + 1) // int(t) for c, t in zip(count, total)]
