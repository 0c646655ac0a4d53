"""Exact, near and line deduplication against brute force."""

import hashlib
import random
import re

import pytest
import xxhash

from marketlens.llm.exact_dedup import exact_duplicates, merge_runs, text_digests
from marketlens.llm.line_dedup import dedup_lines
from marketlens.llm.simhash import fingerprint, keep_one_of_each, met_entries, near_duplicates, near_links
from marketlens.session import save_table
from tests.llm.rows import Groups, documents, odd_texts, prose


def test_exact_duplicates(spark):
    rng = random.Random(1)
    base = [prose(rng, 12) for _ in range(20)]
    texts = odd_texts() + base + [t.replace(" ", rng.choice([" ", "\n ", "\t"])) for t in base * 3] + [base[0]] * 200
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", t or ""), []).append(i)
    want = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(documents(spark, texts)).collect()}
    assert got == want


def _plain_fingerprint(text):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    rng = random.Random(2)
    texts = odd_texts()
    for _ in range(12):
        words = prose(rng, 150).split()
        for _ in range(25):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = [_plain_fingerprint(t) for t in texts]
    assert [fingerprint(t) for t in texts] == prints
    groups = Groups(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                groups.join(i, j)
    docs = documents(spark, texts)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", groups.find(i)) for i, p in enumerate(prints)}
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({groups.find(i) for i in range(len(texts))})


@pytest.mark.parametrize("crowded", [64, 3, 0])
def test_links_by_segments(spark, crowded):
    """Table entries of any fullness connect the same fingerprints, also where bits of both segments or the sign differ."""
    rng = random.Random(8)
    prints = {0, 1, -1, -(1 << 63), (1 << 31) | (1 << 32)}
    for _ in range(30):
        centre = rng.getrandbits(64) - (1 << 63)
        prints |= {centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(12)} | {centre}
    want, got = Groups(prints), Groups(prints)
    for a in prints:
        for b in prints:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                want.join(a, b)
    for a, b in near_links(spark.createDataFrame([(p,) for p in prints], "id long"), crowded=crowded).collect():
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
        got.join(a, b)
    assert {p: got.find(p) for p in prints} == {p: want.find(p) for p in prints}


def test_probes_are_not_gathered_on_the_driver(spark):
    """A small stored table of fingerprints has many times its size in probes."""
    prints = save_table(spark.range(2000), "test")
    for found in (met_entries(prints, 2), near_links(prints, 2)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_row_stays_of_a_repeated_document(spark):
    rng = random.Random(9)
    texts = [prose(rng, 60) for _ in range(4)]
    docs = documents(spark, texts)
    twice = docs.unionByName(docs.where("doc_id < 2"))
    assert sorted(r.doc_id for r in keep_one_of_each(twice).collect()) == [0, 1, 2, 3]


def test_line_dedup(spark):
    rng = random.Random(4)
    footers = ["All rights reserved.", "  Share this page  ", "Subscribe to the letter"]
    texts = odd_texts()
    for i in range(60):
        lines = [prose(rng, 8) for _ in range(rng.randrange(1, 6))] + [f for f in footers if rng.random() < 0.4] + [""]
        rng.shuffle(lines)
        texts.append("\n".join(lines))
    texts += ["only on one site\nkeep me"] * 9
    source = {i: None if i % 7 == 0 else "same" if i >= len(texts) - 9 else f"s{i % 5}" for i in range(len(texts))}.get
    sites, first = {}, {}
    for i, t in enumerate(texts):
        for k, line in enumerate((t or "").split("\n")):
            if key := line.strip(" \t\r\v\f"):
                sites.setdefault(key, set()).add(source(i) or "")
                first.setdefault(key, (i, k))
    want = {}
    for i, t in enumerate(texts):
        lines = None if t is None else t.split("\n")
        want[i] = None if t is None else "\n".join(
            line for k, line in enumerate(lines)
            if len(sites.get(line.strip(" \t\r\v\f"), ())) < 3 or first[line.strip(" \t\r\v\f")] == (i, k))
    got = {r.doc_id: r.text for r in dedup_lines(documents(spark, texts, source)).collect()}
    assert got == want


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).where("doc_id < 0")
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == dedup_lines(empty).count() == 0


def test_lines_of_a_repeated_id(spark):
    """Three rows share an id; each loses its own boilerplate only."""
    rows = [(3, "x3\nfooter", "a"), (3, "own first\nown second", "b"), (3, "own first\nown second", "b"), (1, "footer\nx1", "c"), (2, "x2\nfooter", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted((r.doc_id, r.text) for r in dedup_lines(docs).collect()) == [
        (1, "footer\nx1"), (2, "x2"), (3, "own first\nown second"), (3, "own first\nown second"), (3, "x3")]


def test_near_duplicates_of_a_repeated_id(spark):
    """Id 5 stands on two unrelated texts: they don't join the groups of 2 and 7."""
    rng = random.Random(11)
    one, other, last = (prose(rng, 80) for _ in range(3))
    docs = spark.createDataFrame([(5, one), (5, other), (2, one), (7, other), (None, last), (None, other)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(2, 2), (5, 2), (5, 5), (7, 5), (None, 5), (None, None)]


def test_runs_of_digests_are_merged_in_order(spark):
    plan = merge_runs(text_digests(documents(spark, ["a", "b"])), runs=16)._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.split("\n") if " Sort [run" in line and "keep_id" in line]
    assert len(sorts) >= 2  # one in each round of 16, 4 and 1 runs
    equal = exact_duplicates(spark.createDataFrame([(4, "a"), (4, "b"), (None, "b"), (2, "a")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in equal) == [
        (0, 4, 2, False), (2, 2, 2, True), (4, 2, 2, False), (4, 4, 2, True)]
