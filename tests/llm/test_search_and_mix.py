"""Exact vector search, source mixing and the licence scan against brute force."""

import math
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from marketlens.llm.license_scan import scan_licenses
from marketlens.llm.mixing import mix_sources, repeat_documents
from marketlens.llm.vector_search import quantise, score_bounds, top_k
from tests.llm.rows import documents, odd_texts, prose


def test_top_k(spark):
    rng = random.Random(5)
    vectors = [[rng.gauss(0, 0.2) for _ in range(8)] for _ in range(700)]
    vectors[100:400] = [vectors[7]] * 300  # many ties
    vectors[20:26] = [None, [], [float("nan")] + [0.0] * 7, [None] * 8, [float("inf")] * 8, [0.0] * 8]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string").repartition(6)
    single = {r.vec_id: r.embedding for r in table.collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in single.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    for block in (16384, 3):
        assert {tuple(r) for r in top_k(table, F.col("vec_id") % 100 == 0, query_block=block).collect()} == want
    few = table.where("vec_id < 4")
    assert top_k(few, F.col("vec_id") == 0).count() == 3
    assert top_k(few.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_top_k_of_a_repeated_id(spark):
    rows = [(0, [1.0, 0.5])] * 20 + [(i, [i / 100, 0.0]) for i in range(1, 31)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = top_k(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in found] == [
        (rank, i, 1024 * math.floor(1024 * i / 100)) for rank, i in enumerate(range(30, 20, -1), 1)]


def test_cells_bound_scores():
    rng = np.random.default_rng(3)
    vectors = [rng.integers(-10 ** size, 10 ** size, length) for size in (1, 3, 7) for length in (1, 5, 64) for _ in range(20)]
    vectors += [np.full(64, 12345), np.zeros(64, dtype=int), np.array([], dtype=int), np.array([10 ** 6] + [0] * 63)]
    queries = np.array([np.pad(v, (0, 64 - len(v))) for v in vectors[::7]], dtype=float)
    low, high = score_bounds(queries, pd.DataFrame([quantise(v.astype(float)) for v in vectors], columns=["low", "width", "cells"]))
    exact = np.array([[int(q[:len(v)].astype(int) @ v) for v in vectors] for q in queries])
    assert (low <= exact).all() and (exact <= high).all()


def _targets(sizes, weights=(5, 2, 1), share=1.5):
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target = {s: share * sum(sizes.values()) * weight[s] / sum(weight.values()) for s in names}
    full = set()
    while over := {s for s in names if s not in full and target[s] > 2 * sizes[s]}:
        full |= over
        excess = sum(target[s] - 2 * sizes[s] for s in over)
        for s in over:
            target[s] = 2 * sizes[s]
        rest = sum(weight[s] for s in names if s not in full)
        for s in set(names) - full:
            target[s] += excess * weight[s] / rest
    return target


def test_mix(spark):
    rng = random.Random(6)
    texts = odd_texts() + [prose(rng, rng.randrange(1, 200)) for _ in range(400)]
    source = {i: None if i % 50 == 0 else "hot" if i % 3 == 0 else f"s{i % 8}" for i in range(len(texts))}
    source[5] = "tiny"
    size = {i: len(re.findall(r"[^ \t-\r]+", t or "")) for i, t in enumerate(texts)}
    totals = {}
    for i, n in size.items():
        totals[source[i]] = totals.get(source[i], 0) + n
    target = _targets(totals)
    docs = documents(spark, texts, source.get)
    rows = mix_sources(docs, block_words=64).collect()
    assert {r.doc_id: (r.size, r.source_size) for r in rows} == {i: (n, totals[source[i]]) for i, n in size.items()}
    taken = {}
    for r in rows:
        assert math.isclose(r.target, target[source[r.doc_id]], rel_tol=1e-9)
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sorted(rows) == sorted(mix_sources(docs.repartition(3), block_words=64).collect())
    copies = repeat_documents(docs)
    assert copies.columns == docs.columns
    assert set(r["count"] for r in copies.groupBy("doc_id").count().collect()) <= {1, 2}
    assert mix_sources(docs.where("doc_id < 0")).count() == 0
    assert {r.taken for r in mix_sources(docs.where("doc_id in (0, 1, 2)")).collect()} == {0}


def test_sources_alternate_in_the_mix(spark):
    rng = random.Random(13)
    docs = documents(spark, [prose(rng, 40) for _ in range(600)], lambda i: f"s{i % 2}")
    copies = repeat_documents(docs, weights=(3, 1), share=0.8, block_words=80, slot="slot").orderBy("slot").collect()
    for start in range(0, len(copies) - 100, 50):
        assert 65 <= sum(r.source == "s0" for r in copies[start:start + 100]) <= 85
    rows = mix_sources(docs, weights=(3, 1), share=0.8, block_words=80).collect()
    assert all(sum(p.words for p in r.slots) == r.taken for r in rows)
    sources = {}
    for r in rows:
        for p in r.slots:
            sources.setdefault(p.slot, set()).add(r.source)
    assert all(len(found) == 1 for slot, found in sources.items() if slot >= 0)


def test_licenses(spark):
    rng = random.Random(7)
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    parts = ["MIT License", "mit, LICENSE", "CC BY", "cc-by cc-by", "the Apache License", "GNU General Public License",
             "GNU General License", "admit license", "licence", "mit licensed", "é mit license"]
    texts = odd_texts() + [" ".join(rng.choice(parts + [prose(rng, 3)] * 5) for _ in range(12)) for _ in range(80)]
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
              "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
    texts.append(prose(rng, 40) + "\n" + notice + "\n" + prose(rng, 40))
    got = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        want = sorted((at, label) for phrase, label in phrases.items() for at in range(len(words))
                      if words[at:at + len(phrase.split())] == phrase.split())
        assert got[i].n_words == len(words)
        assert [(p.word, p.label) for p in got[i].phrases] == want
    assert [(n.label, n.word) for n in got[len(texts) - 1].notices] == [("mit-text", 40)]
    assert not any(got[i].notices for i in range(len(odd_texts())))
