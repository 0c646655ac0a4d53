"""Removal of repeated passages, on documents made up for the tests."""

import random

import numpy as np
import pytest

from marketlens.llm import passages
from marketlens.llm.passages import multikey_quicksort, remove_repeated_passages
from tests.llm.rows import documents, odd_texts, prose


def brute_force(texts, length=100):
    """By a set of all strings seen so far."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - length + 1):
            string = data[start:start + length]
            if string in seen:
                gone[start:start + length] = True
            seen.add(string)
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(int))).reshape(-1, 2)
        out[i] = (bytes(np.frombuffer(data, dtype=np.uint8)[~gone]), [tuple(e) for e in edges.tolist()])
    return out


def copied_texts():
    """Whole and partial copies, passages just under and over the length, and runs of one character."""
    rng = random.Random(4)
    shared = [prose(rng, n) for n in (12, 18, 25, 60, 300)]
    texts = odd_texts() + ["x" * 250, "ab" * 180, "x" * 99, "x" * 100, "Ü" * 120, "Ü" * 60]
    for _ in range(150):
        parts = [rng.choice(shared)[rng.randrange(5):] if rng.random() < 0.5 else prose(rng, rng.randrange(1, 60)) for _ in range(rng.randrange(1, 6))]
        texts.append(" ".join(parts))
    return texts + texts[-20:]


@pytest.mark.parametrize("bucket", [500_000, 700])
def test_equals_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(passages, "_BUCKET", bucket)  # small buckets part passages between them
    texts = copied_texts()
    got = {r.doc_id: (bytes(r.kept), [tuple(s) for s in r.removed]) for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got == brute_force(texts)


def test_repeated_rows_keep_their_text(spark):
    rng = random.Random(9)
    one, other = prose(rng, 50), prose(rng, 50)
    rows = [(1, one), (1, one), (2, other), (2, prose(rng, 50) + one), (None, None)]
    got = [(r.doc_id, len(r.kept)) for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert got.count((1, len(one))) == 2 and (2, len(other)) in got and (None, 0) in got
    assert min(n for i, n in got if i == 2) < 400
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_multikey_quicksort():
    rng = np.random.default_rng(3)
    tokens = [rng.integers(-3, 3, 2000) for _ in range(5)]
    assert (multikey_quicksort(tokens).size, multikey_quicksort([t[:0] for t in tokens]).size) == (2000, 0)
    rows = np.stack(tokens, axis=1)
    assert rows[multikey_quicksort(tokens)].tolist() == sorted(rows.tolist())


def test_halves_hold_what_their_strings_share():
    """Strings of 100 bytes from 10 on, whose anchor lies at 70: in the first half of those that start late."""
    data = bytes(range(200))
    parts = list(passages.halves(data[10:10 + 30 + 99], 30, 60, 100))
    assert [(start, len(text) - 99) for _, start, text in parts] == [(0, 15), (15, 15)]
    for near, start, text in parts:
        assert all(near in data[10 + s:110 + s] for s in range(start, start + len(text) - 99)) and len(near) > 60
