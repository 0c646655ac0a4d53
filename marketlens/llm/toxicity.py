"""Toxic documents and their offending sentences by multiple-instance learning.

Only whole documents are labelled.  The model scores sentences and combines
them by noisy-or: a document is toxic if at least one of its sentences is.
Trained through that combination, the sentence scores learn from document
labels which words offend, and then point to the offending sentences.

A sentence's score is a sum over its words.  A word counts as a whole and by
its beginnings, so inflected and made-up forms of a stem are recognised.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketlens.llm.frames import pick

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
_BEGINNINGS = (4, 5, 6)
# Words whose weight a task remembers at once.
_REMEMBERED = 1_000_000


def word_features(word: str) -> list[str]:
    """The word itself, marked by a final space, and its beginnings."""
    return [word + " ", *(word[:n] for n in _BEGINNINGS if len(word) >= n)]


class SentenceModel(dict):
    """Remembered weights of words, filled from the weights of their features."""

    def __init__(self, features: dict[str, float], bias: float):
        super().__init__()
        self.features, self.bias = features, bias

    def __reduce__(self):
        return SentenceModel, (self.features, self.bias)

    def __missing__(self, word: str) -> float:
        if len(self) >= _REMEMBERED:
            self.clear()
        weight = self[word] = sum(self.features.get(f, 0.0) for f in word_features(word))
        return weight

    def score(self, text: str | None, threshold: float = 0.5) -> tuple[float, list[dict]]:
        """The document's probability, and the place and score of each sentence at ``threshold`` or above."""
        text = (text or "").lower()
        evidence, offending = 0.0, []
        for sentence in SENTENCE.finditer(text):
            logit = self.bias + sum(map(self.__getitem__, WORD.findall(sentence[0])))
            evidence += max(logit, 0.0) + math.log1p(math.exp(-abs(logit)))
            if logit >= 0 and 1 / (1 + math.exp(-logit)) >= threshold:
                offending.append({"start": sentence.start(), "end": sentence.end(),
                                  "score": 1 / (1 + math.exp(-min(logit, 50.0)))})
        return -math.expm1(-evidence), offending


def _telling_features(texts: Sequence[str | None], toxic: np.ndarray, keep: int, least: int) -> set[int]:
    """Checksums of the features whose texts are toxic clearly more, or less, often than others.

    Features are counted by checksum, so that memory holds a few bytes for each that a text has.
    """
    numbers: dict[str, list[int]] = {}
    found = []
    for text in texts:
        if len(numbers) > 100_000:
            numbers.clear()
        own: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            if word not in numbers:
                numbers[word] = [zlib.crc32(f.encode("utf-8", "surrogatepass")) for f in word_features(word)]
            own.update(numbers[word])
        found.append(np.fromiter(own, dtype=np.uint32, count=len(own)))
    feature, place = np.unique(np.concatenate(found), return_inverse=True)
    with_feature = np.bincount(place)
    toxic_with = np.bincount(place, weights=np.repeat(toxic, [len(f) for f in found]))
    share = toxic.mean()
    surprise = np.abs(toxic_with - share * with_feature) / np.sqrt(with_feature * share * (1 - share))
    surprise[with_feature < least] = 0
    best = np.argsort(-surprise, kind="stable")[:keep]
    return set(feature[best[surprise[best] >= 4]].tolist())


def fit(texts: Sequence[str | None], toxic: Sequence[int], keep: int = 5000, least: int = 4, rounds: int = 400,
        ridge: float = 2e-4) -> SentenceModel:
    """Fit sentence weights so that noisy-or over each text's sentences predicts its label.

    ``keep`` bounds the number of features, each in at least ``least`` texts.
    Without texts of both labels, nothing is toxic.
    """
    y = np.asarray(toxic, dtype=float)
    if not len(y) or y.min() == y.max() or not any(WORD.search(t or "") for t in texts):
        return SentenceModel({}, -20.0)
    telling = _telling_features(texts, y, keep, least)
    kept: dict[str, int] = {}
    places: dict[str, list[int]] = {}
    features, rows, docs = array("q"), array("q"), array("q")  # feature and sentence of each occurrence; text of each sentence
    for d, text in enumerate(texts):
        if len(places) > 100_000:
            places.clear()
        for sentence in SENTENCE.findall((text or "").lower()):
            for word in set(WORD.findall(sentence)):
                if word not in places:
                    places[word] = [kept.setdefault(f, len(kept)) for f in word_features(word)
                                    if zlib.crc32(f.encode("utf-8", "surrogatepass")) in telling]
                features.extend(places[word])
                rows.extend([len(docs)] * len(places[word]))
            docs.append(d)
    feature, row, doc = (np.frombuffer(x, dtype=np.int64) for x in (features, rows, docs))

    weights, bias = np.zeros(len(kept)), -6.0
    mean, square = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, rounds + 1):
        logit = bias + np.bincount(row, weights=weights[feature], minlength=len(doc))
        evidence = np.maximum(np.bincount(doc, weights=np.logaddexp(0, logit), minlength=len(y)), 1e-12)
        # Derivative of the loss by the evidence: 1 for clean texts, -(1-p)/p for toxic ones.
        pull = np.where(y > 0, -1 / np.expm1(np.minimum(evidence, 50)), 1.0)[doc] / (1 + np.exp(-logit)) / len(y)
        slope = np.append(np.bincount(feature, weights=pull[row], minlength=len(kept)) + ridge * weights, pull.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return SentenceModel(dict(zip(kept, weights.tolist())), float(bias))


def fit_on(sample: DataFrame) -> SentenceModel:
    """Fit on a bounded sample with the columns ``doc_id``, ``text`` and ``label``; one task does it, not Spark's driver."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts).sort_values(["doc_id", "label"])
            model = fit(rows["text"].tolist(), rows["label"].tolist())
            yield pd.DataFrame({"feature": [None, *model.features], "weight": [model.bias, *model.features.values()]})

    weights = {r.feature: r.weight for r in sample.repartition(1).mapInPandas(run, "feature string, weight double").collect()}
    bias = weights.pop(None, -20.0)
    return SentenceModel(weights, bias)


def score_toxicity(docs: DataFrame, model: SentenceModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the ``offending`` sentences of every document.

    Sentences come with the characters they span and their own score.  Null
    and empty texts have no sentence and score 0.  The text is the only input.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = [model.score(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [s for s, _ in scored],
                                "offending": [o for _, o in scored]})

    rows = pick(docs, doc_id, text).toDF("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(read, f"doc_id {kind}, score double, "
                                  "offending array<struct<start long, end long, score double>>")
