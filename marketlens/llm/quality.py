"""Quality scores by co-training a text classifier and a page-metadata classifier.

The two classifiers see different views of a document: the words and
characters of its text, or what is known about the page (language, source,
length and layout).  Each starts from the labelled documents.  In every round
each one labels the unlabelled documents it is sure of, and the other learns
from them.  In the end both are calibrated together on labelled documents
kept aside, and that combination scores the corpus.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import pick
from marketlens.session import save_table

PAGE_COLUMNS = ("text", "lang", "source", "n_chars")
_WORD_BUCKETS, _LANGS, _SOURCES = 512, 16, 64
_REMEMBERED = 1_000_000
Views = Sequence[np.ndarray]  # the text view and the page view, a row per document


class _Buckets(dict):
    """Remembered hash buckets of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        bucket = self[word] = zlib.crc32(word.lower()) % _WORD_BUCKETS
        return bucket


def text_view(text: str | None, buckets: _Buckets) -> np.ndarray:
    """Shares of hashed words and of bytes, and how much the text repeats itself."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n = max(1, len(words))
    hashed = np.bincount(np.fromiter(map(buckets.__getitem__, words), dtype=np.int64, count=len(words)),
                         minlength=_WORD_BUCKETS) / n
    characters = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) / max(1, len(raw))
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    return np.concatenate([np.sqrt(hashed), np.sqrt(characters), [again, len(set(words)) / math.sqrt(n), len(raw) / n / 10]])


def page_view(text: str | None, lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """Language and source as hashed indicators, the stated length and the layout of lines."""
    out = np.zeros(_LANGS + _SOURCES + 4)
    out[zlib.crc32(str(lang).encode()) % _LANGS] = 1
    out[_LANGS + zlib.crc32(str(source).encode()) % _SOURCES] = 1
    lines = 1 + (text or "").count("\n")
    length = 0.0 if n_chars is None or n_chars != n_chars else max(0.0, float(n_chars))
    out[-4:] = math.log1p(length), math.log1p(lines), math.log1p(length / lines), length == len(text or "")
    return out


@dataclass
class Linear:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.spread @ self.weights + self.bias


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 300) -> Linear:
    """Fit by gradient steps; both labels weigh the same together."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    z, share = (x - mean) / spread, min(max(y.mean(), 1e-6), 1 - 1e-6)
    each = np.where(y > 0, 0.5 / share, 0.5 / (1 - share)) / len(y)
    weights, bias, first, second = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1] + 1), np.zeros(x.shape[1] + 1)
    for step in range(1, rounds + 1):
        miss = each * (1 / (1 + np.exp(-np.clip(z @ weights + bias, -50, 50))) - y)
        slope = np.append(z.T @ miss + ridge * weights, miss.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.03 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Linear(mean, spread, weights, float(bias))


@dataclass
class CoTrained:
    """Both views' classifiers and their calibrated combination; without ``views`` the score is constant."""

    views: tuple[Linear, Linear] | None
    combination: Linear | None
    constant: float = 0.5

    def score(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Combined probabilities, and the two views' logits side by side."""
        if self.views is None:
            return np.full(len(text), self.constant), np.zeros((len(text), 2))
        logits = np.stack([self.views[0].logit(text), self.views[1].logit(page)], axis=1)
        return 1 / (1 + np.exp(-np.clip(self.combination.logit(logits), -50, 50))), logits


def views_of(pages: pd.DataFrame, buckets: _Buckets | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The text view and the page view of each row of ``pages``."""
    buckets = _Buckets() if buckets is None else buckets
    text = [text_view(t, buckets) for t in pages["text"]]
    page = [page_view(*row) for row in pages[list(PAGE_COLUMNS)].itertuples(index=False)]
    return (np.array(text).reshape(len(pages), _WORD_BUCKETS + 259), np.array(page).reshape(len(pages), _LANGS + _SOURCES + 4))


def fit_views(y: np.ndarray, known: Views, pool: Views, given: Sequence[np.ndarray]) -> CoTrained:
    """Fit both views on documents with the labels ``y`` and on those of ``pool`` that each was ``given`` a label (else -1).

    Every fourth labelled document is kept aside for calibration.  With fewer
    than eight documents of a label, every score is the share of ones.
    """
    if min((y == 0).sum(), (y == 1).sum()) < 8:
        return CoTrained(None, None, float(y.mean()) if len(y) else 0.5)
    aside = np.zeros(len(y), dtype=bool)
    for value in (0, 1):
        aside[np.flatnonzero(y == value)[::4]] = True
    text, page = (fit_linear(np.concatenate([k[~aside], p[g >= 0]]), np.concatenate([y[~aside], g[g >= 0]]))
                  for k, p, g in zip(known, pool, given))
    logits = np.stack([text.logit(known[0][aside]), page.logit(known[1][aside])], axis=1)
    return CoTrained((text, page), fit_linear(logits, y[aside], ridge=1e-3))


def co_train(labelled: pd.DataFrame, unlabelled: pd.DataFrame, rounds: int = 4, per_round: int = 200,
             sure: float = 0.95) -> CoTrained:
    """Co-train in memory on the columns ``PAGE_COLUMNS``, ``labelled`` also with ``label`` 0 or 1.

    Each round, each view passes on at most ``per_round`` pseudo-labels per
    class, most certain first and only if its probability is at least ``sure``.
    """
    y, known, pool = labelled["label"].to_numpy(float), views_of(labelled), views_of(unlabelled)
    given = [np.full(len(unlabelled), -1.0) for _ in known]  # pseudo-labels that each view has been taught
    model = fit_views(y, known, pool, given)
    for _ in range(rounds if model.views and len(unlabelled) else 0):
        for view, rows, learner in zip(model.views, pool, reversed(given)):
            logit = view.logit(rows)
            for value, certain in ((1.0, logit), (0.0, -logit)):
                fresh = np.flatnonzero((learner < 0) & (certain >= math.log(sure / (1 - sure))))
                learner[fresh[np.argsort(-certain[fresh], kind="stable")[:per_round]]] = value
        model = fit_views(y, known, pool, given)
    return model


def _with_views(rows: DataFrame) -> DataFrame:
    """Both views of each row in place of ``PAGE_COLUMNS``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = _Buckets()
        for batch in batches:
            text, page = views_of(batch, buckets)
            yield batch[["doc_id", "label", "text_label", "page_label"]].assign(text_view=list(text), page_view=list(page))

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(read, f"doc_id {kind}, label double, text_label double, page_label double, "
                                  "text_view array<double>, page_view array<double>")


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fit both views on all rows of the task."""
    parts = list(batches)
    if parts:
        rows = pd.concat(parts).sort_values(["doc_id", "label"], kind="stable")
        is_known = rows["label"].notna().to_numpy()
        views = [np.stack(rows[name].to_list()) for name in ("text_view", "page_view")]
        given = [rows[name].to_numpy(float)[~is_known] for name in ("text_label", "page_label")]
        model = fit_views(rows["label"].to_numpy(float)[is_known], [v[is_known] for v in views], [v[~is_known] for v in views], given)
        yield pd.DataFrame({"model": [pickle.dumps(model)]})


def fit_on(sample: DataFrame, docs: DataFrame | None = None, labels: DataFrame | None = None, rounds: int = 4,
           per_round: int = 200, sure: float = 0.95) -> CoTrained:
    """Co-train on a bounded sample with ``doc_id``, ``PAGE_COLUMNS`` and ``label``, and on all unlabelled documents.

    Those are the rows of ``docs`` (by default, of ``sample``) whose id isn't
    in ``labels`` (by default, those of ``sample`` with a label).  Every round
    scores all of them where they are; only the most certain ones, chosen as in
    :func:`co_train`, go to the one task that fits.  Without any labelled row,
    every score is 0.5.
    """
    spark, none = sample.sparkSession, F.lit(-1.0)
    docs = pick(sample if docs is None else docs, "doc_id", *PAGE_COLUMNS).where("doc_id is not null")
    labelled = pick(sample, "doc_id", *PAGE_COLUMNS, "label").where("label is not null").withColumn("label", F.col("label").cast("double"))
    known = save_table(_with_views(labelled.withColumns({"text_label": none, "page_label": none})), "quality")
    labels = known.select("doc_id") if labels is None else pick(labels, "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    given: tuple[dict, dict] = ({}, {})  # pseudo-labels that each view has been taught, by id
    for turn in range(rounds + 1):
        rows = known
        if taught := [(i, given[0].get(i, -1.0), given[1].get(i, -1.0)) for i in sorted(given[0].keys() | given[1].keys())]:
            chosen = F.broadcast(spark.createDataFrame(taught, f"doc_id {kind}, text_label double, page_label double"))
            rows = known.unionByName(_with_views(docs.join(chosen, "doc_id").withColumn("label", F.lit(None).cast("double"))))
        fitted = rows.repartition(1).mapInPandas(_fit, "model binary").collect()
        model = pickle.loads(fitted[0].model) if fitted else CoTrained(None, None)
        if turn == rounds or model.views is None:
            return model
        scored = save_table(score_quality(docs, model).select("doc_id", "text_logit", "page_logit")
                            .join(labels, "doc_id", "left_anti"), "quality")
        for logit, learner in zip(("text_logit", "page_logit"), reversed(given)):
            before = set(learner)
            for value, certain in ((1.0, F.col(logit)), (0.0, -F.col(logit))):
                best = (scored.where(certain >= math.log(sure / (1 - sure))).orderBy(certain.desc(), "doc_id")
                        .select("doc_id").limit(per_round + len(before)).collect())
                learner.update([(r.doc_id, value) for r in best if r.doc_id not in before][:per_round])


def score_quality(docs: DataFrame, model: CoTrained, keep_from: float = 0.5, doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better), each view's logit and ``kept``.

    Nulls in any column count as a value of their own; an empty text is scored like any other.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = _Buckets()
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.iloc[start:start + 512]
                score, logits = model.score(*views_of(part, buckets))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "score": score, "text_logit": logits[:, 0],
                                    "page_logit": logits[:, 1], "kept": score >= keep_from})

    rows = pick(docs, doc_id, *PAGE_COLUMNS).toDF("doc_id", *PAGE_COLUMNS)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInPandas(read, f"doc_id {kind}, score double, text_logit double, page_logit double, kept boolean")
