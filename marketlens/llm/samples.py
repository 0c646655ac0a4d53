"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.frames import pick


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, columns: tuple[str, ...] = ("text",),
                       per_class: int = 3000, longest: int = 50_000) -> DataFrame:
    """At most ``per_class`` documents with label 0 and as many with 1, as columns plus ``label``.

    Which ones is decided by a hash of ``doc_id`` over all labels, so reruns
    agree.  ``longest`` bounds the characters of a document that serves for
    fitting; together the two bound the memory that the sample takes.
    """
    known = pick(labels, "doc_id", label).toDF("doc_id", "label").where("doc_id is not null")
    chosen = reduce(DataFrame.unionByName, [known.where(F.col("label") == value).distinct()
                                            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)])
    rows = pick(docs, "doc_id", *columns).where(F.length(F.coalesce("text", F.lit(""))) <= longest)
    return rows.join(F.broadcast(chosen), "doc_id")
