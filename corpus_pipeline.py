"""Prepare a corpus for training: filter, deduplicate, mix and tokenise the documents of a data folder.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the
one before it kept, and returns a table.  All but the last return documents
again; other columns than those of ``documents`` don't pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, line_dedup, mixing, simhash, toxicity
from marketlens.llm.frames import pick, read_table
from marketlens.llm.queries import toxicity_model, vocabulary_path
from marketlens.session import save_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; empty ones stay.  Rows that repeat an id are judged each by its text."""
    docs = pick(docs, *COLUMNS)
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    docs = docs.withColumn("row", F.concat_ws(":", "doc_id", F.xxhash64("text")))
    scored = save_table(toxicity.score_toxicity(docs, model, doc_id="row").select(F.col("doc_id").alias("row"), "score"), "pipeline")
    return docs.join(scored.where("score >= 0.5"), "row", "left_anti").select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that stand on several sources (one occurrence of each stays)."""
    clean = line_dedup.dedup_lines(docs, also=("lang", "source"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return simhash.keep_one_of_each(pick(docs, *COLUMNS), shingle=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, so an id may repeat; ``slot`` is its place in the mix."""
    return mixing.repeat_documents(pick(docs, *COLUMNS), slot="slot")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``slot`` and token ``ids`` of every document in the mix, and the digest of the text decoded from them."""
    vocabulary = byte_bpe.read_ranks(vocabulary_path())
    return (byte_bpe.encode(docs, vocabulary, also=("slot",))
            .withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save_table(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
