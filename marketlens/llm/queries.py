"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one table over all
``documents`` (or ``embeddings``), with whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (byte_bpe, divergence, exact_dedup, license_scan, line_dedup, mixing, passages, pii, quality,
                            simhash, toxicity, vector_search)
from marketlens.llm.frames import read_table
from marketlens.llm.license_templates import PHRASES
from marketlens.llm.samples import labelled_documents

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def is_held_out(doc_id: str = "doc_id"):
    """One document in five, by the checksum of its id, never serves for learning toxicity."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.SentenceModel:
    """The sentence model, learned from documents that aren't held out."""
    return toxicity.fit_on(labelled_documents(docs, labels.where(~is_held_out()), "toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with its offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", is_held_out().alias("held_out"), "score",
                    F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "offending"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per strict kind, and digests and places of the spans."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["strict"])
    return found.select("doc_id", *map(number_of, pii.STRICT), F.sha2(written(strict), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    known = labelled_documents(docs, labels, "quality", quality.PAGE_COLUMNS, per_class=2000)
    return quality.score_quality(docs, quality.fit_on(known, docs, labels))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    vocabulary = byte_bpe.read_ranks(vocabulary_path())
    return (byte_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_distance=2)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document as labels, with the first and last place of a phrase."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents"), PHRASES)
    base = F.array_distinct(F.col("phrases.label"))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand on several sites."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes, and in which slots."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, max_repeats=2)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of every source differs from the other sources and from all of its language."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats a passage from further up in the corpus, and the digest of the rest."""
    found = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"), length=100)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
