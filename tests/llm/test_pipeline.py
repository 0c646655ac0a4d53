"""The stages that prepare a corpus, on documents made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, prose


def test_documents_without_an_id_stay(spark):
    rng = random.Random(12)
    texts = [prose(rng, 50) for _ in range(8)]
    docs = documents(spark, texts, lambda i: "one").withColumn("doc_id", F.expr("if(doc_id < 3, null, doc_id)"))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix):
        docs = stage(spark, docs, "")
        assert {r.text for r in docs.collect()} == set(texts)


def test_tokens_are_decoded(spark):
    texts = [None, "", "Grüße, 漢字 🙂", prose(random.Random(14), 50)]
    docs = documents(spark, texts).withColumn("slot", F.col("doc_id") + 5)
    got = {(r.doc_id, r.slot, r.decoded_sha256) for r in corpus_pipeline.tokenise(spark, docs, "").collect()}
    assert got == {(i, i + 5, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(texts)}


def test_toxic_documents_go(spark, tmp_path):
    """A made-up word marks toxic documents; one of them shares its id with a clean one."""
    rng = random.Random(15)
    texts = [prose(rng, 30) + (". You are a grumblewort. " if i % 2 else ". ") + prose(rng, 30) for i in range(300)]
    spark.createDataFrame([(i, i % 2, i % 2) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, texts).withColumn("doc_id", F.expr("if(doc_id = 299, 0, doc_id)"))
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == sorted(texts[::2])
