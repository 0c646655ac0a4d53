"""Sources: catalogue validation, ingest quarantine and idempotence, CSV naming, column profile."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.sources.catalogue import IncompleteCatalogue, catalogue_snapshot
from marketlens.sources.csv import dataset_table_name


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page int, fetched_at timestamp_ntz, body string")


def test_catalogue_rejects_missing_page(spark):
    body = '{"pagination":{"totalPages":2},"markets":[{"condition_id":"0xAB","question":"q"}]}'
    with pytest.raises(IncompleteCatalogue):
        catalogue_snapshot(_pages(spark, [(1, None, body)])).collect()


@pytest.mark.parametrize("broken", ["", "{not json", '{"markets":[]', '{"markets":[]} more', '{"markets":[]}] more',
                                    '{"markets":[]},{"markets":[]}'])
@pytest.mark.parametrize("page", [2, 9])
def test_catalogue_rejects_malformed_json(spark, broken, page):
    good = '{"pagination":{"totalPages":2},"markets":[]}'
    rows = [(1, None, good), (2, None, good if page != 2 else broken), (9, None, good if page != 9 else broken)]
    with pytest.raises(Exception, match="(?i)malformed|more than one"):
        catalogue_snapshot(_pages(spark, rows)).collect()


def test_catalogue_reads_pages_whatever_the_type_of_unused_fields(spark):
    body = '{"pagination":{"totalPages":1},"markets":[{"id":"m-1","outcomes":"none","condition_id":"0xAB","question":"q"}]}'
    row = catalogue_snapshot(_pages(spark, [(1, None, body)])).first()
    assert (row.condition_id, row.question) == ("0xAB", "q")


def test_catalogue_keys_and_empty_pages(spark):
    p1 = '{"pagination":{"totalPages":3},"markets":[{"condition_id":"0XAB","question":null},{"condition_id":"0xab"}]}'
    p2 = '{"pagination":{"totalPages":3},"markets":[]}'
    p3 = '{"pagination":{"totalPages":3}}'
    p9 = '{"pagination":{"totalPages":3},"markets":[{"condition_id":"ff"}]}'
    rows = catalogue_snapshot(_pages(spark, [(1, None, p1), (2, None, p2), (3, None, p3), (9, None, p9)])).collect()
    assert [(r.page, r.position) for r in rows] == [(1, 0), (1, 1)]
    assert {r.condition_hex for r in rows} == {"0" * 62 + "ab"}
    assert rows[0].question is None


def test_ingest_fills_dedupes_and_is_repeatable(spark, odd_dir):
    first = jobs.ingest_order_fills(spark, odd_dir)
    second = jobs.ingest_order_fills(spark, odd_dir)
    keys = first.select("evt_tx_hash", "evt_index")
    assert keys.count() == keys.distinct().count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    raw = spark.read.parquet(os.path.join(odd_dir, "order_fills.parquet"))
    assert first.count() <= raw.select("evt_tx_hash", "evt_index").distinct().count()
    assert first.where(F.col("evt_block_date") != F.to_date("evt_block_time")).count() == 0


def test_ingest_logs_keep_payload_bytes(spark, odd_dir):
    out = jobs.ingest_event_logs(spark, odd_dir)
    raw = spark.read.parquet(os.path.join(odd_dir, "event_logs.parquet")).dropDuplicates(["tx_hash", "log_index"])
    got = {(bytes(r.tx_hash), r.log_index): bytes(r.data) for r in out.collect()}
    want = {(bytes(r.tx_hash), r.log_index): bytes(r.data) for r in raw.where(F.col("data").isNotNull()).collect()}
    assert got == {k: v for k, v in want.items() if k in got}


def test_dataset_table_names():
    assert dataset_table_name("My Rates.v2.csv") == "dataset_my_rates"
    assert dataset_table_name("/x/FEDFUNDS.csv") == "dataset_fedfunds"


def test_column_profile(spark, sf001):
    rows = jobs.column_profile(spark, sf001).collect()
    raw = spark.read.parquet(os.path.join(sf001, "order_fills.parquet"))
    assert [r.column for r in rows] == raw.columns
    assert rows[0].type == "timestamp_ntz" and rows[4].type == "binary"
    n = raw.count()
    for r in rows:
        assert r.rows == n
        assert r.non_null == raw.where(F.col(r.column).isNotNull()).count()
