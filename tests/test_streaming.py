"""Maintained reports and alerts survive stops, and repeated and late events."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import platforms
from marketlens.schemas import ORDER_FILLS
from marketlens.session import new_work_dir
from marketlens.sources.platforms import Contract, PlatformDirectory
from marketlens.streaming import activity, alerts, hourly
from tests.chain_rows import HALCYON, block, fill
from tests.compare import same_rows
from tests.conftest import data_root


def test_replayed_batch_loses_nothing(spark):
    folder = os.path.join(data_root(), "sf0.001")
    ctx = jobs.Context(spark, folder)
    fills = ctx.tables.raw("order_fills").where(ctx.directory.is_role("contract_address", "exchange"))
    half = F.pmod(F.hash("evt_tx_hash"), F.lit(2))
    work_dir = new_work_dir(spark, "replay_test")

    def report(events):
        return platforms.daily_activity(platforms.counted_fills(events, ctx.directory))

    def stop(events):
        raise InterruptedError

    activity.apply_batch(spark, fills.where(half == 0), 0, work_dir, report)
    with pytest.raises(InterruptedError):  # the events are stored by then, the rows are not
        activity.apply_batch(spark, fills.where(half == 1), 1, work_dir, stop)
    for _ in range(2):
        activity.apply_batch(spark, fills.where(half == 1), 1, work_dir, report)
    activity.apply_batch(spark, fills.where("false"), 2, work_dir, report)
    got = activity.read_report(spark, work_dir)
    want = jobs.activity_series(spark, folder).select(*got.columns)
    same, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert want.count() > 0 and same, why


def test_one_alert_per_large_transfer(spark):
    usdx, trader, other = b"U" * 20, b"T" * 20, b"O" * 20
    directory = PlatformDirectory([Contract("halcyon", "collateral", usdx, None, None)])
    traders = spark.createDataFrame([("halcyon", trader), ("tessel", trader)], "platform string, wallet binary")
    schema = "contract_address binary, tx_hash binary, evt_index long, block_time timestamp_ntz, `from` binary, `to` binary, amount_usd double"
    work_dir = new_work_dir(spark, "alert_test")
    landing = f"{work_dir}/landing"

    def run(rows):
        (spark.createDataFrame([(token, tx, 0, None, sender, receiver, usd) for token, tx, sender, receiver, usd in rows], schema)
         .write.mode("append").parquet(landing))
        feed = spark.readStream.schema(schema).parquet(landing)
        found = alerts.whale_alerts(spark, feed, traders, directory, work_dir)
        return sorted((bytes(r.tx_hash), r.from_is_trader, r.to_is_trader, r.platforms) for r in found.collect())

    both = ["halcyon", "tessel"]
    assert run([(usdx, b"small", trader, other, 99_999.0), (usdx, b"strangers", other, other, 1e6)]) == []
    first = (usdx, b"a", trader, other, 100_000.0)
    assert run([first, first, (other, b"other token", trader, other, 1e6), (usdx, b"unpriced", trader, other, None)]) == [
        (b"a", True, False, both)]
    assert run([first, (usdx, b"b", other, trader, 2e5)]) == [(b"a", True, False, both), (b"b", False, True, both)]


def test_hours_close_once_and_late_events_go_aside(spark, tmp_path):
    """Three days of made-up fills land one after another; the stream stops in between."""
    directory = PlatformDirectory([Contract("halcyon", "exchange", HALCYON, "x", None)])
    landings = [
        [fill(block(0, 1), HALCYON, "a", "b", ("0", 10), ("1", 1)), fill(block(0, 1, 30), HALCYON, "a", "b", ("1", 1), ("2", 1))],
        [fill(block(0, 1), HALCYON, "a", "b", ("0", 10), ("1", 1)),  # delivered again
         fill(block(0, 1, 50), HALCYON, "a", "b", ("0", 5), ("1", 1), lag=block(0, 23)), fill(block(1, 1), HALCYON, "a", "b", ("0", 2), ("1", 1))],
        [fill(block(0, 1, 55), HALCYON, "a", "b", ("0", 7), ("1", 1), lag=block(2))] * 2,
        [fill(block(4), b"?" * 20, "a", "b", ("0", 1), ("1", 1))], [fill(block(5), b"?" * 20, "a", "b", ("0", 1), ("1", 1))]]
    feed = spark.readStream.schema(ORDER_FILLS).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/feed/*")
    work_dir, counts = new_work_dir(spark, "hourly_test"), []
    for n, rows in enumerate(landings):
        spark.createDataFrame(rows, ORDER_FILLS).coalesce(1).write.parquet(f"{tmp_path}/feed/{n}")
        got = hourly.hourly_fills(spark, feed, directory, work_dir)
        counts.append(sorted((r.hour.day, r.hour.hour, r.fills, r.notional, r.late_fills) for r in got.collect()))
    assert counts[1] == []  # the first day may still get events
    assert counts[-1] == [(1, 1, 3, 15.0, 1), (2, 1, 1, 2.0, 0)]
