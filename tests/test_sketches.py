"""Approximate and sampled queries checked against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators.sketches import frequent_items
from marketlens.plans import trading
from marketlens.sources.chain import ChainTables
from marketlens.sources.platforms import PlatformDirectory


def _counted(spark, folder):
    t = ChainTables(spark, folder)
    d = PlatformDirectory.from_frame(t.raw("platform_contracts"))
    return trading.counted_fills(t.events("order_fills"), d)


def test_approx_daily_users_within_five_percent(spark, sf001):
    exact = {(r.platform, r.Day): r.Daily_Users for r in jobs.activity_series(spark, sf001).collect()}
    got = {(r.platform, r.Day): r for r in jobs.approx_daily_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, r in got.items():
        assert abs(r.users_estimate - exact[k]) <= 0.05 * exact[k]


def test_approx_quantiles_rank_error(spark, sf001):
    counted = _counted(spark, sf001).withColumn("week", F.date_sub("day", (F.dayofweek("day") + 5) % 7))
    groups = {}
    for r in counted.select("platform", "week", "notional").collect():
        groups.setdefault((r.platform, r.week), []).append(r.notional)
    for r in jobs.approx_fill_size_quantiles(spark, sf001).collect():
        values = sorted(groups[(r.platform, r.week)])
        n = len(values)
        assert r.fills == n
        assert r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf001):
    counted = _counted(spark, sf001)
    totals = {r.platform: r["count"] for r in counted.groupBy("platform").count().collect()}
    exact = {(r.platform, bytes(r.maker)): r["count"] for r in counted.groupBy("platform", "maker").count().collect()}
    got = {(r.platform, bytes(r.maker)): r.count_estimate for r in jobs.heavy_hitter_makers(spark, sf001).collect()}
    for (p, m), c in exact.items():
        if c >= 0.01 * totals[p]:
            assert (p, m) in got
        if c < 0.005 * totals[p]:
            assert (p, m) not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.005 * totals[k[0]]


def test_sample_is_reproducible_and_sized(spark, sf001):
    first = jobs.sampled_fills(spark, sf001).collect()
    second = jobs.sampled_fills(spark, sf001).collect()
    def key(r):
        return bytes(r.evt_tx_hash), r.evt_index, r.platform

    assert sorted(map(key, first)) == sorted(map(key, second))
    assert len(set(map(key, first))) == len(first)
    t = ChainTables(spark, sf001)
    d = PlatformDirectory.from_frame(t.raw("platform_contracts"))
    events = d.with_platform(t.events("order_fills"), "contract_address").groupBy("platform").count().collect()
    for r in events:
        n = r["count"]
        k = sum(1 for x in first if x.platform == r.platform)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


def test_frequent_items_among_many_rare_ones(spark):
    share = F.when(F.col("id") % 10 < 3, "hot").when(F.col("id") % 100 == 5, "warm").when(F.col("id") % 1000 == 17, "cool")
    rows = spark.range(200_000).select(F.lit("g").alias("name"), F.coalesce(share, F.col("id").cast("string")).cast("binary").alias("item"))
    found = {bytes(r.item): r["count"] for r in frequent_items(rows, ["name"], "item", 0.01).collect()}
    assert set(found) == {b"hot", b"warm"}
    assert abs(found[b"hot"] - 60_000) <= 1000 and abs(found[b"warm"] - 2000) <= 1000
    assert frequent_items(rows.where("false"), ["name"], "item", 0.01).count() == 0
