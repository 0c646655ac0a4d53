"""Tables that are published as a whole: fill batches, the dashboard's series and the fetched catalogue."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import dashboard, platforms
from marketlens.session import new_work_dir
from marketlens.sources import fill_batches
from marketlens.sources.fill_batches import load_fill_batches
from marketlens.sources.paged import fetch_catalogue
from marketlens.sources.published import PublishedTables
from tests.chain_rows import HALCYON, QUORRA, block, fill, pages, write_tables
from tests.compare import same_rows
from tests.conftest import data_root

DAY = [dt.date(2025, 10, 1) + dt.timedelta(i) for i in range(9)]


def equal(left, right):
    same, why = same_rows([tuple(r) for r in left.select(*right.columns).collect()], [tuple(r) for r in right.collect()])
    assert same, why


def test_only_published_tables_are_seen(spark):
    store = PublishedTables(spark, new_work_dir(spark, "published_test"))
    one, other, unseen = store.begin(), store.begin(), store.begin()
    unseen.write("t", spark.range(99))
    one.write("t", spark.range(2))
    assert store.read("t") is None
    store.publish(one, ["b", "a"])
    other.write("t", spark.range(2, 5))
    assert store.read("t").count() == 2
    store.publish(other, ["c"])
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3, 4] and [r.name for r in store.log()] == ["a", "b", "c"]
    last = store.begin()
    last.write("t", spark.range(7, 8))
    store.publish(last, ["d"], replace=True)
    assert [r.id for r in store.read("t").collect()] == [7]


@pytest.fixture(scope="module")
def batches(spark, tmp_path_factory):
    """Three batches: the second repeats an event with another amount and brings one for the day before."""
    a, b = fill(block(0), HALCYON, "ann", "bob", ("0", 10), ("1", 1)), fill(block(0, 1), QUORRA, "ann", "cat", ("0", 5), ("1", 1))
    again = a[:10] + (str(7 * 10 ** 18),) + a[11:]
    late, new = fill(block(0, 2), HALCYON, "ann", "dan", ("1", 1), ("0", 4)), fill(block(1), HALCYON, "ann", "bob", ("0", 2), ("1", 1))
    rows = [(DAY[0], a), (DAY[0], a), (DAY[0], b), (DAY[1], again), (DAY[1], late), (DAY[1], new), (DAY[2], a), (DAY[2], b)]
    return write_tables(spark, tmp_path_factory.mktemp("batches"), fill_batches=[(day, *f) for day, f in rows])


RESTATED = [(DAY[0], "halcyon", DAY[0], 1, 10.0, 10.0, 1, 2), (DAY[0], "quorra", DAY[0], 1, 5.0, 5.0, 1, 2),
            (DAY[1], "halcyon", DAY[0], 1, 4.0, 14.0, 2, 3), (DAY[1], "halcyon", DAY[1], 1, 2.0, 2.0, 1, 2)]


def log_rows(df):
    return sorted(tuple(r) for r in df.select("ingest_date", "platform", "Day", "new_fills", "new_notional", "Notional_Volume",
                                              "Daily_Trades", "Daily_Users").collect())


def test_batches_restate_days(spark, batches):
    assert log_rows(jobs.fill_batch_load(spark, batches)) == RESTATED


def test_load_goes_on_after_a_stop(spark, batches, monkeypatch):
    ctx, folder = jobs.Context(spark, batches), new_work_dir(spark, "batches_test")
    feed = ctx.tables.raw("fill_batches")
    load_fill_batches(spark, feed.where(F.col("ingest_date") == F.lit(DAY[0])), ctx.directory, folder)
    with monkeypatch.context() as patch:
        patch.setattr(fill_batches, "restated_days", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # the fills are written by then, but not published
            load_fill_batches(spark, feed, ctx.directory, folder)
    assert PublishedTables(spark, folder).read("fills").count() == 2
    for _ in range(2):
        store = load_fill_batches(spark, feed, ctx.directory, folder)
        assert log_rows(store.read("restatements")) == RESTATED and store.read("fills").count() == 4


def test_reports_read_loaded_fills_as_they_are(spark):
    ctx = jobs.Context(spark, os.path.join(data_root(), "sf0.001"))
    fills = load_fill_batches(spark, ctx.tables.raw("fill_batches"), ctx.directory, new_work_dir(spark, "batches_test")).read("fills")
    equal(platforms.activity_series(fills, ctx.directory), jobs.activity_series(spark, os.path.join(data_root(), "sf0.001")))


def test_dashboard_moves_to_any_date(spark):
    data, folder = os.path.join(data_root(), "sf0.001"), new_work_dir(spark, "dashboard_test")
    middle, end = dt.date(2025, 12, 1), dt.date(2026, 1, 14)
    first = jobs.dashboard_refresh(spark, data, middle, folder)
    equal(first, jobs.dashboard_refresh(spark, data).where(  # from the start to the end in one step, and cut there
        F.col("day") < F.date_add(F.lit(middle), F.when(F.col("series").isin("tvl", "balance"), 1).otherwise(0))))
    before = first.collect()
    jobs.dashboard_refresh(spark, data, end, folder)
    equal(platforms.platform_activity(dashboard.stored_series(spark, folder, "activity"), jobs.ACTIVITY_PLATFORMS, end),
          jobs.platform_activity(spark, data))
    equal(platforms.platform_tvl(dashboard.stored_series(spark, folder, "tvl", day="day"), jobs.TVL_PLATFORMS, jobs.TVL_START),
          jobs.platform_tvl(spark, data))
    same, why = same_rows([tuple(r) for r in jobs.dashboard_refresh(spark, data, middle, folder).collect()], [tuple(r) for r in before])
    assert same, why


def test_catalogue_is_fetched_page_by_page(spark, tmp_path):
    bodies = [body for _, _, body in pages([("1", "Will it rain?  ñ")], [("2", None)], [("3", "Who wins?")])]
    address, folder = f"file://{tmp_path}/{{page}}.json", new_work_dir(spark, "catalogue_test")

    def serve(*found):
        for old in tmp_path.glob("*.json"):
            old.unlink()
        for n, body in enumerate(found, 1):
            (tmp_path / f"{n}.json").write_bytes(body.encode())

    serve(*bodies, "a page beyond the last")
    got = fetch_catalogue(spark, address, folder)
    assert {r.page: r.body for r in got.collect()} == dict(enumerate(bodies, 1))
    for broken in (bodies[:2], [bodies[0], "{", bodies[2]], ['{"markets": []}'], ['{"pagination": {"totalPages": NaN}}'], []):
        serve(*broken)
        with pytest.raises(Exception, match="(?i)page|json|no such file"):
            fetch_catalogue(spark, address, folder)
        assert PublishedTables(spark, folder).read("pages").count() == 3  # the catalogue stored before
    serve('{"pagination": {"totalPages": 0}, "markets": []}')
    assert fetch_catalogue(spark, address, folder).count() == 0


def test_statistics_of_any_range(spark, tmp_path):
    rng = random.Random(6)
    fills = [fill(block(rng.randrange(6), 0, i % 1400) + i // 1400, rng.choice([HALCYON, QUORRA]), f"w{rng.randrange(3000)}", f"w{rng.randrange(50)}",
                  ("0", round(rng.lognormvariate(3, 2), 2)), ("1", 1), index=i) for i in range(6000)]
    fills.append(fill(block(8), QUORRA, "a", "a", ("0", 3), ("1", 1)))
    ranges = [(DAY[0], DAY[5]), (DAY[2], DAY[2]), (DAY[2], DAY[2]), (DAY[8], DAY[8]), (DAY[6], DAY[7])]
    got = {(r.platform, r.first_day, r.last_day): r for r in jobs.fill_stats_any_range(spark, write_tables(spark, tmp_path, order_fills=fills), ranges).collect()}
    assert len(got) == 5
    for (platform, first, last), r in got.items():
        mine = [f for f in fills if (f[5] == HALCYON) == (platform == "halcyon") and first <= f[1] <= last]
        sizes = sorted(float(f[10]) / 1e18 for f in mine)
        n, mean = len(sizes), sum(sizes) / len(sizes)
        assert (r.fills, r.min, r.max, r.mean) == (n, sizes[0], sizes[-1], pytest.approx(mean))
        assert r.std == (pytest.approx((sum((x - mean) ** 2 for x in sizes) / (n - 1)) ** 0.5) if n > 1 else None)
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            below, up_to = sum(x < value for x in sizes), sum(x <= value for x in sizes)
            assert value in sizes and below + 1 - n / 100 <= -(-share * n // 1) <= up_to + n / 100
        assert r.traders_estimate == pytest.approx(len({w for f in mine for w in f[6:8]}), rel=0.05)
