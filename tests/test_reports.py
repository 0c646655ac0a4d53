"""Reports on small tables worked out by hand; every market, wallet and event is made up."""

import datetime as dt

import pytest

from marketlens import jobs
from tests.chain_rows import (FIRST_BLOCK, HALCYON, MERIDIAN, QUORRA, TESSEL, block, fill, key, metadata, pages, registration,
                              wallet, write_tables)

DAY = [dt.date(2025, 10, 1) + dt.timedelta(i) for i in range(60)]


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def sentinel(spark, tmp_path_factory):
    """Two named markets, one whose newest version has no name, one without metadata, and a token linked twice."""
    first = fill(block(1), HALCYON, "ann", "bob", ("0", 10), ("11", 20), tx="x")
    return write_tables(spark, tmp_path_factory.mktemp("sentinel"), order_fills=[
        first, first,
        fill(block(1, 1), HALCYON, "bob", "cat", ("12", 8), ("0", 4), tx="x", index=1),
        fill(block(1, 2), HALCYON, "dan", "ann", ("0", 30), ("21", 1)),
        fill(block(1, 3), HALCYON, "dan", "ann", ("0", 14), ("0", 5)),  # collateral on both sides: token '0'
        fill(block(2), HALCYON, "dan", "dan", ("21", 3), ("0", 2)),
        fill(block(2), HALCYON, "ann", "bob", ("11", 1), ("12", 1), index=1),  # no collateral
        fill(block(2), HALCYON, "ann", "bob", ("0", 1), ("31", 1), index=2),  # newest version has no name
        fill(block(2), HALCYON, "ann", "bob", ("0", 1), ("41", 1), index=3),  # no metadata
        fill(block(2), MERIDIAN, "ann", "bob", ("0", 1), ("11", 1), index=4),
        fill(block(2), b"?" * 20, "ann", "bob", ("0", 1), ("11", 1), index=5),
    ], token_registrations=[
        registration(0, HALCYON, 1, "11", "12"), registration(0, HALCYON, 2, "21", "22"), registration(0, HALCYON, 3, "31", "32"),
        registration(0, HALCYON, 4, "41", "42"), registration(0, HALCYON, 5, "12", "11"), registration(9, HALCYON, 1, "12", "11"),
    ], market_metadata=[
        metadata(1, "0x" + key(1).upper(), "Rain in May? - Weather", None, 1), metadata(1, key(1), "Old rain", "", 0),
        metadata(2, key(2), "Title", "Cup final - v2", 2), metadata(3, key(3), "Named once", None, 0), metadata(3, key(3), "", None, 3),
        metadata(5, key(5), "Older market of the same tokens", None, 0), metadata(6, None, "No condition", None, 9)])


def test_market_daily_sentinel(spark, sentinel):
    want = [(DAY[2], "Cup final", 2.0, 1.0, 1, 1), (DAY[1], "Cup final", 30.0, 15.0, 1, 2), (DAY[1], "Rain in May?", 14.0, 7.0, 1, 3)]
    assert rows(jobs.market_daily_sentinel(spark, sentinel)) == want
    assert rows(jobs.report_preview(spark, sentinel)) == want


def test_preview_orders_ties_by_market(spark, tmp_path):
    """Thirty markets trade the same amount on one day, and one more the day before."""
    n = range(30)
    data = write_tables(spark, tmp_path, order_fills=[fill(block(1, 0, i), HALCYON, "a", "b", ("0", 5), (f"{i}1", 1)) for i in n]
                        + [fill(0, HALCYON, "a", "b", ("0", 99), ("01", 1))],
                        token_registrations=[registration(0, HALCYON, i, f"{i}1", f"{i}2") for i in n],
                        market_metadata=[metadata(i, key(i), f"Market {i:02}", None, 0) for i in n])
    assert [(r[0], r[1]) for r in rows(jobs.report_preview(spark, data))] == [(DAY[1], f"Market {i:02}") for i in range(20)]


def test_fills_sentinel_side(spark, sentinel):
    got = {(r.day, r.evt_index, r.maker, r.notional): (r.platform, r.token_id, r.volume) for r in jobs.fills_sentinel_side(spark, sentinel).collect()}
    assert len(got) == 10
    assert got[DAY[1], 1, wallet("bob"), 4.0] == ("halcyon", "12", 2.0)
    assert got[DAY[1], 0, wallet("dan"), 14.0] == ("halcyon", "0", 7.0)
    assert got[DAY[2], 1, wallet("ann"), None] == ("halcyon", None, None)
    assert got[DAY[2], 5, wallet("ann"), 1.0] == (None, "11", 0.5)


def test_token_market_map(spark, sentinel):
    assert sorted(rows(jobs.token_market_map(spark, sentinel))) == [
        ("11", "Rain in May?"), ("12", "Rain in May?"), ("21", "Cup final"), ("22", "Cup final"), ("31", None), ("32", None)]


def test_sentinel_drop_audit(spark, sentinel):
    assert sorted(rows(jobs.sentinel_drop_audit(spark, sentinel))) == [
        (DAY[1], "kept", 3, 44.0), (DAY[1], "unmapped_token", 1, 14.0), (DAY[2], "blank_name", 1, 1.0), (DAY[2], "kept", 1, 2.0),
        (DAY[2], "no_collateral_side", 1, None), (DAY[2], "unmapped_token", 1, 1.0)]


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    """A market listed twice, one without a question, one not listed, and tokens that change their condition."""
    return write_tables(spark, tmp_path_factory.mktemp("registry"), order_fills=[
        fill(block(1), MERIDIAN, "ann", "bob", ("0", 10), ("11", 20)),
        fill(block(1, 1), MERIDIAN, "cat", "bob", ("11", 5), ("0", 3)),
        fill(block(1, 2), MERIDIAN, "cat", "bob", ("0", 7), ("31", 1)),  # question NULL
        fill(block(1, 3), MERIDIAN, "cat", "bob", ("0", 7), ("41", 1)),  # not in the catalogue
        fill(block(1, 4), MERIDIAN, "cat", "bob", ("11", 7), ("12", 1)),  # both registered
        fill(block(1, 5), MERIDIAN, "cat", "bob", ("0", 7), ("99", 1)),  # none registered
        fill(block(0, 1), MERIDIAN, "cat", "bob", ("0", 7), ("21", 1)),  # before its registration
        fill(block(3), MERIDIAN, "cat", "bob", ("0", 6), ("11", 1)),  # by then the token of condition 2
    ], token_registrations=[
        registration(0, MERIDIAN, 1, "11", "12"), registration(block(2), MERIDIAN, 2, "11", "21"), registration(0, MERIDIAN, 3, "31", "32"),
        registration(0, MERIDIAN, 4, "41", "42"), registration(0, HALCYON, 9, "99", "98")],
        catalogue_pages=pages([("0X" + key(1), "Will it rain?"), ("0x3", None)], [("0x1", "Will it rain?"), ("2", "Who wins?"), ("0x77", "Unknown")]))


def test_market_daily_registry(spark, registry):
    got = rows(jobs.market_daily_registry(spark, registry))
    midnight = [dt.datetime.combine(d, dt.time()) for d in DAY]
    assert got == [(midnight[3], "Who wins?", 6.0, 3.0, 1, 2), (midnight[1], "Will it rain?", 26.0, 13.0, 2, 3), (midnight[1], None, 7.0, 3.5, None, None)]


def test_fills_asof_condition(spark, registry):
    got = sorted((r.evt_block_number - FIRST_BLOCK, r.token_id, r.condition_hex) for r in jobs.fills_asof_condition(spark, registry).collect())
    assert got == [(block(0, 1), "21", None), (block(1), "11", key(1)), (block(1, 1), "11", key(1)), (block(1, 2), "31", key(3)),
                   (block(1, 3), "41", key(4)), (block(3), "11", key(2))]


def test_registry_drop_audit(spark, registry):
    assert sorted(rows(jobs.registry_drop_audit(spark, registry))) == [
        (DAY[0], "before_registration", 1, 0, 0), (DAY[1], "both_registered", 1, 0, 0), (DAY[1], "kept", 3, 5, 1),
        (DAY[1], "none_registered", 1, 0, 0), (DAY[1], "not_in_catalogue", 1, 0, 0), (DAY[3], "kept", 1, 1, 0)]


def test_catalogue_coverage(spark, registry):
    assert sorted(rows(jobs.catalogue_coverage(spark, registry))) == sorted([
        (key(1), True, 2, 0, "duplicated"), (key(2), True, 1, 0, "ok"), (key(3), True, 1, 1, "ok"), (key(4), True, 0, 0, "missing"),
        (key(0x77), False, 1, 0, "unregistered")])


def test_registration_conflicts(spark, registry):
    assert rows(jobs.registration_conflicts(spark, registry)) == [
        ("meridian", bytearray(MERIDIAN), "11", [key(1), key(2)], [0], FIRST_BLOCK, FIRST_BLOCK + block(2))]


def test_token_first_trade_lag(spark, registry):
    got = {r[:2]: r[2:] for r in rows(jobs.token_first_trade_lag(spark, registry))}
    first = FIRST_BLOCK
    assert got["meridian", "11"] == (first, first + block(1), block(1), 0, 4)
    assert got["meridian", "21"] == (first + block(2), first + block(0, 1), block(0, 1) - block(2), 1, 1)
    assert got["halcyon", "99"] == (first, None, None, 0, 0)


def test_metadata_name_changes(spark, tmp_path):
    data = write_tables(spark, tmp_path, market_metadata=[
        metadata(1, key(1), "Old", None, 0), metadata(1, "0x" + key(1), "New", None, 1), metadata(1, key(1), "New - longer", None, 2),
        metadata(1, key(1), None, "", 3), metadata(2, key(2), "Same", None, 0), metadata(2, key(2), "Same", None, 1)])
    at = [dt.datetime(2025, 10, 2), dt.datetime(2025, 10, 4)]
    assert sorted(rows(jobs.metadata_name_changes(spark, data))) == [(key(1), 1, "Old", "New", at[0]), (key(1), 3, "New", None, at[1])]


def test_late_arrival_profile(spark, tmp_path):
    """A hundred and one events land after 1 to 101 seconds, but two take hours and days."""
    lags = {7: 4000, 50: 90_000}
    fills = [fill(i, HALCYON, "a", "b", ("0", 1), ("1", 1), lag=lags.get(i, i)) for i in range(1, 102)]
    got = rows(jobs.late_arrival_profile(spark, write_tables(spark, tmp_path, order_fills=fills + fills[:9])))
    assert got == [("order_fills", DAY[0], 101, 2, 1, 90_000, 4000)]


def test_shares_of_platforms(spark, tmp_path):
    data = write_tables(spark, tmp_path, order_fills=[
        fill(0, HALCYON, "a", "b", ("0", 30), ("1", 1)), fill(1, QUORRA, "a", "c", ("0", 10), ("1", 1)), fill(2, QUORRA, "d", "c", ("1", 10), ("0", 0)),
        fill(block(1), TESSEL, "a", "c", ("0", 0), ("1", 1))])
    assert sorted(rows(jobs.platform_market_share(spark, data)), key=str) == sorted([
        (DAY[0], "halcyon", 0.75, 1 / 3, 0.4), (DAY[0], "quorra", 0.25, 2 / 3, 0.6), (DAY[1], "tessel", None, 1.0, 1.0)], key=str)


def test_platform_daily_summary(spark, tmp_path):
    vault, usdx = b"v" + HALCYON[1:], b"\xe4" * 20

    def transfer(at, sender, to, usd):
        time = dt.datetime(2025, 9, 30) + dt.timedelta(seconds=at)
        return (time, time.date(), 1, f"t{at}".encode(), 0, usdx, sender, to, "1", usd, time)

    data = write_tables(spark, tmp_path, order_fills=[fill(block(1), HALCYON, "a", "b", ("0", 30), ("1", 1), fee=str(10 ** 17))],
                        token_transfers=[transfer(0, wallet("a"), vault, 50.0), transfer(block(3), vault, wallet("a"), 20.0)])
    got = {(r.platform, r.day): (r.notional, r.trades, r.users, r.fees, r.tvl) for r in jobs.platform_daily_summary(spark, data).collect()}
    assert len(got) == 4 * 106
    assert [got["halcyon", d] for d in DAY[:3]] == [(0.0, 0, 0, 0.0, 50.0), (30.0, 1, 2, 0.1, 50.0), (0.0, 0, 0, 0.0, 30.0)]
    assert got["tessel", DAY[1]] == (0.0, 0, 0, 0.0, None)


def test_volume_anomaly_days(spark, tmp_path):
    """Four weeks that alternate between 9 and 11, then 10, then 30; a second platform jumps too early."""
    amounts = [9, 11] * 14 + [10, 30]
    fills = [fill(block(i), HALCYON, "a", "b", ("0", x), ("1", 1)) for i, x in enumerate(amounts)]
    fills += [fill(block(i), QUORRA, "a", "b", ("0", x), ("1", 1)) for i, x in enumerate(amounts[2:])]
    got = rows(jobs.volume_anomaly_days(spark, write_tables(spark, tmp_path, order_fills=fills)))
    assert len(got) == 1 and got[0][:3] == ("halcyon", DAY[29], 30.0)
    mean, std = (sum(amounts[1:29]) / 28, (27 / 27) ** 0.5)
    assert got[0][3] == pytest.approx(mean) and got[0][4] == pytest.approx(std, rel=0.02)
    assert got[0][5] == pytest.approx((30 - got[0][3]) / got[0][4])


def test_ingest_quarantines_invalid_transfers(spark, tmp_path):
    from marketlens.sources import ingest

    time = dt.datetime(2025, 10, 1, 5)

    def transfer(index, amount="5", usd=1.0, day=None, sender=b"s" * 20):
        return (time, day or time.date(), 1, b"t", index, b"c" * 20, sender, b"r" * 20, amount, usd, time)

    bad = {2: ("bad_number_amount_raw", {"amount": "05"}), 3: ("bad_number_amount_raw", {"amount": "5\n"}), 4: ("null_from", {"sender": None}),
           5: ("bad_amount_usd", {"usd": float("nan")}), 6: ("date_mismatch", {"day": DAY[4]})}
    data = write_tables(spark, tmp_path, token_transfers=[transfer(0), transfer(0), transfer(1, "0", None)] + [transfer(i, **k) for i, (_, k) in bad.items()])
    assert sorted(r.evt_index for r in jobs.ingest_token_transfers(spark, data).collect()) == [0, 1]
    _, rejected = ingest.split_valid(spark.read.parquet(f"{data}/token_transfers.parquet"), ingest.transfer_rules())
    assert {r.evt_index: r.reason for r in rejected.collect()} == {i: reason for i, (reason, _) in bad.items()}
