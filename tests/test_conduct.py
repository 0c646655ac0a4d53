"""Markouts, similar wallets and kinds of volume against plain loops, on trades made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from marketlens import jobs
from marketlens.plans.markouts import mark_counting
from marketlens.schemas import TABLE_SCHEMAS
from marketlens.session import settings
from tests.chain_rows import FIRST_BLOCK, HALCYON, QUORRA, START, UNIT, USDX, block, fill, wallet, write_tables

NAMES = {HALCYON: "halcyon", QUORRA: "quorra"}


def _random_fills(rng, count, wallets, tokens, days=6):
    fills = []
    for i in range(count):
        sides = [("0", rng.randrange(1, 50)), (rng.choice(tokens), rng.randrange(1, 30))]
        rng.shuffle(sides)
        fills.append(fill(rng.randrange(0, block(days), 600), rng.choice([HALCYON, QUORRA]), *rng.sample(wallets, 2), *sides, index=i))
    return fills


def _trade(f):
    """Venue, token, buyer, seller, collateral and shares of a fill."""
    if f[8] == "0":
        return f[5], f[9], f[6], f[7], int(f[10]) / UNIT, int(f[11]) / UNIT
    return f[5], f[8], f[7], f[6], int(f[11]) / UNIT, int(f[10]) / UNIT


def test_markouts(spark, tmp_path):
    fills = _random_fills(random.Random(3), 400, "abcde", "123")
    fills += [fill(50, HALCYON, "a", "a", ("0", 9), ("1", 1)), fill(60, HALCYON, "a", "b", ("0", 9), ("1", 0))]
    trades = sorted((f[0], f[3], f[4], f[6], *_trade(f)) for f in fills if f[6] != f[7] and int(f[10]) and int(f[11]))
    want = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for time, _, _, maker, venue, token, buyer, seller, paid, shares in trades:
        if time + dt.timedelta(days=1) > max(t[0] for t in trades if t[4] == venue):
            continue
        prices = [[t[8] / t[9] for t in trades if t[4:6] == (venue, token) and t[0] <= time + dt.timedelta(hours=h)][-1] for h in (1, 24)]
        for owner, sign in ((buyer, 1), (seller, -1)):
            row = want[NAMES[venue], owner, "maker" if owner == maker else "taker"]
            row[0] += 1
            row[1] += paid
            for n, price in enumerate(prices, 2):
                row[n] += sign * (price - paid / shares) * shares
    got = {(r.platform, bytes(r.wallet), r.role): tuple(r)[3:]
           for r in jobs.trade_markouts(spark, write_tables(spark, tmp_path, order_fills=fills + fills[:9])).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=0.0051) for k in got)


def test_trades_of_a_platform_are_spread_over_tasks(spark):
    """Also where the table of trades is too large for the planner to broadcast what it derives from it."""
    trades = spark.createDataFrame([("halcyon", START), ("halcyon", START + dt.timedelta(days=1))], "platform string, evt_block_time timestamp")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        marked = mark_counting(trades)
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.counts for r in marked.collect()) == [False, True]


def test_similar_traders(spark, tmp_path):
    rng = random.Random(4)
    fills = _random_fills(rng, 250, [f"w{i}" for i in range(40)], [str(i) for i in range(1, 9)])
    for group in range(4):  # wallets that copy each other, some of them exactly
        for member in range(5):
            for token in range(4 + (member > 2)):
                fills.append(fill(len(fills), HALCYON, f"g{group}m{member}", f"other{len(fills)}", ("0", 1), (str(token + 1 + 3 * group), 2)))
    bets = defaultdict(set)
    for venue, token, buyer, seller, *_ in map(_trade, fills):
        bets[venue, buyer].add((token, "buy"))
        bets[venue, seller].add((token, "sell"))
    want = {}
    for (a, x), (b, y) in combinations(sorted(bets.items()), 2):
        if a[0] == b[0] and len(x & y) >= 3 and 2 * len(x & y) >= len(x | y):
            want[NAMES[a[0]], a[1], b[1]] = (len(x & y), len(x & y) / len(x | y))
    rows = jobs.similar_traders(spark, write_tables(spark, tmp_path, order_fills=fills)).collect()
    assert len(rows) == len(want) > 40
    assert {(r.platform, bytes(r.wallet_a), bytes(r.wallet_b)): (r.shared, r.similarity) for r in rows} == want


def test_kinds_of_volume(spark, tmp_path):
    """Ann and Bob trade both ways; Cat and Dan have one funder; Eve funded Fay; Gus and Hal only share a busy service."""
    def transfer(n, sender, receiver):
        time = START + dt.timedelta(seconds=n)
        return {"block_time": time, "block_date": time.date(), "block_number": FIRST_BLOCK + n, "tx_hash": b"t%d" % n, "evt_index": 0,
                "contract_address": USDX, "from": sender, "to": receiver, "amount_raw": str(UNIT), "amount_usd": 1.0, "ingested_at": time}

    crowd = [f"n{i}" for i in range(50)]
    paid = [("funder", "cat"), ("funder", "dan"), ("eve", "fay"), *(("service", name) for name in ["gus", "hal", *crowd])]
    transfers = [transfer(n, wallet(a), wallet(b)) for n, (a, b) in enumerate(paid)]
    transfers += [transfer(900 + n, bytes(20), wallet(name)) for n, name in enumerate(["ann", "ivy"])]
    money = ("0", 10)
    fills = [fill(1, HALCYON, "ann", "bob", money, ("7", 5)), fill(2, HALCYON, "bob", "ann", money, ("7", 5)),
             fill(3, HALCYON, "ann", "bob", money, ("8", 5)), fill(4, HALCYON, "cat", "dan", money, ("7", 5)),
             fill(5, HALCYON, "fay", "eve", money, ("7", 5)), fill(6, HALCYON, "gus", "hal", money, ("7", 5)),
             fill(7, HALCYON, "ann", "ivy", money, ("7", 5)), fill(8, HALCYON, "cat", "cat", money, ("7", 5)),
             fill(block(1), HALCYON, "cat", "dan", ("0", 0), ("7", 5))]
    fills += [fill(block(2) + n, QUORRA, name, "zoe", money, ("9", 1)) for n, name in enumerate(crowd)]
    data = write_tables(spark, tmp_path, order_fills=fills, token_transfers=[tuple(t[name] for name in TABLE_SCHEMAS["token_transfers"].names) for t in transfers])
    got = {(r.platform, (r.day - START.date()).days, r.kind): (r.fills, r.notional, r.share) for r in jobs.organic_volume(spark, data).collect()}
    assert got == {("halcyon", 0, "round_trip"): (2, 20.0, 0.25), ("halcyon", 0, "linked"): (2, 20.0, 0.25), ("halcyon", 0, "self"): (1, 10.0, 0.125),
                   ("halcyon", 0, "other"): (3, 30.0, 0.375), ("halcyon", 1, "linked"): (1, 0.0, None), ("quorra", 2, "other"): (50, 500.0, 1.0)}
