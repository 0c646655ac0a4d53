"""Graph queries against brute-force versions on the sf0.01 tables."""

import duckdb
import numpy as np

from marketlens import jobs
from marketlens.operators.graph import connected_components
from tests.conftest import duckdb_views


def _usdx_edges(con):
    return con.execute("""
        SELECT DISTINCT t."from", t."to", t.amount_usd, t.tx_hash, t.evt_index FROM token_transfers t
        WHERE t.contract_address = (SELECT DISTINCT contract_address FROM platform_contracts WHERE role = 'collateral')
    """).fetchall()


def test_wallet_clusters_match_union_find(spark, sf001):
    con = duckdb_views(sf001)
    excluded = {bytes(20)} | {bytes(r[0]) for r in con.execute("SELECT contract_address FROM platform_contracts").fetchall()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for f, t, _, _, _ in _usdx_edges(con):
        f, t = bytes(f), bytes(t)
        if f == t or f in excluded or t in excluded:
            continue
        a, b = find(f), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    traders = {bytes(r[0]) for r in con.execute("""
        SELECT DISTINCT w FROM order_fills f JOIN platform_contracts c
          ON c.contract_address = f.contract_address AND c.role = 'exchange',
        LATERAL (SELECT f.maker AS w UNION ALL SELECT f.taker) x""").fetchall()}
    for w in traders:
        find(w)
    members = {}
    for v in list(parent):
        members.setdefault(find(v), set()).add(v)
    got = {bytes(r.wallet): r for r in jobs.wallet_clusters(spark, sf001).collect()}
    assert set(got) == traders
    for w in traders:
        root = find(w)
        comp = members[root]
        assert bytes(got[w].cluster_id) == min(comp)
        assert got[w].cluster_size == len(comp)
        assert got[w].traders_in_cluster == len(comp & traders)


def test_wallet_pagerank_matches_power_iteration(spark, sf001):
    con = duckdb_views(sf001)
    weights = {}
    for f, t, amt, _, _ in _usdx_edges(con):
        if f == t or amt is None or amt <= 0:
            continue
        key = (bytes(f), bytes(t))
        weights[key] = weights.get(key, 0.0) + amt
    nodes = sorted({a for a, _ in weights} | {b for _, b in weights})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in weights.items():
        out[idx[a]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        contrib = np.zeros(n)
        for (a, b), w in weights.items():
            contrib[idx[b]] += rank[idx[a]] * w / out[idx[a]]
        dangling = rank[out == 0].sum()
        new = 0.15 / n + 0.85 * (contrib + dangling / n)
        if np.max(np.abs(new - rank) / rank) < 1e-12:
            rank = new
            break
        rank = new
    got = {bytes(r.address): r for r in jobs.wallet_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    total = sum(r.rank for r in got.values())
    assert abs(total - 1.0) < 1e-6
    for v in nodes:
        assert abs(got[v].rank - rank[idx[v]]) <= 1e-4 * rank[idx[v]]


def test_components_of_a_long_chain(spark):
    order = [*range(1, 1000), 0]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    vertices = spark.createDataFrame([(5000,), (7,)], "id long")
    got = {r.id: r.label for r in connected_components(spark, vertices, edges).collect()}
    assert got == {**{v: 0 for v in order}, 5000: 5000}
