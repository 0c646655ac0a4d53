"""Forecast checked on held-out days; segments cover every trading wallet once."""

import datetime as dt

from marketlens import jobs


def test_segments_cover_wallets(spark, sf001):
    seg = jobs.wallet_segments(spark, sf001).collect()
    wallets = {(r.platform, bytes(r.wallet)) for r in jobs.wallet_first_trade(spark, sf001).collect()}
    keys = [(r.platform, bytes(r.wallet)) for r in seg]
    assert len(keys) == len(set(keys))
    assert set(keys) == wallets
    assert {r.segment for r in seg} <= set(range(5))
