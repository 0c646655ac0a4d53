"""Registered sides of fills when the collateral id stands on nearly all of them."""

from marketlens.operators.sides import registry_flags


def test_flags_with_a_hot_asset_id(spark):
    rows = [(bytes([i % 256]), i, "0" if i % 50 else "7", "5" if i % 3 else "8") for i in range(600)] + [(b"x", 600, None, "5")]
    fills = spark.createDataFrame(rows, "evt_tx_hash binary, evt_index long, makerAssetId string, takerAssetId string")
    for registered in ({"5", "7"}, {"0", "5"}):
        tokens = spark.createDataFrame([(t,) for t in [*registered, *registered, None]], "token_id string")
        got = registry_flags(fills, tokens).collect()
        assert len(got) == len(rows)
        assert all(r.maker_registered == (r.makerAssetId in registered) for r in got)
        assert all(r.taker_registered == (r.takerAssetId in registered) for r in got)
