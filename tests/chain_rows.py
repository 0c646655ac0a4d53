"""Small chain tables made up for the tests, one short line per event."""

import datetime as dt
import json

from marketlens.schemas import TABLE_SCHEMAS

START = dt.datetime(2025, 10, 1)
FIRST_BLOCK = 62_500_000
HALCYON, MERIDIAN, QUORRA, TESSEL, USDX = (bytes([0xE0 + i]) * 20 for i in range(5))
UNIT = 10 ** 18


def block(day=0, hour=0, minute=0):
    """Seconds since the first block; one block a second."""
    return day * 86_400 + hour * 3600 + minute * 60


def wallet(name):
    return name.encode().rjust(20, b".")


def fill(at, exchange, maker, taker, maker_gives, taker_gives, tx=None, index=0, fee="0", lag=5):
    """``maker_gives`` and ``taker_gives`` are (asset id, whole units)."""
    time = START + dt.timedelta(seconds=at)
    (maker_asset, maker_units), (taker_asset, taker_units) = maker_gives, taker_gives
    return (time, time.date(), FIRST_BLOCK + at, index, (tx or f"{exchange[0]}-{at}-{index}").encode(), exchange, wallet(maker), wallet(taker),
            maker_asset, taker_asset, str(int(maker_units * UNIT)), str(int(taker_units * UNIT)), fee, time + dt.timedelta(seconds=lag))


def registration(at, exchange, condition, token0, token1):
    """``condition`` is a small number, the condition's id."""
    return (exchange, START + dt.timedelta(seconds=at), FIRST_BLOCK + at, 0, f"r{exchange[0]}-{at}-{condition}".encode(),
            condition.to_bytes(32, "big"), token0, token1)


def key(condition):
    return condition.to_bytes(32, "big").hex()


def metadata(market_id, condition_id, title, title_short, created):
    return (market_id, condition_id, title, title_short, START + dt.timedelta(days=created), "active", "Sports")


def pages(*markets_of_pages):
    """Each page lists (condition id, question) pairs."""
    return [(n, START, json.dumps({"pagination": {"page": n, "totalPages": len(markets_of_pages)},
                                   "markets": [{"condition_id": c, "question": q} for c, q in markets]}))
            for n, markets in enumerate(markets_of_pages, 1)]


def write_tables(spark, folder, **tables):
    """Write a data folder; tables that aren't given are empty, but for the platforms' contracts."""
    names = {"halcyon": HALCYON, "meridian": MERIDIAN, "quorra": QUORRA, "tessel": TESSEL}
    tables.setdefault("platform_contracts", [(n, "exchange", a, n, None) for n, a in names.items()]
                      + [(n, "vault", b"v" + a[1:], n, None) for n, a in names.items()] + [(n, "collateral", USDX, "USDX", None) for n in names]
                      + [("meridian", "wallet_factory", b"f" * 20, "factory", b"t" * 32)])
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
