"""Profit and loss against a queue of lots, on trades made up for the tests."""

import random

import pytest

from marketlens import jobs
from tests.chain_rows import HALCYON, fill, wallet, write_tables


def test_worked_example(spark, tmp_path):
    """Ann buys 10 at 0.40 and 10 at 0.60, sells 15 at 0.80, and the last price is 0.50. Bob never bought what he sells."""
    data = write_tables(spark, tmp_path, order_fills=[
        fill(0, HALCYON, "ann", "bob", ("0", 4), ("7", 10)), fill(1, HALCYON, "bob", "ann", ("7", 10), ("0", 6)),
        fill(2, HALCYON, "cat", "ann", ("0", 12), ("7", 15)), fill(3, HALCYON, "cat", "dan", ("0", 1), ("7", 2)),
        fill(4, HALCYON, "ann", "ann", ("0", 99), ("7", 1)), fill(5, HALCYON, "ann", "bob", ("0", 9), ("7", 0)), fill(6, HALCYON, "ann", "bob", ("7", 9), ("8", 1))])
    got = {bytes(r.wallet): tuple(r)[2:] for r in jobs.trader_pnl(spark, data).collect()}
    assert got == {wallet("ann"): (10.0, 12.0, 5.0, -0.5), wallet("bob"): (0.0, 10.0, 0.0, 0.0), wallet("cat"): (13.0, 0.0, 0.0, -4.5),
                   wallet("dan"): (0.0, 1.0, 0.0, 0.0)}
