"""Exact quantiles per group against numpy, with ties, nulls, single values and groups of unequal size."""

import numpy as np
import pytest

from marketlens.operators.profiling import describe, exact_quantiles


def test_quantiles_per_group(spark):
    draw = np.random.default_rng(5)
    groups = {"many": draw.normal(size=3000).round(2).tolist(), "ties": [1.0] * 50 + [2.0] * 49, "one": [7.5],
              "two": [1.0, 2.0], "none": []}
    rows = [(name, v) for name, values in groups.items() for v in [*values, None]]
    df = spark.createDataFrame(rows, "name string, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = {r.name: r.quantiles for r in exact_quantiles(df, ["name"], "v", probs).collect()}
    assert set(found) == set(groups) - {"none"}
    for name, quantiles in found.items():
        assert quantiles == pytest.approx(np.quantile(groups[name], probs).tolist())


def test_describe_empty_and_null_columns(spark):
    df = spark.createDataFrame([(1, None), (3, None)], "a int, b double")
    rows = {r.column: r for r in describe(df).collect()}
    assert (rows["a"]["count"], rows["a"].p50, rows["a"].max) == (2, 2.0, 3.0)
    assert (rows["b"]["count"], rows["b"].mean, rows["b"].std, rows["b"].p25) == (0, None, None, None)
    assert {r.column: r["count"] for r in describe(df.where("a > 9")).collect()} == {"a": 0, "b": 0}
