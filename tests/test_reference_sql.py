"""Each report with a SQL statement gives the same rows in Spark and in DuckDB.

Checked on the sf0.01 tables and on the small tables with nulls, repeated
rows and repeated keys.
"""

import os

import pytest

from marketlens import jobs
from marketlens.plans import sql
from tests.compare import same_rows
from tests.conftest import data_root, duckdb_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_report_matches_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, path)
    got = [tuple(r) for r in df.collect()]
    con = duckdb_views(path)
    rel = con.execute(sql.load(name))
    want = rel.fetchall()
    cols = [d[0] for d in rel.description]
    assert cols == df.columns
    ok, why = same_rows(got, want)
    assert ok, why
