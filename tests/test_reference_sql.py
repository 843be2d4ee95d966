"""Each job against its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from churnflow.plans import jobs
from churnflow.reference_sql import reference_queries

RAW = ("shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews")
QUERIES = reference_queries()


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, folder, name):
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(QUERIES[name]).fetchall()
    columns = [d[0] for d in con.description]
    got = getattr(jobs, name)(spark, folder)
    assert got.columns == columns
    a, b = _rows(map(tuple, got.collect())), _rows(expected)
    assert len(a) == len(b)
    for left, right in zip(a, b):
        assert all(_close(x, y) for x, y in zip(left, right)), (left, right)


def _close(x, y):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y
