"""Every query against its DuckDB statement, on the smallest tables and on the odd ones.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from compare import duckdb_rows, first_difference, spark_rows
from roadstar import jobs
from roadstar.plans import duckdb_sql, traffic_sql

QUERIES = duckdb_sql.QUERIES | traffic_sql.QUERIES

TABLES = ("traffic_counts", "traffic_authorities", "traffic_regions", "weather_reports")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_statement(spark, folder, con, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(con, QUERIES[name])
    assert not first_difference(got, want), first_difference(got, want)
