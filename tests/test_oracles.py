"""Queries with DuckDB SQL beside their code return exactly what DuckDB computes from the
same input tables."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from modelcatalog.oracles import oracle_queries
from modelcatalog.plans import jobs
from modelcatalog.streaming import jobs as stream_jobs

TABLES = ["scan_runs", "file_listings", "decoded_models", "extract_records", "model_snapshots"]


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


def norm(v):
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_query_matches_sql(spark, folder, duck, name):
    got = job(name)(spark, folder)
    cols = got.columns
    rel = duck.sql(oracle_queries()[name])
    want = Counter(tuple(norm(v) for v in row) for row in rel.select(*[f'"{c}"' for c in cols]).fetchall())
    have = Counter(tuple(norm(v) for v in row) for row in got.collect())
    assert have == want
