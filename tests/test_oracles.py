"""Queries agree with their expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal

import duckdb
import pytest

from bulkmerge.oracles import ORACLES
from bulkmerge.plans import jobs

TABLES = ["films", "payloads", "entry_lines", "import_runs", "notification_log", "film_edits"]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, data_root, dataset, name):
    base = f"{data_root}/{dataset}"
    got = getattr(jobs, name)(spark, base)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(ORACLES[name])
    want_cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert got.columns == want_cols
    assert _rows(got.collect()) == _rows(want)
