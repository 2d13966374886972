"""Comparing a query's rows with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from importlib import resources

import duckdb

TABLES = (
    "policies policy_changes policy_covers policy_fact refresh_queue refresh_requests hwm_control "
    "dependency_log policyholders policy_applications products fx_rates"
).split()


def sql_file(package: str, name: str) -> str:
    return resources.files(package).joinpath(name).read_text()


def duckdb_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, base_dir: str, sql: str):
    """The DataFrame holds exactly the rows the SQL returns, in any order."""
    cols, expected = duckdb_rows(base_dir, sql)
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    a, b = normalize(got), normalize(expected)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; missing {missing}; unexpected {extra}"
        )
