"""Helpers to compare a job's rows with its reference SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb

TABLES = ("taxi_trips", "trip_lines", "zone_rects", "task_calls")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, round(v, 6)) if isinstance(v, float) and not math.isnan(v) else (1, repr(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    rel = con.sql(sql)
    exp = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert df.columns == rel.columns
    assert len(got) == len(exp), (len(got), len(exp))
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)
