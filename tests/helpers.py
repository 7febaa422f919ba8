"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb

FEED_TABLES = ("txn_rows", "txn_csv_lines", "txn_messages", "stored_txns", "txn_upserts")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0.0:
            return ("zero", math.copysign(1.0, v))
        return round(v, digits)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, repr(x)) for x in row)


def rows_of(df, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    rows = sorted((tuple(_norm(x, digits) for x in r) for r in rel.fetchall()), key=_sort_key)
    return rel.columns, rows


def assert_same(df, con, sql: str, digits: int = 6) -> None:
    cols, expected = sql_rows(con, sql, digits)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of(df, digits)
    assert len(got) == len(expected)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:3]
        extra = [r for r in got if r not in set(expected)][:3]
        raise AssertionError(f"results differ; missing {missing}; extra {extra}")
