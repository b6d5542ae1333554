"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in sorted(os.listdir(tables_dir)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (1, "nan")
        return (1, round(value, 9) + 0.0)
    if isinstance(value, decimal.Decimal):
        return (1, round(float(value), 9) + 0.0)
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, int):
        return (1, float(value))
    if isinstance(value, (list, tuple)):
        return (2, tuple(_norm(v) for v in value))
    if isinstance(value, datetime.datetime):
        return (3, value.replace(tzinfo=None).isoformat())
    if isinstance(value, datetime.date):
        return (3, value.isoformat())
    return (4, str(value))


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duck(tables_dir)
    try:
        return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    got = spark_rows(df)
    want = duck_rows(tables_dir, sql)
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
    return len(got)
