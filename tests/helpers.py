"""Test helpers: run reference SQL in DuckDB and compare rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["risk_summary_raw", "pnl_portfolio", "deal_pnl", "physical_exposure", "feed_files", "portfolio_attributes",
          "counterparties", "curve_map", "unit_conversions", "limit_parameters", "bench_allow"]


def duck_rows(sf_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{round(v, 3):.3f}" if isinstance(v, float) else str(v)) for v in row)


def _same(a, b) -> bool:
    numeric = (int, float)
    if isinstance(a, numeric) and isinstance(b, numeric) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, sql_rows, ordered: bool = False) -> None:
    s = [tuple(_norm(v) for v in r) for r in spark_rows]
    d = [tuple(_norm(v) for v in r) for r in sql_rows]
    assert len(s) == len(d), f"{len(s)} rows from Spark, {len(d)} from SQL"
    if not ordered:
        s, d = sorted(s, key=_key), sorted(d, key=_key)
    for i, (a, b) in enumerate(zip(s, d)):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
