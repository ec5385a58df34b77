"""Comparison helpers: Spark results against DuckDB SQL or expected rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

INPUT_TABLES = ("emission_records", "country_income", "gdp_by_year", "population_by_year", "admin_boundaries")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``folder``."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((0 if v is None else 2, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def same_rows(left, right) -> tuple[bool, str]:
    """Order-insensitive multiset comparison with a float tolerance."""
    a = sorted([tuple(_norm(v) for v in r) for r in left], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in right], key=_sort_key)
    if len(a) != len(b):
        return False, f"{len(a)} rows against {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"row {i}: {x} against {y}"
    return True, ""


def assert_matches_sql(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    ok, why = same_rows([tuple(r) for r in df.collect()], rel.fetchall())
    assert ok, why
