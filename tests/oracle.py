"""Helpers to run DuckDB reference statements over the raw tables and compare results."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

RAW_TABLES = (
    "visit_counts",
    "unit_registry",
    "fee_schedule",
    "report_pages",
    "report_cells",
    "impact_yearly",
    "manual_fixes",
    "policy_lists",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def assert_same(spark_rows: list[tuple], duck_rows: list[tuple], tol: float = 1e-6) -> None:
    """Equal as multisets of rows, floats within a relative tolerance."""
    a = sorted(rows_of(spark_rows), key=repr)
    b = sorted(rows_of(duck_rows), key=repr)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if isinstance(u, float) or isinstance(w, float):
                assert u is not None and w is not None, (x, y)
                assert abs(u - w) <= tol * max(1.0, abs(u), abs(w)), (x, y)
            else:
                assert u == w, (x, y)
