"""Comparing Spark results with checking SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["player_raw", "match_raw", "player_attributes_raw", "team_raw", "league_raw"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x.item() if isinstance(x, np.generic) else x) for x in v)
    if v is pd.NaT or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else v
    if isinstance(v, (np.integer, int)) and not isinstance(v, bool):
        return str(int(v))
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if hasattr(v, "year"):
        s = str(v)
        return s[:10] if s.endswith("00:00:00") or len(s) == 10 else s.replace(" ", "T")
    if pd.isna(v):
        return None
    return str(v)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                     atol: float = 1e-9) -> None:
    """Equal as multisets of rows: same columns, same count, values within tolerance."""
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = [[_norm(v) for v in row] for row in actual.astype(object).itertuples(index=False)]
    b = [[_norm(v) for v in row] for row in expected.astype(object).itertuples(index=False)]
    text = [i for i, c in enumerate(actual.columns)
            if not all(isinstance(r[i], float) or r[i] is None for r in a + b)]

    def sort_key(r):
        return tuple("" if r[i] is None else str(r[i]) for i in text)

    a.sort(key=sort_key)
    b.sort(key=sort_key)
    for ra, rb in zip(a, b):
        for col, x, y in zip(actual.columns, ra, rb):
            assert _close(x, y, rtol, atol), (col, ra, rb)


def _close(x, y, rtol: float, atol: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rtol, atol) for p, q in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rtol, abs_tol=atol)
    return x == y


def check_against_sql(df, con, sql: str, **tol) -> int:
    actual = df.toPandas()
    expected = con.sql(sql).df()
    assert_same_rows(actual, expected, **tol)
    return len(actual)
