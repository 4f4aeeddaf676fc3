"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _norm(s: pd.Series) -> pd.Series:
    if s.dtype.kind == "M":
        return s.dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(s.notna(), None)
    if s.dtype == object:
        non_null = s.dropna()
        if len(non_null) and hasattr(non_null.iloc[0], "isoformat") and not isinstance(non_null.iloc[0], str):
            return pd.to_datetime(s).dt.strftime("%Y-%m-%d %H:%M:%S.%f").where(s.notna(), None)
        if len(non_null) and isinstance(non_null.iloc[0], (list, np.ndarray, dict)):
            return s.map(lambda v: None if v is None else repr(_plain(v)))
    return s


def _plain(v):
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _plain(x) for k, x in v.asDict().items()}
    return v


def _close(a, b, rtol, atol) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (int, float, np.integer, np.floating)) and isinstance(b, (int, float, np.integer, np.floating)):
        return abs(float(a) - float(b)) <= atol + rtol * max(abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                     rtol: float = 1e-7, atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), f"columns {list(actual.columns)} != {list(expected.columns)}"
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = actual.apply(_norm).astype(object).where(actual.notna(), None)
    e = expected.apply(_norm).astype(object).where(expected.notna(), None)
    sort_cols = key or list(a.columns)

    def sort(df):
        k = df[sort_cols].map(lambda v: (0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v))
        order = sorted(range(len(df)), key=lambda i: tuple(k.iloc[i]))
        return df.iloc[order].reset_index(drop=True)
    a, e = sort(a), sort(e)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            assert _close(x, y, rtol, atol), f"column {c} row {i}: {x!r} != {y!r}\n{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}"


def assert_matches_sql(df, sql: str, data_dir: str, key: list[str] | None = None, **tol) -> None:
    assert_same_rows(df.toPandas(), duck_frame(sql, data_dir), key, **tol)
