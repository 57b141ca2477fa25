"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("set TimeZone='UTC'")
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"create view {name[:-8]} as select * from read_parquet('{os.path.join(data_dir, name)}')")
    return con


def _cell(v, digits: int | None = None) -> str:
    if v is None or v is pd.NaT:
        return "None"
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return str(pd.Timestamp(v))
    try:
        if pd.isna(v):
            return "None"
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float) or hasattr(v, "is_integer"):
        try:
            f = float(v)
        except (TypeError, ValueError):
            return str(v)
        return str(int(f)) if f.is_integer() else repr(f if digits is None else round(f, digits))
    return str(v)


def canonical(df: pd.DataFrame, sort: bool = True) -> pd.DataFrame:
    """Every value as text: numbers exactly, averages (``avg_...``) to six decimals as their sums may be rounded."""
    out = df.astype(object)
    for name in out.columns:
        digits = 6 if str(name).startswith("avg_") else None
        out[name] = [_cell(value, digits) for value in out[name]]
    return out.sort_values(list(out.columns)).reset_index(drop=True) if sort else out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    assert list(got.columns) == list(want.columns)
    g, w = (Counter(canonical(df, sort=False).itertuples(index=False, name=None)) for df in (got, want))
    assert g == w, f"unexpected: {list((g - w).items())[:5]}; missing: {list((w - g).items())[:5]}"
