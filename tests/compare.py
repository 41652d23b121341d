"""Compare a Spark result with a DuckDB reference result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("daily_uploads", "calendar_days", "shops", "forecast_requests", "metrics_ledger")


def duck_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else f"{v:+030.12f}")
                 for v in row)


def _dates_to_date(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = [None if pd.isna(x) else x for x in df[c]]
    return df


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= abs_ + rel * abs(b)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        da = a.date() if isinstance(a, dt.datetime) else a
        db = b.date() if isinstance(b, dt.datetime) else b
        return da == db
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, key: list[str] | None = None, rel: float = 1e-9):
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"reference lacks columns {missing}"
    assert len(spark_df) == len(duck_df), f"row counts differ: spark {len(spark_df)} vs reference {len(duck_df)}"
    a = _rows(_dates_to_date(spark_df), cols)
    b = _rows(_dates_to_date(duck_df), cols)
    if key:
        idx = [cols.index(k) for k in key]
        a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        b.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y, rel), f"column {c}: spark {x!r} vs reference {y!r}\n spark row {ra}\n ref row {rb}"
