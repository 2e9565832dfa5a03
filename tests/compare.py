"""Comparison of Spark results with DuckDB reference results as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("period_feed", "daily_feed", "feed_deliveries", "quarter_actuals", "daily_deliveries", "cadence_backfills")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    """Run ``sql`` and return a pandas frame with dates as ``datetime.date`` objects."""
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(frame)))
    for col in frame.columns:
        s = frame[col].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = s.dt.strftime("%Y-%m-%d %H:%M:%S.%f").str[:23].where(s.notna(), None)
        elif pd.api.types.is_float_dtype(s):
            out[col] = s.astype(float)
        elif pd.api.types.is_bool_dtype(s):
            out[col] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s):
            out[col] = s.astype("Int64").astype(object).where(s.notna(), None)
        else:
            out[col] = s.map(_scalar)
    return out


def _scalar(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        if hasattr(v, "hour"):
            return pd.Timestamp(v).tz_localize(None).strftime("%Y-%m-%d %H:%M:%S.%f")[:23] if pd.Timestamp(v).tzinfo is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None).strftime("%Y-%m-%d %H:%M:%S.%f")[:23]
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_scalar(x) for x in v)
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def _key_column(series: pd.Series, is_float: bool) -> pd.Series:
    if is_float:
        values = pd.to_numeric(series, errors="coerce").astype(float)
        # amounts like 10.5 lie on a border of rounding, where the last bit would decide; move them off it
        text = values.map(lambda v: "" if v is None or math.isnan(v) else f"{v * 1.0000003:.6g}")
    else:
        text = series.map(lambda v: "" if v is None else repr(v))
    nulls = series.isna() if is_float else series.map(lambda v: v is None)
    return np.where(nulls, "0", "1") + text


def assert_same_rows(spark_df, duck_frame: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6):
    """Assert the Spark DataFrame and the DuckDB frame hold the same rows and columns.

    Rows are compared as multisets; doubles within a relative tolerance, nulls and NaN
    as equal to each other.
    """
    left = _normal(spark_df.toPandas())
    right = _normal(duck_frame)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    if len(left) == 0:
        return
    float_cols = {
        c for c in left.columns if pd.api.types.is_float_dtype(left[c]) or pd.api.types.is_float_dtype(right[c])
    }
    cols = [c for c in left.columns if c not in float_cols] + sorted(float_cols)

    def ordered(frame):
        keys = pd.DataFrame({c: _key_column(frame[c], c in float_cols) for c in cols})
        order = np.lexsort([keys[c].to_numpy() for c in reversed(cols)])
        return frame.iloc[order].reset_index(drop=True)

    a, b = ordered(left), ordered(right)
    for c in cols:
        if c in float_cols:
            x = pd.to_numeric(a[c], errors="coerce").astype(float).to_numpy()
            y = pd.to_numeric(b[c], errors="coerce").astype(float).to_numpy()
            both_null = np.isnan(x) & np.isnan(y)
            close = np.isclose(x, y, rtol=rel, atol=abs_tol) | both_null | (x == y)
        else:
            close = np.array([u == v for u, v in zip(a[c], b[c])])
        if not close.all():
            i = int(np.argmin(close))
            raise AssertionError(
                f"{int((~close).sum())} rows differ in {c}; first:\n spark     {a.iloc[i].to_dict()}\n"
                f" reference {b.iloc[i].to_dict()}"
            )
