"""Helpers to compare a job's result with an SQL statement run by DuckDB.

The SQL statements beside the jobs state what a job returns over the
stored tables; DuckDB runs them over the same Parquet files, registered as
views under their table names.  Results are compared as sorted frames with
floating values rounded to a relative precision.
"""

from __future__ import annotations

import datetime
import glob
import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_views(folder: str):
    """A DuckDB connection with every table of `folder` as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_column(col: pd.Series, digits: int) -> pd.Series:
    """Vectorized normalization: floats to `digits` significant digits,
    timestamps and dates to naive UTC, missing values to None."""
    if isinstance(col.dtype, pd.api.extensions.ExtensionDtype) and pd.api.types.is_numeric_dtype(col):
        col = col.astype("float64")
    elif pd.api.types.is_integer_dtype(col):
        col = col.astype("float64")
    if pd.api.types.is_float_dtype(col):
        vals = col.astype("float64")
        finite = np.isfinite(vals) & (vals != 0)
        mag = np.zeros(len(vals))
        mag[finite] = np.floor(np.log10(np.abs(vals[finite])))
        scale = np.power(10.0, digits - 1 - mag)
        rounded = np.where(finite, np.round(vals * scale) / scale, vals)
        out = pd.Series(rounded, index=col.index).astype(object)
        return out.where(~np.isnan(vals), None)
    obj = col.astype(object)

    def one(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        if v is pd.NaT:
            return None
        if isinstance(v, float):
            if math.isinf(v) or v == 0:
                return v
            return float(f"{v:.{digits}g}")
        if isinstance(v, datetime.datetime):
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.to_datetime64()
        if isinstance(v, datetime.date):
            return pd.Timestamp(v).to_datetime64()
        if isinstance(v, (np.integer,)):
            return int(v)
        if isinstance(v, (np.floating,)):
            return one(float(v))
        if isinstance(v, (list, tuple, np.ndarray)):
            return repr([one(x) for x in v])
        if isinstance(v, dict):
            return repr(sorted((k, one(x)) for k, x in v.items()))
        return v
    return obj.map(one)


def normalize_frame(df: pd.DataFrame, digits: int = 9) -> pd.DataFrame:
    out = pd.DataFrame({c: _norm_column(df[c], digits) for c in df.columns})
    keys = pd.DataFrame({c: out[c].astype(str) for c in out.columns})
    order = keys.sort_values(by=list(keys.columns), kind="mergesort").index
    return out.loc[order].reset_index(drop=True)


def spark_frame(df: DataFrame) -> pd.DataFrame:
    pdf = df.toPandas()
    for col in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[col]):
            pdf[col] = pdf[col].astype(object).map(lambda v: None if pd.isna(v) else pd.Timestamp(v))
    return pdf


def sql_frame(con, sql: str) -> pd.DataFrame:
    pdf = con.execute(sql).df()
    for col in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[col]):
            pdf[col] = pdf[col].astype(object).map(lambda v: None if pd.isna(v) else pd.Timestamp(v))
    return pdf


def diff_frames(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 9) -> str | None:
    """None when equal after normalization, else a short description."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = normalize_frame(actual, digits)
    e = normalize_frame(expected, digits)
    for c in a.columns:
        same = (a[c].astype(str) == e[c].astype(str)).to_numpy()
        bad = list(np.flatnonzero(~same))
        if bad:
            i = bad[0]
            return f"column {c} differs in {len(bad)} rows; first {i}: {list(a.iloc[i])} vs {list(e.iloc[i])}"
    return None
