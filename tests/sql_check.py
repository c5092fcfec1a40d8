"""Compare a Spark job's result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo else v
    return v


def _key_frame(df: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    out = df.copy()
    for k in key:
        if pd.api.types.is_datetime64_any_dtype(out[k]):
            col = out[k]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[k] = col.astype("datetime64[us]")
        elif out[k].dtype == object and len(out) and hasattr(out[k].iloc[0], "isoformat"):
            out[k] = pd.to_datetime(out[k]).astype("datetime64[us]")
    return out.set_index(key).sort_index()


def compare_frames(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, key: list[str], rel: float = 1e-7) -> list[str]:
    """Differences between two results aligned on ``key`` (numbers within ``rel``)."""
    a, b = _key_frame(spark_pdf, key), _key_frame(sql_pdf, key)
    problems = []
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)}, sql {len(b)}"]
    if not a.index.equals(b.index):
        missing = b.index.difference(a.index)[:3].tolist()
        extra = a.index.difference(b.index)[:3].tolist()
        return [f"keys differ: missing {missing}, extra {extra}"]
    for col in a.columns:
        if col not in b.columns:
            problems.append(f"{col} missing from sql result")
            continue
        x, y = a[col], b[col]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.to_numpy(dtype=float), y.to_numpy(dtype=float)
            bad = ~((np.isnan(xv) & np.isnan(yv)) | np.isclose(xv, yv, rtol=rel, atol=1e-9))
        elif pd.api.types.is_datetime64_any_dtype(x) or pd.api.types.is_datetime64_any_dtype(y):
            xs = pd.to_datetime(x, utc=True)
            ys = pd.to_datetime(y, utc=True)
            bad = ~((xs.isna() & ys.isna()) | (xs == ys)).to_numpy()
        else:
            xs = [_norm(v) if v is not None and not (isinstance(v, float) and np.isnan(v)) else None for v in x]
            ys = [_norm(v) if v is not None and not (isinstance(v, float) and np.isnan(v)) else None for v in y]
            bad = np.array([p != q for p, q in zip(xs, ys)])
        if bad.any():
            i = int(np.argmax(bad))
            problems.append(f"{col}: {int(bad.sum())} rows differ, first at {a.index[i]}: {x.iloc[i]!r} vs {y.iloc[i]!r}")
    return problems
