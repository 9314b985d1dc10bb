"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["invoice_lines", "invoice_typed", "ltv_requests", "playbook_actions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _as_timestamps(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
        elif out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and hasattr(sample.iloc[0], "year") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out


def _ordered(df: pd.DataFrame) -> pd.DataFrame:
    tmp = df.copy()
    keys = []
    for i, c in enumerate(df.columns):
        k = f"__k{i}"
        if pd.api.types.is_numeric_dtype(df[c]) and not pd.api.types.is_bool_dtype(df[c]):
            tmp[k] = pd.to_numeric(df[c]).astype(float).round(6)
        else:
            tmp[k] = df[c].astype(str)
        keys.append(k)
    return tmp.sort_values(keys, na_position="first").drop(columns=keys).reset_index(drop=True)


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _plain(v):
    return int(v) if isinstance(v, (bool, np.bool_, np.integer)) else v


def differences(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> list[str]:
    """Human-readable differences; empty when the frames agree."""
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} != {list(want.columns)}"]
    if len(got) != len(want):
        return [f"rows {len(got)} != {len(want)}"]
    a, b = _ordered(_as_timestamps(got)), _ordered(_as_timestamps(want))
    problems = []
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=rel, atol=1e-9) | (np.isnan(xv) & np.isnan(yv))
            if not ok.all():
                i = int(np.argmin(ok))
                problems.append(f"{c}: {xv[i]} != {yv[i]}")
        else:
            xs = [None if _missing(v) else v for v in x.astype(object).tolist()]
            ys = [None if _missing(v) else v for v in y.astype(object).tolist()]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if _plain(p) != _plain(q)]
            if bad:
                problems.append(f"{c}: {xs[bad[0]]!r} != {ys[bad[0]]!r}")
    return problems
