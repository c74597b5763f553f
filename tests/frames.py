"""Compare a Spark result with expected rows (pandas), with a float tolerance and NULL = NULL."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "vibration_rows", "board_power", "host_power", "energy_log", "sensor_feed", "power_logs",
    "checkpoints", "model_requests", "inference_runs", "baseline_requests",
    "metered_power", "metered_runs", "metered_starts", "field_power",
)


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB over the tables of ``sf_dir`` registered as views by name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ma.MaskedArray):
        return [None if m else _norm(x) for x, m in zip(v.data, np.ma.getmaskarray(v))]
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return np.datetime64(v, "us")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return np.datetime64(v.to_datetime64(), "us")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        return np.datetime64(pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_datetime64(), "us")
    if isinstance(v, datetime.datetime):
        return np.datetime64(v, "us")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    if isinstance(v, np.generic):
        return v.item()
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, np.datetime64) or isinstance(b, np.datetime64):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return str(a) == str(b) if not isinstance(a, type(b)) else a == b


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None, rel: float = 1e-9, abs_: float = 1e-9):
    """Same columns, same number of rows, and equal rows after sorting by ``keys`` (all columns if None)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if len(actual) == 0:
        return
    keys = keys or list(actual.columns)

    def sort_key(frame):
        return frame.assign(**{f"_k{i}": frame[k].map(lambda v: repr(_norm(v))) for i, k in enumerate(keys)}).sort_values(
            [f"_k{i}" for i in range(len(keys))]
        )

    a = sort_key(actual).reset_index(drop=True)
    e = sort_key(expected).reset_index(drop=True)
    for col in actual.columns:
        for i in range(len(a)):
            assert _close(a.at[i, col], e.at[i, col], rel, abs_), (col, i, {k: a.at[i, k] for k in keys}, a.at[i, col], e.at[i, col])
