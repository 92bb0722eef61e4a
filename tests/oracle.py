"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "applications", "bureau", "bureau_balance", "previous_application", "installments_payments",
    "pos_cash_balance", "credit_card_balance", "scoring_requests", "prediction_logs", "ground_truth_labels",
    "feature_snapshots", "drift_metrics", "evaluation_metrics", "registrations", "alerts", "alert_actions",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_numeric_dtype(df[c]) and not pd.api.types.is_bool_dtype(df[c]):
            df[c] = df[c].astype("float64")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
            if df[c].map(lambda v: isinstance(v, date)).any():
                df[c] = pd.to_datetime(df[c])
    return df


def _plain(v):
    return None if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and np.isnan(v)) else v


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-6) -> None:
    cols = list(want.columns)
    assert set(cols) <= set(got.columns), f"missing columns {set(cols) - set(got.columns)}"
    got = _norm(got[cols])
    want = _norm(want)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    def key(d):
        return d.astype(str).agg("|".join, axis=1)

    got = got.iloc[np.argsort(key(got).values, kind="stable")].reset_index(drop=True)
    want = want.iloc[np.argsort(key(want).values, kind="stable")].reset_index(drop=True)
    for c in cols:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b) and not pd.api.types.is_bool_dtype(a):
            assert np.allclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-9, equal_nan=True), c
        else:
            assert [_plain(v) for v in a] == [_plain(v) for v in b], c
