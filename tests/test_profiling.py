"""Profiling jobs against brute force on rows built here (nulls, repeats, equal columns)."""

from __future__ import annotations

import os

import pandas as pd

from lendwatch.plans import profiling
from lendwatch.sources.tables import read_table


def test_duplicate_columns_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.column_name: r.duplicate_of for r in profiling.duplicate_columns(spark, data_dir).collect()}
    apps = read_table(spark, data_dir, "applications").toPandas()
    nums = [c for c in apps.columns if c not in ("SK_ID_CURR", "TARGET") and pd.api.types.is_numeric_dtype(apps[c])]
    want = {}
    for i, c in enumerate(nums):
        for e in nums[:i]:
            a, b = apps[c].astype(float), apps[e].astype(float)
            if ((a == b) | (a.isna() & b.isna())).all():
                want[c] = e
                break
    assert got == want


def test_column_profiles_exact_and_approximate(spark):
    rows = [(i, None if i % 3 == 0 else f"v{i % 7}", float(i % 50)) for i in range(400)]
    df = spark.createDataFrame(rows, "k bigint, s string, x double")
    exact = {r.column_name: r for r in profiling.profile_columns(df).collect()}
    approx = {r.column_name: r for r in profiling.profile_columns(df, approximate=True).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "s", "x"])
    for c in ("k", "s", "x"):
        assert exact[c].null_count == int(pdf[c].isna().sum())
        assert exact[c].distinct_count == int(pdf[c].nunique())
        assert approx[c].distinct_count == int(pdf[c].nunique())
    assert exact["s"].data_type == "string" and exact["k"].data_type == "bigint"


def test_approx_percentiles_rank_error(spark, data_root):
    import numpy as np

    from lendwatch.plans.reports import approx_serving_percentiles

    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        logs = read_table(spark, data_dir, "prediction_logs").toPandas()
        for r in approx_serving_percentiles(spark, data_dir).collect():
            vals = np.sort(logs[(logs.model_name == r.model_name) & (logs.model_version == r.model_version)].latency_ms.dropna().to_numpy())
            assert r.n == len(vals)
            for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
                assert v in set(vals)
                lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
                assert min(abs(k / len(vals) - q) for k in range(lo, hi + 1)) <= 0.01 + 1.0 / len(vals)
