"""Physical-plan properties: no Python in the feature path, pruned scans, no single-task windows on data."""

from __future__ import annotations

import os

from lendwatch.functions.features import build_model_features
from lendwatch.plans import evaluation
from lendwatch.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_path_stays_in_the_jvm(spark, data_root):
    apps = read_table(spark, os.path.join(data_root, "sf0.01"), "applications")
    plan = _plan(build_model_features(apps))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Exchange" not in plan


def test_evaluation_scan_is_pruned_and_pushed(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    pairs = evaluation.matured_pairs(read_table(spark, data_dir, "prediction_logs"), read_table(spark, data_dir, "ground_truth_labels"))
    plan = _plan(pairs)
    assert "PushedFilters: [IsNotNull(status_code), EqualTo(status_code,200)" in plan
    assert "input_data" not in plan.split("ReadSchema")[1] if "ReadSchema" in plan else True


def test_flagship_windows_are_partitioned(spark, data_root):
    df = evaluation.evaluate_pairs(evaluation._pairs(spark, os.path.join(data_root, "sf0.01")))
    plan = _plan(df)
    assert "SinglePartition" not in plan
