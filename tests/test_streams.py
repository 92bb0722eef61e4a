"""Streams equal their batch twins once all input is processed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lendwatch.sources.tables import read_table
from lendwatch.streaming import jobs


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_serving_stats_stream_equals_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    streamed = jobs.stream_serving_stats(spark, data_dir)
    logs = read_table(spark, data_dir, "prediction_logs")
    batch = jobs.serving_windows(logs)
    cols = ["model_name", "model_version", "window_start", "requests", "errors"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_evaluation_stream_equals_batch(spark, data_root):
    from lendwatch.plans.evaluation import matured_pairs

    data_dir = os.path.join(data_root, "sf0.01")
    streamed = jobs.stream_evaluation(spark, data_dir)
    pairs = matured_pairs(read_table(spark, data_dir, "prediction_logs"), read_table(spark, data_dir, "ground_truth_labels"))
    pairs = pairs.where(F.col("observed_at") <= F.col("prediction_timestamp") + F.expr("INTERVAL 240 DAYS"))
    batch = jobs.daily_confusion(pairs)
    cols = ["model_name", "model_version", "day", "tp", "fp", "fn", "tn", "cost"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_restart_adds_nothing(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    folder = jobs.run_folder(spark, "restart-test")
    jobs._await(jobs.start_serving_stats(spark, data_dir, folder))
    first = spark.read.parquet(f"{folder}/windows").count()
    jobs._await(jobs.start_serving_stats(spark, data_dir, folder))
    assert spark.read.parquet(f"{folder}/windows").count() == first
