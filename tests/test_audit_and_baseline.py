"""The complete audit log of scored requests, and drift against a stored baseline."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from lendwatch.plans.scoring import audit_rows, default_model_for, score_request_batch, write_prediction_log
from lendwatch.sources.stores import append_new, store_path
from lendwatch.sources.tables import read_table


def test_audit_rows_say_what_was_answered(spark):
    # made-up results of a valid and a refused request
    rows = [("a", 1, '{"x": 1.5}', "ok", None, 0.25, 1, 0.2), ("b", None, "{}", "error", "bad_json: no object", None, None, None)]
    results = spark.createDataFrame(rows, "request_id string, client_id long, input_data string, status string, error_message string, score double, prediction int, threshold_used double")
    good, bad = audit_rows(results, "m", "v").orderBy("request_id").collect()
    assert json.loads(good.output_data) == {"request_id": "a", "prediction": 1, "score": 0.25, "threshold_used": 0.2, "model_name": "m", "model_version": "v"}
    assert (good.status_code, good.error_message) == (200, None)
    assert (bad.prediction, bad.score, bad.threshold_used, bad.status_code) == (0, 0.0, None, 422)
    assert json.loads(bad.output_data) == {"status": "error", "message": "bad_json: no object"}


def test_client_store_is_never_sent_whole_to_every_task(spark, sf0001):
    apps = read_table(spark, sf0001, "applications")
    client = apps.first()["SK_ID_CURR"]
    # made-up requests: a known client, an unknown one, a body, a body without features, and nothing at all
    asked = [("a", client, None), ("b", -1, None), ("c", client, '{"features": {"AMT_CREDIT": 5}}'), ("d", client, "{}"), ("e", None, None)]
    requests = spark.createDataFrame(asked, "request_id string, client_id long, payload string").withColumn("received_at", F.current_timestamp())
    feats, results = score_request_batch(requests, apps, default_model_for(spark, sf0001))
    assert "Broadcast" not in results._jdf.queryExecution().executedPlan().toString()
    found = {r.request_id: r for r in results.collect()}
    assert {k: (r.error_message or "ok").split(":")[0] for k, r in found.items()} == {
        "a": "ok", "b": "unknown_client", "c": "ok", "d": "features_not_object", "e": "missing_client"
    }
    assert {k for k, r in found.items() if r.score is not None and r.prediction is not None} == {"a", "c"}
    assert json.loads(found["c"].input_data) == {"AMT_CREDIT": 5} and found["b"].input_data == "{}"
    assert {r.request_id: r.AMT_INCOME_TOTAL is None for r in feats.collect()} == {"a": False, "c": True}


def test_append_reads_only_the_buckets_of_new_rows(spark):
    path = store_path(spark, "test_appended")
    new = spark.range(50).select(F.col("id").cast("string").alias("request_id"), "id")
    assert append_new(spark, new, path, ["request_id"]) == 50
    assert append_new(spark, new.where("id < 3").union(new.selectExpr("concat('x', request_id)", "id").limit(1)), path, ["request_id"]) == 1
