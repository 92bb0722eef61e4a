"""Current state from logs and stores: model registry, alerts, evaluations and labels (all made up)."""

from __future__ import annotations

from pyspark.sql import functions as F

from lendwatch.plans.alerts import replay_alert_actions, replay_registrations
from lendwatch.plans.evaluation import valid_evaluations


def test_registry_replays_the_log(spark):
    # made-up registrations: v2 is activated over v1 at the same time but with a greater id; v1 is then archived
    # while still called active; 8 is a copy of 3; 9 names no known stage; model n ends with no active version
    rows = [
        (2, "m", "v2", "production", True, "2024-03-01", ["a", "b"]),
        (1, "m", "v1", "production", True, "2024-03-01", ["a"]),
        (3, "m", "v3", "dev", False, "2024-04-01", []),
        (3, "m", "v3", "dev", False, "2024-04-01", []),
        (9, "m", "v1", "Production", True, "2024-05-01", None),
        (5, "n", "v1", "production", True, "2024-01-01", None),
        (6, "n", "v1", "archived", False, "2024-02-01", None),
    ]
    schema = "id long, model_name string, model_version string, stage string, is_active boolean, at string, feature_list array<string>"
    log = spark.createDataFrame(rows, schema).select(
        "*", F.to_timestamp("at").alias("registered_at"), F.lit(None).cast("timestamp").alias("deployed_at"), F.lit("r").alias("run_id"), F.lit("t").alias("training_data_version")
    )
    state = {(r.model_name, r.model_version): r for r in replay_registrations(log).collect()}
    assert {k for k, r in state.items() if r.is_active} == {("m", "v2")}
    assert len(state) == 4 and state["m", "v2"].feature_list == ["a", "b"]
    last = state["n", "v1"]
    assert (last.stage, str(last.created_at)[:10], str(last.updated_at)[:10]) == ("archived", "2024-01-01", "2024-02-01")


def test_alert_actions(spark):
    alerts = spark.range(1, 6).select("id", *[F.lit("x").alias(c) for c in ("alert_type", "severity", "model_name", "model_version")], F.lit(None).cast("timestamp").alias("created_at"))
    # made-up actions: 1 acknowledged twice; 2 resolved, acknowledged after that, and resolved again; 3 acknowledged and
    # resolved at one time, in order of id; 4 has an unknown action; 5 none; the last row is a copy
    rows = [
        (1, 1, "acknowledge", "2024-01-02"),
        (2, 1, "acknowledge", "2024-01-03"),
        (3, 2, "resolve", "2024-01-02"),
        (4, 2, "acknowledge", "2024-01-05"),
        (5, 2, "resolve", "2024-01-06"),
        (7, 3, "resolve", "2024-01-04"),
        (6, 3, "acknowledge", "2024-01-04"),
        (8, 4, "close", "2024-01-04"),
        (9, 77, "resolve", "2024-01-04"),
        (2, 1, "acknowledge", "2024-01-03"),
    ]
    actions = spark.createDataFrame(rows, "id long, alert_id long, action string, at string").withColumn("acted_at", F.to_timestamp("at"))
    day = lambda t: t and str(t)[:10]
    found = {r.alert_id: (r.status, day(r.acknowledged_at), day(r.resolved_at)) for r in replay_alert_actions(alerts, actions).collect()}
    assert found == {
        1: ("acknowledged", "2024-01-03", None),
        2: ("resolved", "2024-01-02", "2024-01-06"),
        3: ("resolved", "2024-01-04", "2024-01-04"),
        4: ("open", None, None),
        5: ("open", None, None),
    }


def test_one_valid_run_per_evaluation(spark):
    # made-up runs: 2 and 3 repeat evaluation 1 (an open window equals another open one), 4 has a closed window
    rows = [(1, None, 0.5, "2024-01-01"), (2, None, 0.6, "2024-01-02"), (3, None, None, "2024-01-02"), (4, "2024-01-01", 0.7, "2024-01-01")]
    runs = spark.createDataFrame(rows, "id long, start string, roc_auc double, at string").select(
        "id", *[F.lit("m").alias(c) for c in ("model_name", "model_version", "dataset_name")], F.to_timestamp("start").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"), "roc_auc", F.to_timestamp("at").alias("computed_at"),
    )
    assert sorted((r.id, r.roc_auc, r.is_latest) for r in valid_evaluations(runs).collect()) == [(3, None, True), (4, 0.7, False)]


def test_pair_labels_falls_back_to_client_ids(spark):
    import pytest

    from lendwatch.plans.evaluation import pair_labels

    logs = spark.createDataFrame(
        [("a", 1, "m", "v", 0.4, 0, 0.5, 10.0, None), ("b", 2, "m", "v", 0.9, 1, 0.5, 12.0, None), ("c", None, "m", "v", 0.1, 0, 0.5, 9.0, None)],
        "request_id string, client_id bigint, model_name string, model_version string, score double, prediction int, "
        "threshold_used double, latency_ms double, prediction_timestamp timestamp",
    )
    # made-up client-level labels: no request ids, one null client, one null label
    labels = spark.createDataFrame(
        [(10, None, 1, 1), (11, None, 2, 0), (12, None, 2, 1), (13, None, None, 1), (14, None, 1, None)],
        "id bigint, request_id string, client_id bigint, true_label int",
    )
    got = sorted((r.request_id, r.label_id) for r in pair_labels(logs, labels).collect())
    assert got == [("a", 10), ("b", 11), ("b", 12)]
    with pytest.raises(ValueError):
        pair_labels(logs, labels.where("client_id = 99"))
