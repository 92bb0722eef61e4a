"""Request-body checks, payload snapshots, label linking and store idempotence."""

from __future__ import annotations

import json
import uuid
from lendwatch.sources.requests import parse_requests
from lendwatch.sources.stores import append_new, read_store, store_path


def test_request_checks_in_order(spark):
    # made-up request bodies, one per rule and a valid one
    bodies = [
        ("r1", '{"SK_ID_CURR": 5, "features": {"AMT_CREDIT": 1.0}}'),
        ("r2", '{"features": {"AMT_CREDIT": 1.0'),
        ("r3", '{"SK_ID_CURR": 5, "extra": 1, "features": {}}'),
        ("r4", '{"SK_ID_CURR": "5", "features": [1, 2]}'),
        ("r5", '{"features": {}}'),
        ("r6", '[1, 2]'),
        ("r7", '{"SK_ID_CURR": 5.0, "features": {"a": 1, "b": "x"}}'),
        ("r8", '{"features": "{\\"a\\": 1}"}'),
    ]
    df = spark.createDataFrame([(r, None, b, None) for r, b in bodies], "request_id string, client_id bigint, payload string, received_at timestamp")
    got = {r.request_id: r for r in parse_requests(df).collect()}
    assert (got["r1"].error, got["r1"].payload_client_id, got["r1"].n_features) == (None, 5, 1)
    assert got["r2"].error == "bad_json" and got["r6"].error == "bad_json"
    assert got["r3"].error == "unknown_key" and got["r3"].n_features == 0
    assert got["r4"].error == "features_not_object" and got["r4"].payload_client_id is None
    assert got["r5"].error == "empty_features"
    assert got["r7"].error is None and got["r7"].payload_client_id is None and got["r7"].n_features == 2
    assert got["r8"].error == "features_not_object" and got["r8"].n_features is None


def test_append_new_is_idempotent(spark):
    path = store_path(spark, f"test_alerts_idempotence/{uuid.uuid4().hex}")
    df = spark.createDataFrame([(1, "x"), (2, "y")], "metric_id bigint, v string")
    first = append_new(spark, df, path, ["metric_id"])
    again = append_new(spark, df, path, ["metric_id"])
    assert again == 0 and read_store(spark, path).count() == first
