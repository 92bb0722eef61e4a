"""Scoring of raw requests (payloads or client ids), audit logging, oversampling, and external models.

A request batch becomes two feature frames (client lookups joined to the
client store, and payload features parsed from JSON), scored together by
one model; bad requests become error rows and never stop the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.functions.features import build_model_features
from lendwatch.operators.models import ID, DefaultModel
from lendwatch.operators.sampling import spread
from lendwatch.operators.smote import oversample
from lendwatch.session import prepare
from lendwatch.sources.requests import request_checks
from lendwatch.sources.stores import append_new, content_key, new_run_id, store_path, write_run
from lendwatch.sources.tables import SCHEMAS, read_table

_MODELS: dict[tuple[str, str, str], DefaultModel] = {}
MODEL_NAME, MODEL_VERSION = "credit_default_logreg", "1.0.0"

ERROR_TEXT = {
    "bad_json": "body is not a JSON object",
    "unknown_key": "body has a top-level key other than SK_ID_CURR and features",
    "features_not_object": "features is missing or not a JSON object",
    "empty_features": "features is empty",
    "missing_client": "no payload and no client id",
    "unknown_client": "client id is not in the client store",
}


def default_model_for(spark: SparkSession, data_dir: str) -> DefaultModel:
    """The default model trained on all labelled applications of ``data_dir``, fitted once per session and content.

    Request scoring needs no held-out part, so every labelled row trains it.
    """
    from lendwatch.operators.models import train_default
    from lendwatch.plans.modeling import labelled

    rows = labelled(read_table(spark, data_dir, "applications"))
    key = (spark.sparkContext.applicationId, data_dir, content_key(rows))
    if key not in _MODELS:
        _MODELS[key] = train_default(spread(rows), "logistic", served=True)
    return _MODELS[key]


def first_requests(requests: DataFrame) -> DataFrame:
    """One row per non-null request id: the earliest received, then the smallest payload (retries repeat rows)."""
    w = Window.partitionBy("request_id").orderBy(F.col("received_at").asc(), F.col("payload").asc_nulls_first())
    return (
        requests.where(F.col("request_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def request_features(rows: DataFrame, keys=("request_id",)) -> DataFrame:
    """Typed application columns of each request: those of its body (absent or bad values are null), or without a body
    those of the client's application, which ``rows`` holds under their own names."""
    fields = [f for f in SCHEMAS["applications"].fields if f.name not in (ID, "TARGET")]
    cols = []
    for f in fields:
        v = F.element_at("_sent", F.lit(f.name))
        if f.dataType.simpleString() != "string":
            v = v.try_cast("double").cast(f.dataType)
        cols.append(F.when(F.col("payload").isNull(), F.col(f.name)).otherwise(v).alias(f.name))
    sent = F.from_json(F.get_json_object("payload", "$.features"), "map<string,string>")
    return rows.withColumn("_sent", sent).select(*keys, *cols)


def client_inputs(apps: DataFrame) -> F.Column:
    """A client's stored application as JSON text, with its gaps as JSON nulls."""
    return F.to_json(F.struct(*[c for c in apps.columns if c not in (ID, "TARGET")]), {"ignoreNullFields": "false"})


def score_request_batch(requests: DataFrame, apps: DataFrame, model: DefaultModel) -> tuple[DataFrame, DataFrame]:
    """(features, results) of a request batch; results hold one row per distinct request id.

    ``input_data`` holds what was scored as a JSON object: the body's features,
    also those of an invalid body, or else the client's stored application.
    """
    c = request_checks("payload")
    rows = first_requests(requests).select(
        "request_id",
        "received_at",
        "payload",
        F.coalesce(c["payload_client_id"], F.col("client_id")).alias("client_id"),
        c["error"].alias("_body_error"),
        F.when(c["feature_keys"].isNotNull(), F.get_json_object("payload", "$.features")).alias("_features"),
    )
    # packed files say little about the size of the client store in memory: the join deals both sides out by client
    known = apps.drop("TARGET").withColumnRenamed(ID, "client_id").withColumn("_known", F.lit(True))
    rows = rows.join(known.hint("merge"), "client_id", "left")
    error = F.when(F.col("payload").isNotNull(), F.col("_body_error")).otherwise(
        F.when(F.col("client_id").isNull(), F.lit("missing_client")).when(F.col("_known").isNull(), F.lit("unknown_client"))
    )
    inputs = F.when(F.col("payload").isNotNull(), F.col("_features")).when(F.col("_known"), client_inputs(apps))
    rows = rows.withColumns({"_error": error, "input_data": F.coalesce(inputs, F.lit("{}"))})
    keys = ["request_id", "client_id", "received_at", "input_data"]
    every = request_features(rows, (*keys, "_error"))
    scored = model.decide(model.score(every, keep=(*keys, "_error")))
    texts = F.create_map(*[x for k, v in ERROR_TEXT.items() for x in (F.lit(k), F.lit(f"{k}: {v}"))])
    ok = F.col("_error").isNull()
    results = scored.select(
        *keys,
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.element_at(texts, F.col("_error")).alias("error_message"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("score", "prediction", "threshold_used")],
    )
    return every.where(ok).drop("_error"), results


def audit_rows(results: DataFrame, model_name: str = MODEL_NAME, version: str = MODEL_VERSION) -> DataFrame:
    """Scored requests as rows of the prediction log: what was sent, what was answered, and why it failed."""
    ok = F.col("status") == "ok"
    named = {"model_name": F.lit(model_name), "model_version": F.lit(version)}
    answered = ["request_id", "prediction", "score", "threshold_used"]
    answer = F.to_json(F.struct(*answered, *[c.alias(k) for k, c in named.items()]))
    refusal = F.to_json(F.struct(F.lit("error").alias("status"), F.col("error_message").alias("message")))
    return results.select(
        F.xxhash64("request_id").alias("id"),
        "request_id",
        "client_id",
        *[c.alias(k) for k, c in named.items()],
        F.coalesce("prediction", F.lit(0)).alias("prediction"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
        "threshold_used",
        "input_data",
        F.when(ok, answer).otherwise(refusal).alias("output_data"),
        F.current_timestamp().alias("prediction_timestamp"),
        F.when(ok, F.lit(200)).otherwise(F.lit(422)).alias("status_code"),
        "error_message",
    )


def log_request_results(spark: SparkSession, feats: DataFrame, results: DataFrame, model_name: str = MODEL_NAME, version: str = MODEL_VERSION) -> None:
    """Append one audit row per request (errors included) and the 98 snapshot rows of each ok request."""
    ok = results.where(F.col("status") == "ok").select("request_id", "client_id")
    append_new(spark, served_snapshots(feats, ok, model_name, version), store_path(spark, "feature_snapshots"), ["request_id", "feature_name"])
    append_new(spark, audit_rows(results, model_name, version), store_path(spark, "prediction_logs"), ["request_id"])


def served_snapshots(feats: DataFrame, ok: DataFrame, model_name: str, version: str) -> DataFrame:
    """The 98 served features of each ok request in long snapshot form."""
    from lendwatch.plans.modeling import snapshot_long

    with_id = feats.join(ok.select("request_id"), "request_id", "left_semi").withColumn(ID, F.col("client_id"))
    served = build_model_features(with_id, keep_id=True, keys=("request_id",))
    long = snapshot_long(served, F.col(ID))
    return long.select(
        "request_id",
        F.col(ID).alias("client_id"),
        F.lit(model_name).alias("model_name"),
        F.lit(version).alias("model_version"),
        "feature_name",
        "feature_value",
        "feature_type",
        F.current_timestamp().alias("snapshot_timestamp"),
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score a batch of raw requests; bad ones become error rows; results are logged."""
    prepare(spark)
    apps = read_table(spark, data_dir, "applications")
    model = default_model_for(spark, data_dir)
    feats, results = score_request_batch(read_table(spark, data_dir, "scoring_requests"), apps, model)
    run = new_run_id()
    stored = write_run(spark, results, "request_results")
    log_request_results(spark, feats, stored)
    counts = stored.agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "ok").alias("successes")).first()
    spark.createDataFrame(
        [(run, counts["requests"], counts["successes"], counts["requests"] - counts["successes"])],
        "run_id string, requests bigint, successes bigint, errors bigint",
    ).write.mode("append").parquet(store_path(spark, "request_batch_reports"))
    return stored.drop("input_data")


def write_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the incoming requests and append their complete audit rows to the prediction log.

    The log holds a request once: scoring the same requests again adds nothing.
    """
    prepare(spark)
    apps = read_table(spark, data_dir, "applications")
    _, results = score_request_batch(read_table(spark, data_dir, "scoring_requests"), apps, default_model_for(spark, data_dir))
    rows = write_run(spark, audit_rows(results), "request_audits")
    append_new(spark, rows, store_path(spark, "prediction_logs"), ["request_id"])
    return rows.drop("id")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic defaulters interpolated between each defaulter and one of its 5 nearest defaulters."""
    from lendwatch.operators.smote import SMOTE_FEATURES

    prepare(spark)
    apps = read_table(spark, data_dir, "applications")
    syn = oversample(apps, "TARGET", ID, SMOTE_FEATURES, ratio=0.5, k=5, seed=42)
    return syn.drop("synthetic_index")
