"""Monitoring reports over the prediction log and the drift-metric store.

Reports are computed on whole filtered tables, never on a fetched page.
Every report is one or two grouped aggregates; top-k pages use
``orderBy().limit()`` (a per-partition top-k, then a merge) with a unique
tie-breaker so pages are stable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.functions.common import count_when, is_error_row, ratio0
from lendwatch.operators.ordered import exact_percentiles_of
from lendwatch.session import prepare
from lendwatch.sources.tables import read_table

VERSION = ["model_name", "model_version"]
DATASET_ROW = "__dataset__"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def serving_stats_of(logs: DataFrame, group_cols=VERSION) -> DataFrame:
    """Latency distribution, score level, error share and decision counts per group."""
    err = is_error_row()
    ok = ~err
    base = logs.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("latency_ms").alias("latency_mean"),
        F.min("latency_ms").alias("latency_min"),
        F.max("latency_ms").alias("latency_max"),
        F.sum("latency_ms").alias("latency_sum"),
        F.avg("inference_latency_ms").alias("inference_mean"),
        F.avg(F.when(ok, F.col("score"))).alias("mean_score"),
        count_when(err).alias("_errors"),
        count_when(ok & (F.col("prediction") == 0)).alias("accepted"),
        count_when(ok & (F.col("prediction") == 1)).alias("refused"),
    )
    pct = exact_percentiles_of(
        logs,
        group_cols,
        {
            "latency_median": ("latency_ms", 0.5),
            "latency_p95": ("latency_ms", 0.95),
            "latency_p99": ("latency_ms", 0.99),
            "inference_p95": ("inference_latency_ms", 0.95),
        },
    )
    out = base.join(pct, list(group_cols), "left")
    return out.select(
        *group_cols,
        "requests",
        "latency_mean",
        "latency_min",
        "latency_max",
        "latency_median",
        "latency_p95",
        "latency_p99",
        "latency_sum",
        "inference_mean",
        "inference_p95",
        "mean_score",
        (100.0 * F.col("_errors") / F.col("requests")).alias("error_pct"),
        "accepted",
        "refused",
    )


def serving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving latency, score level, errors and decisions per model version."""
    return serving_stats_of(_t(spark, data_dir, "prediction_logs"))


_ERR_SQL = (
    "(status_code IS NULL OR status_code < 200 OR status_code > 299 "
    "OR COALESCE(LENGTH(TRIM(error_message)), 0) > 0)"
)

SERVING_STATS_SQL = f"""
SELECT model_name, model_version, COUNT(*) AS requests, AVG(latency_ms) AS latency_mean,
       MIN(latency_ms) AS latency_min, MAX(latency_ms) AS latency_max,
       quantile_cont(latency_ms, 0.5) AS latency_median, quantile_cont(latency_ms, 0.95) AS latency_p95,
       quantile_cont(latency_ms, 0.99) AS latency_p99, SUM(latency_ms) AS latency_sum,
       AVG(inference_latency_ms) AS inference_mean, quantile_cont(inference_latency_ms, 0.95) AS inference_p95,
       AVG(CASE WHEN NOT {_ERR_SQL} THEN score END) AS mean_score,
       100.0 * SUM(CASE WHEN {_ERR_SQL} THEN 1 ELSE 0 END) / COUNT(*) AS error_pct,
       SUM(CASE WHEN NOT {_ERR_SQL} AND prediction = 0 THEN 1 ELSE 0 END) AS accepted,
       SUM(CASE WHEN NOT {_ERR_SQL} AND prediction = 1 THEN 1 ELSE 0 END) AS refused
FROM prediction_logs GROUP BY 1, 2
"""


def approx_serving_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate latency median, p95 and p99 per version from a bounded quantile sketch."""
    logs = _t(spark, data_dir, "prediction_logs").where(F.col("latency_ms").isNotNull())
    agg = logs.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("_q")
    )
    return agg.select(
        *VERSION, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def monitoring_summary_of(logs: DataFrame, drift: DataFrame) -> DataFrame:
    """Per model: volume, errors, latency and drift activity (one aggregate per table, full outer join)."""
    p = logs.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("predictions"),
        count_when(is_error_row()).alias("errors"),
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.max("prediction_timestamp").alias("last_prediction_at"),
    )
    d = drift.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("drift_rows"),
        count_when(F.col("drift_detected")).alias("drift_count"),
        F.max("computed_at").alias("last_drift_at"),
    )
    j = p.join(d, "model_name", "full_outer")
    preds = F.coalesce("predictions", F.lit(0)).cast("bigint")
    errs = F.coalesce("errors", F.lit(0)).cast("bigint")
    rows = F.coalesce("drift_rows", F.lit(0)).cast("bigint")
    cnt = F.coalesce("drift_count", F.lit(0)).cast("bigint")
    return j.select(
        "model_name",
        preds.alias("predictions"),
        errs.alias("errors"),
        ratio0(errs, preds).alias("error_rate"),
        "mean_latency_ms",
        rows.alias("drift_rows"),
        cnt.alias("drift_count"),
        ratio0(cnt, rows).alias("drift_rate"),
        "last_prediction_at",
        "last_drift_at",
    )


def monitoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: prediction volume, errors, latency and drift activity over all logged data."""
    return monitoring_summary_of(_t(spark, data_dir, "prediction_logs"), _t(spark, data_dir, "drift_metrics"))


MONITORING_SUMMARY_SQL = f"""
WITH p AS (
  SELECT model_name, COUNT(*) AS predictions, SUM(CASE WHEN {_ERR_SQL} THEN 1 ELSE 0 END) AS errors,
         AVG(latency_ms) AS mean_latency_ms, MAX(prediction_timestamp) AS last_prediction_at
  FROM prediction_logs GROUP BY 1),
d AS (
  SELECT model_name, COUNT(*) AS drift_rows, SUM(CASE WHEN drift_detected THEN 1 ELSE 0 END) AS drift_count,
         MAX(computed_at) AS last_drift_at
  FROM drift_metrics GROUP BY 1)
SELECT COALESCE(p.model_name, d.model_name) AS model_name, COALESCE(predictions, 0) AS predictions,
       COALESCE(errors, 0) AS errors,
       CASE WHEN COALESCE(predictions, 0) = 0 THEN 0 ELSE errors * 1.0 / predictions END AS error_rate,
       mean_latency_ms, COALESCE(drift_rows, 0) AS drift_rows, COALESCE(drift_count, 0) AS drift_count,
       CASE WHEN COALESCE(drift_rows, 0) = 0 THEN 0 ELSE drift_count * 1.0 / drift_rows END AS drift_rate,
       last_prediction_at, last_drift_at
FROM p FULL OUTER JOIN d ON p.model_name = d.model_name
"""


def severity_band(ratio):
    return F.when(ratio < 1.25, F.lit("low")).when(ratio < 2, F.lit("medium")).otherwise(F.lit("high"))


def alerts_from_drift(drift: DataFrame) -> DataFrame:
    """One open data-drift alert per drifted dataset row, graded by how far it passed its threshold."""
    rows = drift.where((F.col("feature_name") == DATASET_ROW) & F.col("drift_detected"))
    thr = F.col("threshold_value")
    severity = F.when(thr > 0, severity_band(F.col("metric_value") / thr)).otherwise(F.lit("medium"))
    return rows.select(
        F.col("id").alias("metric_id"),
        F.lit("data_drift").alias("alert_type"),
        F.lit("open").alias("status"),
        severity.alias("severity"),
        "model_name",
        "model_version",
        F.col("computed_at").alias("created_at"),
        F.concat(F.lit("Data drift on "), F.col("model_name"), F.lit(" "), F.col("model_version")).alias("title"),
        F.format_string(
            "Share of drifted features %.4f (threshold %s) for the window %s to %s",
            F.col("metric_value"),
            F.coalesce(thr.cast("string"), F.lit("none")),
            F.coalesce(F.col("current_window_start").cast("string"), F.lit("?")),
            F.coalesce(F.col("current_window_end").cast("string"), F.lit("?")),
        ).alias("message"),
    )


def monitoring_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One health signal per model from traffic, drift and alerts, by priority."""
    logs = _t(spark, data_dir, "prediction_logs")
    drift = _t(spark, data_dir, "drift_metrics")
    p = logs.groupBy("model_name").agg(F.lit(True).alias("has_predictions"))
    d = drift.groupBy("model_name").agg(F.bool_or("drift_detected").alias("has_drift"))
    a = alerts_from_drift(drift).groupBy("model_name").agg(
        F.bool_or(F.col("status") == "open").alias("has_open_alerts"),
        F.bool_or(F.col("severity").isin("high", "critical")).alias("_severe"),
    )
    j = p.join(d, "model_name", "full_outer").join(a, "model_name", "left")
    has_p = F.coalesce("has_predictions", F.lit(False))
    has_d = F.coalesce("has_drift", F.lit(False))
    has_a = F.coalesce("has_open_alerts", F.lit(False))
    signal = (
        F.when(~has_p, F.lit("little_signal"))
        .when(F.coalesce("_severe", F.lit(False)), F.lit("critical"))
        .when(has_a | has_d, F.lit("watch"))
        .otherwise(F.lit("stable"))
    )
    return j.select(
        "model_name",
        has_p.alias("has_predictions"),
        has_d.alias("has_drift"),
        has_a.alias("has_open_alerts"),
        signal.alias("signal"),
    )


MONITORING_HEALTH_SQL = """
WITH m AS (SELECT model_name FROM prediction_logs UNION SELECT model_name FROM drift_metrics),
a AS (
  SELECT model_name, BOOL_OR(CASE WHEN threshold_value > 0 THEN metric_value / threshold_value >= 2 ELSE false END)
           AS severe
  FROM drift_metrics WHERE feature_name = '__dataset__' AND drift_detected GROUP BY 1),
x AS (
  SELECT m.model_name,
         EXISTS (SELECT 1 FROM prediction_logs l WHERE l.model_name = m.model_name) AS has_predictions,
         COALESCE((SELECT BOOL_OR(drift_detected) FROM drift_metrics d WHERE d.model_name = m.model_name), false)
           AS has_drift,
         a.model_name IS NOT NULL AS has_open_alerts, COALESCE(a.severe, false) AS severe
  FROM m LEFT JOIN a ON m.model_name = a.model_name)
SELECT model_name, has_predictions, has_drift, has_open_alerts,
       CASE WHEN NOT has_predictions THEN 'little_signal' WHEN severe THEN 'critical'
            WHEN has_open_alerts OR has_drift THEN 'watch' ELSE 'stable' END AS signal
FROM x
"""


def normalized_status() -> F.Column:
    msg = F.coalesce(F.length(F.trim("error_message")), F.lit(0))
    code = F.col("status_code")
    return (
        F.when(msg > 0, F.lit("error"))
        .when(code.isNull(), F.lit(None))
        .when((code >= 200) & (code <= 299), F.lit("success"))
        .otherwise(F.lit("error"))
    )


def history_page(logs: DataFrame, client_id: int | None = None, limit: int = 100, offset: int = 0) -> DataFrame:
    """Newest logged predictions (optionally of one client) with a decision label and a normalised status."""
    rows = logs if client_id is None else logs.where(F.col("client_id") == client_id)
    status = normalized_status()
    page = rows.orderBy(F.col("prediction_timestamp").desc(), F.col("id").desc()).limit(offset + limit)
    # the page holds at most offset + limit rows, so numbering it needs no partitioning
    pos = F.row_number().over(Window.orderBy(F.col("prediction_timestamp").desc(), F.col("id").desc()))
    numbered = page.withColumn("position", pos.cast("int")).where(F.col("position") > offset)
    return numbered.select(
        (F.col("position") - offset).cast("int").alias("position"),
        "id",
        "request_id",
        "model_name",
        "model_version",
        "prediction_timestamp",
        "score",
        status.alias("status"),
        F.when(status == "success", F.when(F.col("prediction") == 0, "accepted").when(F.col("prediction") == 1, "refused"))
        .alias("decision"),
    )


LOAD_TEST_CLIENT = 100002


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 100 logged predictions of the load-test client."""
    return history_page(_t(spark, data_dir, "prediction_logs"), LOAD_TEST_CLIENT, 100, 0)


PREDICTION_HISTORY_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY prediction_timestamp DESC, id DESC) AS position,
         CASE WHEN COALESCE(LENGTH(TRIM(error_message)), 0) > 0 THEN 'error' WHEN status_code IS NULL THEN NULL
              WHEN status_code BETWEEN 200 AND 299 THEN 'success' ELSE 'error' END AS status
  FROM prediction_logs WHERE client_id = 100002)
SELECT CAST(position AS INTEGER) AS position, id, request_id, model_name, model_version, prediction_timestamp, score,
       status,
       CASE WHEN status = 'success' THEN CASE prediction WHEN 0 THEN 'accepted' WHEN 1 THEN 'refused' END END
         AS decision
FROM r WHERE position <= 100
"""


def browse_page(drift: DataFrame, model_name: str, start: str, end: str, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of a model's drift metrics in [start, end), newest first, with the total count."""
    rows = drift.where(
        (F.col("model_name") == model_name)
        & (F.col("computed_at") >= F.to_timestamp(F.lit(start)))
        & (F.col("computed_at") < F.to_timestamp(F.lit(end)))
    )
    total = rows.count()
    order = [F.col("computed_at").desc(), F.col("id").desc()]
    page = rows.orderBy(*order).limit(offset + limit)
    numbered = page.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.where(F.col("position") > offset).select(
        (F.col("position") - offset).cast("int").alias("position"),
        "id",
        "model_version",
        "feature_name",
        "metric_name",
        "metric_value",
        "drift_detected",
        "computed_at",
        F.lit(total).cast("bigint").alias("total_count"),
    )


def browse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """First page of the gradient-boosted model's drift metrics for May 2026."""
    return browse_page(_t(spark, data_dir, "drift_metrics"), "credit_default_gbm", "2026-05-01", "2026-06-01")


BROWSE_RECORDS_SQL = """
WITH r AS (
  SELECT * FROM drift_metrics WHERE model_name = 'credit_default_gbm'
    AND computed_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00' AND computed_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'),
n AS (SELECT *, ROW_NUMBER() OVER (ORDER BY computed_at DESC, id DESC) AS position FROM r)
SELECT CAST(position AS INTEGER) AS position, id, model_version, feature_name, metric_name, metric_value,
       drift_detected, computed_at, (SELECT COUNT(*) FROM r) AS total_count
FROM n WHERE position <= 50
"""


def request_trace_of(logs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each log row with its distinct snapshot features sorted by name (then value, nulls first)."""
    feats = (
        snapshots.join(logs.select("request_id"), "request_id", "left_semi")
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_set(F.struct("feature_name", "feature_value"))).alias("features"))
    )
    empty = F.array().cast("array<struct<feature_name:string,feature_value:string>>")
    out = logs.join(feats, "request_id", "left")
    return out.select(
        "request_id",
        "prediction_timestamp",
        "model_version",
        "score",
        F.size(F.coalesce("features", empty)).cast("int").alias("feature_count"),
        F.coalesce("features", empty).alias("features"),
    )


def request_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace of the load-test client's June 2026 successful requests with their snapshot features."""
    logs = _t(spark, data_dir, "prediction_logs").where(
        (F.col("client_id") == LOAD_TEST_CLIENT)
        & (F.col("status_code") == 200)
        & (F.col("prediction_timestamp") >= F.to_timestamp(F.lit("2026-06-01")))
        & (F.col("prediction_timestamp") < F.to_timestamp(F.lit("2026-07-01")))
    )
    return request_trace_of(logs, _t(spark, data_dir, "feature_snapshots"))


def drift_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version: monitored and drifted features, their names and a drift band."""
    d = _t(spark, data_dir, "drift_metrics").where(F.col("feature_name") != DATASET_ROW)
    agg = d.groupBy(*VERSION).agg(
        F.count_distinct("feature_name").alias("monitored_features"),
        F.count_distinct(F.when(F.col("drift_detected"), F.col("feature_name"))).alias("drifted_features"),
        F.array_sort(F.collect_set(F.when(F.col("drift_detected"), F.col("feature_name")))).alias("drifted_names"),
    )
    pct = ratio0(100.0 * F.col("drifted_features"), F.col("monitored_features"))
    return agg.select(
        *VERSION,
        "monitored_features",
        "drifted_features",
        "drifted_names",
        pct.alias("drifted_pct"),
        F.when(pct == 0, F.lit("none"))
        .when(pct < 10, F.lit("low"))
        .when(pct < 30, F.lit("medium"))
        .otherwise(F.lit("high"))
        .alias("band"),
    )


DRIFT_OVERVIEW_SQL = """
WITH a AS (
  SELECT model_name, model_version, COUNT(DISTINCT feature_name) AS monitored_features,
         COUNT(DISTINCT CASE WHEN drift_detected THEN feature_name END) AS drifted_features,
         COALESCE(list_sort(list_distinct(list(CASE WHEN drift_detected THEN feature_name END))), []) AS drifted_names
  FROM drift_metrics WHERE feature_name <> '__dataset__' GROUP BY 1, 2)
SELECT *, 100.0 * drifted_features / monitored_features AS drifted_pct,
       CASE WHEN drifted_features = 0 THEN 'none' WHEN 100.0 * drifted_features / monitored_features < 10 THEN 'low'
            WHEN 100.0 * drifted_features / monitored_features < 30 THEN 'medium' ELSE 'high' END AS band
FROM a
"""


def top_drifting_features(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The features most often detected as drifted across all stored runs."""
    d = _t(spark, data_dir, "drift_metrics").where(F.col("drift_detected") & (F.col("feature_name") != DATASET_ROW))
    agg = d.groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("detections"), F.avg("metric_value").alias("mean_metric")
    )
    order = [F.col("detections").desc(), F.col("feature_name").asc()]
    top = agg.orderBy(*order).limit(k)
    # at most k rows remain, so the rank window is tiny
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature_name", "detections", "mean_metric"
    )


TOP_DRIFTING_FEATURES_SQL = """
WITH a AS (
  SELECT feature_name, COUNT(*) AS detections, AVG(metric_value) AS mean_metric FROM drift_metrics
  WHERE drift_detected AND feature_name <> '__dataset__' GROUP BY 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY detections DESC, feature_name) AS rank FROM a)
SELECT CAST(rank AS INTEGER) AS rank, feature_name, detections, mean_metric FROM r WHERE rank <= 15
"""


def metric_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per drift run: drifted share, drifted count and mean feature score."""
    d = _t(spark, data_dir, "drift_metrics")
    is_ds = F.col("feature_name") == DATASET_ROW
    n_drifted = F.get_json_object("details", "$.number_of_drifted_columns").try_cast("double").cast("bigint")
    run = [*VERSION, "current_window_start", "current_window_end"]
    return d.groupBy(*run).agg(
        F.max("computed_at").alias("computed_at"),
        F.avg(F.when(is_ds, F.col("metric_value"))).alias("dataset_share"),
        F.sum(F.when(is_ds, n_drifted)).alias("drifted_count"),
        F.avg(F.when(~is_ds, F.col("metric_value"))).alias("mean_feature_metric"),
    )


METRIC_TIMELINE_SQL = """
SELECT model_name, model_version, current_window_start, current_window_end, MAX(computed_at) AS computed_at,
       AVG(CASE WHEN feature_name = '__dataset__' THEN metric_value END) AS dataset_share,
       SUM(CASE WHEN feature_name = '__dataset__'
                THEN CAST(TRY_CAST(json_extract_string(details, '$.number_of_drifted_columns') AS DOUBLE) AS BIGINT)
           END) AS drifted_count,
       AVG(CASE WHEN feature_name <> '__dataset__' THEN metric_value END) AS mean_feature_metric
FROM drift_metrics GROUP BY 1, 2, 3, 4
"""


REQUEST_TRACE_SQL = """
WITH l AS (
  SELECT request_id, prediction_timestamp, model_version, score FROM prediction_logs
  WHERE client_id = 100002 AND status_code = 200
    AND prediction_timestamp >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND prediction_timestamp < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
f AS (
  SELECT request_id, list_sort(list(DISTINCT {'feature_name': feature_name, 'feature_value': feature_value}), 'ASC', 'NULLS FIRST') AS features
  FROM feature_snapshots WHERE request_id IN (SELECT request_id FROM l) GROUP BY 1)
SELECT l.request_id, l.prediction_timestamp, l.model_version, l.score, CAST(COALESCE(len(f.features), 0) AS INTEGER) AS feature_count
FROM l LEFT JOIN f USING (request_id)
"""
