"""Drift alerts, severity grades, and current state derived from change logs.

Mutable state (alerts being acknowledged or resolved, model versions being
registered and activated) is kept as append-only change logs; the current
state is a per-key aggregate over the log, so it needs no updates in place
and replays identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.functions.common import count_when, is_error_row, safe_ratio
from lendwatch.plans.evaluation import VERSION, matured_pairs
from lendwatch.plans.reports import alerts_from_drift, severity_band
from lendwatch.session import cut_lineage, prepare
from lendwatch.sources.stores import append_new, store_path
from lendwatch.sources.tables import read_table


def _drift(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "drift_metrics")


def raise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open one data-drift alert per drifted dataset row and append new ones to the alert store.

    The alert id is the metric row id, so a rerun adds no alert.
    """
    alerts = alerts_from_drift(_drift(spark, data_dir))
    append_new(spark, alerts, store_path(spark, "alerts"), ["metric_id"])
    return alerts


RAISE_ALERTS_SQL = """
SELECT id AS metric_id, 'data_drift' AS alert_type, 'open' AS status,
       CASE WHEN threshold_value > 0 THEN
         CASE WHEN metric_value / threshold_value < 1.25 THEN 'low'
              WHEN metric_value / threshold_value < 2 THEN 'medium' ELSE 'high' END
       ELSE 'medium' END AS severity,
       model_name, model_version, computed_at AS created_at
FROM drift_metrics WHERE feature_name = '__dataset__' AND drift_detected
"""


# Least acceptable recall, and the most acceptable mean latency and share of failed requests.
PERFORMANCE_LIMITS = {"recall": 0.60, "latency_ms": 800.0, "error_rate": 0.05}


def weekly_performance(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Recall, mean latency and error rate per model version and week (its Monday, UTC), one row per metric.

    Recall comes from the labelled requests alone, so its rows are counted
    separately and stand beside the others; a metric without data is null.
    """
    week = F.to_date(F.date_trunc("week", "prediction_timestamp")).alias("week")

    def metric(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("metric"), value.alias("metric_value"))

    defaults = F.col("true_label") == 1
    recall = matured_pairs(logs, labels).groupBy(*VERSION, week).agg(
        metric("recall", safe_ratio(count_when(defaults & (F.col("prediction") == 1)), count_when(defaults))).alias("_m")
    )
    traffic = logs.groupBy(*VERSION, week).agg(
        metric("latency_ms", F.avg("latency_ms")).alias("_latency"),
        metric("error_rate", safe_ratio(count_when(is_error_row()), F.count(F.lit(1)))).alias("_errors"),
    )
    each = traffic.select(*VERSION, "week", F.explode(F.array("_latency", "_errors")).alias("_m"))
    return each.unionByName(recall).select(*VERSION, "week", "_m.*")


def performance_alerts(weekly: DataFrame) -> DataFrame:
    """The weekly metrics past their limit, graded by how far; a value equal to its limit is fine."""
    limits = F.create_map(*[F.lit(x) for entry in PERFORMANCE_LIMITS.items() for x in entry])
    value, limit = F.col("metric_value"), F.col("limit_value")
    low_is_bad = F.col("metric") == "recall"
    # no recall at all has no finite ratio: it gets the highest grade
    ratio = F.when(low_is_bad, F.try_divide(limit, value)).otherwise(value / limit)
    named = F.concat_ws(" ", "model_name", "model_version")
    return (
        weekly.withColumn("limit_value", limits[F.col("metric")])
        .where(F.when(low_is_bad, value < limit).otherwise(value > limit))
        .select(
            *VERSION,
            "week",
            "metric",
            "metric_value",
            "limit_value",
            severity_band(ratio).alias("severity"),
            F.concat(F.col("metric"), F.lit(" past its limit on "), named).alias("title"),
            F.format_string("%s was %.4f in the week of %s (limit %.2f)", "metric", "metric_value", F.col("week").cast("string"), "limit_value").alias("message"),
        )
    )


def raise_performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert for every model version and week whose recall, latency or error rate is past its limit.

    The alerts join those on drift in the alert store. An id made of version,
    week and metric keeps reruns from adding any.
    """
    prepare(spark)
    weekly = weekly_performance(read_table(spark, data_dir, "prediction_logs"), read_table(spark, data_dir, "ground_truth_labels"))
    raised = cut_lineage(performance_alerts(weekly))
    stored = raised.select(
        F.xxhash64(*VERSION, "week", "metric").alias("metric_id"),
        F.lit("performance").alias("alert_type"),
        F.lit("open").alias("status"),
        "severity",
        *VERSION,
        F.current_timestamp().alias("created_at"),
        "title",
        "message",
    )
    append_new(spark, stored, store_path(spark, "alerts"), ["metric_id"])
    return raised


RAISE_PERFORMANCE_ALERTS_SQL = """
WITH l AS (SELECT *, CAST(date_trunc('week', prediction_timestamp) AS DATE) AS week FROM prediction_logs),
m AS (
  SELECT model_name, model_version, week, 'recall' AS metric, 0.6 AS limit_value,
         COUNT(*) FILTER (true_label = 1 AND prediction = 1) * 1.0 / NULLIF(COUNT(*) FILTER (true_label = 1), 0) AS metric_value
  FROM l JOIN ground_truth_labels g ON l.request_id = g.request_id
  WHERE status_code = 200 AND true_label IN (0, 1) GROUP BY 1, 2, 3
  UNION ALL
  SELECT model_name, model_version, week, 'latency_ms', 800, AVG(latency_ms) FROM l GROUP BY 1, 2, 3
  UNION ALL
  SELECT model_name, model_version, week, 'error_rate', 0.05,
         AVG(CASE WHEN status_code BETWEEN 200 AND 299 AND COALESCE(TRIM(error_message), '') = '' THEN 0.0 ELSE 1.0 END)
  FROM l GROUP BY 1, 2, 3),
r AS (
  SELECT *, CASE WHEN metric <> 'recall' THEN metric_value / limit_value
                 WHEN metric_value > 0 THEN limit_value / metric_value ELSE 9 END AS ratio
  FROM m WHERE CASE WHEN metric = 'recall' THEN metric_value < limit_value ELSE metric_value > limit_value END)
SELECT model_name, model_version, week, metric, metric_value, CAST(limit_value AS DOUBLE) AS limit_value,
       CASE WHEN ratio < 1.25 THEN 'low' WHEN ratio < 2 THEN 'medium' ELSE 'high' END AS severity
FROM r
"""


def grade_drift(drift: DataFrame) -> DataFrame:
    """Distance to threshold, ratio in the statistic's own direction, and a grade."""
    mv, thr = F.col("metric_value"), F.col("threshold_value")
    is_p = F.col("metric_name").endswith("p_value")
    ratio = F.when(thr > 0, F.when(is_p, F.when(mv != 0, thr / mv)).otherwise(mv / thr))
    grade = (
        F.when(~F.col("drift_detected"), F.lit("ok"))
        .when(thr.isNull() | (thr <= 0), F.lit("ungraded"))
        .when(is_p & (mv == 0), F.lit("high"))
        .otherwise(severity_band(ratio))
    )
    return drift.select("id", (mv - thr).alias("distance"), ratio.alias("ratio"), grade.alias("grade"))


def drift_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every stored drift metric by how far it lies past its threshold."""
    return grade_drift(_drift(spark, data_dir))


DRIFT_SEVERITY_SQL = """
WITH r AS (
  SELECT id, metric_value - threshold_value AS distance, drift_detected, threshold_value, metric_value,
         suffix(metric_name, 'p_value') AS is_p,
         CASE WHEN threshold_value > 0 THEN
           CASE WHEN suffix(metric_name, 'p_value') THEN
             CASE WHEN metric_value <> 0 THEN threshold_value / metric_value END
           ELSE metric_value / threshold_value END
         END AS ratio
  FROM drift_metrics)
SELECT id, distance, ratio,
       CASE WHEN NOT drift_detected THEN 'ok'
            WHEN threshold_value IS NULL OR threshold_value <= 0 THEN 'ungraded'
            WHEN is_p AND metric_value = 0 THEN 'high'
            WHEN ratio < 1.25 THEN 'low' WHEN ratio < 2 THEN 'medium' ELSE 'high' END AS grade
FROM r
"""


def alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts per severity, with total, open and distinct-severity counts on every row."""
    alerts = alerts_from_drift(_drift(spark, data_dir))
    per = alerts.groupBy(F.coalesce("severity", F.lit("unknown")).alias("severity")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(F.col("status") == "open").alias("_open")
    )
    # one row per severity level: the summary window spans a handful of rows
    every = Window.partitionBy()
    return per.select(
        "severity",
        "alerts",
        F.sum("alerts").over(every).cast("bigint").alias("total_alerts"),
        F.sum("_open").over(every).cast("bigint").alias("open_alerts"),
        F.count(F.lit(1)).over(every).cast("bigint").alias("distinct_severities"),
    )


ALERT_BREAKDOWN_SQL = """
WITH a AS (
  SELECT CASE WHEN threshold_value > 0 THEN
           CASE WHEN metric_value / threshold_value < 1.25 THEN 'low'
                WHEN metric_value / threshold_value < 2 THEN 'medium' ELSE 'high' END
         ELSE 'medium' END AS severity
  FROM drift_metrics WHERE feature_name = '__dataset__' AND drift_detected),
s AS (SELECT severity, COUNT(*) AS alerts FROM a GROUP BY 1)
SELECT severity, alerts, (SELECT COUNT(*) FROM a) AS total_alerts, (SELECT COUNT(*) FROM a) AS open_alerts,
       (SELECT COUNT(*) FROM s) AS distinct_severities
FROM s
"""


STAGES = ("dev", "staging", "production", "archived")


def replay_alert_actions(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Current status and stamps of each alert after its actions, in order of ``acted_at`` and ``id``.

    The first resolve closes the acknowledgements: later ones change nothing, and
    without an earlier one it counts as one itself. The last resolve gives
    ``resolved_at``. Copies of an action (equal ``id``), unknown actions and
    actions on unknown alerts have no effect.
    """
    step = F.struct("acted_at", "id")
    resolve = F.when(F.col("action") == "resolve", step)
    per_alert = Window.partitionBy("alert_id")
    known = actions.where(F.col("action").isin("acknowledge", "resolve")).dropDuplicates(["id"])
    closed = known.withColumn("_step", step).withColumn("_first", F.min(resolve).over(per_alert))
    counts = (F.col("action") == "acknowledge") & (F.col("_first").isNull() | (F.col("_step") < F.col("_first")))
    state = closed.groupBy("alert_id").agg(
        F.max(F.when(counts, F.col("_step")))["acted_at"].alias("_acknowledged"),
        F.min("_first")["acted_at"].alias("_closed"),
        F.max(resolve)["acted_at"].alias("resolved_at"),
    )
    status = F.when(F.col("_closed").isNotNull(), "resolved").when(F.col("_acknowledged").isNotNull(), "acknowledged").otherwise("open")
    return alerts.join(state, alerts["id"] == state["alert_id"], "left").select(
        alerts["id"].alias("alert_id"),
        "alert_type",
        "severity",
        "model_name",
        "model_version",
        "created_at",
        status.alias("status"),
        F.coalesce("_acknowledged", "_closed").alias("acknowledged_at"),
        "resolved_at",
    )


def alert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every alert stands after what people did with it: open, acknowledged or resolved, and since when."""
    prepare(spark)
    return replay_alert_actions(read_table(spark, data_dir, "alerts"), read_table(spark, data_dir, "alert_actions"))


ALERT_STATE_SQL = """
WITH a AS (SELECT DISTINCT ON (id) id, alert_id, action, acted_at FROM alert_actions WHERE action IN ('acknowledge', 'resolve')),
r AS (SELECT alert_id, MIN((acted_at, id)) AS first, MAX(acted_at) AS last FROM a WHERE action = 'resolve' GROUP BY 1),
k AS (SELECT a.alert_id, MAX(acted_at) AS at FROM a LEFT JOIN r USING (alert_id)
      WHERE action = 'acknowledge' AND (r.first IS NULL OR (acted_at, id) < r.first) GROUP BY 1)
SELECT l.id AS alert_id, alert_type, severity, model_name, model_version, created_at,
       CASE WHEN r.alert_id IS NOT NULL THEN 'resolved' WHEN k.alert_id IS NOT NULL THEN 'acknowledged' ELSE 'open' END AS status,
       COALESCE(k.at, (SELECT MIN(acted_at) FROM a WHERE a.alert_id = l.id AND action = 'resolve')) AS acknowledged_at,
       r.last AS resolved_at
FROM alerts l LEFT JOIN r ON r.alert_id = l.id LEFT JOIN k ON k.alert_id = l.id
"""


def accepted_stage() -> Column:
    """Whether a registration names one of the known stages."""
    return F.coalesce(F.col("stage").isin(*STAGES), F.lit(False))


def replay_registrations(log: DataFrame) -> DataFrame:
    """The model registry after all registrations, in order of ``registered_at`` and ``id``.

    The last registration of a version gives all its fields. An activation
    deactivates the model's other versions, so a version is active if its last
    registration is, and no other version was activated after it. Copies (equal
    ``id``) and registrations with an unknown stage change nothing. Only
    maxima are aggregated, so a model with a long history needs no sorting.
    """
    step = F.struct("registered_at", "id")
    fields = F.struct("registered_at", "id", "stage", "is_active", "deployed_at", "run_id", "training_data_version", "feature_list")
    changes = log.where(accepted_stage()).dropDuplicates(["id"])
    versions = changes.groupBy("model_name", "model_version").agg(F.max_by(fields, step).alias("last"), F.min("registered_at").alias("created_at"))
    activated = changes.where("is_active").groupBy("model_name").agg(F.max_by("model_version", step).alias("activated"))
    return versions.join(activated, "model_name", "left").select(
        "model_name",
        "model_version",
        "last.stage",
        (F.col("last.is_active") & F.coalesce(F.col("activated") == F.col("model_version"), F.lit(False))).alias("is_active"),
        "last.deployed_at",
        "last.run_id",
        "last.training_data_version",
        "last.feature_list",
        "created_at",
        F.col("last.registered_at").alias("updated_at"),
    )


def registry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current model registry; registrations that name no known stage are stored as refused."""
    prepare(spark)
    log = read_table(spark, data_dir, "registrations")
    refused = log.where(~accepted_stage()).dropDuplicates(["id"])
    append_new(spark, refused, store_path(spark, "refused_registrations"), ["id"])
    return replay_registrations(log)


REGISTRY_STATE_SQL = """
WITH c AS (SELECT DISTINCT ON (id) * FROM registrations WHERE stage IN ('dev', 'staging', 'production', 'archived')),
v AS (
  SELECT *, MIN(registered_at) OVER w AS created_at, ROW_NUMBER() OVER (w ORDER BY registered_at DESC, id DESC) AS nth
  FROM c WINDOW w AS (PARTITION BY model_name, model_version))
SELECT model_name, model_version, stage,
       is_active AND NOT EXISTS (
         SELECT 1 FROM c WHERE c.model_name = v.model_name AND c.model_version <> v.model_version AND c.is_active
           AND (c.registered_at, c.id) > (v.registered_at, v.id)) AS is_active,
       deployed_at, run_id, training_data_version, feature_list, created_at, registered_at AS updated_at
FROM v WHERE nth = 1
"""
