"""Production quality of logged decisions against matured ground-truth labels.

The flagship job, :func:`evaluate_production`, answers "what did each model
version's mistakes cost, and how well did it rank risk?". The other jobs in
this module slice the same matched (prediction, label) pairs differently:
decision-level metrics, ROC AUC, PR curve and area, cost curves, monthly
scorecards, label coverage, threshold tuning and model selection.

Matched pairs come from a shuffle join on ``request_id`` (unique in the log);
everything after that is aggregated per (group, distinct score) first, so the
volume that reaches any ordered computation is bounded by distinct scores, and
ordered steps run bucketed (see :mod:`lendwatch.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.functions.common import count_when, f_beta, month_text, ratio0
from lendwatch.operators import evaluation as ev
from lendwatch.operators.ordered import exact_percentiles
from lendwatch.session import cut_lineage, prepare
from lendwatch.sources.stores import new_run_id, store_path, write_metrics
from lendwatch.sources.tables import read_table

VERSION = ["model_name", "model_version"]
COST_FN, COST_FP = 10, 1


def matured_pairs(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every (successful prediction, 0/1 label) pair with equal non-null request_id.

    Relabels and repeated label rows each form their own pair.
    """
    preds = logs.where(F.col("status_code") == 200).select(
        "id",
        "request_id",
        "client_id",
        *VERSION,
        "prediction",
        "score",
        "threshold_used",
        "latency_ms",
        "prediction_timestamp",
    )
    labs = labels.where(F.col("true_label").isin(0, 1) & F.col("request_id").isNotNull()).select(
        "request_id", F.col("id").alias("label_id"), "true_label", "observed_at"
    )
    return preds.join(labs, "request_id")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return matured_pairs(read_table(spark, data_dir, "prediction_logs"), read_table(spark, data_dir, "ground_truth_labels"))


def latest_threshold(pairs: DataFrame, group_cols=VERSION, default: float = 0.5) -> DataFrame:
    """threshold_used of the group's latest pair carrying one (by timestamp, then request id)."""
    latest = F.max(
        F.when(
            F.col("threshold_used").isNotNull(),
            F.struct("prediction_timestamp", "request_id", "threshold_used"),
        )
    )
    return pairs.groupBy(*group_cols).agg(
        F.coalesce(latest["threshold_used"], F.lit(default)).alias("threshold_used")
    )


def evaluate_pairs(pairs: DataFrame, group_cols=VERSION, beta: float = 2.0) -> DataFrame:
    """Confusion counts at the group's threshold, cost, F-scores, ROC AUC and average precision.

    One aggregate reduces the pairs to (group, distinct score) rows carrying
    counts, latency sums and the latest threshold; every metric is derived
    from that table.
    """
    g = list(group_cols)
    per_score = pairs.groupBy(*g, F.coalesce(F.col("score"), F.lit(0.0)).alias("score")).agg(
        count_when(F.col("true_label") == 1).alias("pos"),
        count_when(F.col("true_label") == 0).alias("neg"),
        F.sum("latency_ms").alias("lat_sum"),
        F.count("latency_ms").alias("lat_n"),
        F.max(
            F.when(
                F.col("threshold_used").isNotNull(),
                F.struct("prediction_timestamp", "request_id", "threshold_used"),
            )
        ).alias("latest"),
    )
    # the pairs are reduced to distinct scores here; every metric below reads this stored copy
    per_score = cut_lineage(per_score)
    thr = per_score.groupBy(*g).agg(F.coalesce(F.max("latest")["threshold_used"], F.lit(0.5)).alias("thr"))
    ranked = ev.ranked_scores(per_score.select(*g, "score", "pos", "neg", "lat_sum", "lat_n"), g, materialize=False).join(thr, g)
    hit = F.col("score") >= F.col("thr")
    terms = ev._auc_terms(ranked)
    agg = ranked.groupBy(*g).agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~hit, F.col("neg")).otherwise(0)).alias("tn"),
        F.max("P").alias("P"),
        F.max("N").alias("N"),
        terms["auc_num"].alias("_auc"),
        terms["ap_num"].alias("_ap"),
        F.sum("lat_sum").alias("_lat_sum"),
        F.sum("lat_n").alias("_lat_n"),
        F.max("thr").alias("threshold_used"),
    )
    precision = ratio0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio0(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        *g,
        (F.col("P") + F.col("N")).cast("bigint").alias("sample_size"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        precision.alias("precision"),
        recall.alias("recall"),
        f_beta(precision, recall, 1.0).alias("f1"),
        f_beta(precision, recall, beta).alias("fbeta"),
        (F.col("fn") * COST_FN + F.col("fp") * COST_FP).cast("double").alias("business_cost"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N").cast("double"))).alias(
            "roc_auc"
        ),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("pr_auc"),
        F.try_divide(F.col("_lat_sum"), F.col("_lat_n").cast("double")).alias("mean_latency_ms"),
        "threshold_used",
    )


def evaluate_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every logged model version against its matured labels and store the rows.

    The rows are also appended to the evaluation store as one run; of the runs
    of one evaluation, :func:`valid_evaluations` reads the latest.
    """
    result = evaluate_pairs(_pairs(spark, data_dir))
    stored = result.select(
        F.xxhash64(F.lit(new_run_id()), *VERSION).alias("id"),
        *VERSION,
        F.lit("production").alias("dataset_name"),
        F.lit(None).cast("timestamp").alias("window_start"),
        F.lit(None).cast("timestamp").alias("window_end"),
        *[c for c in result.columns if c not in VERSION],
        F.current_timestamp().alias("computed_at"),
    )
    write_metrics(stored, store_path(spark, "evaluation_metrics"))
    return result


EVALUATE_PRODUCTION_SQL = """
WITH p AS (
  SELECT l.model_name, l.model_version, l.request_id, l.prediction_timestamp, l.threshold_used, l.latency_ms,
         COALESCE(l.score, 0) AS score, g.true_label AS y
  FROM prediction_logs l JOIN ground_truth_labels g ON l.request_id = g.request_id
  WHERE l.status_code = 200 AND g.true_label IN (0, 1) AND g.request_id IS NOT NULL),
t AS (
  SELECT model_name, model_version, threshold_used AS thr FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, model_version
                                 ORDER BY prediction_timestamp DESC, request_id DESC) AS rn
    FROM p WHERE threshold_used IS NOT NULL) WHERE rn = 1),
v AS (SELECT DISTINCT model_name, model_version FROM p),
th AS (SELECT v.model_name, v.model_version, COALESCE(t.thr, 0.5) AS thr
       FROM v LEFT JOIN t ON v.model_name = t.model_name AND v.model_version = t.model_version),
d AS (SELECT p.*, th.thr, CASE WHEN p.score >= th.thr THEN 1 ELSE 0 END AS dec
      FROM p JOIN th ON p.model_name = th.model_name AND p.model_version = th.model_version),
cm AS (
  SELECT model_name, model_version, COUNT(*) AS n,
         SUM(CASE WHEN dec = 1 AND y = 1 THEN 1 ELSE 0 END) AS tp,
         SUM(CASE WHEN dec = 1 AND y = 0 THEN 1 ELSE 0 END) AS fp,
         SUM(CASE WHEN dec = 0 AND y = 1 THEN 1 ELSE 0 END) AS fn,
         SUM(CASE WHEN dec = 0 AND y = 0 THEN 1 ELSE 0 END) AS tn,
         AVG(latency_ms) AS lat, MAX(thr) AS thr
  FROM d GROUP BY 1, 2),
r AS (
  SELECT model_name, model_version, y,
         RANK() OVER (PARTITION BY model_name, model_version ORDER BY score)
           + (COUNT(*) OVER (PARTITION BY model_name, model_version, score) - 1) / 2.0 AS mr
  FROM p),
auc AS (
  SELECT model_name, model_version,
         CASE WHEN SUM(y) > 0 AND SUM(1 - y) > 0 THEN
           (SUM(CASE WHEN y = 1 THEN mr ELSE 0 END) - SUM(y) * (SUM(y) + 1) / 2.0) / (SUM(y) * SUM(1 - y) * 1.0)
         END AS roc_auc
  FROM r GROUP BY 1, 2),
sc AS (SELECT model_name, model_version, score, SUM(y) AS pos, COUNT(*) AS cnt FROM p GROUP BY 1, 2, 3),
cu AS (
  SELECT *, SUM(pos) OVER (PARTITION BY model_name, model_version ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp_ge,
            SUM(cnt) OVER (PARTITION BY model_name, model_version ORDER BY score DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_ge,
            SUM(pos) OVER (PARTITION BY model_name, model_version) AS tot_pos
  FROM sc),
ap AS (
  SELECT model_name, model_version,
         CASE WHEN MAX(tot_pos) > 0 THEN SUM(pos * 1.0 / tot_pos * tp_ge / n_ge) END AS pr_auc
  FROM cu GROUP BY 1, 2),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp * 1.0 / (tp + fp) END AS prec,
            CASE WHEN tp + fn = 0 THEN 0 ELSE tp * 1.0 / (tp + fn) END AS rec
  FROM cm)
SELECT m.model_name, m.model_version, n AS sample_size, tp, fp, fn, tn, prec AS precision, rec AS recall,
       CASE WHEN prec + rec = 0 THEN 0 ELSE 2 * prec * rec / (prec + rec) END AS f1,
       CASE WHEN 4 * prec + rec = 0 THEN 0 ELSE 5 * prec * rec / (4 * prec + rec) END AS fbeta,
       10.0 * fn + fp AS business_cost, auc.roc_auc, ap.pr_auc, lat AS mean_latency_ms, thr AS threshold_used
FROM m JOIN auc USING (model_name, model_version) JOIN ap USING (model_name, model_version)
"""


def pair_labels(logs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every (prediction, non-null label) pair, by request id when both sides have one, else by client id.

    The key is chosen once for the whole tables (two cheap existence
    probes); nulls never match. An empty result is an error.
    """
    labels = labels.where(F.col("true_label").isNotNull())
    by_request = (
        len(logs.where(F.col("request_id").isNotNull()).select("request_id").limit(1).collect()) > 0
        and len(labels.where(F.col("request_id").isNotNull()).select("request_id").limit(1).collect()) > 0
    )
    key = "request_id" if by_request else "client_id"
    l = logs.select(
        "request_id", "client_id", *VERSION, "score", "prediction", "threshold_used", "latency_ms", "prediction_timestamp"
    )
    g = labels.select(F.col(key).alias("_k"), F.col("id").alias("label_id"), "true_label")
    out = l.join(g, l[key] == g["_k"]).drop("_k")
    if len(out.limit(1).collect()) == 0:
        raise ValueError("no logged prediction matches any label")
    return out


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair every logged prediction with its labels, by request id when both sides have one, else by client id."""
    prepare(spark)
    return pair_labels(read_table(spark, data_dir, "prediction_logs"), read_table(spark, data_dir, "ground_truth_labels"))


JOIN_LABELS_SQL = """
SELECT l.request_id, l.client_id, l.model_name, l.model_version, l.score, l.prediction, l.threshold_used,
       l.latency_ms, l.prediction_timestamp, g.id AS label_id, g.true_label
FROM prediction_logs l JOIN ground_truth_labels g ON l.request_id = g.request_id
WHERE g.true_label IS NOT NULL
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-level quality of the stored decisions per model version."""
    pairs = _pairs(spark, data_dir)
    agg = pairs.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("n"),
        *ev.confusion(pairs, VERSION, F.col("prediction")),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )
    precision = ratio0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio0(F.col("tp"), F.col("tp") + F.col("fn"))
    cost = F.col("fn") * COST_FN + F.col("fp") * COST_FP
    return agg.select(
        *VERSION,
        "n",
        "tp",
        "tn",
        "fp",
        "fn",
        precision.alias("precision"),
        recall.alias("recall"),
        ratio0(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        f_beta(precision, recall, 1.0).alias("f1"),
        f_beta(precision, recall, 2.0).alias("fbeta"),
        cost.cast("bigint").alias("cost"),
        ratio0(cost, F.col("n")).alias("cost_per_row"),
        ratio0(F.col("tp") + F.col("fn"), F.col("n")).alias("actual_positive_rate"),
        ratio0(F.col("tp") + F.col("fp"), F.col("n")).alias("predicted_positive_rate"),
        "mean_latency_ms",
    )


_PAIRS_SQL = """
p AS (
  SELECT l.id, l.model_name, l.model_version, l.request_id, l.prediction_timestamp, l.threshold_used,
         l.latency_ms, l.prediction, COALESCE(l.score, 0) AS score, g.true_label AS y, g.observed_at
  FROM prediction_logs l JOIN ground_truth_labels g ON l.request_id = g.request_id
  WHERE l.status_code = 200 AND g.true_label IN (0, 1) AND g.request_id IS NOT NULL)"""

CLASSIFICATION_METRICS_SQL = (
    "WITH "
    + _PAIRS_SQL
    + """,
c AS (
  SELECT model_name, model_version, COUNT(*) AS n,
         SUM(CASE WHEN prediction = 1 AND y = 1 THEN 1 ELSE 0 END) AS tp,
         SUM(CASE WHEN prediction = 0 AND y = 0 THEN 1 ELSE 0 END) AS tn,
         SUM(CASE WHEN prediction = 1 AND y = 0 THEN 1 ELSE 0 END) AS fp,
         SUM(CASE WHEN prediction = 0 AND y = 1 THEN 1 ELSE 0 END) AS fn,
         AVG(latency_ms) AS mean_latency_ms
  FROM p GROUP BY 1, 2),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp * 1.0 / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0 ELSE tp * 1.0 / (tp + fn) END AS recall FROM c)
SELECT model_name, model_version, n, tp, tn, fp, fn, precision, recall,
       CASE WHEN n = 0 THEN 0 ELSE (tp + tn) * 1.0 / n END AS accuracy,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CASE WHEN 4 * precision + recall = 0 THEN 0 ELSE 5 * precision * recall / (4 * precision + recall) END AS fbeta,
       10 * fn + fp AS cost, (10 * fn + fp) * 1.0 / n AS cost_per_row,
       (tp + fn) * 1.0 / n AS actual_positive_rate, (tp + fp) * 1.0 / n AS predicted_positive_rate, mean_latency_ms
FROM m
"""
)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of logged scores against matured labels, per model version."""
    return ev.roc_auc(_pairs(spark, data_dir), VERSION)


ROC_AUC_SQL = (
    "WITH "
    + _PAIRS_SQL
    + """,
r AS (
  SELECT model_name, model_version, y,
         RANK() OVER (PARTITION BY model_name, model_version ORDER BY score)
           + (COUNT(*) OVER (PARTITION BY model_name, model_version, score) - 1) / 2.0 AS mr
  FROM p)
SELECT model_name, model_version, SUM(y) AS positives, SUM(1 - y) AS negatives,
       CASE WHEN SUM(y) > 0 AND SUM(1 - y) > 0 THEN
         (SUM(CASE WHEN y = 1 THEN mr ELSE 0 END) - SUM(y) * (SUM(y) + 1) / 2.0) / (SUM(y) * SUM(1 - y) * 1.0)
       END AS roc_auc
FROM r GROUP BY 1, 2
"""
)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct logged score, per model version."""
    return ev.pr_curve(_pairs(spark, data_dir), VERSION)


PR_CURVE_SQL = (
    "WITH "
    + _PAIRS_SQL
    + """,
sc AS (SELECT model_name, model_version, score, SUM(y) AS pos, SUM(1 - y) AS neg FROM p GROUP BY 1, 2, 3),
cu AS (
  SELECT *, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
         SUM(pos) OVER (PARTITION BY model_name, model_version) AS tot
  FROM sc WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_name, model_version, score AS threshold, tp, fp, tp * 1.0 / (tp + fp) AS precision,
       tp * 1.0 / tot AS recall
FROM cu WHERE tot > 0
UNION ALL
SELECT DISTINCT model_name, model_version, NULL, 0, 0, 1.0, 0.0 FROM p
WHERE (model_name, model_version) IN (SELECT model_name, model_version FROM p GROUP BY 1, 2 HAVING SUM(y) > 0)
"""
)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision and trapezoid area under the PR curve, per model version."""
    return ev.pr_auc(_pairs(spark, data_dir), VERSION)


PR_AUC_SQL = (
    "WITH "
    + _PAIRS_SQL
    + """,
sc AS (SELECT model_name, model_version, score, SUM(y) AS pos, SUM(1 - y) AS neg FROM p GROUP BY 1, 2, 3),
cu AS (
  SELECT *, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
         SUM(pos) OVER (PARTITION BY model_name, model_version) AS tot
  FROM sc WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pts AS (
  SELECT model_name, model_version, score, tp * 1.0 / tot AS recall, tp * 1.0 / (tp + fp) AS precision
  FROM cu WHERE tot > 0),
seq AS (
  SELECT *, COALESCE(LAG(recall) OVER w, 0.0) AS r0, COALESCE(LAG(precision) OVER w, 1.0) AS p0
  FROM pts WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC))
SELECT model_name, model_version, SUM((recall - r0) * precision) AS average_precision,
       SUM((recall - r0) * (precision + p0) / 2) AS pr_auc_trapezoid
FROM seq GROUP BY 1, 2
"""
)


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business cost at the thresholds 0.01 .. 0.99 per model version, optimum marked."""
    return ev.cost_curve(_pairs(spark, data_dir), VERSION, COST_FN, COST_FP)


COST_CURVE_SQL = (
    "WITH "
    + _PAIRS_SQL
    + """,
g AS (SELECT i / 100.0 AS threshold FROM range(1, 100) t(i)),
c AS (
  SELECT p.model_name, p.model_version, g.threshold,
         SUM(CASE WHEN p.score < g.threshold AND y = 1 THEN 1 ELSE 0 END) AS fn,
         SUM(CASE WHEN p.score >= g.threshold AND y = 0 THEN 1 ELSE 0 END) AS fp
  FROM p, g GROUP BY 1, 2, 3)
SELECT model_name, model_version, threshold, fn, fp, 10 * fn + fp AS cost,
       ROW_NUMBER() OVER (PARTITION BY model_name, model_version ORDER BY 10 * fn + fp, threshold) = 1 AS is_optimum
FROM c
"""
)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of model versions, each at its own latest threshold, ranked by cost."""
    pairs = _pairs(spark, data_dir)
    thr = latest_threshold(pairs).withColumnRenamed("threshold_used", "threshold")
    scored = pairs.join(thr, VERSION).withColumn(
        "decision", (F.coalesce(F.col("score"), F.lit(0.0)) >= F.col("threshold")).cast("int")
    )
    agg = scored.groupBy(*VERSION).agg(
        F.max("threshold").alias("threshold"), *ev.confusion(scored, VERSION, F.col("decision"))
    )
    auc = ev.roc_auc(pairs, VERSION).select(*VERSION, "roc_auc")
    precision = ratio0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio0(F.col("tp"), F.col("tp") + F.col("fn"))
    prec0 = ratio0(F.col("tn"), F.col("tn") + F.col("fn"))
    rec0 = ratio0(F.col("tn"), F.col("tn") + F.col("fp"))
    cost = (F.col("fn") * COST_FN + F.col("fp") * COST_FP).cast("bigint")
    out = agg.join(auc, VERSION, "left").select(
        *VERSION,
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        precision.alias("precision"),
        recall.alias("recall"),
        "roc_auc",
        cost.alias("cost"),
        f_beta(precision, recall, 1.0).alias("f1_class1"),
        f_beta(prec0, rec0, 1.0).alias("f1_class0"),
        (F.col("tp") + F.col("fn")).alias("support_class1"),
        (F.col("tn") + F.col("fp")).alias("support_class0"),
    )
    rank = Window.orderBy("cost", "model_version", "model_name")
    # the leaderboard holds one row per model version, so a global rank is cheap
    return out.withColumn("rank", F.row_number().over(rank))


COMPARE_MODELS_SQL = (
    "WITH "
    + _PAIRS_SQL
    + """,
t AS (
  SELECT model_name, model_version, threshold_used AS thr FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, model_version
                                 ORDER BY prediction_timestamp DESC, request_id DESC) AS rn
    FROM p WHERE threshold_used IS NOT NULL) WHERE rn = 1),
v AS (SELECT DISTINCT model_name, model_version FROM p),
th AS (SELECT v.model_name, v.model_version, COALESCE(t.thr, 0.5) AS thr
       FROM v LEFT JOIN t ON v.model_name = t.model_name AND v.model_version = t.model_version),
d AS (SELECT p.*, th.thr, CASE WHEN p.score >= th.thr THEN 1 ELSE 0 END AS dec
      FROM p JOIN th ON p.model_name = th.model_name AND p.model_version = th.model_version),
c AS (
  SELECT model_name, model_version, MAX(thr) AS threshold,
         SUM(CASE WHEN dec = 1 AND y = 1 THEN 1 ELSE 0 END) AS tp, SUM(CASE WHEN dec = 1 AND y = 0 THEN 1 ELSE 0 END) AS fp,
         SUM(CASE WHEN dec = 0 AND y = 1 THEN 1 ELSE 0 END) AS fn, SUM(CASE WHEN dec = 0 AND y = 0 THEN 1 ELSE 0 END) AS tn
  FROM d GROUP BY 1, 2),
r AS (
  SELECT model_name, model_version, y,
         RANK() OVER (PARTITION BY model_name, model_version ORDER BY score)
           + (COUNT(*) OVER (PARTITION BY model_name, model_version, score) - 1) / 2.0 AS mr
  FROM p),
a AS (
  SELECT model_name, model_version,
         CASE WHEN SUM(y) > 0 AND SUM(1 - y) > 0 THEN
           (SUM(CASE WHEN y = 1 THEN mr ELSE 0 END) - SUM(y) * (SUM(y) + 1) / 2.0) / (SUM(y) * SUM(1 - y) * 1.0)
         END AS roc_auc
  FROM r GROUP BY 1, 2),
m AS (
  SELECT c.*, a.roc_auc,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp * 1.0 / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp * 1.0 / (tp + fn) END AS r1,
         CASE WHEN tn + fn = 0 THEN 0 ELSE tn * 1.0 / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn * 1.0 / (tn + fp) END AS r0
  FROM c JOIN a USING (model_name, model_version))
SELECT model_name, model_version, threshold, tp, fp, fn, tn, p1 AS precision, r1 AS recall, roc_auc, 10 * fn + fp AS cost,
       CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_class1,
       CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_class0,
       tp + fn AS support_class1, tn + fp AS support_class0,
       CAST(ROW_NUMBER() OVER (ORDER BY 10 * fn + fp, model_version, model_name) AS INTEGER) AS rank
FROM m
"""
)


def monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample size, ROC AUC and business cost of stored decisions per version and month."""
    pairs = _pairs(spark, data_dir).withColumn("month", month_text("prediction_timestamp"))
    g = [*VERSION, "month"]
    cost = pairs.groupBy(*g).agg(
        F.count(F.lit(1)).alias("sample_size"),
        count_when(F.col("true_label") == 1).alias("positives"),
        (
            count_when((F.col("prediction") == 0) & (F.col("true_label") == 1)) * COST_FN
            + count_when((F.col("prediction") == 1) & (F.col("true_label") == 0)) * COST_FP
        ).alias("business_cost"),
    )
    auc = ev.roc_auc(pairs, g).select(*g, "roc_auc")
    return cost.join(auc, g).select(
        *g,
        "sample_size",
        "positives",
        "roc_auc",
        F.col("business_cost").cast("bigint").alias("business_cost"),
        ratio0(F.col("business_cost"), F.col("sample_size")).alias("cost_per_row"),
    )


MONTHLY_SCORECARD_SQL = (
    "WITH "
    + _PAIRS_SQL
    + """,
q AS (SELECT *, strftime(prediction_timestamp, '%Y-%m') AS month FROM p),
r AS (
  SELECT model_name, model_version, month, y,
         RANK() OVER (PARTITION BY model_name, model_version, month ORDER BY score)
           + (COUNT(*) OVER (PARTITION BY model_name, model_version, month, score) - 1) / 2.0 AS mr
  FROM q),
a AS (
  SELECT model_name, model_version, month,
         CASE WHEN SUM(y) > 0 AND SUM(1 - y) > 0 THEN
           (SUM(CASE WHEN y = 1 THEN mr ELSE 0 END) - SUM(y) * (SUM(y) + 1) / 2.0) / (SUM(y) * SUM(1 - y) * 1.0)
         END AS roc_auc
  FROM r GROUP BY 1, 2, 3),
c AS (
  SELECT model_name, model_version, month, COUNT(*) AS sample_size, SUM(y) AS positives,
         10 * SUM(CASE WHEN prediction = 0 AND y = 1 THEN 1 ELSE 0 END)
           + SUM(CASE WHEN prediction = 1 AND y = 0 THEN 1 ELSE 0 END) AS business_cost
  FROM q GROUP BY 1, 2, 3)
SELECT c.model_name, c.model_version, c.month, sample_size, positives, roc_auc, business_cost,
       business_cost * 1.0 / sample_size AS cost_per_row
FROM c JOIN a USING (model_name, model_version, month)
"""
)


def label_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of successful predictions that received a label, and the median label delay, per version and month."""
    prepare(spark)
    logs = read_table(spark, data_dir, "prediction_logs")
    labels = read_table(spark, data_dir, "ground_truth_labels")
    ok = logs.where(
        (F.col("status_code") >= 200)
        & (F.col("status_code") <= 299)
        & (F.coalesce(F.length(F.trim("error_message")), F.lit(0)) == 0)
    ).select("request_id", *VERSION, "prediction_timestamp")
    first_label = (
        labels.where(F.col("true_label").isin(0, 1) & F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.min("observed_at").alias("first_observed"))
    )
    rows = ok.join(first_label, "request_id", "left").select(
        *VERSION,
        month_text("prediction_timestamp").alias("month"),
        (
            (F.unix_micros("first_observed") - F.unix_micros("prediction_timestamp")) / F.lit(86400.0 * 1e6)
        ).alias("delay_days"),
    )
    g = [*VERSION, "month"]
    counts = rows.groupBy(*g).agg(
        F.count(F.lit(1)).alias("successes"), F.count("delay_days").alias("labelled")
    )
    med = exact_percentiles(rows, g, "delay_days", {"median_delay_days": 0.5})
    return counts.join(med, g, "left").select(
        *g, "successes", "labelled", ratio0(F.col("labelled"), F.col("successes")).alias("coverage"), "median_delay_days"
    )


LABEL_COVERAGE_REPORT_SQL = """
WITH ok AS (
  SELECT request_id, model_name, model_version, prediction_timestamp FROM prediction_logs
  WHERE status_code BETWEEN 200 AND 299 AND COALESCE(LENGTH(TRIM(error_message)), 0) = 0),
fl AS (
  SELECT request_id, MIN(observed_at) AS fo FROM ground_truth_labels
  WHERE true_label IN (0, 1) AND request_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT model_name, model_version, strftime(prediction_timestamp, '%Y-%m') AS month,
         (epoch_us(fo) - epoch_us(prediction_timestamp)) / (86400.0 * 1e6) AS d
  FROM ok LEFT JOIN fl USING (request_id))
SELECT model_name, model_version, month, COUNT(*) AS successes, COUNT(d) AS labelled,
       COUNT(d) * 1.0 / COUNT(*) AS coverage, quantile_cont(d, 0.5) AS median_delay_days
FROM r GROUP BY 1, 2, 3
"""


def _fold_pairs(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return _pairs(spark, data_dir).withColumn("fold", F.pmod(F.col("id"), F.lit(k)).cast("int"))


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-minimising threshold per fold (lowest on ties), combined by the median.

    Logged scores stand in for out-of-fold scores; the fold of a pair is its
    prediction id modulo 5.
    """
    best = ev.best_thresholds(_fold_pairs(spark, data_dir), ["fold"], COST_FN, COST_FP)
    # one row per fold: the fold summary is a window over at most k rows
    folds = Window.partitionBy()
    return best.select(
        "fold",
        "best_threshold",
        "best_cost",
        F.median("best_threshold").over(folds).alias("median_threshold"),
        F.avg("best_cost").over(folds).alias("mean_cost"),
        F.stddev_pop("best_cost").over(folds).alias("std_cost"),
    )


TUNE_THRESHOLD_SQL = (
    "WITH "
    + _PAIRS_SQL
    + """,
f AS (SELECT *, CAST(id % 5 AS INTEGER) AS fold FROM p),
c AS (SELECT DISTINCT fold, score AS t FROM f),
k AS (
  SELECT c.fold, c.t,
         10 * SUM(CASE WHEN f.score < c.t AND f.y = 1 THEN 1 ELSE 0 END)
           + SUM(CASE WHEN f.score >= c.t AND f.y = 0 THEN 1 ELSE 0 END) AS cost
  FROM c JOIN f ON c.fold = f.fold GROUP BY 1, 2),
b AS (
  SELECT fold, t AS best_threshold, cost AS best_cost FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY fold ORDER BY cost, t) AS rn FROM k) WHERE rn = 1)
SELECT fold, best_threshold, best_cost,
       (SELECT quantile_cont(best_threshold, 0.5) FROM b) AS median_threshold,
       (SELECT AVG(best_cost) FROM b) AS mean_cost,
       (SELECT stddev_pop(best_cost) FROM b) AS std_cost
FROM b
"""
)


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model versions by mean tuned fold cost (4 places), then stability (3 places)."""
    best = ev.best_thresholds(_fold_pairs(spark, data_dir), ["model_version", "fold"], COST_FN, COST_FP)
    per = best.groupBy("model_version").agg(
        F.avg("best_cost").alias("_mean"), F.stddev_pop("best_cost").alias("_std")
    )
    per = per.select(
        "model_version",
        F.round("_mean", 4).alias("mean_cost"),
        F.when(F.col("_mean") != 0, F.round(F.col("_std") / F.col("_mean"), 3)).alias("stability"),
    )
    # one row per candidate model version
    rank = Window.orderBy(F.col("mean_cost").asc(), F.col("stability").asc_nulls_last(), "model_version")
    return per.withColumn("rank", F.row_number().over(rank))


SELECT_MODEL_SQL = (
    "WITH "
    + _PAIRS_SQL
    + """,
f AS (SELECT *, CAST(id % 5 AS INTEGER) AS fold FROM p),
c AS (SELECT DISTINCT model_version, fold, score AS t FROM f),
k AS (
  SELECT c.model_version, c.fold, c.t,
         10 * SUM(CASE WHEN f.score < c.t AND f.y = 1 THEN 1 ELSE 0 END)
           + SUM(CASE WHEN f.score >= c.t AND f.y = 0 THEN 1 ELSE 0 END) AS cost
  FROM c JOIN f ON c.fold = f.fold AND c.model_version = f.model_version GROUP BY 1, 2, 3),
b AS (
  SELECT model_version, fold, cost FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY model_version, fold ORDER BY cost, t) AS rn FROM k) WHERE rn = 1),
s AS (SELECT model_version, AVG(cost) AS m, stddev_pop(cost) AS sd FROM b GROUP BY 1)
SELECT model_version, ROUND(m, 4) AS mean_cost, CASE WHEN m <> 0 THEN ROUND(sd / m, 3) END AS stability,
       ROW_NUMBER() OVER (ORDER BY ROUND(m, 4), CASE WHEN m <> 0 THEN ROUND(sd / m, 3) END NULLS LAST, model_version)
         AS rank
FROM s
"""
)


def histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width score histogram per true class, over each class's own score range."""
    pairs = _pairs(spark, data_dir).select("true_label", F.col("score").cast("double").alias("s"))
    rng = pairs.groupBy("true_label").agg(F.min("s").alias("mn"), F.max("s").alias("mx"), F.count("s").alias("n"))
    rng = rng.select(
        "true_label",
        "n",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    x = pairs.where(F.col("s").isNotNull()).join(rng, "true_label")
    i0 = F.floor((F.col("s") - F.col("lo")) / F.col("w")).cast("int")
    i1 = F.when(F.col("s") < F.col("lo") + i0 * F.col("w"), i0 - 1).otherwise(i0)
    i2 = F.when(F.col("s") >= F.col("lo") + (i1 + 1) * F.col("w"), i1 + 1).otherwise(i1)
    binned = x.select("true_label", F.least(F.greatest(i2, F.lit(0)), F.lit(bins - 1)).alias("bin"))
    counts = binned.groupBy("true_label", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select("true_label", "n", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["true_label", "bin"], "left").select(
        "true_label",
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        (F.coalesce(F.col("count"), F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"),
    )


HISTOGRAM_SQL = (
    "WITH "
    + _PAIRS_SQL
    + """,
r AS (
  SELECT y AS true_label, COUNT(*) AS n,
         CASE WHEN MIN(score) = MAX(score) THEN MIN(score) - 0.5 ELSE MIN(score) END AS lo,
         CASE WHEN MIN(score) = MAX(score) THEN MAX(score) + 0.5 ELSE MAX(score) END AS hi
  FROM p GROUP BY 1),
g AS (SELECT r.*, (hi - lo) / 30 AS w, b.bin FROM r, (SELECT range AS bin FROM range(30)) b),
x AS (
  SELECT p.y AS true_label,
         LEAST(GREATEST(CAST(FLOOR((p.score - r.lo) / ((r.hi - r.lo) / 30)) AS INTEGER), 0), 29) AS xbin
  FROM p JOIN r ON p.y = r.true_label)
SELECT g.true_label, CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS bin_start, lo + (g.bin + 1) * w AS bin_end,
       COALESCE(c.cnt, 0) AS count, COALESCE(c.cnt, 0) / (n * w) AS density
FROM g LEFT JOIN (SELECT true_label, xbin, COUNT(*) AS cnt FROM x GROUP BY 1, 2) c
  ON g.true_label = c.true_label AND g.bin = c.xbin
"""
)


EVALUATION = [*VERSION, "dataset_name"]


def valid_evaluations(stored: DataFrame) -> DataFrame:
    """Of all runs of an evaluation the latest, with the latest evaluation of each dataset marked.

    Runs of one evaluation share model, version, dataset and window, where an
    open window bound (null) equals another open one. The run computed last
    counts, of several the one with the greatest id. A run is taken as a whole,
    so its own nulls stay.
    """
    step = F.struct("computed_at", "id")
    run = F.struct(*[F.col(c) for c in stored.columns])
    valid = stored.groupBy(*EVALUATION, "window_start", "window_end").agg(F.max_by(run, step).alias("run")).select("run.*")
    latest = F.max(step).over(Window.partitionBy(*EVALUATION))
    return valid.withColumn("is_latest", step == latest)


def evaluation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model evaluations that are still valid, with the latest of each model version and dataset marked."""
    prepare(spark)
    return valid_evaluations(read_table(spark, data_dir, "evaluation_metrics"))


EVALUATION_HISTORY_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY model_name, model_version, dataset_name, window_start, window_end
                               ORDER BY computed_at DESC, id DESC) AS nth FROM evaluation_metrics)
SELECT * EXCLUDE (nth), ROW_NUMBER() OVER (PARTITION BY model_name, model_version, dataset_name
                                           ORDER BY computed_at DESC, id DESC) = 1 AS is_latest
FROM r WHERE nth = 1
"""
