"""What became of logged decisions: fairness across client groups, and scores calibrated to outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.functions.common import safe_ratio
from lendwatch.operators.calibration import calibrate
from lendwatch.operators.evaluation import confusion
from lendwatch.plans.evaluation import COST_FN, COST_FP, VERSION
from lendwatch.session import prepare
from lendwatch.sources.stores import write_run
from lendwatch.sources.tables import read_table

SEGMENTS = ["CODE_GENDER", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS"]

# Refusing costs less than accepting from this default probability on, as a missed default costs ten refusals.
BREAK_EVEN = COST_FP / (COST_FN + COST_FP)
# Bounds of the risk classes: half the break-even probability, and the break-even probability.
RISK_BOUNDS = (BREAK_EVEN / 2, BREAK_EVEN)
COUNTS = ["tp", "fp", "fn", "tn"]


def _outcomes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Answered predictions and usable labels."""
    prepare(spark)
    logs = read_table(spark, data_dir, "prediction_logs").where(F.col("status_code") == 200)
    labels = read_table(spark, data_dir, "ground_truth_labels").where(F.col("true_label").isin(0, 1) & F.col("request_id").isNotNull())
    return logs, labels.select("request_id", "true_label")


def segment_counts(logs: DataFrame, labels: DataFrame, segments: list[str] = SEGMENTS) -> DataFrame:
    """Confusion counts of stored decisions per model version, segment and value.

    Segment values are read from the logged request, without surrounding white
    space and in lower case; whatever is absent or blank is 'unknown'. Only
    these few values travel to the join, and pairs are counted per combination
    of values before they are dealt out to the segments.
    """
    read = logs.select("request_id", *VERSION, "prediction", F.json_tuple("input_data", *segments).alias(*segments))

    def clean(c: str) -> F.Column:
        text = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
        return F.coalesce(F.when(text != "", text), F.lit("unknown")).alias(c)

    pairs = read.select("request_id", *VERSION, "prediction", *[clean(c) for c in segments]).join(labels, "request_id")
    combined = pairs.groupBy(*VERSION, *segments).agg(
        F.count(F.lit(1)).alias("sample_size"), *confusion(pairs, [], F.col("prediction"))
    )
    entries = F.array(*[F.struct(F.lit(c).alias("segment"), F.col(c).alias("value")) for c in segments])
    long = combined.select(*VERSION, F.explode(entries).alias("_s"), "sample_size", *COUNTS)
    return long.groupBy(*VERSION, F.col("_s.segment").alias("segment"), F.col("_s.value").alias("value")).agg(
        *[F.sum(c).alias(c) for c in ("sample_size", *COUNTS)]
    )


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refusals, errors and cost of logged decisions by gender, income type, education and family status."""
    c = segment_counts(*_outcomes(spark, data_dir))
    tp, fp, fn, tn, n = (F.col(x) for x in (*COUNTS, "sample_size"))
    return c.select(
        *VERSION,
        "segment",
        "value",
        "sample_size",
        *COUNTS,
        safe_ratio(tp + fn, n).alias("default_rate"),
        safe_ratio(tp + fp, n).alias("refusal_rate"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(fp, fp + tn).alias("false_refusal_rate"),
        safe_ratio(COST_FN * fn + COST_FP * fp, n).alias("cost_per_case"),
    )


SEGMENT_SCORECARD_SQL = r"""
WITH p AS (
  SELECT l.model_name, l.model_version, l.prediction AS d, g.true_label AS y,
         CASE WHEN json_valid(l.input_data) THEN l.input_data END AS j
  FROM prediction_logs l JOIN ground_truth_labels g ON l.request_id = g.request_id
  WHERE l.status_code = 200 AND g.true_label IN (0, 1)),
s AS (
  SELECT p.*, k.segment, lower(regexp_replace(json_extract_string(j, '$.' || k.segment), '^\s+|\s+$', '', 'g')) AS v
  FROM p, (VALUES ('CODE_GENDER'), ('NAME_INCOME_TYPE'), ('NAME_EDUCATION_TYPE'), ('NAME_FAMILY_STATUS')) k(segment)),
c AS (
  SELECT model_name, model_version, segment, CASE WHEN v IS NULL OR v = '' THEN 'unknown' ELSE v END AS value,
         COUNT(*) AS sample_size, COUNT(*) FILTER (d = 1 AND y = 1) AS tp, COUNT(*) FILTER (d = 1 AND y = 0) AS fp,
         COUNT(*) FILTER (d = 0 AND y = 1) AS fn, COUNT(*) FILTER (d = 0 AND y = 0) AS tn
  FROM s GROUP BY 1, 2, 3, 4)
SELECT *, (tp + fn) * 1.0 / sample_size AS default_rate, (tp + fp) * 1.0 / sample_size AS refusal_rate,
       CASE WHEN tp + fn > 0 THEN tp * 1.0 / (tp + fn) END AS recall,
       CASE WHEN fp + tn > 0 THEN fp * 1.0 / (fp + tn) END AS false_refusal_rate,
       (10.0 * fn + fp) / sample_size AS cost_per_case
FROM c
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability and risk class of every answered request, from the outcomes of its model version.

    The curves are stored for later scores. A version without a labelled
    request has no curve, so its requests get neither value.
    """
    logs, labels = _outcomes(spark, data_dir)
    scored = logs.select("request_id", *VERSION, "score")
    curve, calibrated = calibrate(scored.join(labels, "request_id", "left"), VERSION)
    write_run(spark, curve, "calibration_curves")
    p = F.col("calibrated_score")
    risk = F.when(p < RISK_BOUNDS[0], "low").when(p < RISK_BOUNDS[1], "medium").when(p.isNotNull(), "high")
    return scored.join(calibrated, [*VERSION, "score"], "left").select("request_id", *VERSION, "score", p, risk.alias("risk_class"))
