"""Model-quality operators over (score, label) rows: confusion counts, ROC AUC,
precision-recall curves, average precision, cost curves and threshold search.

Every operator first collapses its input to one row per (group, distinct
score) with positive and negative counts (a partial + final hash aggregate),
then uses :func:`lendwatch.operators.ordered.running_totals` for anything that
needs an order. No group ever lands on a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.functions.common import count_when, f_beta, ratio0
from lendwatch.operators.ordered import running_totals


def score_counts(
    pairs: DataFrame, group_cols: Sequence[str], score_col: str = "score", label_col: str = "true_label"
) -> DataFrame:
    """One row per group and distinct score (null read as 0): ``pos``, ``neg``."""
    return pairs.groupBy(*group_cols, F.coalesce(F.col(score_col).cast("double"), F.lit(0.0)).alias("score")).agg(
        count_when(F.col(label_col) == 1).alias("pos"), count_when(F.col(label_col) == 0).alias("neg")
    )


def ranked_scores(counts: DataFrame, group_cols: Sequence[str], n_buckets: int | None = None, materialize: bool = True) -> DataFrame:
    """Adds ``pos_below``/``neg_below`` (strictly lower scores) and group totals ``P``/``N``."""
    keys = list(group_cols) or ["_all"]
    if not group_cols:
        counts = counts.withColumn("_all", F.lit(0))
    r = running_totals(counts, keys, "score", ["pos", "neg"], n_buckets, materialize=materialize)
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    out = r.join(totals, keys)
    return out if group_cols else out.drop("_all")


def _auc_terms(r: DataFrame) -> dict:
    """Aggregate expressions over ranked score rows."""
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    tp_ge = (F.col("P") - F.col("pos_below")).cast("double")
    n_ge = (F.col("P") + F.col("N") - F.col("pos_below") - F.col("neg_below")).cast("double")
    tp_gt = tp_ge - pos
    n_gt = n_ge - pos - neg
    prec = ratio0(tp_ge, n_ge)
    prec_prev = F.when(n_gt > 0, tp_gt / n_gt).otherwise(F.lit(1.0))
    return {
        "auc_num": F.sum(pos * (F.col("neg_below").cast("double") + neg / 2)),
        "ap_num": F.sum(pos * prec),
        "trap_num": F.sum(pos * (prec + prec_prev) / 2),
    }


def roc_auc(pairs: DataFrame, group_cols: Sequence[str], score_col="score", label_col="true_label") -> DataFrame:
    """positives, negatives and exact ROC AUC (ties count half) per group."""
    r = ranked_scores(score_counts(pairs, group_cols, score_col, label_col), group_cols)
    t = _auc_terms(r)
    agg = r.groupBy(*group_cols).agg(
        F.max("P").alias("positives"), F.max("N").alias("negatives"), t["auc_num"].alias("_num")
    )
    return agg.select(
        *group_cols,
        "positives",
        "negatives",
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_num") / (F.col("positives").cast("double") * F.col("negatives")),
        ).alias("roc_auc"),
    )


def pr_auc(pairs: DataFrame, group_cols: Sequence[str], score_col="score", label_col="true_label") -> DataFrame:
    """Average precision and trapezoid PR area per group with at least one positive."""
    r = ranked_scores(score_counts(pairs, group_cols, score_col, label_col), group_cols)
    t = _auc_terms(r)
    agg = r.groupBy(*group_cols).agg(F.max("P").alias("P"), t["ap_num"].alias("_ap"), t["trap_num"].alias("_tr"))
    return agg.where(F.col("P") > 0).select(
        *group_cols,
        (F.col("_ap") / F.col("P")).alias("average_precision"),
        (F.col("_tr") / F.col("P")).alias("pr_auc_trapezoid"),
    )


def pr_curve(pairs: DataFrame, group_cols: Sequence[str], score_col="score", label_col="true_label") -> DataFrame:
    """Precision and recall at every distinct score, plus the (recall 0, precision 1) end row."""
    r = ranked_scores(score_counts(pairs, group_cols, score_col, label_col), group_cols).where(F.col("P") > 0)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    points = r.select(
        *group_cols,
        F.col("score").alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        ratio0(tp, tp + fp).alias("precision"),
        ratio0(tp, F.col("P")).alias("recall"),
    )
    ends = (
        r.select(*group_cols)
        .distinct()
        .select(
            *group_cols,
            F.lit(None).cast("double").alias("threshold"),
            F.lit(0).cast("bigint").alias("tp"),
            F.lit(0).cast("bigint").alias("fp"),
            F.lit(1.0).alias("precision"),
            F.lit(0.0).alias("recall"),
        )
    )
    return points.unionByName(ends)


def confusion(
    rows: DataFrame,
    group_cols: Sequence[str],
    decision: F.Column,
    label_col: str = "true_label",
) -> list:
    """Aggregate expressions for tp, fp, fn, tn given a 0/1 decision column."""
    y = F.col(label_col)
    return [
        count_when((decision == 1) & (y == 1)).alias("tp"),
        count_when((decision == 1) & (y == 0)).alias("fp"),
        count_when((decision == 0) & (y == 1)).alias("fn"),
        count_when((decision == 0) & (y == 0)).alias("tn"),
    ]


def rate_columns(beta: float = 2.0) -> list:
    """precision, recall, f1 and f-beta from tp/fp/fn columns; zero divisors give 0."""
    precision = ratio0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio0(F.col("tp"), F.col("tp") + F.col("fn"))
    return [
        precision.alias("precision"),
        recall.alias("recall"),
        f_beta(precision, recall, 1.0).alias("f1"),
        f_beta(precision, recall, beta).alias("fbeta"),
    ]


def cost_curve(
    pairs: DataFrame,
    group_cols: Sequence[str],
    cost_fn: float = 10,
    cost_fp: float = 1,
    steps: int = 100,
    score_col: str = "score",
    label_col: str = "true_label",
) -> DataFrame:
    """FN, FP and cost at thresholds 1/steps .. (steps-1)/steps, with the first minimum marked.

    Each score falls in slot j = number of grid thresholds it reaches, so the
    curve is a running sum over at most ``steps`` slots per group: no theta
    join and no per-row window.
    """
    s = F.coalesce(F.col(score_col).cast("double"), F.lit(0.0))
    j0 = F.least(F.greatest(F.floor(s * steps), F.lit(0)), F.lit(steps)).cast("int")
    # correct the float floor so that slot j means j/steps <= s < (j+1)/steps exactly
    j1 = F.when((j0 < steps) & (s >= (j0 + 1) / F.lit(float(steps))), j0 + 1).otherwise(j0)
    slot = F.when((j1 > 0) & (s < j1 / F.lit(float(steps))), j1 - 1).otherwise(j1)
    per_slot = pairs.groupBy(*group_cols, slot.alias("slot")).agg(
        count_when(F.col(label_col) == 1).alias("pos"), count_when(F.col(label_col) == 0).alias("neg")
    )
    grid = (
        per_slot.select(*group_cols)
        .distinct()
        .select(*group_cols, F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("slot"))
    )
    full = grid.join(per_slot, list(group_cols) + ["slot"], "left").fillna(0, ["pos", "neg"])
    w = Window.partitionBy(*group_cols).orderBy("slot")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = full.select(
        *group_cols,
        "slot",
        F.sum("pos").over(upto).alias("pos_upto"),
        F.sum("neg").over(upto).alias("neg_upto"),
        F.sum("neg").over(Window.partitionBy(*group_cols)).alias("N"),
    )
    # threshold i/steps: FN = positives in slots < i, FP = negatives in slots >= i
    curve = full.where((F.col("slot") >= 0) & (F.col("slot") < steps - 1)).select(
        *group_cols,
        ((F.col("slot") + 1) / F.lit(float(steps))).alias("threshold"),
        F.col("pos_upto").cast("bigint").alias("fn"),
        (F.col("N") - F.col("neg_upto")).cast("bigint").alias("fp"),
    )
    curve = curve.withColumn("cost", (F.col("fn") * cost_fn + F.col("fp") * cost_fp).cast("bigint"))
    best = Window.partitionBy(*group_cols).orderBy("cost", "threshold")
    return curve.withColumn("is_optimum", F.row_number().over(best) == 1)


def best_thresholds(
    pairs: DataFrame,
    group_cols: Sequence[str],
    cost_fn: float = 10,
    cost_fp: float = 1,
    score_col: str = "score",
    label_col: str = "true_label",
) -> DataFrame:
    """Per group, the distinct score t minimising cost_fn*FN + cost_fp*FP at decision score >= t.

    The lowest such threshold wins ties. Returns group columns,
    ``best_threshold`` and ``best_cost``.
    """
    r = ranked_scores(score_counts(pairs, group_cols, score_col, label_col), group_cols)
    cost = F.col("pos_below") * cost_fn + (F.col("N") - F.col("neg_below")) * cost_fp
    c = r.select(*group_cols, "score", cost.alias("cost"))
    best = c.groupBy(*group_cols).agg(F.min(F.struct("cost", "score")).alias("_b"))
    return best.select(
        *group_cols, F.col("_b.score").alias("best_threshold"), F.col("_b.cost").cast("bigint").alias("best_cost")
    )
