"""Bucketed running totals, exact percentiles and AUC against brute force, with ties and skewed groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwatch.operators import evaluation as ev
from lendwatch.operators.ordered import exact_percentiles, running_totals


def _rows(n=3000, seed=7):
    rng = np.random.default_rng(seed)
    # one hot group holds most rows; values have many ties
    g = np.where(rng.random(n) < 0.7, "hot", rng.choice(["a", "b"], n))
    s = np.round(rng.random(n), 2)
    y = (rng.random(n) < 0.2 + 0.5 * s).astype(int)
    return [(str(a), float(b), int(c)) for a, b, c in zip(g, s, y)]


@pytest.mark.parametrize("ranges", [None, 2, 16])
def test_running_totals_match_brute_force(spark, ranges):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, score double, y int")
    counts = ev.score_counts(df, ["g"], "score", "y")
    got = {(r.g, r.score): (r.pos_below, r.neg_below) for r in running_totals(counts, ["g"], "score", ["pos", "neg"], n_buckets=ranges).collect()}
    for (g, s), (pb, nb) in got.items():
        assert pb == sum(1 for a, b, c in rows if a == g and b < s and c == 1)
        assert nb == sum(1 for a, b, c in rows if a == g and b < s and c == 0)


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_exact_with_ties(spark):
    rows = _rows(800)
    df = spark.createDataFrame(rows, "g string, score double, y int").repartition(5)
    got = {r.g: r.roc_auc for r in ev.roc_auc(df, ["g"], "score", "y").collect()}
    for g in ("hot", "a", "b"):
        sub = [(s, y) for a, s, y in rows if a == g]
        assert got[g] == pytest.approx(_auc([s for s, _ in sub], [y for _, y in sub]), rel=1e-12)


def test_evaluation_of_five_decisions(spark):
    from lendwatch.plans.evaluation import evaluate_pairs

    # five logged decisions invented for this test: at 0.4, two defaults of three are caught and one good client is refused
    decisions = [(0.91, 1, 30.0), (0.62, 0, 50.0), (0.45, 1, 40.0), (0.33, 1, 80.0), (0.05, 0, 25.0)]
    pairs = spark.createDataFrame(
        [(f"q{n}", "m", "v", s, 0.4, ms, y, f"2025-05-0{n} 12:00:00") for n, (s, y, ms) in enumerate(decisions, 1)],
        "request_id string, model_name string, model_version string, score double, threshold_used double, "
        "latency_ms double, true_label int, ts string",
    ).withColumn("prediction_timestamp", F.to_timestamp("ts"))
    r = evaluate_pairs(pairs).first()
    assert (r.tp, r.tn, r.fp, r.fn) == (2, 1, 1, 1)
    assert r.precision == pytest.approx(2 / 3) and r.recall == pytest.approx(2 / 3) and r.f1 == pytest.approx(2 / 3)
    assert r.business_cost == 11.0
    # of the six pairs of a default and a good client, four are ranked right
    assert r.roc_auc == pytest.approx(4 / 6)
    assert r.pr_auc == pytest.approx((1 + 2 / 3 + 3 / 4) / 3)
    assert r.mean_latency_ms == pytest.approx(45.0) and r.threshold_used == 0.4


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(size=2001), 1)
    groups = rng.choice(["x", "y"], size=vals.size, p=[0.9, 0.1])
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, vals)] + [("x", None)], "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95, "p1": 0.01}, n_buckets=8).collect()}
    for g in ("x", "y"):
        sub = vals[groups == g]
        assert got[g].p50 == pytest.approx(np.percentile(sub, 50))
        assert got[g].p95 == pytest.approx(np.percentile(sub, 95))
        assert got[g].p1 == pytest.approx(np.percentile(sub, 1))


def test_cost_curve_grid(spark):
    rows = [("g", s / 100.0, int(s % 3 == 0)) for s in range(0, 101)]
    df = spark.createDataFrame(rows, "g string, score double, y int")
    curve = {round(r.threshold, 2): r for r in ev.cost_curve(df, ["g"], 10, 1, score_col="score", label_col="y").collect()}
    assert len(curve) == 99
    for t in (0.01, 0.07, 0.29, 0.5, 0.99):
        fn = sum(1 for _, s, y in rows if s < t and y == 1)
        fp = sum(1 for _, s, y in rows if s >= t and y == 0)
        assert (curve[t].fn, curve[t].fp) == (fn, fp)
    assert sum(r.is_optimum for r in curve.values()) == 1


def test_totals_over_many_ranges(spark, monkeypatch):
    from lendwatch.operators import ordered

    monkeypatch.setattr(ordered, "RANGE_ROWS", 7)
    df = spark.range(900).selectExpr("id % 3 AS g", "CAST(id AS DOUBLE) AS v", "1L AS n")
    out = ordered.running_totals(df, ["g"], "v", ["n"], with_next=True)
    got = out.collect()
    assert all(r.n_below == r.v // 3 and r.next_value == (r.v + 3 if r.v < 897 else None) for r in got) and len(got) == 900
