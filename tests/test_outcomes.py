"""Calibration against the definition of isotonic regression, on made-up scores and on logged ones."""

from __future__ import annotations

import numpy as np
import pytest

from lendwatch.operators import calibration
from lendwatch.plans.outcomes import calibrate_scores, segment_scorecard


def brute_force(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct scores and their fitted values: the largest over starts of the smallest mean over ends."""
    x = np.unique(scores)
    n = np.array([(scores == v).sum() for v in x])
    s = np.array([labels[scores == v].sum() for v in x])
    value = [max(min(s[a : b + 1].sum() / n[a : b + 1].sum() for b in range(i, len(x))) for a in range(i + 1)) for i in range(len(x))]
    return x, np.array(value)


@pytest.mark.parametrize("range_rows", [1 << 16, 7])
def test_calibration_is_the_isotonic_fit(spark, monkeypatch, range_rows):
    monkeypatch.setattr(calibration, "RANGE_ROWS", range_rows)
    rng = np.random.default_rng(5)
    rows = []
    for group, size in (("a", 150), ("b", 40), ("falling", 20)):
        scores = np.round(rng.random(size), 2)
        chance = 1 - scores if group == "falling" else scores
        rows += [(group, float(s), int(rng.random() < c)) for s, c in zip(scores, chance)]
    asked = [(g, float(s), None) for g in ("a", "b", "falling", "unlabelled") for s in (-3.0, 0.0, 0.123, 0.5, 0.5, 0.777, 9.0)]
    df = spark.createDataFrame([*rows, *asked, ("a", None, 1)], "version string, score double, true_label int")
    _, out = calibration.calibrate(df, ["version"])
    got = {(r.version, r.score): r.calibrated_score for r in out.collect()}
    assert len(got) == len({(g, s) for g, s, _ in [*rows, *asked]})
    for group in ("a", "b", "falling"):
        x, y = brute_force(np.array([s for g, s, _ in rows if g == group]), np.array([t for g, _, t in rows if g == group]))
        for (g, s), v in got.items():
            if g == group:
                assert v == pytest.approx(np.interp(s, x, y), abs=1e-12)
    assert all(v is None for (g, _), v in got.items() if g == "unlabelled")


def test_calibrated_scores_average_to_the_default_rate(spark, sf001):
    out = calibrate_scores(spark, sf001).toPandas()
    labels = spark.read.parquet(f"{sf001}/ground_truth_labels.parquet").where("true_label in (0, 1)").select("request_id", "true_label").toPandas()
    pairs = out.merge(labels, on="request_id")
    means = pairs.groupby("model_version")[["calibrated_score", "true_label"]].mean()
    assert len(means) and np.allclose(means.calibrated_score, means.true_label)
    assert out.request_id.is_unique
    order = out.sort_values("calibrated_score").risk_class.map({"low": 0, "medium": 1, "high": 2}).dropna()
    assert order.is_monotonic_increasing


def test_every_segment_counts_the_same_pairs(spark, odd):
    out = segment_scorecard(spark, odd).toPandas()
    totals = out.groupby(["model_name", "model_version", "segment"]).sample_size.sum().unstack()
    assert totals.shape[1] == 4 and (totals.nunique(axis=1) == 1).all()
