"""Hash-ranked samples, splits and folds, and SMOTE neighbours against a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwatch.operators import sampling as sp
from lendwatch.operators import smote
from lendwatch.operators.smote import SMOTE_FEATURES, nearest_neighbours, oversample, oversample_encoded


def _labelled(spark, n=1000, pos_share=0.13):
    rng = np.random.default_rng(1)
    y = (rng.random(n) < pos_share).astype(int)
    return spark.createDataFrame([(int(i) * 7 + 3, int(t)) for i, t in enumerate(y)], "SK_ID_CURR bigint, TARGET int")


def test_split_keeps_class_shares(spark):
    df = _labelled(spark)
    parts = sp.stratified_split(df, "TARGET", "SK_ID_CURR", 0.2, 42)
    counts = {(r.TARGET, r.part): r.n for r in parts.groupBy("TARGET", "part").agg(F.count("*").alias("n")).collect()}
    for t in (0, 1):
        total = counts[(t, "train")] + counts[(t, "test")]
        assert abs(counts[(t, "test")] - 0.2 * total) < 1
    again = sp.stratified_split(df.repartition(3), "TARGET", "SK_ID_CURR", 0.2, 42)
    assert sorted(parts.where("part = 'test'").select("SK_ID_CURR").collect()) == sorted(
        again.where("part = 'test'").select("SK_ID_CURR").collect()
    )


def test_folds_differ_by_at_most_one(spark):
    folds = sp.stratified_folds(_labelled(spark), "TARGET", "SK_ID_CURR", 5, 42)
    sizes = folds.groupBy("TARGET", "fold").agg(F.count("*").alias("n")).collect()
    for t in (0, 1):
        ns = [r.n for r in sizes if r.TARGET == t]
        assert len(ns) == 5 and max(ns) - min(ns) <= 1


def test_sample_ids_exact_and_repeatable(spark):
    df = _labelled(spark, 50)
    a = sorted(r[0] for r in sp.sample_ids(df, "SK_ID_CURR", 20, 9).collect())
    b = sorted(r[0] for r in sp.sample_ids(df.repartition(4), "SK_ID_CURR", 20, 9).collect())
    assert len(a) == 20 and a == b
    with pytest.raises(ValueError):
        sp.sample_ids(df, "SK_ID_CURR", 51, 9)


def test_nearest_neighbours_are_exact(spark):
    rng = np.random.default_rng(4)
    pts = rng.normal(size=(300, 3))
    pts[:40] = pts[0]  # a pile of identical points
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "id bigint, z0 double, z1 double, z2 double")
    got = nearest_neighbours(df, "id", ["z0", "z1", "z2"], k=5)
    kth = {r.id: r.d for r in got.groupBy("id").agg(F.max("dist").alias("d")).collect()}
    for i in range(0, 300, 13):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        d[i] = np.inf
        assert kth[i] == pytest.approx(np.sort(d)[4], abs=1e-12)


def test_nearest_neighbours_across_regions_and_piles(spark, monkeypatch):
    monkeypatch.setattr(smote, "REGION_POINTS", 32)
    rng = np.random.default_rng(5)
    pts = np.round(rng.normal(size=(600, 2)), 2)
    pts[100:160], pts[160:163] = pts[0], 50.0  # a pile of identical points, and a few far from all others
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "id bigint, z0 double, z1 double")
    got = {}
    for r in nearest_neighbours(df, "id", ["z0", "z1"], k=4).collect():
        got.setdefault(r.id, {})[r["rank"]] = r.nb
    for i in range(600):
        d = np.sqrt((pts[:, 0] - pts[i, 0]) ** 2 + (pts[:, 1] - pts[i, 1]) ** 2)
        d[i] = np.inf
        assert [got[i][r] for r in (1, 2, 3, 4)] == np.argsort(d, kind="stable")[:4].tolist()


def test_neighbours_of_a_large_pile_take_few_comparisons(spark, monkeypatch):
    compared = spark.sparkContext.accumulator(0)
    search = smote.nearest_of

    def counted(asked, points, *args):
        compared.add(len(asked) * len(points))
        return search(asked, points, *args)

    monkeypatch.setattr(smote, "nearest_of", counted)
    df = spark.range(20000).selectExpr("id", "double(id % 3) AS z0", "0D AS z1")
    got = nearest_neighbours(df, "id", ["z0", "z1"], k=5)
    assert got.count() == 100000 and got.where("dist > 0").count() == 0
    assert 0 < compared.value < 20000


def test_oversample_points_lie_between_neighbours(spark):
    rng = np.random.default_rng(8)
    rows = [(i, int(rng.random() < 0.15), *map(float, rng.normal(size=2))) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, y int, a double, b double")
    syn = oversample(df, "y", "id", ["a", "b"], ratio=0.5, k=5, seed=3).collect()
    n0 = sum(1 for r in rows if r[1] == 0)
    n1 = len(rows) - n0
    assert len(syn) == max(0, math.floor(0.5 * n0) - n1)
    by_id = {r[0]: r for r in rows}
    for s in syn[:50]:
        src, nb = by_id[s.source_id], by_id[s.neighbour_id]
        assert src[1] == nb[1] == 1 and s.source_id != s.neighbour_id and 0 <= s.u <= 1
        assert s.a == pytest.approx(src[2] + s.u * (nb[2] - src[2]))


def test_encoded_synthetic_rows_are_made_without_sending_whole_rows_to_every_task(spark):
    rng = np.random.default_rng(9)
    cols = [*SMOTE_FEATURES, "CNT_CHILDREN"]
    rows = [(i, int(i < 12), *map(float, rng.normal(size=len(cols))), "ab"[i % 2]) for i in range(80)]
    schema = "SK_ID_CURR bigint, TARGET int, " + ", ".join(f"{c} double" for c in cols) + ", CODE_GENDER string"
    out = oversample_encoded(spark.createDataFrame(rows, schema), cols, ["CODE_GENDER"])
    assert "Broadcast" not in out._jdf.queryExecution().executedPlan().toString()
    made = out.where("SK_ID_CURR < 0").collect()
    children = [r[2 + cols.index("CNT_CHILDREN")] for r in rows[:12]]
    assert len(made) == 34 - 12 and out.count() == 80 + 22
    assert all(r.TARGET == 1 and min(children) <= r.CNT_CHILDREN <= max(children) for r in made)


def test_stored_folds_and_parts_are_dealt_out_over_tasks(spark, monkeypatch):
    from lendwatch.plans.modeling import folds, split

    monkeypatch.setattr(sp, "TASK_ROWS", 100)
    rows = spark.range(1000).coalesce(1).select(F.col("id").alias("SK_ID_CURR"), (F.col("id") % 4 == 0).cast("int").alias("TARGET"))
    folded = folds(rows, 5)
    assert len(folded.inputFiles()) == 10
    assert [r["count"] for r in folded.groupBy("fold").count().collect()] == [200] * 5
    train, test = split(rows)
    assert sum("part=train" in f for f in train.inputFiles()) == 10
    assert (train.count(), test.count()) == (800, 200)
