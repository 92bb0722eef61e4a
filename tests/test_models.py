"""Default models on planted signal, model persistence, and stream scoring against batch scoring."""

from __future__ import annotations

import json
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendwatch.operators import evaluation as ev
from lendwatch.operators.models import DefaultModel, train_default
from lendwatch.sources.stores import store_path


@pytest.fixture(scope="module")
def planted(spark):
    # made-up applicants whose default depends on one external score
    rng = np.random.default_rng(21)
    n = 1500
    ext = rng.random(n)
    income = rng.lognormal(11, 0.5, n)
    y = (rng.random(n) < 0.05 + 0.4 * (ext < 0.3)).astype(int)
    rows = [
        (int(i), int(t), float(e) if i % 9 else None, float(m), "cash loan" if i % 2 else "Revolving", "M" if i % 3 else None)
        for i, (t, e, m) in enumerate(zip(y, ext, income))
    ]
    return spark.createDataFrame(
        rows, "SK_ID_CURR bigint, TARGET int, EXT_SOURCE_2 double, AMT_INCOME_TOTAL double, NAME_CONTRACT_TYPE string, CODE_GENDER string"
    )


def test_models_beat_the_prior(planted):
    train, test = planted.where(F.col("SK_ID_CURR") % 5 != 0), planted.where(F.col("SK_ID_CURR") % 5 == 0)
    for kind, weight in (("logistic", None), ("boosted_trees", "ratio")):
        params = {"maxIter": 10, "maxDepth": 3} if kind == "boosted_trees" else None
        model = train_default(train, kind, params, weight=weight)
        auc = ev.roc_auc(model.score(test), [], "score", "TARGET").first()["roc_auc"]
        assert auc > 0.7, (kind, auc)
        assert 0 < model.threshold < 1


def test_model_round_trip_and_threshold_fallback(spark, planted):
    model = train_default(planted, "logistic")
    path = store_path(spark, f"test_models/{uuid.uuid4().hex}")
    model.save(path)
    again = DefaultModel.load(spark, path)
    a = {r.SK_ID_CURR: r.score for r in model.score(planted).collect()}
    b = {r.SK_ID_CURR: r.score for r in again.score(planted).collect()}
    assert a == b and again.threshold == model.threshold
    bad = store_path(spark, f"test_models/{uuid.uuid4().hex}")
    model.pipeline.write().save(f"{bad}/pipeline")
    meta = json.dumps({"threshold": "n/a", "nums": model.nums, "cats": model.cats})
    spark.createDataFrame([(meta,)], "meta string").write.json(f"{bad}/meta")
    assert DefaultModel.load(spark, bad).threshold == 0.5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_scoring_equals_batch(spark, data_root, folder):
    from lendwatch.plans.scoring import score_requests
    from lendwatch.streaming.jobs import stream_scoring

    data_dir = os.path.join(data_root, folder)
    cols = ["request_id", "client_id", "received_at", "status", "score", "prediction", "threshold_used"]
    batch = sorted(tuple(r[c] for c in cols) for r in score_requests(spark, data_dir).select(*cols).collect())
    stream = sorted(tuple(r[c] for c in cols) for r in stream_scoring(spark, data_dir).select(*cols).collect())
    assert batch == stream
    assert len({r[0] for r in batch}) == len(batch)


def test_shuffled_columns_are_scored_as_if_the_rows_were_rewritten(spark, planted):
    from lendwatch.operators import sampling as sp
    from lendwatch.plans.modeling import column_parts, permuted_recall, shuffles

    train, test = planted.where(F.col("SK_ID_CURR") % 5 != 0), planted.where(F.col("SK_ID_CURR") % 5 == 0)
    model = train_default(train, "logistic")
    rows, columns, intercept = column_parts(model, test)
    got = {r.column_name: r for r in permuted_recall(rows, columns, intercept, model.threshold, 2, 7).collect()}
    assert set(got) == set(planted.columns) - {"SK_ID_CURR", "TARGET"}
    base = sp.hash_rank(test, [], "SK_ID_CURR", 7).orderBy("_rank").drop("_rank").toPandas()
    assert max(got, key=lambda c: got[c].baseline_recall - got[c].mean_permuted_recall) == "EXT_SOURCE_2"

    def recall(pdf) -> float:
        clean = [tuple(None if v != v else v for v in r) for r in pdf[planted.columns].itertuples(index=False)]
        scored = model.score(spark.createDataFrame(clean, planted.schema)).toPandas()
        return (scored.score[scored.TARGET == 1] >= model.threshold).mean()

    assert got["EXT_SOURCE_2"].baseline_recall == pytest.approx(recall(base))
    for column in ("EXT_SOURCE_2", "CODE_GENDER"):
        values = []
        for factor, shift in shuffles(len(base), 2, 7):
            givers = (np.arange(len(base)) * factor + shift) % len(base)
            assert len(set(givers)) == len(base)
            values.append(recall(base.assign(**{column: base[column].to_numpy()[givers]})))
        assert got[column].mean_permuted_recall == pytest.approx(np.mean(values))
    nobody = permuted_recall(rows.limit(0), columns, intercept, model.threshold, 2, 7).collect()
    assert {r.baseline_recall for r in nobody} == {0.0}
