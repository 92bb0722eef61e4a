"""Training, tuning, explanation and scoring of the default-risk model.

Labelled applications (TARGET 0 or 1) are split and folded with seeded hash
ranks, models are MLlib pipelines fitted on the cluster, and every
evaluation (AUC, thresholds, recalls) reuses the scale-safe operators of
:mod:`lendwatch.operators.evaluation`.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.functions.common import count_when, ratio0
from lendwatch.functions.features import MODEL_FEATURES, build_model_features
from lendwatch.operators import evaluation as ev
from lendwatch.operators import sampling as sp
from lendwatch.operators.encoding import Encoder
from lendwatch.operators.models import ID, LABEL, DefaultModel, input_columns, train_default
from lendwatch.session import cut_lineage, prepare
from lendwatch.sources.stores import append_new, new_run_id, store_path, write_run
from lendwatch.sources.tables import read_table

SEED = 42
COST_FN, COST_FP = 10, 1


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "applications")


def labelled(apps: DataFrame) -> DataFrame:
    return apps.where(F.col(LABEL).isin(0, 1))


def split(apps: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Stratified 80/20 parts of the labelled rows, stored once so that every fit reads plain files."""
    rows = labelled(apps)
    parts = sp.spread(sp.stratified_split(rows, LABEL, ID, 0.2, seed), rows)
    stored = write_run(apps.sparkSession, parts, "model_splits", partition_by=("part",))
    return stored.where(F.col("part") == "train").drop("part"), stored.where(F.col("part") == "test").drop("part")


def folds(df: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Stratified folds of labelled rows, stored once for the k fits that read them."""
    return write_run(df.sparkSession, sp.spread(sp.stratified_folds(df, LABEL, ID, k, seed), df), "model_folds")


def sample_clients(spark: SparkSession, data_dir: str, n: int = 20, seed: int = SEED) -> DataFrame:
    """A repeatable audit sample of exactly ``n`` distinct client ids."""
    return sp.sample_ids(_apps(spark, data_dir), ID, n, seed)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """80/20 train/test assignment of the labelled applications, per class."""
    return sp.stratified_split(labelled(_apps(spark, data_dir)), LABEL, ID, 0.2, seed).select(ID, LABEL, "part")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Five shuffled folds of the labelled applications that keep each class's share."""
    return sp.stratified_folds(labelled(_apps(spark, data_dir)), LABEL, ID, k, seed).select(ID, LABEL, "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and negatives-over-positives class weights of the default target."""
    return sp.class_weights(labelled(_apps(spark, data_dir)), LABEL)


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT TARGET, COUNT(*) AS rows FROM applications WHERE TARGET IN (0, 1) GROUP BY 1)
SELECT TARGET, rows, (SELECT SUM(rows) FROM c) / (2.0 * rows) AS balanced_weight,
       CASE WHEN TARGET = 0 THEN 1.0
            ELSE (SELECT rows FROM c WHERE TARGET = 0) * 1.0 / NULLIF((SELECT rows FROM c WHERE TARGET = 1), 0) END
         AS ratio_weight
FROM c
"""


def prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The no-skill baseline: prevalence as score, majority class as decision."""
    lab = labelled(_apps(spark, data_dir))
    agg = lab.agg(F.count(F.lit(1)).alias("rows"), count_when(F.col(LABEL) == 1).alias("positives"))
    prevalence = ratio0(F.col("positives"), F.col("rows"))
    majority = F.when(F.col("positives") > F.col("rows") / 2, F.lit(1)).otherwise(F.lit(0))
    return agg.select(
        "rows",
        "positives",
        prevalence.alias("prevalence"),
        majority.alias("majority_class"),
        F.lit(0.5).alias("roc_auc"),
        prevalence.alias("pr_auc"),
        F.when(majority == 0, F.col("positives") * COST_FN).otherwise(F.col("rows") - F.col("positives")).cast("bigint").alias("cost"),
    )


PRIOR_BASELINE_SQL = """
SELECT COUNT(*) AS rows, SUM(TARGET) AS positives, SUM(TARGET) * 1.0 / COUNT(*) AS prevalence,
       CASE WHEN SUM(TARGET) > COUNT(*) / 2.0 THEN 1 ELSE 0 END AS majority_class, 0.5 AS roc_auc,
       SUM(TARGET) * 1.0 / COUNT(*) AS pr_auc,
       CASE WHEN SUM(TARGET) > COUNT(*) / 2.0 THEN COUNT(*) - SUM(TARGET) ELSE 10 * SUM(TARGET) END AS cost
FROM applications WHERE TARGET IN (0, 1)
"""

ENCODED_NUMERIC = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "EXT_SOURCE_2"]
ENCODED_CATEGORIES = ["NAME_CONTRACT_TYPE", "CODE_GENDER"]


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit standardisation and one-hot levels on labelled applications, store the encoder, encode all applications."""
    apps = _apps(spark, data_dir)
    enc = Encoder.fit(labelled(apps), ENCODED_NUMERIC, ENCODED_CATEGORIES)
    write_run(spark, enc.to_frame(spark), "encoders")
    return enc.transform_long(apps, ID)


def _scored_test(model: DefaultModel, test: DataFrame) -> DataFrame:
    return model.score(test).select(ID, LABEL, "score")


LOGISTIC_REG = 0.05


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded, oversampled (SMOTE) logistic regression fitted on the training part; scores of the test part."""
    from lendwatch.operators.smote import oversample_encoded

    train, test = split(_apps(spark, data_dir))
    nums, cats = input_columns(train)
    augmented = oversample_encoded(train, nums, cats, ratio=0.5, k=5, seed=SEED)
    model = train_default(augmented, "logistic", {"maxIter": 1000, "regParam": LOGISTIC_REG}, nums=nums, cats=cats)
    model.save(store_path(spark, f"models/logistic/{new_run_id()}"))
    return _scored_test(model, test)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced random forest (500 trees, at least 5 rows per leaf); scores of the test part."""
    train, test = split(_apps(spark, data_dir))
    model = train_default(train, "random_forest", {"numTrees": 500, "minInstancesPerNode": 5}, weight="balanced")
    model.save(store_path(spark, f"models/random_forest/{new_run_id()}"))
    return _scored_test(model, test)


BOOSTED_DEFAULTS = {"maxDepth": 4, "stepSize": 0.1, "maxIter": 60, "subsamplingRate": 0.8}


def train_boosted_trees(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Weighted gradient-boosted trees with logistic loss; scores of the test part."""
    train, test = split(_apps(spark, data_dir))
    model = train_default(train, "boosted_trees", {**BOOSTED_DEFAULTS, **(params or {})}, weight="ratio")
    model.save(store_path(spark, f"models/boosted_trees/{new_run_id()}"))
    return _scored_test(model, test)


def out_of_fold_scores(folded: DataFrame, k: int, kind: str = "logistic", params: dict | None = None, served: bool = True) -> DataFrame:
    """Scores of each fold from a model fitted on the other folds (one distributed fit per fold)."""
    from concurrent.futures import ThreadPoolExecutor

    def fit(f: int) -> DataFrame:
        model = train_default(folded.where(F.col("fold") != f).drop("fold"), kind, params, with_threshold=False, served=served)
        return model.score(folded.where(F.col("fold") == f), keep=(ID, LABEL, "fold"))

    # the fold fits are independent distributed jobs: submit them from a few driver threads
    with ThreadPoolExecutor(max_workers=min(k, 4)) as pool:
        parts = list(pool.map(fit, range(k)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five-fold cross-validated ROC AUC of the default model, with mean, spread and stability."""
    folded = folds(labelled(_apps(spark, data_dir)), k)
    oof = out_of_fold_scores(folded, k)
    auc = ev.roc_auc(oof, ["fold"], "score", LABEL).select("fold", "roc_auc")
    rows = auc.collect()
    # one value per fold
    vals = [r.roc_auc for r in rows if r.roc_auc is not None]
    mean = sum(vals) / len(vals) if vals else None
    std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)) if vals else None
    stability = std / mean if mean and mean > 0 else None
    data = [(r.fold, r.roc_auc, mean, std, stability) for r in rows]
    return spark.createDataFrame(data, "fold int, roc_auc double, mean_auc double, std_auc double, stability double")


SEARCH_SPACE = {
    "maxDepth": [2, 3, 4, 5],
    "stepSize": [0.05, 0.1, 0.2, 0.3],
    "maxIter": [10, 20, 30],
    "subsamplingRate": [0.6, 0.8, 1.0],
    "minInstancesPerNode": [1, 5, 20],
}


def draw_settings(n: int, seed: int = SEED) -> list[dict]:
    rnd = random.Random(seed)
    return [{k: rnd.choice(v) for k, v in SEARCH_SPACE.items()} for _ in range(n)]


def search_hyperparameters(spark: SparkSession, data_dir: str, trials: int = 30, k: int = 3, parallelism: int = 4) -> DataFrame:
    """Random search of boosted-tree settings by mean k-fold ROC AUC.

    Per fold, the feature stages (imputation, encoding, assembly) are fitted
    once on that fold's training part and its rows cached; the settings are
    then fitted concurrently (MLlib fits are distributed jobs submitted from
    driver threads) and scored by exact ROC AUC.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from lendwatch.operators.models import build_pipeline, make_estimator, prepare_inputs

    lab = labelled(_apps(spark, data_dir))
    folded = folds(lab, k)
    nums, cats = input_columns(lab)
    data = prepare_inputs(folded, nums, cats, keep=(ID, LABEL, "fold"))
    settings = draw_settings(trials)
    # numBins=0 keeps every distinct score: the exact area, equal scores grouped (ties count half)
    auc = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="probability", numBins=0)
    per_fold = []
    for f in range(k):
        train = data.where(F.col("fold") != f)
        valid = data.where(F.col("fold") == f)
        stages = build_pipeline(make_estimator("boosted_trees"), nums, cats, scale=False).getStages()[:-1]
        features = Pipeline(stages=stages).fit(train)
        tr = features.transform(train).withColumn("_w", sp.weight_column(train, LABEL, "ratio")).select(LABEL, "raw_features", "_w").persist()
        va = features.transform(valid).select(ID, LABEL, "raw_features").persist()

        def fit_one(i: int, tr=tr, va=va, f=f):
            est = make_estimator("boosted_trees", settings[i], "_w").setFeaturesCol("raw_features")
            return i, f, auc.evaluate(est.fit(tr).transform(va))

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            per_fold += list(pool.map(fit_one, range(len(settings))))
        tr.unpersist()
        va.unpersist()
    # one AUC per (setting, fold): a trials x k table
    means = {i: sum(a for j, _, a in per_fold if j == i) / k for i in range(len(settings))}
    best = max(means, key=lambda i: (means[i], -i))
    rows = [(i + 1, json.dumps(settings[i], sort_keys=True), float(means[i]), i == best) for i in range(len(settings))]
    return spark.createDataFrame(rows, "trial int, params string, mean_auc double, is_best boolean")


def train_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default classifier, pick its cost-minimising threshold, save it with a drift baseline, score the test part."""
    apps = _apps(spark, data_dir)
    train, test = split(apps)
    model = train_default(train, "logistic", served=True)
    run = new_run_id()
    model.save(store_path(spark, f"models/default/{run}"))
    save_baseline(spark, train, n=10000, seed=SEED, name=f"drift_baseline/{run}")
    folded = folds(train, 3)
    cv = ev.roc_auc(out_of_fold_scores(folded, 3), ["fold"], "score", LABEL).select(
        F.lit("logistic").alias("model"), "fold", "roc_auc"
    )
    write_run(spark, cv, "cross_validation_scores")
    scored = model.decide(model.score(test).select(ID, LABEL, "score"))
    return scored.select(ID, LABEL, "score", F.col("threshold_used").alias("threshold"), "prediction")


def _default_model(spark: SparkSession, apps: DataFrame) -> DefaultModel:
    train, _ = split(apps)
    return train_default(train, "logistic", served=True)


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every application awaiting a decision; export the scores, log them and write their feature snapshots."""
    apps = _apps(spark, data_dir)
    model = _default_model(spark, apps)
    pending = apps.where(F.col(LABEL).isNull())
    scored = model.decide(model.score(pending, keep=(ID,))).select(ID, "score", "threshold_used", "prediction")
    stored = write_run(spark, scored, "application_scores")
    run = new_run_id()
    stored.select(ID, F.col("score").alias(LABEL)).write.mode("errorifexists").option("header", True).csv(
        store_path(spark, f"exports/application_scores/{run}")
    )
    log_scored(spark, pending, stored, run)
    return stored


def log_scored(spark: SparkSession, raw: DataFrame, scored: DataFrame, run: str, model_name="credit_default_logreg", version="1.0.0") -> None:
    """Append prediction-log and 98-feature snapshot rows for scored applications (idempotent per request id)."""
    feats = build_model_features(raw, keep_id=True)
    rid = F.concat(F.lit("batch-"), F.col(ID).cast("string"), F.lit("-"), F.lit(run))
    ts = F.current_timestamp()
    logs = scored.select(
        rid.alias("request_id"),
        F.col(ID).alias("client_id"),
        F.lit(model_name).alias("model_name"),
        F.lit(version).alias("model_version"),
        "prediction",
        "score",
        "threshold_used",
        ts.alias("prediction_timestamp"),
        F.lit(200).alias("status_code"),
        F.lit(None).cast("string").alias("error_message"),
    )
    snaps = snapshot_long(feats, F.col(ID)).select(
        rid.alias("request_id"),
        F.col(ID).alias("client_id"),
        F.lit(model_name).alias("model_name"),
        F.lit(version).alias("model_version"),
        "feature_name",
        "feature_value",
        "feature_type",
        ts.alias("snapshot_timestamp"),
    )
    append_new(spark, snaps, store_path(spark, "feature_snapshots"), ["request_id", "feature_name"])
    append_new(spark, logs, store_path(spark, "prediction_logs"), ["request_id"])


def snapshot_long(features: DataFrame, client: F.Column) -> DataFrame:
    """The 98 served features in long form with their text value and logging type name."""
    types = {f.name: f.dataType.simpleString() for f in features.schema.fields}

    def type_name(name: str) -> str:
        t = types.get(name, "string")
        return "object" if t == "string" else ("int64" if t in ("int", "bigint") else "float64")

    entries = [
        F.struct(
            F.lit(n).alias("feature_name"),
            F.col(n).cast("string").alias("feature_value"),
            F.when(F.col(n).isNotNull(), F.lit(type_name(n))).alias("feature_type"),
        )
        for n in MODEL_FEATURES
    ]
    return features.select("*", F.explode(F.array(*entries)).alias("_f")).select("*", "_f.*").drop("_f")


def feature_importance(spark: SparkSession, data_dir: str, top: int = 30) -> DataFrame:
    """Impurity importances of a fitted random forest, summed back to source application columns."""
    train, _ = split(_apps(spark, data_dir))
    model = train_default(train, "random_forest", {"numTrees": 100, "minInstancesPerNode": 5}, weight="balanced")
    rows = source_importances(model, train)
    rows = sorted(rows.items(), key=lambda kv: (-kv[1], kv[0]))[:top]
    # one row per source column
    return spark.createDataFrame(
        [(i + 1, c, float(v)) for i, (c, v) in enumerate(rows)], "rank int, column_name string, importance double"
    )


def source_importances(model: DefaultModel, sample: DataFrame) -> dict[str, float]:
    """Impurity importances summed per source column (one-hot levels add up), normalised to sum 1."""
    imp = model.pipeline.stages[-1].featureImportances.toArray()
    out: dict[str, float] = {c: 0.0 for c in model.nums + model.cats}
    for (src, _), v in zip(model.slots(sample), imp):
        out[src] += float(v)
    total = sum(out.values()) or 1.0
    return {c: v / total for c, v in out.items()}


def column_parts(model: DefaultModel, df: DataFrame) -> tuple[DataFrame, list[str], float]:
    """What every input column adds to a row's log odds under a logistic model.

    Returns the rows with ``parts``, one number per column, the columns, and the constant term.
    """
    from lendwatch.operators.models import prepare_inputs

    fitted = model.pipeline.stages[-1]
    columns = model.nums + model.cats
    terms = {c: F.lit(0.0) for c in columns}
    for j, ((source, _), w) in enumerate(zip(model.slots(df), fitted.coefficients.toArray())):
        terms[source] = terms[source] + F.get("_x", F.lit(j)) * float(w)
    out = model.pipeline.transform(prepare_inputs(df, model.nums, model.cats)).select(ID, LABEL, vector_to_array("features").alias("_x"))
    return out.select(ID, LABEL, F.array(*terms.values()).alias("parts")), columns, float(fitted.intercept)


def shuffles(n: int, repeats: int, seed: int) -> list[tuple[int, int]]:
    """Different orders of ``n`` rows as (factor, shift): position p takes the value of position (factor p + shift) mod n."""
    rnd = random.Random(seed)
    out = []
    while len(out) < repeats:
        factor = rnd.randrange(1, min(max(n, 2), 1 << 20))
        if math.gcd(factor, n) == 1:
            out.append((factor, rnd.randrange(n)))
    return out


def permuted_recall(rows: DataFrame, columns: list[str], intercept: float, threshold: float, repeats: int, seed: int) -> DataFrame:
    """Recall as it is and with each column shuffled, averaged over ``repeats`` shuffles: one row per column.

    ``rows`` are those of :func:`column_parts`. Log odds are a sum over the
    columns, so a shuffled column is scored in place: its part is taken out and
    the part of the row that gives the value is put in. Only defaulters need new
    scores, and each meets one giving row per shuffle, which serves all columns.
    Rows stand in the order of a seeded hash.
    """
    ranked = cut_lineage(sp.hash_rank(rows, [], ID, seed))
    n = ranked.count()
    limit = math.log(threshold / (1 - threshold)) - intercept
    total = F.aggregate("parts", F.lit(0.0), lambda a, x: a + x)
    orders = F.array(*[F.pmod(F.col("_rank") * F.lit(f) + F.lit(s), F.lit(n)).cast("long") for f, s in (shuffles(n, repeats, seed) if n else [])])
    asked = ranked.where(F.col(LABEL) == 1).select("parts", total.alias("total"), F.explode(orders).alias("_from"))
    givers = ranked.select(F.col("_rank").cast("long").alias("_from"), F.col("parts").alias("given"))
    met = asked.join(givers, "_from")

    def share(hit: F.Column) -> F.Column:
        return ratio0(count_when(hit), F.count(F.lit(1)))

    changed = [F.col("total") - F.get("parts", F.lit(k)) + F.get("given", F.lit(k)) for k in range(len(columns))]
    found = met.agg(share(F.col("total") >= limit).alias("baseline_recall"), F.array(*[share(c >= limit) for c in changed]).alias("_r"))
    names = F.array(*[F.lit(c) for c in columns])
    return found.select("baseline_recall", F.explode(F.arrays_zip(names.alias("c"), F.col("_r").alias("r"))).alias("_e")).select(
        F.col("_e.c").alias("column_name"), "baseline_recall", F.col("_e.r").alias("mean_permuted_recall")
    )


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10, seed: int = SEED) -> DataFrame:
    """Mean loss of test recall at the chosen threshold when each raw column is shuffled across test rows."""
    train, test = split(_apps(spark, data_dir))
    model = train_default(train, "logistic", {"regParam": LOGISTIC_REG})
    rows, columns, intercept = column_parts(model, test)
    recall = permuted_recall(rows, columns, intercept, model.threshold, repeats, seed)
    return recall.withColumn("importance", F.col("baseline_recall") - F.col("mean_permuted_recall"))


def shap_contributions(spark: SparkSession, data_dir: str, background_rows: int = 1000) -> DataFrame:
    """Interventional Shapley values of the logistic default model's margin per test row and input slot.

    For a linear margin b + w.x the interventional value of slot j is
    w_j (x_j - mean_j), with the mean over the background sample, so the
    contributions add up to margin - base value exactly.
    """
    apps = _apps(spark, data_dir)
    train, test = split(apps)
    model = train_default(train, "logistic")
    from lendwatch.operators.models import prepare_inputs

    lr = model.pipeline.stages[-1]
    w = [float(v) for v in lr.coefficients.toArray()]
    b = float(lr.intercept)
    names = [label for _, label in model.slots(train)]
    bg = sp.sample_ids(train, ID, min(background_rows, train.count()), SEED)
    bg_rows = train.join(bg, ID, "left_semi")

    def feats(df: DataFrame) -> DataFrame:
        out = model.pipeline.transform(prepare_inputs(df, model.nums, model.cats))
        return out.select(ID, vector_to_array("features").alias("x"))

    mean_row = feats(bg_rows).select(F.posexplode("x").alias("j", "v")).groupBy("j").agg(F.avg("v").alias("m")).collect()
    # one mean per model input slot
    mean = [0.0] * len(w)
    for r in mean_row:
        mean[r.j] = float(r.m)
    base_value = b + sum(wi * mi for wi, mi in zip(w, mean))
    x = feats(test)
    w_arr = F.array(*[F.lit(v) for v in w])
    m_arr = F.array(*[F.lit(v) for v in mean])
    n_arr = F.array(*[F.lit(v) for v in names])
    contrib = F.zip_with(F.zip_with(F.col("x"), m_arr, lambda a, m: a - m), w_arr, lambda d, wi: d * wi)
    margin = F.aggregate(F.zip_with(F.col("x"), w_arr, lambda a, wi: a * wi), F.lit(b), lambda acc, v: acc + v)
    rows = x.select(ID, F.arrays_zip(n_arr.alias("feature"), contrib.alias("contribution")).alias("_c"), margin.alias("margin"))
    return rows.select(ID, F.explode("_c").alias("_e"), "margin").select(
        ID, "_e.feature", "_e.contribution", F.lit(base_value).alias("base_value"), "margin"
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the default model on the first 10%, 20%, ..., 100% of the raw columns and report test quality."""
    apps = _apps(spark, data_dir)
    train, test = split(apps)
    cols = [c for c in apps.columns if c not in (ID, LABEL)]
    nums_all, cats_all = input_columns(apps)
    def one(i: int):
        share = i / 10
        kcols = cols[: math.ceil(share * len(cols))]
        nums = [c for c in nums_all if c in kcols]
        cats = [c for c in cats_all if c in kcols]
        model = train_default(train, "logistic", nums=nums, cats=cats)
        scored = model.decide(model.score(test))
        m = scored.agg(
            count_when((F.col("prediction") == 1) & (F.col(LABEL) == 1)).alias("tp"),
            count_when((F.col("prediction") == 1) & (F.col(LABEL) == 0)).alias("fp"),
            count_when((F.col("prediction") == 0) & (F.col(LABEL) == 1)).alias("fn"),
        ).first()
        auc = ev.roc_auc(scored, [], "score", LABEL).first()["roc_auc"]
        p = m.tp / (m.tp + m.fp) if m.tp + m.fp else 0.0
        r = m.tp / (m.tp + m.fn) if m.tp + m.fn else 0.0
        f2 = 5 * p * r / (4 * p + r) if 4 * p + r else 0.0
        return (share, len(kcols), p, r, f2, auc)

    from concurrent.futures import ThreadPoolExecutor

    # ten independent fits, submitted from a few driver threads
    with ThreadPoolExecutor(max_workers=4) as pool:
        out = list(pool.map(one, range(1, 11)))
    return spark.createDataFrame(out, "share double, k int, precision double, recall double, f2 double, roc_auc double")


def save_baseline(spark: SparkSession, train: DataFrame, n: int = 10000, seed: int = SEED, name: str = "drift_baseline") -> DataFrame:
    """Store a fixed-size hash-ordered sample of training rows: raw, encoded and target tables plus metadata."""
    picked = sp.sample_ids(train, ID, min(n, train.count()), seed) if train.take(1) else train.select(ID)
    raw = train.join(picked, ID, "left_semi")
    nums, cats = input_columns(raw)
    enc = Encoder.fit(raw, nums, cats)
    root = store_path(spark, name)
    raw.write.mode("errorifexists").parquet(f"{root}/raw")
    enc.transform_long(raw, ID).write.mode("errorifexists").parquet(f"{root}/encoded")
    raw.select(ID, LABEL).write.mode("errorifexists").parquet(f"{root}/target")
    meta = json.dumps({"features": enc.feature_names(), "size": raw.count(), "seed": seed})
    spark.createDataFrame([(meta,)], "meta string").write.mode("errorifexists").json(f"{root}/meta")
    return spark.read.parquet(f"{root}/target")


def load_baseline(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The stored raw, encoded and target tables; raw and encoded are required."""
    from lendwatch.sources.stores import read_store

    raw, enc = read_store(spark, f"{root}/raw"), read_store(spark, f"{root}/encoded")
    if raw is None or enc is None:
        raise FileNotFoundError(f"drift baseline at {root} lacks its raw or encoded table")
    return raw, enc, read_store(spark, f"{root}/target")


def save_drift_baseline(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = SEED) -> DataFrame:
    """Draw and store the fixed-size reference sample of labelled applications that drift runs compare against."""
    return save_baseline(spark, labelled(_apps(spark, data_dir)), n, seed, name=f"drift_baseline/{new_run_id()}")
