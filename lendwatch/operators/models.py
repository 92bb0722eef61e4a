"""Default-risk models as MLlib pipelines, scoring, and cost-aware thresholds.

A fitted model is a ``PipelineModel`` (imputation, category indexing and
one-hot encoding, assembly, optional scaling, classifier) plus a threshold
and the input column list, saved side by side. The same projection prepares
raw columns for fitting, batch scoring and stream scoring.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from lendwatch.operators import evaluation as ev

ID, LABEL = "SK_ID_CURR", "TARGET"


def input_columns(df: DataFrame, exclude=(ID, LABEL)) -> tuple[list[str], list[str]]:
    """Numeric and text model inputs of a table, in table order."""
    nums = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    cats = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
    return nums, cats


def prepare_inputs(df: DataFrame, nums: list[str], cats: list[str], keep=(ID, LABEL)) -> DataFrame:
    """Numbers as doubles, categories trimmed and lower-cased with blanks as 'unknown'; absent columns are null."""
    present = set(df.columns)
    cols = [F.col(k) for k in keep if k in present]
    for c in nums:
        cols.append((F.col(c).cast("double") if c in present else F.lit(None).cast("double")).alias(c))
    for c in cats:
        v = F.lower(F.trim(F.col(c))) if c in present else F.lit(None).cast("string")
        cols.append(F.when(v.isNull() | (v == ""), F.lit("unknown")).otherwise(v).alias(c))
    return df.select(*cols)


def build_pipeline(estimator, nums: list[str], cats: list[str], scale: bool) -> Pipeline:
    stages = []
    imputed = [f"{c}__imp" for c in nums]
    if nums:
        stages.append(Imputer(inputCols=nums, outputCols=imputed, strategy="median"))
    idx = [f"{c}__idx" for c in cats]
    ohe = [f"{c}__ohe" for c in cats]
    if cats:
        stages.append(StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + ohe, outputCol="raw_features", handleInvalid="keep"))
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
    else:
        estimator = estimator.setFeaturesCol("raw_features")
    stages.append(estimator)
    return Pipeline(stages=stages)


def make_estimator(kind: str, params: dict | None = None, weight_col: str | None = None):
    p = dict(params or {})
    if kind == "logistic":
        est = LogisticRegression(
            labelCol=LABEL, maxIter=p.pop("maxIter", 100), regParam=p.pop("regParam", 0.01), tol=p.pop("tol", 1e-4), **p
        )
    elif kind == "random_forest":
        est = RandomForestClassifier(
            labelCol=LABEL, numTrees=p.pop("numTrees", 500), minInstancesPerNode=p.pop("minInstancesPerNode", 5), seed=p.pop("seed", 42), **p
        )
    elif kind == "boosted_trees":
        est = GBTClassifier(labelCol=LABEL, lossType="logistic", seed=p.pop("seed", 42), **p)
    else:
        raise ValueError(f"unknown model kind {kind}")
    if weight_col:
        est = est.setWeightCol(weight_col)
    return est


def served_inputs(df: DataFrame, keep=(ID, LABEL)) -> DataFrame:
    """The 98 served features of raw application rows, with the ``keep`` columns carried along."""
    from lendwatch.functions.features import build_model_features

    keys = tuple(k for k in keep if k in df.columns and k != ID)
    return build_model_features(df, keep_id=ID in df.columns, keys=keys)


@dataclass
class DefaultModel:
    """A fitted pipeline with its decision threshold and input columns.

    With ``served`` the model reads the 98 served features, derived from raw
    application columns by the same projection at fitting and scoring time.
    """

    pipeline: PipelineModel
    threshold: float
    nums: list[str]
    cats: list[str]
    served: bool = False

    def score(self, df: DataFrame, keep=(ID, LABEL)) -> DataFrame:
        """Adds ``score`` (default probability) to the prepared inputs; keeps the ``keep`` columns."""
        if self.served:
            df = served_inputs(df, keep)
        prepared = prepare_inputs(df, self.nums, self.cats, keep)
        out = self.pipeline.transform(prepared)
        return out.select(*[k for k in keep if k in prepared.columns], vector_to_array("probability")[1].alias("score"))

    def slots(self, sample: DataFrame) -> list[tuple[str, str]]:
        """(source column, readable name) of every model input slot, from the assembler metadata.

        Numeric slots are named by their column, one-hot slots '<column>=<level>'.
        """
        sample = served_inputs(sample.limit(1)) if self.served else sample.limit(1)
        out = self.pipeline.transform(prepare_inputs(sample, self.nums, self.cats))
        attrs = out.schema["raw_features"].metadata["ml_attr"]["attrs"]
        slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
        named = []
        for _, name in slots:
            src = name.split("__", 1)[0]
            level = name.split("__ohe_", 1)[1] if "__ohe_" in name else None
            named.append((src, src if level is None else f"{src}={level}"))
        return named

    def decide(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn("threshold_used", F.lit(self.threshold)).withColumn(
            "prediction", (F.col("score") >= F.col("threshold_used")).cast("int")
        )

    def save(self, path: str) -> None:
        self.pipeline.write().save(f"{path}/pipeline")
        spark = SparkSession.getActiveSession()
        meta = json.dumps({"threshold": self.threshold, "nums": self.nums, "cats": self.cats, "served": self.served})
        spark.createDataFrame([(meta,)], "meta string").write.mode("errorifexists").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DefaultModel:
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        threshold = meta.get("threshold")
        if not isinstance(threshold, (int, float)) or not 0 < threshold < 1:
            threshold = 0.5
        return cls(PipelineModel.load(f"{path}/pipeline"), float(threshold), meta["nums"], meta["cats"], bool(meta.get("served")))


def _prepared_rows(train: DataFrame, nums, cats, weight: str | None) -> tuple[DataFrame, str | None]:
    prepared = prepare_inputs(train, nums, cats)
    if not weight:
        return prepared, None
    from lendwatch.operators.sampling import weight_column

    return prepared.withColumn("_w", weight_column(prepared, LABEL, weight)), "_w"


def fit_pipeline(train: DataFrame, kind: str = "logistic", params: dict | None = None, nums=None, cats=None, weight: str | None = None):
    if nums is None or cats is None:
        nums, cats = input_columns(train)
    prepared, weight_col = _prepared_rows(train, nums, cats, weight)
    est = make_estimator(kind, params, weight_col)
    # every stage's fit reads the prepared rows: keep them cached for the (eager) fit only
    prepared = prepared.persist()
    try:
        model = build_pipeline(est, nums, cats, scale=(kind == "logistic")).fit(prepared)
    finally:
        prepared.unpersist()
    return model, nums, cats


def cost_threshold(scored: DataFrame, cost_fn: float = 10, cost_fp: float = 1) -> float:
    """The score threshold minimising cost_fn*FN + cost_fp*FP on labelled scored rows, kept inside (0, 1)."""
    best = ev.best_thresholds(scored.withColumn("_g", F.lit(0)), ["_g"], cost_fn, cost_fp, "score", LABEL).first()
    t = best["best_threshold"] if best else 0.5
    return float(min(max(t, 1e-6), 1 - 1e-6))


def train_default(
    train: DataFrame,
    kind: str = "logistic",
    params: dict | None = None,
    weight: str | None = None,
    nums=None,
    cats=None,
    with_threshold: bool = True,
    served: bool = False,
) -> DefaultModel:
    """Fit a default model on labelled rows and choose its cost-minimising threshold on those rows."""
    rows = served_inputs(train) if served else train
    if nums is None or cats is None:
        nums, cats = input_columns(rows)
    prepared, weight_col = _prepared_rows(rows, nums, cats, weight)
    est = make_estimator(kind, params, weight_col)
    # the fit's stages and the threshold search all read the prepared rows: cache them for both (eager) steps
    prepared = prepared.persist()
    try:
        pipeline = build_pipeline(est, nums, cats, scale=(kind == "logistic")).fit(prepared)
        model = DefaultModel(pipeline, 0.5, nums, cats, served)
        if with_threshold:
            scored = pipeline.transform(prepared).select(LABEL, vector_to_array("probability")[1].alias("score"))
            model.threshold = cost_threshold(scored)
    finally:
        prepared.unpersist()
    return model
