"""Scoring with an exported model of another runtime (ONNX), batched through Arrow.

The model file is read once on the driver and broadcast (its size is fixed
by the model, not by the data); every task builds one runtime session and
scores its Arrow batches. Inputs follow the exporter's convention: one input
per column, shaped (rows, 1); missing text becomes "", missing integers 0,
missing floats NaN (float32). The default-class probability is read from
the second output when there is one (a probability matrix), else the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, NumericType, StringType


def read_model_bytes(spark, path: str) -> bytes:
    """The model file's bytes, through Spark's file system layer (local or shared storage)."""
    row = spark.read.format("binaryFile").load(path).select("content").first()
    if row is None:
        raise FileNotFoundError(path)
    return bytes(row["content"])


def score_external_model(df: DataFrame, model: bytes, key: str, inputs: list[str]) -> DataFrame:
    """(key, score) for every row of ``df``, scored by the ONNX model in ``model``."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(model)
    kinds = {f.name: f.dataType for f in df.schema.fields}

    def feed(pdf: pd.DataFrame) -> dict:
        out = {}
        for c in inputs:
            t = kinds[c]
            if isinstance(t, StringType):
                out[c] = pdf[c].fillna("").astype(str).to_numpy().reshape(-1, 1)
            elif isinstance(t, (IntegerType, LongType)):
                out[c] = pdf[c].fillna(0).astype("int64").to_numpy().reshape(-1, 1)
            elif isinstance(t, NumericType):
                out[c] = pdf[c].astype("float64").fillna(np.nan).astype("float32").to_numpy().reshape(-1, 1)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import onnxruntime as ort

        session = ort.InferenceSession(shared.value, providers=["CPUExecutionProvider"])
        names = [i.name for i in session.get_inputs()]
        for pdf in batches:
            if pdf.empty:
                continue
            values = feed(pdf)
            outputs = session.run(None, {n: values[n] for n in names})
            probs = outputs[1] if len(outputs) > 1 else outputs[0]
            probs = np.asarray(probs)
            score = probs[:, 1] if probs.ndim == 2 and probs.shape[1] > 1 else probs.reshape(-1)
            yield pd.DataFrame({key: pdf[key].to_numpy(), "score": score.astype("float64")})

    schema = f"{key} {kinds[key].simpleString()}, score double"
    return df.select(key, *inputs).mapInPandas(run, schema).withColumn("score", F.col("score").cast("double"))
