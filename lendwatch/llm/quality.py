"""Text quality by nearest-neighbour voting in a latent semantic space.

Texts are weighted term vectors, projected on the leading singular directions
of a labelled sample. The sample's latent vectors go to all tasks; every text
is compared with each of them, in blocks, and its nearest neighbours vote with
their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.blocks import map_texts, mix, utf8_view
from lendwatch.llm.language import held_out
from lendwatch.llm.shingles import word_hashes

BUCKETS = 1 << 11
LATENT = 64
SAMPLE_ROWS = 4096
NEIGHBOURS = 15
SHARPNESS = 8


def term_counts(block: pa.RecordBatch) -> np.ndarray:
    """Damped counts of hashed byte trigrams, one row per text; the last column counts words said twice in a row."""
    data, ends = utf8_view(block.column("text"))
    texts = len(ends) - 1
    wide = np.concatenate((data, np.zeros(2, np.uint8))).astype(np.uint64)
    codes = (mix((wide[:-2] << np.uint64(16)) + (wide[1:-1] << np.uint64(8)) + wide[2:] + np.uint64(1)) >> np.uint64(53)).astype(np.int64)
    sizes = np.diff(ends)
    owner = np.repeat(np.arange(texts), sizes)
    inside = np.arange(len(data)) < np.repeat(ends[1:] - np.minimum(2, sizes), sizes)
    hashes, first, _, _ = word_hashes(data, ends)
    teller = np.repeat(np.arange(texts), np.diff(first))
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (teller[1:] == teller[:-1])
    counts = np.zeros((texts, BUCKETS + 1), np.float32)
    counts[:, :BUCKETS] = np.bincount(owner[inside] * BUCKETS + codes[inside], minlength=texts * BUCKETS).reshape(texts, BUCKETS)
    counts[:, BUCKETS] = 8 * np.bincount(teller, again, texts)
    np.sqrt(counts, out=counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LatentVotes:
    """Weights and directions of the latent space, and the labelled sample in it."""

    mean: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, terms: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; a text without terms lies at the origin."""
        found = (terms - self.mean) @ self.directions
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def vote(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, each weighted by a power of its cosine."""
        cosine = self.place(terms) @ self.vectors.T
        count = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
        weight = np.take_along_axis(cosine, near, 1).clip(1e-3, 1).astype(np.float64) ** SHARPNESS
        return (weight * self.labels[near]).sum(axis=1) / weight.sum(axis=1)


def learn_votes(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE_ROWS) -> LatentVotes | None:
    """Fit the latent space on at most ``sample`` labelled texts, chosen by a hash of their id.

    ``sample`` bounds what the driver collects and what is broadcast. Labels
    other than 0 and 1 are left out; of several labels of a text the smallest
    counts. None if nothing is labelled.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    usable = usable.groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"))
    chosen = F.broadcast(usable.orderBy(F.xxhash64("id"), "id").limit(sample))
    known = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).join(chosen, "id")

    def pack(block: pa.RecordBatch) -> dict:
        return {"terms": [t.astype(np.float16).tobytes() for t in term_counts(block)]}

    rows = map_texts(known, ["label"], "text", "terms binary", pack).select("row.label", "terms").toPandas()
    if rows.empty:
        return None
    terms = np.frombuffer(b"".join(rows["terms"]), np.float16).reshape(len(rows), -1).astype(np.float32)
    mean = terms.mean(axis=0)
    centred = terms - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    fitted = LatentVotes(mean, np.ascontiguousarray(directions[:, -LATENT:]), np.zeros(0), rows["label"].to_numpy(np.float64))
    return LatentVotes(fitted.mean, fitted.directions, fitted.place(terms), fitted.labels)


def score_quality(docs: DataFrame, votes: LatentVotes | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """Struct ``row`` with the ``keep`` columns, and ``score``: how likely the label is 1, from 0 to 1.

    Null and empty texts are compared like any other; without labelled texts
    every score is 0.5. One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    def score(block: pa.RecordBatch) -> dict:
        return {"score": np.full(block.num_rows, 0.5) if shared.value is None else shared.value.vote(term_counts(block)).clip(0, 1)}

    return map_texts(docs, keep, text_col, "score double", score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third whose labels were not used.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    apart = held_out("doc_id", 3, 1)
    votes = learn_votes(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~apart))
    scored = score_quality(docs, votes, ["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
