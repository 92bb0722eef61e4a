"""Toxicity of texts by two Kneser-Ney language models, one of toxic and one of ordinary text.

Both models predict the letters of a word from the letters before them. They
share their backoff: a run of letters that is rare in either class falls back to
how many different letters precede its ending anywhere. The models are compared word by
word, and the text's ratio is the mean over its words, so length plays no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.blocks import letter_table, map_texts, mix
from lendwatch.llm.components import stored
from lendwatch.llm.language import held_out
from lendwatch.llm.shingles import BASE

LETTERS = 5
CELL_BITS = 22
DISCOUNT = 0.75
HIGHEST = 30.0
CALIBRATION_PARTS = 5
STEP = 0.05
SENT_LABELS = 1 << 20
PARTS = ("gram", "context", "ending", "middle")


@dataclass(frozen=True)
class Letters:
    """Every letter and word end of a block of texts: its text, its word, and the letters up to it."""

    owner: np.ndarray
    word: np.ndarray
    before: list[np.ndarray]

    def cells(self, last: int, first: int) -> np.ndarray:
        """A number below ``2**CELL_BITS`` for the letters from ``first`` to ``last`` places back."""
        total = np.full(len(self.word), first - last + 1, np.uint64)
        for k in range(first, last - 1, -1):
            total = total * BASE + self.before[k]
        return (mix(total) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def read_letters(texts: list[str | None]) -> Letters:
    """Split texts into lower-case words of letters; places before a word's first letter hold 0."""
    texts = [t or "" for t in texts]
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = letter_table()[points].astype(np.uint64)
    before = [symbols]
    for _ in range(LETTERS - 1):
        before.append(np.concatenate(([np.uint64(0)], np.where(symbols[:-1] > 0, before[-1][:-1], np.uint64(0)))))
    used = np.flatnonzero((symbols > 0) | (before[1] > 0))
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    word = np.cumsum((symbols > 0) & (before[1] == 0))
    return Letters(owner[used - 1], word[used] - 1, [b[used] for b in before])


@dataclass(frozen=True)
class TwoModels:
    """Log ratio of both models per run of letters (NaN: in neither) and per context that backs off, then slope and offset."""

    grams: np.ndarray
    contexts: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def ratios(self, texts: list[str | None]) -> np.ndarray:
        """Log of the mean likelihood ratio of each text's words; 0 for a text without letters."""
        letters = read_letters(texts)
        found = self.grams[letters.cells(0, LETTERS - 1)]
        found = np.where(np.isnan(found), self.contexts[letters.cells(1, LETTERS - 1)], found)
        first = np.flatnonzero(np.diff(letters.word, prepend=-1))
        words = np.exp(np.bincount(letters.word, found).clip(-HIGHEST, HIGHEST)) if len(first) else np.zeros(0)
        sums, counts = (np.bincount(letters.owner[first], w, len(texts)) for w in (words, None))
        return np.log(np.where(counts > 0, sums / np.maximum(counts, 1), 1.0))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.ratios(texts) + self.offset).clip(-HIGHEST, HIGHEST)))


def count_runs(block: pa.RecordBatch) -> dict:
    """Occurrences of every run of letters in toxic and in ordinary texts, with the cells of its parts."""
    letters = read_letters(block.column("text").to_pylist())
    toxic = block.column("row").field("label").to_numpy(zero_copy_only=False)[letters.owner] == 1
    cells, first, index = np.unique(letters.cells(0, LETTERS - 1), return_index=True, return_inverse=True)
    columns = [cells, *[letters.cells(*span)[first] for span in ((1, LETTERS - 1), (0, LETTERS - 2), (1, LETTERS - 2))]]
    counts = [np.bincount(index, t, len(cells)).astype(np.int64) for t in (toxic, ~toxic)]
    table = pa.StructArray.from_arrays([pa.array(c) for c in [*columns, *counts]], [*PARTS, "toxic", "ordinary"])
    ends = np.full(block.num_rows + 1, len(cells), np.int32)
    ends[0] = 0
    return {"runs": pa.ListArray.from_arrays(pa.array(ends), table)}


def compare_models(runs: pd.DataFrame) -> TwoModels:
    """Interpolated Kneser-Ney probabilities of every run in both classes, as log ratios.

    What a class has not seen after a context takes the shared probability, in
    which both classes count alike, weighted by how varied the context is there.
    """
    varied = runs.groupby("ending")["gram"].size()
    middles = runs.groupby("ending")["middle"].first()
    shared = (varied / varied.groupby(middles).sum().reindex(middles).to_numpy()).reindex(runs["ending"]).to_numpy()
    contexts, index = np.unique(runs["context"], return_inverse=True)
    chance, weight = [], []
    for label in ("toxic", "ordinary"):
        count = runs[label].to_numpy(np.float64)
        total = np.bincount(index, count)
        left = np.where(total > 0, DISCOUNT * np.bincount(index, count > 0) / np.maximum(total, 1), 1.0)
        chance.append(np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[index] + left[index] * shared)
        weight.append(left)
    made = TwoModels(np.full(1 << CELL_BITS, np.nan, np.float32), np.zeros(1 << CELL_BITS, np.float32))
    made.grams[runs["gram"]] = np.log(chance[0] / chance[1])
    made.contexts[contexts] = np.log(weight[0] / weight[1])
    return made


def calibrate(ratio: np.ndarray, label: np.ndarray, count: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through counted ratios, by Newton steps with a weak pull to slope 1."""
    fit, design = np.array([1.0, 0.0]), np.stack([ratio, np.ones(len(ratio))], 1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(design @ fit).clip(-HIGHEST, HIGHEST)))
        slope = design.T @ (count * (chance - label)) + 0.1 * (fit - [1.0, 0.0])
        step = np.linalg.solve(design.T @ (design * (count * chance * (1 - chance))[:, None]) + 0.1 * np.eye(2), slope)
        fit = fit - step.clip(-2, 2)
    return float(fit[0]), float(fit[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> TwoModels | None:
    """Both models from all labelled texts, counted where they lie and added up by Spark.

    Labels other than 0 and 1, and null ids and texts, are left out; of several
    labels of a text the largest counts. One in ``CALIBRATION_PARTS`` texts only
    sets how ratios become probabilities. Runs of letters are hashed into
    ``2**CELL_BITS`` cells, which bounds what the driver and the tasks hold,
    however many texts are counted. None if no text is left to count.
    """
    usable = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
    usable = stored(usable)
    if usable.count() <= SENT_LABELS:  # few enough to send to the texts; otherwise both sides are shuffled
        usable = F.broadcast(usable)
    known = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).dropna().join(usable, "id")
    apart = F.pmod(F.xxhash64("id", F.lit("calibration")), F.lit(CALIBRATION_PARTS)) == 0
    fields = ", ".join(f"{c}: long" for c in (*PARTS, "toxic", "ordinary"))
    runs = map_texts(known.where(~apart), ["label"], "text", f"runs array<struct<{fields}>>", count_runs).select(F.explode("runs").alias("r")).select("r.*")
    totals = runs.groupBy("gram").agg(*[F.min(c).alias(c) for c in PARTS[1:]], F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    found = totals.toArrow().to_pandas()
    if found.empty:
        return None
    models = compare_models(found)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def compare(block: pa.RecordBatch) -> dict:
        return {"ratio": shared.value.ratios(block.column("text").to_pylist())}

    rounded = F.round(F.col("ratio") / STEP).alias("ratio")
    seen = map_texts(known.where(apart), ["label"], "text", "ratio double", compare).groupBy(rounded, "row.label").count().toPandas()
    if seen["label"].nunique() < 2:
        return models
    fitted = calibrate(seen["ratio"].to_numpy() * STEP, seen["label"].to_numpy(), seen["count"].to_numpy())
    return TwoModels(models.grams, models.contexts, *fitted)


def score_toxicity(docs: DataFrame, models: TwoModels | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """Struct ``row`` with the ``keep`` columns, and ``score``: how likely a text is toxic, from 0 to 1.

    Texts without letters, empty and null ones included, get the score of a
    text that both models find equally likely. Without models every score is
    0.5. One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(block: pa.RecordBatch) -> dict:
        return {"score": np.full(block.num_rows, 0.5) if shared.value is None else shared.value.scores(block.column("text").to_pylist())}

    return map_texts(docs, keep, text_col, "score double", score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth whose labels were not used.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    apart = held_out("doc_id", 5, 0)
    models = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~apart))
    scored = score_toxicity(docs, models, ["doc_id"]).select("row.doc_id", "score")
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
