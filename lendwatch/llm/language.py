"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A trigram binds its letters'
vectors, permuted by position, into one; a text is the bundle (sum) of its
trigrams, and a language the bundle of its labelled texts. A text's language
is the one whose bundle lies closest by cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.blocks import letter_trigrams, map_texts, mix

DIMENSIONS = 1024
UNKNOWN = "und"
TRIGRAMS_AT_ONCE = 1 << 14
TEXTS_AT_ONCE = 1 << 9


def letter_vectors(letters: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The random +1/-1 vector of every letter, derived from its code point."""
    words = np.arange(1, dimensions // 64 + 1, dtype=np.uint64)
    bits = mix(mix(letters.astype(np.uint64)[:, None] + np.uint64(1)) + words[None, :])
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bind the letters of every trigram: the first rotated twice, the second once, then multiplied."""
    parts = np.stack([trigrams >> 42, (trigrams >> 21) & 0x1FFFFF, trigrams & 0x1FFFFF])
    letters, index = np.unique(parts, return_inverse=True)
    first, second, third = index.reshape(parts.shape)
    vectors = letter_vectors(letters)
    return np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]


def bundles(owner: np.ndarray, index: np.ndarray, trigrams: np.ndarray, owners: int) -> np.ndarray:
    """Sum the trigram vectors of every owner, a bounded number of trigrams and owners at a time."""
    total = np.zeros((owners, DIMENSIONS), np.float32)
    for start in range(0, len(trigrams), TRIGRAMS_AT_ONCE):
        vectors = trigram_vectors(trigrams[start : start + TRIGRAMS_AT_ONCE]).astype(np.float32)
        width = len(vectors)
        here = (index >= start) & (index < start + width) if len(trigrams) > width else slice(None)
        who, which = owner[here], index[here] - start
        for low in range(0, owners, TEXTS_AT_ONCE):
            some = slice(*np.searchsorted(who, (low, low + TEXTS_AT_ONCE)))
            rows = min(TEXTS_AT_ONCE, owners - low)
            counts = np.bincount((who[some] - low) * width + which[some], minlength=rows * width)
            total[low : low + rows] += counts.reshape(rows, width).astype(np.float32) @ vectors
    return total


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector per language, bundled over all rows with a text and a language.

    Every block of texts returns one partial bundle per language, and Spark
    adds them up by language and dimension; the driver receives one vector per
    language.
    """

    def partial_bundles(block: pa.RecordBatch) -> dict:
        owner, index, trigrams = letter_trigrams(block.column("text").to_pylist())
        names, which = np.unique(np.array([r["lang"] for r in block.column("row").to_pylist()]), return_inverse=True)
        order = np.argsort(which[owner], kind="stable")
        sums = bundles(which[owner][order], index[order], trigrams, len(names))
        empty: list = [None] * (block.num_rows - len(names))
        return {"lang": [*names.tolist(), *empty], "bundle": [*sums.astype(np.float64), *empty]}

    labelled = docs.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").alias("text")).dropna()
    parts = map_texts(labelled, ["lang"], "text", "lang string, bundle array<double>", partial_bundles).where("lang is not null")
    sums = parts.select("lang", F.posexplode("bundle").alias("at", "x")).groupBy("lang", "at").agg(F.sum("x").alias("x"))
    found: dict[str, np.ndarray] = {}
    for lang, at, x in sums.collect():
        found.setdefault(lang, np.zeros(DIMENSIONS))[at] = x
    return {lang: v / max(float(np.linalg.norm(v)), 1e-12) for lang, v in sorted(found.items())}


def predict_language(docs: DataFrame, languages: dict[str, np.ndarray], keep: list[str], text_col: str = "text") -> DataFrame:
    """The closest language of every text: struct ``row`` with the ``keep`` columns, ``lang_pred`` and ``score``.

    ``score`` is the cosine to the language's vector, at least 0. A null text
    or one without letters has language ``und`` and score 0, as has every text
    when no language was learned. Of equally close languages the first by name wins.
    """
    names = [*languages]
    profile = np.stack([languages[n] for n in names]).astype(np.float32) if names else np.zeros((0, DIMENSIONS), np.float32)

    def closest(block: pa.RecordBatch) -> dict:
        texts = block.column("text").to_pylist()
        owner, index, trigrams = letter_trigrams(texts)
        lettered = np.bincount(owner, minlength=len(texts)) > 0
        if not names:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        vectors = bundles(owner, index, trigrams, len(texts))
        cosine = vectors @ profile.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        best = cosine.argmax(axis=1)
        score = np.where(lettered, cosine.max(axis=1).clip(0, 1), 0).astype(np.float64)
        return {"lang_pred": [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], "score": score}

    return map_texts(docs, keep, text_col, "lang_pred string, score double", closest)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that is kept from learning; rows with a null id do not."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(parts)) == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter whose labels were not used.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    apart = held_out("doc_id", 4, 2)
    languages = learn_languages(docs.where(~apart & F.col("doc_id").isNotNull()))
    found = predict_language(docs, languages, ["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score").select("doc_id", apart.alias("held_out"), "lang_pred", "score")
