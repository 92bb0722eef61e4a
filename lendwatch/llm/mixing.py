"""Mix documents so that domains reach target shares of all tokens, with soft domain membership.

A classifier trained on labelled documents gives every document a probability
per domain. Projected-gradient least squares then finds a rate of use per
document, never negative, such that the expected tokens of each domain match
its target.
"""

from __future__ import annotations

import json
import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.blocks import map_texts, utf8_view
from lendwatch.llm.components import stored
from lendwatch.llm.shingles import word_hashes

DOMAINS = ("clean", "rough", "toxic")
TARGET_SHARES = (0.9, 0.1, 0.0)
HEADROOM = 1.25
SAMPLE_ROWS = 10_000
BUCKETS = 1 << 18
SURPRISE = 3.5
MARKS = 4
LEARNING_STEPS = 120
TOLERANCE = 0.01
LEAST_GAIN = 0.01
GRID = 200
STRIDE = 1.8

log = logging.getLogger(__name__)


def terms(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of every text as (text, feature, value), and its number of words.

    The first features are a constant and the shares of words that repeat the
    word before, end in a symbol, or are in upper case; the others tell which
    words occur, hashed into ``BUCKETS``.
    """
    data, ends = utf8_view(block.column("text"))
    hashes, first, begins, stops = word_hashes(data, ends)
    texts = len(ends) - 1
    owner = np.repeat(np.arange(texts), np.diff(first))
    words = np.bincount(owner, minlength=texts)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    symbol = np.isin(data[stops - 1], np.frombuffer(b"%*#&$|!", np.uint8))
    second = data[np.minimum(begins + 1, stops - 1)]
    upper = (stops - begins > 2) & (second >= 65) & (second <= 90)
    marks = np.stack([np.ones(texts), *[4 * np.bincount(owner, m, texts) / np.maximum(words, 1) for m in (again, symbol, upper)]], 1)
    present = np.unique(owner * BUCKETS + (hashes >> np.uint64(46)).astype(np.int64))
    who = np.concatenate((np.repeat(np.arange(texts), MARKS), present // BUCKETS))
    what = np.concatenate((np.tile(np.arange(MARKS), texts), MARKS + present % BUCKETS))
    return who, what, np.concatenate((marks.ravel(), np.ones(len(present)))), words


def posterior(who: np.ndarray, what: np.ndarray, value: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """Probability of each class for every text under a multinomial logistic model."""
    scores = np.stack([np.bincount(who, value * w[what], texts) for w in weights], 1)
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit_logistic(who: np.ndarray, what: np.ndarray, value: np.ndarray, label: np.ndarray, classes: int) -> np.ndarray:
    """Weights of a multinomial logistic model, by full-batch gradient steps of adaptive size."""
    weights = np.zeros((classes, MARKS + BUCKETS))
    wanted = np.eye(classes)[label]
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, LEARNING_STEPS + 1):
        error = posterior(who, what, value, weights, len(label)) - wanted
        slope = np.stack([np.bincount(what, value * error[who, k], MARKS + BUCKETS) for k in range(classes)]) / len(label) + 1e-5 * weights
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope**2 - spread)
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return weights


def telling_features(who: np.ndarray, what: np.ndarray, label: np.ndarray, classes: int) -> np.ndarray:
    """Which features occur in a class clearly more or less often than by chance, by ``SURPRISE`` deviations.

    All others would only teach the model to know single documents again. The
    marks always count.
    """
    seen = np.bincount(what, minlength=MARKS + BUCKETS)
    telling = np.arange(MARKS + BUCKETS) < MARKS
    for k in range(classes):
        expected = seen * np.mean(label == k)
        telling |= np.abs(np.bincount(what[label[who] == k], minlength=len(seen)) - expected) > SURPRISE * np.sqrt(expected + 1)
    return telling


def label_domains(labels: DataFrame) -> DataFrame:
    """A domain number per labelled document: toxic, else rough (poor quality), else clean.

    Rows without an id or a usable label are left out; of several labels of a
    document the worst counts.
    """
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    return labels.select(F.col("doc_id").alias("id"), domain.alias("domain")).dropna().groupBy("id").agg(F.max("domain").alias("domain"))


def learn_domains(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_ROWS) -> np.ndarray | None:
    """Classifier weights from at most ``sample`` labelled documents, chosen by a hash of their id.

    None if no labelled document exists.
    """
    chosen = label_domains(labels).orderBy(F.xxhash64("id"), "id").limit(sample)
    known = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).join(F.broadcast(chosen), "id")

    def pack(block: pa.RecordBatch) -> dict:
        who, what, value, _ = terms(block)
        order = np.argsort(who, kind="stable")
        cuts = np.searchsorted(who[order], np.arange(1, block.num_rows))
        return {"what": np.split(what[order].astype(np.int32), cuts), "value": np.split(value[order].astype(np.float32), cuts)}

    rows = map_texts(known, ["domain"], "text", "what array<int>, value array<float>", pack).select("row.domain", "what", "value").toArrow()
    if not rows.num_rows:
        return None
    rows = rows.combine_chunks()
    sizes = np.diff(rows.column("what").chunk(0).offsets.to_numpy())
    what = rows.column("what").chunk(0).flatten().to_numpy()
    value = rows.column("value").chunk(0).flatten().to_numpy()
    who = np.repeat(np.arange(len(sizes)), sizes)
    label = rows.column("domain").to_numpy()
    telling = telling_features(who, what, label, len(DOMAINS))[what]
    return fit_logistic(who[telling], what[telling], value[telling], label, len(DOMAINS))


def domain_posteriors(docs: DataFrame, weights: np.ndarray | None, keep: list[str], text_col: str = "text") -> DataFrame:
    """Struct ``row`` with the ``keep`` columns, ``tokens`` (words) and ``posterior``, a probability per domain.

    Without a classifier every document belongs to the first domain.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def classify(block: pa.RecordBatch) -> dict:
        who, what, value, words = terms(block)
        if shared.value is None:
            found = np.tile(np.eye(len(DOMAINS))[0], (block.num_rows, 1))
        else:
            found = posterior(who, what, value, shared.value, block.num_rows)
        return {"tokens": words, "posterior": [*found]}

    return map_texts(docs, keep, text_col, "tokens long, posterior array<double>", classify)


def rate(slopes: list[np.ndarray]) -> Column:
    """A document's rate of use after projected-gradient steps with these slopes per domain, starting at 1."""
    known = F.lit(1.0)
    if not slopes:
        return known
    # one text constant, which Spark reads once, instead of thousands of numbers to send for a plan
    steps = F.from_json(F.lit(json.dumps([s.tolist() for s in slopes])), "array<array<double>>")

    def change(slope: Column) -> Column:
        return F.aggregate(F.zip_with("posterior", slope, lambda p, x: p * x), F.lit(0.0), lambda a, x: a + x)

    return F.aggregate(steps, known, lambda r, s: F.greatest(F.lit(0.0), r - change(s)))


def fit_rates(members: DataFrame, shares: tuple[float, ...] = TARGET_SHARES, headroom: float = HEADROOM) -> tuple[Column, np.ndarray]:
    """Rates that bring the expected tokens of every domain to its share of the mix, and the shares that they reach.

    ``members`` has ``tokens`` and ``posterior``. The mix is sized such that the
    first domain needs ``headroom`` times the tokens it has, so its documents
    are used at least about once. The rate of a document follows from its
    posterior and one number per step and domain, so documents with the same
    posterior, to one part in ``GRID``, are first added up. Their number has a
    bound, whatever the size of the corpus, and only they are read in every step. The steps end
    when the gaps add up to ``TOLERANCE`` of all tokens, or when a step closes
    less than ``LEAST_GAIN`` of them: then no rates come closer, for instance
    because a domain has no document of its own. Domains are weighted by the
    inverse of their tokens, which makes steps shorter than 2 safe.
    """

    alike = F.transform("posterior", lambda p: F.round(p * GRID).cast("int")).alias("cell")
    held = [F.sum(F.col("tokens") * F.get("posterior", F.lit(k))) for k in range(len(shares))]
    cells = members.where("tokens > 0").groupBy(alike).agg(F.sum("tokens").alias("tokens"), F.array(*held).alias("held"))
    cells = stored(cells.select("tokens", F.transform("held", lambda x: x / F.col("tokens")).alias("posterior")).coalesce(1))

    def totals(use: Column) -> np.ndarray:
        sums = [F.sum(F.col("tokens") * use * F.get("posterior", F.lit(k))) for k in range(len(shares))]
        return np.array([x or 0.0 for x in cells.agg(*sums).first()])

    owned = np.maximum(totals(F.lit(1.0)), 1e-9)
    target = np.array(shares) * headroom * owned[0] / shares[0]
    slopes: list[np.ndarray] = []
    before = np.inf
    while True:
        mixed = totals(rate(slopes))
        # what the steps make smaller: squared gaps, weighted as the domains are
        gap = mixed - target
        left = float((gap**2 / owned).sum())
        if np.abs(gap).sum() <= TOLERANCE * owned.sum() or left >= (1 - LEAST_GAIN) * before:
            break
        before = left
        slopes.append(STRIDE * gap / owned)
    reached = mixed / max(mixed.sum(), 1e-9)
    log.info("after %d steps the domains hold these shares of the mix: %s, wanted: %s", len(slopes), reached.round(4).tolist(), list(shares))
    return rate(slopes), reached


def mix_documents(docs: DataFrame, labels: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rates of use: struct ``row`` with the ``keep`` columns, ``tokens``, ``posterior``, ``rate``, ``copies`` and ``reached_shares``.

    ``copies`` rounds the rate up or down by a hash of the id, so that it holds
    on average. ``reached_shares``, the same in every row, tells which share of the
    mix each domain is expected to hold, however close that is to its target. Null and empty texts count no tokens and get the rate of what
    their few features resemble. One row per input row.
    """
    weights = learn_domains(docs, labels, id_col, text_col)
    members = stored(domain_posteriors(docs, weights, [id_col], text_col).drop("row"))
    found = domain_posteriors(docs, weights, list(dict.fromkeys([*keep, id_col])), text_col)
    use, reached = fit_rates(members)
    shares = F.array(*[F.lit(float(x)) for x in reached])
    found = found.withColumns({"rate": use, "reached_shares": shares})
    chance = F.pmod(F.xxhash64(F.col(f"row.`{id_col}`"), F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    return found.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate of use of every document that mixes clean, rough and toxic text 90 : 10 : 0."""
    found = mix_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"), ["doc_id"])
    shares = [F.get("posterior", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(DOMAINS)]
    return found.select("row.doc_id", "tokens", *shares, "rate", "copies", "reached_shares")
