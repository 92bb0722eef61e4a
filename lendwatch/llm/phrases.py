"""Collocations: phrases of two or three words that occur together more often than their parts suggest.

Every task counts phrases in a burst trie: a shallow trie of word numbers whose
leaves are hash containers. A container that grows too large bursts by its next
word, and a trie that outgrows its memory spills its largest subtrees as sorted
runs. Spark merges the runs of equal prefixes. A longer phrase is only counted
where the shorter ones inside it are frequent.
"""

from __future__ import annotations

import hashlib
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm.blocks import in_blocks, mix, utf8_view
from lendwatch.llm.components import stored
from lendwatch.llm.filters import filter_of, in_filter
from lendwatch.llm.shingles import BASE, word_hashes

LEAST = 10
TOP = 2000
COVERED_PERCENT = 50
SCALE = 1_000_000
UNKNOWN = "und"
BREAKS = np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)
WORD_BITS = 21
BURST = 1 << 14
ENTRIES = 1 << 20
ROWS = 1 << 16


class PhraseTrie:
    """Counts of phrases, each a list of word numbers packed into one integer, ``WORD_BITS`` per word.

    Every container holds the phrases from its own prefix up to the next one's.
    """

    def __init__(self, burst: int = BURST):
        self.burst = burst
        self.prefixes = [0]
        self.containers: dict[int, dict[int, int]] = {0: {}}
        self.entries = 0

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Count distinct phrases, given in ascending order."""
        cuts = [*np.searchsorted(phrases, self.prefixes), len(phrases)]
        for prefix, low, high in zip(list(self.prefixes), cuts[:-1], cuts[1:], strict=True):
            if low == high:
                continue
            container = self.containers[prefix]
            before = len(container)
            for phrase, count in zip(phrases[low:high].tolist(), counts[low:high].tolist(), strict=True):
                container[phrase] = container.get(phrase, 0) + count
            self.entries += len(container) - before
            self.divide(prefix)

    def divide(self, prefix: int) -> None:
        """Burst a large container in two, at the shortest prefix of its middle phrase that separates it."""
        container = self.containers[prefix]
        if len(container) <= self.burst:
            return
        middle = int(np.median(np.fromiter(container, np.int64, len(container))))
        cut = next(c for s in (2 * WORD_BITS, WORD_BITS, 0) if (c := middle >> s << s) > prefix or s == 0)
        if cut <= prefix:
            return
        self.containers[cut] = {p: n for p, n in container.items() if p >= cut}
        self.containers[prefix] = {p: n for p, n in container.items() if p < cut}
        insort(self.prefixes, cut)
        self.divide(prefix)
        self.divide(cut)

    def spill(self, left: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest subtrees, as ascending phrases and their counts, until ``left`` entries or fewer remain."""
        for prefix in sorted(self.prefixes, key=lambda p: -len(self.containers[p])):
            if self.entries <= left:
                return
            container, self.containers[prefix] = self.containers[prefix], {}
            self.entries -= len(container)
            phrases = np.fromiter(container, np.int64, len(container))
            counts = np.fromiter(container.values(), np.int64, len(container))
            order = np.argsort(phrases)
            yield phrases[order], counts[order]


class WordNumbers:
    """Small numbers, from 1, for the words that a task meets; ``names`` keeps their text if asked for."""

    def __init__(self) -> None:
        self.known: dict[int, int] = {}
        self.names: list[tuple[str, str]] = []

    def of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word, and where the words stand that were not known yet."""
        distinct, first, index = np.unique(ids, return_index=True, return_inverse=True)
        before = len(self.known)
        numbers = np.array([self.known.setdefault(i, len(self.known) + 1) for i in distinct.tolist()], np.int64)
        return numbers[index], first[numbers > before][np.argsort(numbers[numbers > before])]

    def ids(self) -> np.ndarray:
        """The id of every number; number 0 stands for no word."""
        return np.fromiter((0, *self.known), np.uint64, len(self.known) + 1)


def read_words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block: id (of word and language), piece, the languages, and each word's language, first byte and end."""
    data, ends = utf8_view(block.column("text"))
    broken = np.isin(data, BREAKS)
    hashes, first, begins, stops = word_hashes(np.where(broken, np.uint8(32), data), ends)
    owner = np.repeat(np.arange(block.num_rows), np.diff(first))
    coded = block.column("lang").dictionary_encode()
    langs = coded.dictionary.to_pylist()
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs], np.uint64)
    lang = coded.indices.to_numpy()[owner]
    return mix(hashes + salts[lang]), np.cumsum(broken)[begins] + owner, langs, lang, begins, stops


def pair_id(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * BASE + second)


def count_phrases(batches: Iterator[pa.RecordBatch], length: int, words: np.ndarray | None, pairs: np.ndarray | None, entries: int = ENTRIES) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases of ``length`` words in the texts of a task, as runs of rows.

    ``words`` and ``pairs`` are filters of the shorter phrases that may be frequent.
    """
    trie, numbers = PhraseTrie(), WordNumbers()

    def runs(left: int) -> Iterator[pa.RecordBatch]:
        ids = numbers.ids().view(np.int64)
        for phrases, counts in trie.spill(left):
            for start in range(0, len(phrases), ROWS):
                part = phrases[start : start + ROWS]
                parts = [(part >> (WORD_BITS * k)) & ((1 << WORD_BITS) - 1) for k in reversed(range(length))]
                columns = {f"w{k}": pa.array(ids[p]) for k, p in enumerate(parts, 1)}
                if length == 1:
                    named = [numbers.names[i - 1] for i in part.tolist()]
                    columns |= {"lang": pa.array([x for x, _ in named], pa.string()), "word": pa.array([w for _, w in named], pa.string())}
                yield pa.RecordBatch.from_pydict({**columns, "n": pa.array(counts[start : start + ROWS])})

    for block in in_blocks(batches):
        ids, piece, langs, lang, begins, stops = read_words(block)
        joined = piece[1:] == piece[:-1]
        if length == 1:
            used = np.arange(len(ids))
        elif length == 2:
            frequent = in_filter(words, ids)
            used = np.flatnonzero(joined & frequent[1:] & frequent[:-1])
        else:
            frequent = joined & in_filter(pairs, pair_id(ids[:-1], ids[1:]))
            used = np.flatnonzero(frequent[1:] & frequent[:-1])
        if not len(used):
            continue
        spans = [used + k for k in range(length)]
        found, new = numbers.of(ids[np.concatenate(spans)])
        if length == 1:
            lower = utf8_view(block.column("text"))[0]
            lower = np.where((lower >= 65) & (lower <= 90), lower + 32, lower).astype(np.uint8).tobytes()
            numbers.names += [(langs[lang[i]], lower[begins[i] : stops[i]].decode("utf-8", "replace")) for i in new]
        packed = np.zeros(len(used), np.int64)
        for k in range(length):
            packed = (packed << WORD_BITS) | found[k * len(used) : (k + 1) * len(used)]
        trie.add(*np.unique(packed, return_counts=True))
        if trie.entries > entries:
            yield from runs(entries // 2)
        if len(numbers.known) > 1 << (WORD_BITS - 1):  # one block has far fewer words than numbers are left
            yield from runs(0)
            trie, numbers = PhraseTrie(), WordNumbers()
    yield from runs(0)


def merged_counts(docs: DataFrame, length: int, words: np.ndarray | None = None, pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``length`` words in all texts, with ids ``w1``, ``w2``, ... and their count ``n``."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))
    keys = [f"w{k}" for k in range(1, length + 1)]
    named = ["lang", "word"] if length == 1 else []
    schema = ", ".join([*[f"{k} long" for k in keys], *[f"{c} string" for c in named], "n long"])
    runs = docs.mapInArrow(lambda batches: count_phrases(batches, length, *shared.value), schema)
    return runs.groupBy(*keys).agg(*[F.min(c).alias(c) for c in named], F.sum("n").alias("n"))


def pair_ids(pairs: DataFrame) -> DataFrame:
    """The filter ids of pairs of words, as tasks compute them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (batch.column(c).to_numpy().view(np.uint64) for c in ("w1", "w2"))
            yield pa.RecordBatch.from_arrays([pa.array(pair_id(first, second).view(np.int64))], ["id"])

    return pairs.select("w1", "w2").mapInArrow(run, "id long")


def score(left: str, right: str) -> Column:
    """How often a phrase occurs against what its two parts allow, in millionths, rounded down; in exact arithmetic."""
    return F.expr(f"cast({SCALE} * cast(a as decimal(20, 0)) * a as decimal(38, 0)) div (cast({left} as decimal(19, 0)) * cast({right} as decimal(19, 0)))")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, top: int = TOP, covered: int = COVERED_PERCENT) -> DataFrame:
    """The ``top`` collocations of two or three words in every language.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line
    ends; phrases lie within a piece. A phrase that occurs ``least`` times is
    cut where its parts explain it best: ``a`` counts the phrase, ``l`` and
    ``r`` its parts, ``n`` all words of the language, and ``score`` is
    a * a / (l * r) in millionths. A pair is left out if a frequent phrase of
    three words covers ``covered`` percent of it. Ties go to the more
    frequent, then to the first phrase by its bytes.

    Texts without a language count as ``und``; null and empty texts have no
    words. A row that is repeated counts each time.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(f"`{text_col}`").cast("string").alias("text"))
    every = stored(merged_counts(texts, 1))
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stored(every.where(F.col("n") >= least).select(F.col("w1").alias("id"), "lang", "word", F.col("n").alias("f")))
    word_filter = filter_of(words)
    pairs = stored(merged_counts(texts, 2, words=word_filter).where(F.col("n") >= least).withColumnRenamed("n", "a"))
    triples = stored(merged_counts(texts, 3, pairs=filter_of(pair_ids(pairs))).where(F.col("n") >= least).withColumnRenamed("n", "a"))

    def named(k: int, *columns: str) -> DataFrame:
        return words.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("f").alias(f"f{k}"), *columns)

    longer = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    two = pairs.join(longer, ["w1", "w2"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    two = two.join(named(1, "lang"), "w1").join(named(2), "w2").select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"))
    two = two.withColumn("score", score("l", "r"))

    three = triples.join(named(1, "lang"), "w1").join(named(2), "w2").join(named(3), "w3")
    three = three.join(pairs.select("w1", "w2", F.col("a").alias("f12")), ["w1", "w2"]).join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23")), ["w2", "w3"])
    three = three.withColumns({"early": score("f1", "f23"), "late": score("f12", "f3")})
    late = F.col("late") < F.col("early")
    three = three.select(
        "lang",
        F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"),
        "a",
        F.when(late, F.col("f12")).otherwise(F.col("f1")).alias("l"),
        F.when(late, F.col("f3")).otherwise(F.col("f23")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = two.unionByName(three).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of every language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
