"""Byte-pair encoding of whole tables with an index of pair occurrences.

The distinct words of many texts form one long list of symbols. An index maps
each mergeable pair to all its positions. Pairs are merged in ascending rank,
everywhere at once, and the index lists of the pairs that this makes are
extended. Texts then look their words up.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendwatch.llm.blocks import in_blocks, map_texts

TOKENIZER_FILE = "word_bpe_49k.json"
TEXT_BYTES = 8 << 20
WORDS_KEPT = 250_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class PairIndexTokenizer:
    """Encodes and decodes with a vocabulary file whose words end in a suffix symbol.

    ``definition`` is the text of the file. Supported are byte-level BPE models
    that drop white space, lower-case, and mark the last symbol of a word.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        vocabulary = {**model["vocab"], **{t["content"]: t["id"] for t in parts["added_tokens"]}}
        suffix = model["end_of_word_suffix"]
        if not suffix or parts["decoder"] is not None or parts["post_processor"] is not None:
            raise ValueError("only vocabularies with a word-end suffix and no decoder are supported")
        self.tokens = [""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.tokens[number] = token
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.word_pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        signs = byte_characters()
        self.inner = np.array([vocabulary[c] for c in signs], np.int32)
        self.final = np.array([vocabulary[c + suffix] for c in signs], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.left = np.array([vocabulary[a] for a, _ in pairs], np.int32)
        self.right = np.array([vocabulary[b] for _, b in pairs], np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        made_at = np.full(len(self.tokens), -1)
        made_at[self.merged] = np.arange(len(pairs))
        if len(np.unique(self.merged)) < len(pairs) or (np.maximum(made_at[self.left], made_at[self.right]) >= np.arange(len(pairs))).any():
            raise ValueError("merges must use only symbols that earlier merges made")
        keys = self.left.astype(np.int64) * len(self.tokens) + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.forget()

    def forget(self) -> None:
        """Start with an empty list of known words."""
        self.words: defaultdict[str, int] = defaultdict()
        self.words.default_factory = self.words.__len__
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or -1 if it never merges."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        at = np.searchsorted(self.keys, keys)
        at[at == len(self.keys)] = 0
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def merge_all(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Apply all merges in place; returns which positions still hold a symbol. ``last`` marks word ends."""
        size = len(symbols)
        following = np.where(last, -1, np.arange(1, size + 1, dtype=np.int32)).astype(np.int32)
        previous = np.arange(-1, size - 1, dtype=np.int32)
        previous[1:][last[:-1]] = -1
        previous[:1] = -1
        alive = np.ones(size, bool)
        places: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def extend(at: np.ndarray) -> None:
            rank = self.ranks(symbols[at], symbols[following[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)], strict=True):
                if start < stop:
                    number = int(rank[start])
                    if number not in places:
                        heapq.heappush(active, number)
                    places[number].append(at[start:stop])

        extend(np.flatnonzero(~last).astype(np.int32))
        while active:
            rank = heapq.heappop(active)
            found = places.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            after = following[at]
            here = alive[at] & (after >= 0) & (symbols[at] == self.left[rank]) & (symbols[after] == self.right[rank])
            at, after = at[here], after[here]
            if not len(at):
                continue
            if self.left[rank] == self.right[rank]:  # of a run like "aaa", merge every second pair from its start
                opens = np.ones(len(at), bool)
                opens[1:] = after[:-1] != at[1:]
                run_start = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
                every_second = (np.arange(len(at)) - run_start) % 2 == 0
                at, after = at[every_second], after[every_second]
            symbols[at] = self.merged[rank]
            alive[after] = False
            beyond = following[after]
            following[at] = beyond
            previous[beyond[beyond >= 0]] = at[beyond >= 0]
            before = previous[at]
            extend(np.concatenate((before[before >= 0], at[beyond >= 0])))
        return alive

    def learn(self, words: list[str]) -> None:
        """Encode words that are new and append their ids."""
        pieces: list[bytes] = []
        owner: list[int] = []
        specials: list[tuple[int, int]] = []
        for number, word in enumerate(words):
            parts = self.special_pattern.split(word) if self.special_pattern and "<" in word else [word]
            for part in parts:
                if part in self.special:
                    specials.append((len(pieces), self.special[part]))
                    pieces.append(b"?")
                    owner.append(number)
                elif part:
                    plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                    found = [p.encode() for p in self.word_pattern.findall(plain)]
                    pieces += found
                    owner += [number] * len(found)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(sizes)
        last = np.zeros(len(data), bool)
        last[ends - 1] = True
        symbols = np.where(last, self.final[data], self.inner[data])
        alive = self.merge_all(symbols, last)
        for piece, number in specials:
            symbols[ends[piece] - 1] = number
        counts = np.bincount(np.repeat(np.array(owner, np.int64), sizes)[alive], minlength=len(words))
        self.ids = np.concatenate((self.ids, symbols[alive]))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of every text; a null text has none."""
        if len(self.words) > WORDS_KEPT:
            self.forget()
        known = len(self.words)
        number = self.words.__getitem__
        lines = []
        for text in texts:
            # a plain space or line break never lies inside a token, so words can be encoded apart
            words = (text or "").replace("\n", " ").split(" ")
            lines.append(np.fromiter(map(number, words), np.int32, len(words)))
        if len(self.words) > known:
            self.learn([*self.words][known:])
        encoded = []
        for line in lines:
            first = self.starts[line]
            sizes = self.starts[line + 1] - first
            shift = np.cumsum(sizes)
            total = int(shift[-1])
            encoded.append(self.ids[np.repeat(first - shift + sizes, sizes) + np.arange(total)])
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, special ones included, joined by spaces, as vocabularies without a decoder read."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> PairIndexTokenizer:
    """One tokenizer per Python worker and vocabulary, so tasks share what is already encoded."""
    return PairIndexTokenizer(definition)


def read_definition(path: str | None = None) -> str:
    """The text of a vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: struct ``row`` with the ``keep`` columns, and ``ids``.

    ``ids`` is binary, four bytes a token, little-endian. Null and empty texts
    have no tokens. One row per input row, whatever repeats. The vocabulary
    travels to the tasks as one broadcast value of a few megabytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(block: pa.RecordBatch) -> dict:
        return {"ids": [i.astype("<u4").tobytes() for i in tokenizer(shared.value).encode(block.column("text").to_pylist())]}

    return map_texts(docs, keep, text_col, "ids binary", encode, TEXT_BYTES)


def decode_ids(encoded: DataFrame, definition: str, ids_col: str = "ids") -> DataFrame:
    """Adds the column ``decoded``: the text of every row's token ids. Null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, ids_col):
            codec = tokenizer(shared.value)
            texts = [None if i is None else codec.decode(np.frombuffer(i, "<u4")) for i in block.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.string())], [*block.schema.names, "decoded"])

    rest = encoded.drop("decoded")
    return rest.mapInArrow(run, StructType([*rest.schema.fields, StructField("decoded", StringType())]))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens, digest of the token ids and digest of the text decoded from them, for every document."""
    definition = read_definition()
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), definition, ["doc_id"])
    return decode_ids(encoded, definition).select(
        "row.doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
