"""Token counts of whole texts with a library tokenizer, huge texts in overlapping chunks.

A huge text is encoded in chunks that overlap. Two neighbouring chunks are
joined where both encodings start a token right after white space: no token of
a vocabulary that drops white space reaches over it, so what follows cannot
depend on what stands before. Where an overlap has no such place, it is widened.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendwatch.llm.blocks import map_texts
from lendwatch.llm.bpe import read_definition

CHUNK = 1 << 16
OVERLAP = 1 << 9
BLOCK = 1 << 20
NO_SPACE = "\x1c\x1d\x1e\x1f"  # white space to Python, but not to the vocabularies' patterns
TOKEN_LIMIT = 2048


@lru_cache(maxsize=2)
def library_tokenizer(definition: str) -> Tokenizer:
    """One tokenizer per Python worker, without truncation or padding, on the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made


def token_starts(tokenizer: Tokenizer, text: str, start: int, stop: int) -> list[int]:
    """Where the tokens of a part of a text begin, counted in the whole text."""
    return [start + a for a, _ in tokenizer.encode(text[start:stop], add_special_tokens=False).offsets]


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text, never encoding much more than ``chunk`` characters at once where white space allows."""
    total, start = 0, 0
    stop = min(len(text), chunk)
    now = token_starts(tokenizer, text, start, stop)
    while stop < len(text):
        width = overlap
        while True:
            begin = max(start, stop - width)
            after = min(len(text), begin + max(chunk, 2 * width))
            following = token_starts(tokenizer, text, begin, after)
            # a token at a cut may be a part of a longer one, but none reaches over white space
            common = [p for p in {*now} & {*following} if begin < p < stop and text[p - 1].isspace() and text[p - 1] not in NO_SPACE]
            if common:
                seam = max(common)
                total += sum(p < seam for p in now)
                now = [p for p in following if p >= seam]
                start, stop = seam, after
                break
            if begin == start:  # no white space in the whole chunk: encode a longer one from the same start
                now, stop = following, after
                break
            width *= 2
    return total + len(now)


def count_tokens(docs: DataFrame, definition: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """Number of tokens of every whole text: struct ``row`` with the ``keep`` columns, and ``n_tokens``.

    ``definition`` is the text of a vocabulary file that drops white space.
    Null and empty texts have no tokens. One row per input row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(block: pa.RecordBatch) -> dict:
        tokenizer = library_tokenizer(shared.value)
        texts = [t or "" for t in block.column("text").to_pylist()]
        short = iter(tokenizer.encode_batch_fast([t for t in texts if len(t) <= CHUNK], add_special_tokens=False))
        return {"n_tokens": [len(next(short)) if len(t) <= CHUNK else count_in_chunks(tokenizer, t) for t in texts]}

    return map_texts(docs, keep, text_col, "n_tokens long", count, BLOCK)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``TOKEN_LIMIT`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, read_definition(), ["doc_id", "n_bytes"])
    return counted.select("row.doc_id", "row.n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
