"""Numpy views of text columns inside tasks, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20


def in_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a string or binary column holds about ``limit`` bytes in each (one longer value stays whole)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = utf8_view(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = min(batch.num_rows, max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each text starts and ends; a null counts as empty."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finalising steps of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.int64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def letter_trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigrams of letters with word edges: (text index, trigram index) per occurrence, and the distinct trigrams.

    A trigram is centred on a letter; any neighbour that is no letter counts as
    a word edge, so every text with a letter has at least one. A distinct
    trigram packs its three code points into one integer, 21 bits each.
    """
    texts = [t or "" for t in texts]
    points = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letter_table()[points]
    centre = np.flatnonzero(letters)
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)) + 1)[centre - 1]
    packed = (letters[centre - 1] << 42) | (letters[centre] << 21) | letters[centre + 1]
    index, distinct = pd.factorize(packed)
    return owner, index, distinct


def map_texts(docs: DataFrame, keep: list[str], text: str, fields: str, work: Callable[[pa.RecordBatch], dict], limit: int = BLOCK_BYTES) -> DataFrame:
    """Apply ``work`` to blocks of texts, next to the kept columns.

    The result has a struct column ``row`` with the ``keep`` columns and the
    columns of ``fields`` (a DDL list), which ``work`` returns by name as lists
    or arrays. Columns of ``docs`` can therefore never clash with those made here.
    """
    made = StructType.fromDDL(fields)
    kinds = [to_arrow_type(f.dataType) for f in made.fields]
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, limit=limit):
            found = work(block)
            columns = [pa.array(found[f.name], kind) for f, kind in zip(made.fields, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([block.column("row"), *columns], ["row", *made.names])

    return source.mapInArrow(run, StructType([source.schema["row"], *made.fields]))
