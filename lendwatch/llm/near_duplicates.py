"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, its
minimum and its maximum, so a signature of given length takes half the hash
evaluations. Signatures are cut into bands; documents that share a band are
candidates. Candidates are then compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.blocks import map_texts, mix, utf8_view
from lendwatch.llm.components import connected, stored
from lendwatch.llm.shingles import shingle_sets

SIMILARITY_PERCENT = 75
BANDS = 40
BAND_VALUES = 5
BLOCK_DOCS = 256
COLUMNS = 1 << 14


def min_max_bands(shingles: np.ndarray, starts: np.ndarray, bands: int = BANDS, values: int = BAND_VALUES) -> np.ndarray:
    """One hash per band for each set; ``starts`` holds where the (non-empty) sets begin."""
    scramblers = mix(np.arange(1, -(-bands * values // 2) + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(starts), bands), np.uint64)
    for k in range(bands * values):
        if k % 2 == 0:
            permuted = short * scramblers[k // 2]
        value = (np.minimum, np.maximum)[k % 2].reduceat(permuted, starts)
        band = k // values
        keys[:, band] = mix(keys[:, band] + value + np.uint64(band + 1))
    return keys.view(np.int64)


def describe_sets(block: pa.RecordBatch) -> dict:
    """Size, digest and band hashes of every text's shingle set; the last two are null for an empty set."""
    shingles, ends = shingle_sets(*utf8_view(block.column("text")))
    sizes = np.diff(ends)
    full = np.flatnonzero(sizes)
    digests: list[bytes | None] = [None] * len(sizes)
    bands: list[np.ndarray | None] = [None] * len(sizes)
    if len(full):
        for i, keys in zip(full, min_max_bands(shingles, ends[full]), strict=True):
            digests[i] = hashlib.blake2b(shingles[ends[i] : ends[i + 1]].tobytes(), digest_size=16).digest()
            bands[i] = keys
    return {"n_shingles": sizes, "digest": digests, "bands": bands}


def full_sets(block: pa.RecordBatch) -> dict:
    shingles, ends = shingle_sets(*utf8_view(block.column("text")))
    return {"shingles": [shingles[s:e].view(np.int64) for s, e in zip(ends[:-1], ends[1:], strict=True)]}


def block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links among the sets of one group: each member with the least member reachable from it here."""
    column = table.column("shingles").combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    ids = table.column("id").to_numpy()
    distinct, index = np.unique(column.flatten().to_numpy(), return_inverse=True)
    shared = np.bincount(index, minlength=len(distinct)) > 1
    place = np.cumsum(shared) - 1
    owner = np.repeat(np.arange(len(ids)), sizes)[shared[index]]
    index = place[index[shared[index]]]
    order = np.argsort(index, kind="stable")
    owner, index = owner[order], index[order]
    common = np.zeros((len(ids), len(ids)), np.float64)
    for start in range(0, int(shared.sum()), COLUMNS):
        here = slice(*np.searchsorted(index, (start, start + COLUMNS)))
        part = np.zeros((len(ids), COLUMNS if shared.sum() > COLUMNS else int(shared.sum())), np.float32)
        part[owner[here], index[here] - start] = 1
        common += part @ part.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    linked |= ids[:, None] == ids[None, :]
    least = ids.copy()
    while True:
        lower = np.where(linked, least[None, :], least[:, None]).min(axis=1)
        if (lower == least).all():
            break
        least = lower
    apart = least < ids
    return pa.table({"a": ids[apart], "b": least[apart]})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id column, ``n_shingles`` (set size),
    ``component_id`` (smallest id reachable over links, the own one included)
    and ``kept`` (whether it is the own id). Texts without words, and null
    texts, have an empty set and link with nothing. Rows that share an id are
    one document. Rows with a null id link with nothing; their component is
    null and they are kept. An empty table gives an empty result.

    Documents with equal sets become one before any comparison. What shares
    bands, directly or through others, forms a candidate group. A group is
    compared in pairs of blocks of about ``BLOCK_DOCS`` documents, so the
    largest group spreads over many tasks, and a task returns at most one link
    per document, never all pairs. A pair at 75 percent is missed with a
    probability of about 2 in 100,000.
    """
    sets = map_texts(docs, [id_col], text_col, "n_shingles long, digest binary, bands array<long>", describe_sets)
    sets = stored(sets.select(F.col(f"row.`{id_col}`").cast("long").alias("id"), "n_shingles", "digest", "bands"))
    usable = sets.where("id is not null and digest is not null")
    equal = usable.groupBy("digest").agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    copies = usable.select("digest", "id").join(equal.select("digest", "first"), "digest").where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    keys = equal.select("first", F.explode("bands").alias("key"))
    heads = keys.groupBy("key").agg(F.min("first").alias("head"), F.max("first").alias("last")).where("head < last").select("key", "head")
    groups = stored(connected(keys.join(heads, "key").where("first > head").select(F.col("first").alias("a"), F.col("head").alias("b"))))
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))

    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")).join(groups, "id")
    members = map_texts(texts, ["id", "component"], "text", "shingles array<long>", full_sets).where(F.size("shingles") > 0).select("row.*", "shingles")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    paired = (
        members.join(blocks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "shingles")
    )

    def compare(table: pa.Table) -> pa.Table:
        return block_links(table, percent)

    links = paired.groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")
    found = connected(links.unionByName(copies))
    return (
        sets.select("id", "n_shingles")
        .join(found, "id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of near duplicates, the one with the smallest id.

    Of rows that share an id one stays; rows with a null id all stay.
    """
    found = near_duplicates(docs, id_col, text_col)
    dropped = found.where("not kept").select(id_col).distinct()
    named = docs.where(F.col(id_col).isNotNull())
    kept = named.join(dropped, id_col, "left_anti").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: set size, component and whether the document stays."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
