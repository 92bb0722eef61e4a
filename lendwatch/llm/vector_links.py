"""Near-duplicate vectors found through spherical-cap filters.

A filter is a direction on the sphere with the cap of vectors close to it. The
directions are products of two small random codebooks over the two halves of a
rotated vector, so all directions that a vector exceeds are listed without
trying each of them. Vectors that share a filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.components import connected, stored

COSINE = 0.98
DIMENSIONS = 64
ROTATIONS = 12
CODEWORDS = 256
CAP = 0.45
BLOCK_VECTORS = 512


def is_usable(vector: str, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has the right length and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


@lru_cache(maxsize=2)
def product_codes(dimensions: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per rotation: the rotation and a codebook for each half; two codewords make a unit direction."""
    half = dimensions // 2
    codes = []
    for seed in range(ROTATIONS):
        random = np.random.default_rng(seed)
        rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0]
        books = [random.normal(size=(width, CODEWORDS)) for width in (half, dimensions - half)]
        codes.append((rotation, *[b / np.linalg.norm(b, axis=0) / np.sqrt(2) for b in books]))
    return codes


def exceeded_filters(units: np.ndarray) -> list[np.ndarray]:
    """All filters whose direction has an inner product of ``CAP`` or more with each unit vector, ascending."""
    half = units.shape[1] // 2
    found: list[list[np.ndarray]] = [[] for _ in units]
    for number, (rotation, first, second) in enumerate(product_codes(units.shape[1])):
        turned = units @ rotation
        left, right = turned[:, :half] @ first, turned[:, half:] @ second
        near_left = left >= CAP - right.max(axis=1, keepdims=True)
        near_right = right >= CAP - left.max(axis=1, keepdims=True)
        for i, listed in enumerate(found):
            a, b = np.flatnonzero(near_left[i]), np.flatnonzero(near_right[i])
            x, y = np.nonzero(left[i, a][:, None] + right[i, b][None, :] >= CAP)
            listed.append((number * CODEWORDS + a[x]) * CODEWORDS + b[y])
    return [np.concatenate(f) for f in found]


def unit_vectors(column: pa.ChunkedArray | pa.Array, dimensions: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Sorted rows in tables that never split a group, and where the groups of each table begin and end."""
    rest = None
    for batch in chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        parts = [t for t in (rest, batch and pa.Table.from_batches([batch])) if t is not None]
        if not parts:
            return
        rows = pa.concat_tables(parts).combine_chunks()
        codes = [rows.column(k).combine_chunks().dictionary_encode().indices.to_numpy() for k in keys]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in codes], axis=0)) + 1
        cuts = [0, *new.tolist(), len(rows)]
        if batch is None:
            yield rows, cuts
        else:  # the last group may go on in the next batch
            rest = rows.slice(cuts[-2])
            if len(cuts) > 2:
                yield rows.slice(0, cuts[-2]), cuts[:-1]


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = COSINE, dimensions: int = DIMENSIONS) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: the id, ``n_links`` (how many others it is
    linked with directly), ``component_id`` (the smallest id reachable) and
    ``kept`` (whether it is the own id). Vectors with a null label, a null or
    non-finite component, another length, or only zeros link with nothing, and
    neither do rows with a null id. Ids are expected to be unique; rows that
    repeat exactly count once, and different vectors of one id share its links.

    Equal vectors are compared as one. Members of a filter are compared in
    pairs of blocks, so a filter with very many members spreads over many
    tasks. A pair counts only in the first filter that both exceed, and tasks
    return sums per vector, never the pairs.
    """
    columns = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"), F.col(f"`{vector_col}`").alias("vector"))
    usable = columns.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable("vector", dimensions)).where(F.exists("vector", lambda x: x != 0)).distinct()
    classes = stored(usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")))

    def list_filters(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                filters = exceeded_filters(unit_vectors(part.column("vector"), dimensions))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(filters, pa.list_(pa.int32()))], [*part.schema.names, "filters"])

    element = classes.schema["vector"].dataType.simpleString()
    label_type = classes.schema["label"].dataType.simpleString()
    listed = stored(classes.mapInArrow(list_filters, f"label {label_type}, vector {element}, first long, copies long, filters array<int>"))
    members = listed.select("*", F.posexplode("filters").alias("place", "filter")).withColumn("filters", F.slice("filters", 1, F.col("place"))).drop("place")
    busy = members.groupBy("label", "filter").agg(F.count("*").alias("n")).where("n > 1")
    busy = busy.select("label", "filter", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks"))
    paired = (
        members.join(busy, ["label", "filter"])
        .withColumn("own", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
        .drop("blocks", "other")
    )

    def compare(rows: pa.Table, units: np.ndarray) -> pa.Table | None:
        linked = units @ units.T >= cosine
        np.fill_diagonal(linked, False)
        if not linked.any():
            return None
        ids, own, copies = (rows.column(c).to_numpy() for c in ("first", "own", "copies"))
        if rows.column("i")[0] != rows.column("j")[0]:
            linked &= own[:, None] != own[None, :]
        some = linked.any(axis=1)
        rows, ids, copies, linked = rows.filter(pa.array(some)), ids[some], copies[some], linked[np.ix_(some, some)]
        earlier = rows.column("filters").combine_chunks()
        distinct, index = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
        shared = np.zeros((len(ids), len(distinct)), np.float32)
        shared[np.repeat(np.arange(len(ids)), np.diff(earlier.offsets.to_numpy())), index] = 1
        linked &= shared @ shared.T == 0
        least = ids
        while True:
            lower = np.minimum(least, np.where(linked, least[None, :], least[:, None]).min(axis=1, initial=np.iinfo(np.int64).max))
            if (lower == least).all():
                break
            least = lower
        return pa.table({"id": ids, "links": linked @ copies, "least": least}).filter(pa.array(linked.any(axis=1)))

    def compare_groups(batches):
        for rows, cuts in whole_groups(batches, group):
            units = unit_vectors(rows.column("vector"), dimensions)
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                if stop - start > 1 and (links := compare(rows.slice(start, stop - start), units[start:stop])) is not None:
                    yield from links.to_batches()

    group = ["label", "filter", "i", "j"]
    found = stored(paired.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare_groups, "id long, links long, least long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    in_class = usable.join(classes, ["label", "vector"]).select("id", "first", "copies")
    # every id names the least one that its block reaches over links, so no link is lost to the components
    reached = connected(found.select(F.col("id").alias("a"), F.col("least").alias("b")).unionByName(in_class.where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b"))))
    totals = in_class.join(links, "first", "left").groupBy("id").agg(F.sum(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (
        columns.select("id")
        .join(totals, "id", "left")
        .join(reached, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings of equal label."""
    return linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
