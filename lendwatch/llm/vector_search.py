"""Exact top-k search by inner product with block-at-a-time pruning.

Components are the terms of a vector. Documents are laid out in blocks, each
with the largest and smallest value of every term. For a query, the sum of the
best values its terms can meet bounds the scores in a block. Blocks are scored
through their forward index in descending order of that bound until it falls
below the k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm.components import stored
from lendwatch.llm.vector_links import DIMENSIONS, is_usable

RESULTS = 20
SHARD_ROWS = 8192
QUERY_ROWS = 1024
BLOCK_ROWS = 64
SCALE = 64


def best_in_shard(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Ids and scores of each query's k best rows, ties to smaller ids, its own id left out."""
    # rows with the same strongest term and sign lie together, which tightens the bounds
    strongest = np.abs(rows).argmax(axis=1)
    order = np.lexsort((rows[np.arange(len(rows)), strongest], strongest))
    rows, ids = rows[order], ids[order]
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    largest, smallest = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = queries.clip(min=0) @ largest.T + queries.clip(max=0) @ smallest.T
    best_ids, best_scores = [], []
    for query, own, bound in zip(queries, query_ids, bounds, strict=True):
        top_ids, top = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if len(top) == k and bound[block] < top[-1]:
                break
            here = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores = rows[here] @ query
            good = (ids[here] != own) & ((scores >= top[-1]) if len(top) == k else True)
            if good.any():
                top, top_ids = np.concatenate((top, scores[good])), np.concatenate((top_ids, ids[here][good]))
                first = np.lexsort((top_ids, -top))[:k]
                top, top_ids = top[first], top_ids[first]
        best_ids.append(top_ids)
        best_scores.append(top)
    return best_ids, best_scores


def search(vectors: DataFrame, is_query: Column, k: int = RESULTS, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = DIMENSIONS) -> DataFrame:
    """The k best rows for every query row: ``query_id``, ``rank`` from 1, the id column, and ``score``.

    Components are scaled to integers by ``floor(64 * x)``; scores are their
    exact inner products. ``is_query`` selects the queries among the rows; a row
    is never its own result. Rows with a null id, or a vector that is null, of
    another length or not finite, take no part; exact repeats of a row count once.

    Rows form shards and queries groups of bounded size. Each task searches one
    shard for one group and returns at most k rows a query, which are merged.
    """
    integers = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = vectors.where(F.col(id_col).isNotNull() & is_usable(vector_col, dimensions))
    rows = stored(usable.select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"), integers.alias("vector")).distinct())
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, groups = max(1, -(-total // SHARD_ROWS)), max(1, -(-asking // QUERY_ROWS))
    place = F.xxhash64("id")
    documents = rows.select("id", "vector", F.lit(False).alias("asks"), F.pmod(place, F.lit(shards)).alias("shard"), F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("grp"))
    queries = rows.where("asks").select("id", "vector", "asks", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")).alias("shard"), F.pmod(place, F.lit(groups)).alias("grp"))

    def find(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("id").to_numpy()
        values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dimensions)
        if asks.all() or not asks.any():
            return pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": ids[:0]})
        found, scores = best_in_shard(values[asks], ids[asks], values[~asks], ids[~asks], k)
        return pa.table({"query_id": np.repeat(ids[asks], [*map(len, found)]), "vec_id": np.concatenate(found), "score": np.concatenate(scores).astype(np.int64)})

    found = documents.unionByName(queries).groupBy("shard", "grp").applyInArrow(find, "query_id long, vec_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return search(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
