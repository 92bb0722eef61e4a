"""Repeatable sampling, stratified splits and folds, and class weights.

Randomness comes from a seeded 64-bit hash of the row key, so a draw depends
only on (seed, key) and is the same on every engine run and after any
repartitioning. Exact per-class ranks use the bucketed running count of
:mod:`lendwatch.operators.ordered` instead of a per-class window, because one
class (the non-defaulters) holds most of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.operators.ordered import running_totals


TASK_ROWS = 20_000


def spread(df: DataFrame, size_of: DataFrame | None = None) -> DataFrame:
    """``df`` dealt out evenly over tasks of about ``TASK_ROWS`` rows; a table that fits one task stays as it is.

    A packed file of many rows is read by one task, and all work on its rows
    would stay there. ``size_of`` has as many rows but is cheaper to count.
    """
    tasks = -(-(df if size_of is None else size_of).count() // TASK_ROWS)
    return df.repartition(tasks) if tasks > 1 else df


def seeded_hash(seed: int, *cols: str) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def hash_rank(df: DataFrame, group_cols: Sequence[str], key: str, seed: int) -> DataFrame:
    """Adds ``_rank``: 0-based position of the row within its group in seeded-hash order (key breaks ties)."""
    # 64-bit hashes of unique keys practically never collide; a collision only swaps two adjacent ranks
    h = df.withColumn("_h", seeded_hash(seed, key))
    ranked = running_totals(h.withColumn("_one", F.lit(1)), list(group_cols), "_h", ["_one"])
    return ranked.withColumnRenamed("_one_below", "_rank").drop("_one", "_h")


def sample_ids(df: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` distinct ids, the smallest by seeded hash; an error when there are fewer."""
    ids = df.where(F.col(id_col).isNotNull()).select(id_col).distinct()
    picked = ids.orderBy(seeded_hash(seed, id_col), F.col(id_col)).limit(n)
    got = picked.count()
    if got < n:
        raise ValueError(f"only {got} distinct {id_col} values, {n} requested")
    return picked


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``part`` ('train' or 'test'): per class, the round(test_share * n) first rows in hash order are test."""
    ranked = hash_rank(df, [label], key, seed)
    sizes = ranked.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.join(sizes, label).withColumn(
        "part", F.when(F.col("_rank") < F.round(F.col("_n") * test_share), F.lit("test")).otherwise(F.lit("train"))
    )
    return out.drop("_rank", "_n")


def stratified_folds(df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..k-1: hash rank modulo k within each class, so fold sizes differ by at most one."""
    ranked = hash_rank(df, [label], key, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Per class: rows, balanced weight n / (2 rows) and ratio weight (negatives / positives for class 1)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # the class table has at most two rows, so a window over all of it is free
    every = Window.partitionBy()
    j = counts.select(
        "*",
        F.sum("rows").over(every).alias("_n"),
        F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(every).alias("_neg"),
        F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(every).alias("_pos"),
    )
    return j.select(
        label,
        "rows",
        (F.col("_n") / (2.0 * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col(label) == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("_neg").cast("double"), F.col("_pos"))).alias(
            "ratio_weight"
        ),
    )


def weight_column(df: DataFrame, label: str, scheme: str = "ratio") -> F.Column:
    """A per-row class weight expression; the two class counts are read once (two numbers)."""
    row = df.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).first()
    neg, pos = row["neg"], row["pos"]
    if scheme == "balanced":
        n = neg + pos
        w0, w1 = n / (2.0 * max(neg, 1)), n / (2.0 * max(pos, 1))
    else:
        w0, w1 = 1.0, (neg / pos if pos else 1.0)
    return F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0))
