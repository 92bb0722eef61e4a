"""SMOTE oversampling (Chawla et al., 2002) with an exact k-nearest-neighbour search.

Neighbours are found on standardised features. Median cuts divide the space
into regions of a few thousand points, and every point is first compared with
its own region. Its k-th nearest point there bounds how far the others can be, so
a second step looks only into the regions within that distance. No step compares
all pairs of the data, and every answer is exact. Of points at the same place,
only the k + 1 with the smallest ids can be among the nearest of any point.

Synthetic rows are then generated in parallel from ``spark.range``: row j
takes source j modulo the minority size (in seeded-hash order), a seeded
neighbour among the source's k nearest, and a seeded u in [0, 1).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.operators.sampling import hash_rank
from lendwatch.session import cut_lineage

_SCALE = float(2**31)
REGION_POINTS = 2048


def standardise(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Adds ``_z<i>`` = (x - mean) / population sd over ``df`` (sd 0 gives 0)."""
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    # one mean and deviation per feature
    zs = []
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0
        zs.append(((F.col(c) - m) / s if s > 0 else F.lit(0.0)).alias(f"_z{i}"))
    return df.select("*", *zs), [f"_z{i}" for i in range(len(cols))]


def regions_within(x: np.ndarray, reach: np.ndarray, cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``x``, region) for every region that may hold a point within ``reach`` of that row; its own for reach 0."""
    row, region = np.arange(len(x)), np.zeros(len(x), dtype=np.int64)
    for level, cut in enumerate(cuts):
        value, limit = x[row, level % x.shape[1]], cut[region]
        low, high = value - reach[row] <= limit, value + reach[row] > limit
        row, region = np.concatenate([row[low], row[high]]), np.concatenate([2 * region[low], 2 * region[high] + 1])
    return row, region


def median_cuts(x: np.ndarray, levels: int) -> list[np.ndarray]:
    """For each level, where it halves each region of the level above; the levels take the dimensions in turn."""
    cuts: list[np.ndarray] = []
    for level in range(levels):
        row, region = regions_within(x, np.zeros(len(x)), cuts)
        medians = pd.Series(x[row, level % x.shape[1]]).groupby(region).median()
        cuts.append(medians.reindex(range(2**level), fill_value=0.0).to_numpy())
    return cuts


def nearest_of(asked: pd.DataFrame, points: pd.DataFrame, key: str, zcols: list[str], k: int) -> pd.DataFrame:
    """(key, nb, dist) of the ``k`` nearest ``points`` of every ``asked`` row but itself, ties by id."""
    points = points.sort_values(key)
    ids, x, out = points[key].to_numpy(), points[zcols].to_numpy(), []
    for start in range(0, len(asked), 256):
        part = asked.iloc[start : start + 256]
        own, z = part[key].to_numpy(), part[zcols].to_numpy()
        dist = np.sqrt(sum((z[:, i, None] - x[None, :, i]) ** 2 for i in range(len(zcols))))
        dist[own[:, None] == ids] = np.inf
        kth = np.partition(dist, k - 1, axis=1)[:, k - 1 : k] if len(ids) > k else np.inf
        row, col = np.nonzero((dist <= kth) & np.isfinite(dist))
        order = np.lexsort((col, dist[row, col], row))
        row, col = row[order], col[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, col = row[first], col[first]
        out.append(pd.DataFrame({key: own[row], "nb": ids[col], "dist": dist[row, col]}))
    return pd.concat(out) if out else pd.DataFrame({key: [], "nb": [], "dist": []})


def nearest_neighbours(points: DataFrame, key: str, zcols: list[str], k: int = 5) -> DataFrame:
    """(key, nb, dist, rank) for the k nearest other points of every point (Euclidean, ties by id)."""
    same_place = Window.partitionBy(*zcols).orderBy(key)
    firsts = F.array(*[F.nth_value(key, i + 1).over(same_place) for i in range(k)])
    pts = cut_lineage(points.select(F.col(key).cast("bigint").alias(key), *zcols).select(
        "*", F.row_number().over(same_place).alias("_copy"), firsts.alias("_firsts")
    ))
    n = pts.count()
    kk = min(k, max(n - 1, 0))
    if kk == 0:
        return pts.sparkSession.createDataFrame([], f"{key} bigint, nb bigint, dist double, rank int")
    few = pts.where(F.col("_copy") <= kk + 1).select(key, *zcols)
    levels = min(15, max(0, math.ceil(math.log2(n / REGION_POINTS))))
    # the cuts only decide how the work is dealt out, so some 32 points a region are enough to place them
    every = max(1, n // (32 * 2**levels))
    sample = few.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).select(*zcols).toPandas() if levels else None
    cuts = median_cuts(sample.to_numpy(), levels) if levels else []

    def place(batches):
        for rows in batches:
            row, region = regions_within(rows[zcols].to_numpy(), rows["_reach"].to_numpy(), cuts)
            yield rows.iloc[row].assign(_region=region)

    def placed(rows: DataFrame) -> DataFrame:
        return rows.mapInPandas(place, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields) + ", _region bigint")

    found = f"{key} bigint, nb bigint, dist double"
    # few bytes, much work: a fixed number of partitions keeps the regions apart
    home = cut_lineage(placed(few.withColumn("_reach", F.lit(0.0))).drop("_reach"))
    dealt = home.repartition(2**levels, "_region")
    near = cut_lineage(dealt.groupBy("_region").applyInPandas(lambda rows: nearest_of(rows, rows, key, zcols, kk), found))
    # a little more than the distance, for rounding; without k points in its own region, a point asks everywhere
    reach = near.groupBy(key).agg(F.when(F.count("nb") == kk, F.max("dist") * (1 + 1e-9)).alias("_reach"))
    asking = home.withColumnRenamed("_region", "_home").join(reach, key, "left").withColumn("_reach", F.coalesce("_reach", F.lit(math.inf)))
    abroad = placed(asking).where(F.col("_region") != F.col("_home")).repartition(2**levels, "_region")
    far = abroad.groupBy("_region").cogroup(dealt.groupBy("_region")).applyInPandas(lambda a, b: nearest_of(a, b, key, zcols, kk), found)
    best = Window.partitionBy(key).orderBy("dist", "nb")
    top = near.unionByName(far).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= kk)
    # further copies have the first ones of their place as neighbours
    copies = pts.where(F.col("_copy") > kk + 1).select(key, F.posexplode("_firsts").alias("_i", "nb"))
    return top.unionByName(copies.select(key, "nb", F.lit(0.0).alias("dist"), (F.col("_i") + 1).alias("rank")))


def synthesize(minority: DataFrame, key: str, cols: list[str], neighbours: DataFrame, count: int, seed: int) -> DataFrame:
    """``count`` synthetic rows: source_id, neighbour_id, u and interpolated ``cols`` (source + u (neighbour - source))."""
    spark = minority.sparkSession
    n1 = minority.count()
    if count <= 0 or n1 == 0:
        return spark.createDataFrame(
            [], "synthetic_index bigint, source_id bigint, neighbour_id bigint, u double, " + ", ".join(f"{c} double" for c in cols)
        )
    ranked = hash_rank(minority.select(key), [], key, seed).select(F.col(key).alias("source_id"), F.col("_rank").alias("_src"))
    lists = neighbours.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rank", "nb"))).alias("_nbs"))
    jobs = spark.range(count).select(
        F.col("id").alias("_j"),
        F.pmod(F.col("id"), F.lit(n1)).alias("_src"),
        (F.pmod(F.xxhash64(F.lit(seed + 1), F.col("id")), F.lit(int(_SCALE))) / _SCALE).alias("u"),
    )
    with_src = jobs.join(ranked, "_src").join(lists.withColumnRenamed(key, "source_id"), "source_id")
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("_j")), F.size("_nbs")) + 1
    chosen = with_src.select("_j", "source_id", F.element_at("_nbs", pick.cast("int"))["nb"].alias("neighbour_id"), "u")
    src = minority.select(F.col(key).alias("source_id"), *[F.col(c).alias(f"_s_{c}") for c in cols])
    nbr = minority.select(F.col(key).alias("neighbour_id"), *[F.col(c).alias(f"_b_{c}") for c in cols])
    full = chosen.join(src, "source_id").join(nbr, "neighbour_id")
    return full.select(
        F.col("_j").alias("synthetic_index"),
        "source_id",
        "neighbour_id",
        "u",
        *[(F.col(f"_s_{c}") + F.col("u") * (F.col(f"_b_{c}") - F.col(f"_s_{c}"))).alias(c) for c in cols],
    )


def oversample(df: DataFrame, label: str, key: str, cols: list[str], ratio: float = 0.5, k: int = 5, seed: int = 42) -> DataFrame:
    """Synthetic minority rows until minority = floor(ratio * majority); neighbours on standardised ``cols``."""
    rows = df.where(F.col(label).isin(0, 1)).dropna(subset=cols)
    counts = rows.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1")).first()
    need = max(0, math.floor(ratio * counts["n0"]) - counts["n1"])
    z, zcols = standardise(rows, cols)
    minority = z.where(F.col(label) == 1)
    nbs = nearest_neighbours(minority, key, zcols, k)
    return synthesize(minority.select(key, *[F.col(c).cast("double").alias(c) for c in cols]), key, cols, nbs, need, seed)


SMOTE_FEATURES = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "EXT_SOURCE_2", "DAYS_BIRTH"]


def oversample_encoded(train: DataFrame, nums: list[str], cats: list[str], ratio: float = 0.5, k: int = 5, seed: int = 42) -> DataFrame:
    """Training rows plus synthetic defaulters for model fitting.

    Neighbours are found on the standardised core amounts, score and age;
    every numeric input is interpolated between the source and its
    neighbour with the same u (null when either is null), categories come
    from the source, and synthetic ids are negative.
    """
    syn = oversample(train, "TARGET", "SK_ID_CURR", SMOTE_FEATURES, ratio, k, seed)
    other = [c for c in nums if c not in SMOTE_FEATURES]
    defaulters = train.where(F.col("TARGET") == 1)
    src = defaulters.select(F.col("SK_ID_CURR").alias("source_id"), *[F.col(c).cast("double").alias(f"_s_{c}") for c in other], *cats)
    nbr = defaulters.select(F.col("SK_ID_CURR").alias("neighbour_id"), *[F.col(c).cast("double").alias(f"_b_{c}") for c in other])
    # whole rows take far more room in memory than in packed files: they are dealt out, not sent to every task
    j = syn.join(src.hint("merge"), "source_id").join(nbr.hint("merge"), "neighbour_id")
    rows = j.select(
        (-(F.col("synthetic_index") + 1)).cast("bigint").alias("SK_ID_CURR"),
        F.lit(1).alias("TARGET"),
        *[F.col(c) for c in SMOTE_FEATURES],
        *[(F.col(f"_s_{c}") + F.col("u") * (F.col(f"_b_{c}") - F.col(f"_s_{c}"))).alias(c) for c in other],
        *cats,
    )
    base = train.select("SK_ID_CURR", "TARGET", *[F.col(c).cast("double").alias(c) for c in nums], *cats)
    return base.unionByName(cut_lineage(rows.select(base.columns)))
