"""Per-key statistics of child tables, named ``<prefix>__<column>__<stat>``.

Few columns take a single ``groupBy().agg()`` call: Spark runs a partial
aggregate on the map side before the shuffle. Many columns are dealt out by key
first, since their statistics take more room than the few rows of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

STATS = ("mean", "max", "min", "sum", "std")


def _stat(c: str, stat: str):
    x = F.col(c).cast("double")
    if stat == "mean":
        return F.avg(x)
    if stat == "max":
        return F.max(x)
    if stat == "min":
        return F.min(x)
    if stat == "sum":
        return F.coalesce(F.sum(x), F.lit(0.0))
    if stat == "std":
        return F.stddev_samp(x)
    raise ValueError(f"unknown statistic {stat}")


def aggregate_numeric(
    df: DataFrame,
    key: str,
    prefix: str,
    exclude: Sequence[str] = (),
    stats: Sequence[str] = STATS,
    columns: Sequence[str] | None = None,
    wanted: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Mean, max, min, sum (0 when all null) and sample deviation of each numeric column per key.

    Null keys are dropped. With no numeric column the distinct keys are returned.
    ``wanted`` says by name which statistics to compute; all by default.
    """
    skip = set(exclude) | {key}
    cols = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip
    ]
    names = {(c, stat): f"{prefix}__{c}__{stat}" for c in cols for stat in stats}
    names = {pair: name for pair, name in names.items() if wanted is None or wanted(name)}
    base = df.where(F.col(key).isNotNull())
    if not names:
        return base.select(key).distinct()
    used = list(dict.fromkeys(c for c, _ in names))
    if len(names) > LONG_LIMIT:
        return _aggregate_long(base, key, prefix, used, stats).select(key, *names.values())
    if len(used) > WIDE_LIMIT:
        base = base.select(key, *used).repartition(key)
    return base.groupBy(key).agg(*[_stat(*pair).alias(name) for pair, name in names.items()])


WIDE_LIMIT = 12  # columns: with more, rows are shuffled before they are aggregated
LONG_LIMIT = 400  # statistics: with more, one aggregate expression each would take too long to compile


def _aggregate_long(base: DataFrame, key: str, prefix: str, cols: list[str], stats: Sequence[str]) -> DataFrame:
    """The same statistics through an unpivoted (key, column, value) view and a pivot back.

    Hundreds of columns times five statistics as separate aggregate
    expressions compile into one enormous generated class; five statistics
    over a (key, column) group compile small, and the pivot restores the
    wide layout with one aggregate buffer per statistic. Rows are shuffled once,
    in their wide form: all later steps group by the key, so they stay in place.
    """
    long = base.select(key, *cols).repartition(key).select(
        key,
        F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v")) for c in cols])).alias("_u"),
    ).select(key, "_u._col", "_u._v")
    per = long.groupBy(key, "_col").agg(*[_stat("_v", s).alias(s) for s in stats])
    wide = per.groupBy(key).pivot("_col", cols).agg(*[F.first(s).alias(s) for s in stats])
    return wide.select(key, *[F.col(f"`{c}_{s}`").alias(f"{prefix}__{c}__{s}") for c in cols for s in stats])


def aggregate_counts(df: DataFrame, key: str, prefix: str, id_col: str | None = None) -> DataFrame:
    """``<prefix>__count_rows`` and optionally ``<prefix>__nunique_<id>`` per key."""
    aggs = [F.count(F.lit(1)).alias(f"{prefix}__count_rows")]
    if id_col:
        aggs.append(F.count_distinct(id_col).alias(f"{prefix}__nunique_{id_col}"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
