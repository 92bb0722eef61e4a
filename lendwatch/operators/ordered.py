"""Exact ordered statistics without a single-task window.

AUC, precision-recall curves, empirical CDF distances, threshold searches and
exact percentiles all need, for every distinct value in a group, totals over
the *smaller* values of that group. A plain ``Window.partitionBy(group)
.orderBy(value)`` would move a whole group (possibly a third of the data) into
one task. Instead:

1. the caller pre-aggregates to one row per (group, distinct value);
2. approximate quantiles of the values cut each group into ranges of about
   ``RANGE_ROWS`` rows (a sketch per group), as many as its size asks for;
3. a window runs inside each (group, bucket) range only;
4. per-bucket totals, prefix-summed over the (tiny) bucket table, are added
   back as offsets.

The result is exact; the sketch only decides how the work is split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch.session import cut_lineage

RANGE_ROWS = 1 << 16


def _group_keys(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
    n_buckets: int | None = None,
    with_next: bool = False,
    materialize: bool = True,
) -> DataFrame:
    """Add ``<c>_below`` = sum of ``c`` over rows of the same group with a smaller value.

    ``df`` must hold one row per (group, value); ``value_col`` must be non-null.
    With ``with_next`` also adds ``next_value``, the next larger value of the
    group (null for the largest). Pass ``materialize=False`` when ``df`` is
    already a stored (checkpointed) table. ``n_buckets`` fixes the number of
    ranges, which otherwise follows the largest group; the result is the same.
    """
    base, keys = _group_keys(df, group_cols)
    # the input is read three times below (sketch, windows, bucket totals): store it once
    if materialize:
        base = cut_lineage(base)
    if not n_buckets:
        largest = base.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
        n_buckets = max(2, -(-largest // RANGE_ROWS))
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    bounds = base.groupBy(*keys).agg(
        F.array_distinct(F.percentile_approx(value_col, fractions, max(10000, 4 * n_buckets))).alias("_bounds")
    )
    # a row looks for its range in two steps, first among every ``step``-th bound: large groups have many
    step = math.isqrt(n_buckets) + 1
    bounds = bounds.withColumn("_heads", F.filter("_bounds", lambda x, i: i % step == step - 1))

    cond = [base[k].eqNullSafe(bounds[k]) for k in keys]

    def below(array) -> F.Column:
        return F.size(F.filter(array, lambda x: x < F.col(value_col)))

    b = base.join(bounds, cond, "left").select(base["*"], "_bounds", (below("_heads") * step).alias("_first"))
    b = b.select(*[b[c] for c in base.columns], (F.col("_first") + below(F.slice("_bounds", F.col("_first") + 1, F.lit(step)))).alias("_bucket"))
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    prior = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.coalesce(F.sum(c).over(prior), F.lit(0)).alias(f"_{c}_in") for c in sum_cols]
    if with_next:
        cols.append(F.lead(value_col).over(in_bucket).alias("_next_in"))
    b = b.select("*", *cols)

    per_bucket = b.groupBy(*keys, "_bucket").agg(
        *[F.sum(c).alias(f"_{c}_bt") for c in sum_cols], F.min(value_col).alias("_bucket_min")
    )
    over_buckets = Window.partitionBy(*keys).orderBy("_bucket")
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"_{c}_bt").over(before), F.lit(0)).alias(f"_{c}_off") for c in sum_cols],
        F.lead("_bucket_min").over(over_buckets).alias("_next_bucket_min"),
    )
    cond = [b[k].eqNullSafe(offsets[k]) for k in keys] + [b["_bucket"] == offsets["_bucket"]]
    out = b.join(offsets, cond, "inner").select(
        b["*"],
        *[(offsets[f"_{c}_off"] + b[f"_{c}_in"]).alias(f"{c}_below") for c in sum_cols],
        *([F.coalesce(b["_next_in"], offsets["_next_bucket_min"]).alias("next_value")] if with_next else []),
    )
    drop = ["_bucket", "_next_in"] + [f"_{c}_in" for c in sum_cols]
    if not group_cols:
        drop.append("_all")
    return out.drop(*drop)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
    n_buckets: int | None = None,
) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics.

    Same definition as ``numpy.percentile`` (and SQL ``quantile_cont``): for
    n non-null values and quantile q, position p = q (n - 1) in the sorted
    values, interpolated between floor(p) and ceil(p). Values are counted per
    distinct value first, so memory never depends on a group's size.
    Returns one row per group with one column per entry of ``quantiles``.
    """
    base, keys = _group_keys(df, group_cols)
    counts = (
        base.where(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ranked = running_totals(counts, keys, "_v", ["_c"], n_buckets)
    totals = counts.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    r = ranked.join(totals, keys)
    picks = []
    for name, q in quantiles.items():
        pos = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("_c_below") <= lo) & (lo < F.col("_c_below") + F.col("_c"))
        covers_hi = (F.col("_c_below") <= hi) & (hi < F.col("_c_below") + F.col("_c"))
        picks += [
            F.max(F.when(covers_lo, F.col("_v"))).alias(f"_{name}_lo"),
            F.max(F.when(covers_hi, F.col("_v"))).alias(f"_{name}_hi"),
            F.max(pos - lo).alias(f"_{name}_frac"),
        ]
    agg = r.groupBy(*keys).agg(*picks)
    out = agg.select(
        *keys,
        *[
            (F.col(f"_{n}_lo") + F.col(f"_{n}_frac") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
            for n in quantiles
        ],
    )
    return out.drop("_all") if not group_cols else out


def exact_percentiles_of(
    df: DataFrame,
    group_cols: Sequence[str],
    spec: dict[str, tuple[str, float]],
    n_buckets: int | None = None,
) -> DataFrame:
    """Exact percentiles of several columns in one pass.

    ``spec`` maps an output name to ``(column, quantile)``. The columns are
    unpivoted into (group, column, value) rows, so one bucketed ranking
    serves all of them. Returns one row per group that has any value.
    """
    cols = sorted({c for c, _ in spec.values()})
    long = df.select(
        *group_cols,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_metric"), F.col(c).cast("double").alias("_value")) for c in cols])
        ).alias("_m"),
    ).select(*group_cols, "_m._metric", "_m._value")
    qs = {name: q for name, (_, q) in spec.items()}
    per = exact_percentiles(long, [*group_cols, "_metric"], "_value", qs, n_buckets)
    picks = [F.max(F.when(F.col("_metric") == c, F.col(name))).alias(name) for name, (c, _) in spec.items()]
    if group_cols:
        return per.groupBy(*group_cols).agg(*picks)
    return per.agg(*picks)
