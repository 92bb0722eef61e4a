"""Scores turned into probabilities by isotonic regression, exactly and without sorting a group in one task.

The labelled rows are counted per distinct score and cut into ranges of scores.
Every range merges neighbouring scores until their shares of positives rise;
the blocks that are left are merged once more per group. The order of merges
does not matter, so the result is the least-squares curve over all rows. Shares
of n rows with a 0/1 label that rise strictly form at most about n^(2/3)
blocks, which bounds what the last merge of a group reads.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwatch.operators.ordered import RANGE_ROWS
from lendwatch.session import cut_lineage

BLOCK = "low double, high double, labelled long, positives long"
INFINITY = float("inf")


def merge_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbouring blocks of scores until every block has a larger share of positives than the one before."""
    kept: list[tuple] = []
    for low, high, labelled, positives in blocks.sort_values("low")[["low", "high", "labelled", "positives"]].itertuples(index=False):
        labelled, positives = int(labelled), int(positives)
        while kept and kept[-1][3] * labelled >= positives * kept[-1][2]:
            before = kept.pop()
            low, labelled, positives = before[0], labelled + before[2], positives + before[3]
        kept.append((low, high, labelled, positives))
    return pd.DataFrame(kept, columns=["low", "high", "labelled", "positives"])


def _merged(df: DataFrame, keys: list[str]) -> DataFrame:
    """``merge_blocks`` within every group of ``keys``."""

    def merge(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        out = merge_blocks(blocks)
        for i, (name, value) in enumerate(zip(keys, key)):
            out.insert(i, name, [value] * len(out))
        return out

    schema = StructType([df.schema[k] for k in keys] + StructType.fromDDL(BLOCK).fields)
    return df.groupBy(*keys).applyInPandas(merge, schema)


def _range_of(value: Column) -> Column:
    return F.size(F.filter("_bounds", lambda b: b < value))


def score_ranges(df: DataFrame, group_cols: Sequence[str], score_col: str = "score") -> DataFrame:
    """Per group, the array ``_bounds`` that cuts its rows into ranges of about ``RANGE_ROWS`` rows."""
    n = max(2, -(-df.count() // RANGE_ROWS))
    fractions = [i / n for i in range(1, n)]
    return df.groupBy(*group_cols).agg(F.array_distinct(F.percentile_approx(score_col, fractions, max(10000, 4 * n))).alias("_bounds"))


def isotonic_curve(counts: DataFrame, ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The non-decreasing curve of least squared error per group, as level pieces ``low`` to ``high`` with their ``value``.

    ``counts`` holds one row per group and ``score`` with ``labelled`` and
    ``positives``. ``next_low`` and ``next_value`` tell where the next piece
    starts (null for the last). Groups without a labelled row have no piece.
    """
    keys = list(group_cols)
    rows = counts.where(F.col("labelled") > 0).join(ranges, keys).select(
        *keys, _range_of(F.col("score")).alias("_range"), F.col("score").alias("low"), F.col("score").alias("high"), "labelled", "positives"
    )
    blocks = _merged(_merged(rows, [*keys, "_range"]).drop("_range"), keys)
    following = Window.partitionBy(*keys).orderBy("low")
    return blocks.withColumn("value", F.col("positives") / F.col("labelled")).select(
        *keys, "low", "high", "value", F.lead("low").over(following).alias("next_low"), F.lead("value").over(following).alias("next_value")
    )


def read_curve(scores: DataFrame, curve: DataFrame, ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``calibrated_score`` of every distinct (group, ``score``): level on a piece and beyond the ends, straight between pieces.

    A piece is laid into every range of scores that it reaches, so each range
    finds its pieces by itself. Scores of a group without a curve get null.
    """
    keys = list(group_cols)
    first = F.row_number().over(Window.partitionBy(*keys).orderBy("low")) == 1
    pieces = curve.withColumn("_start", F.when(first, F.lit(-INFINITY)).otherwise(F.col("low"))).join(ranges, keys)
    reach = F.sequence(_range_of(F.col("_start")), _range_of(F.coalesce("next_low", F.lit(INFINITY))))
    piece = F.struct("high", "value", "next_low", "next_value").alias("_piece")
    laid = pieces.select(*keys, F.explode(reach).alias("_range"), F.col("_start").alias("score"), F.lit(0).alias("_asked"), piece)
    asked = scores.join(ranges, keys).select(*keys, _range_of(F.col("score")).alias("_range"), "score", F.lit(1).alias("_asked"))
    upto = Window.partitionBy(*keys, "_range").orderBy("score", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = laid.unionByName(asked, allowMissingColumns=True).withColumn("_piece", F.last("_piece", ignorenulls=True).over(upto))
    p = F.col("_piece")
    way = (F.col("score") - p["high"]) / (p["next_low"] - p["high"])
    level = (F.col("score") <= p["high"]) | p["next_low"].isNull()
    value = F.when(level, p["value"]).otherwise(p["value"] + way * (p["next_value"] - p["value"]))
    return found.where(F.col("_asked") == 1).select(*keys, "score", value.alias("calibrated_score"))


def calibrate(rows: DataFrame, group_cols: Sequence[str], label_col: str = "true_label") -> tuple[DataFrame, DataFrame]:
    """(curve, calibrated distinct scores) of rows with a ``score`` and a 0/1 label, null where it is not known.

    Group columns must not be null; rows with a null score take no part.
    """
    counts = rows.where(F.col("score").isNotNull()).groupBy(*group_cols, F.col("score").cast("double").alias("score")).agg(
        F.count(label_col).alias("labelled"), F.coalesce(F.sum(F.col(label_col).cast("long")), F.lit(0)).alias("positives")
    )
    counts = cut_lineage(counts)
    ranges = score_ranges(counts, group_cols)
    curve = cut_lineage(isotonic_curve(counts, ranges, group_cols))
    return curve, read_curve(counts, curve, ranges, group_cols)
