"""A fitted standardise-and-one-hot encoder with named outputs.

Fitting is one aggregate (means and population deviations) plus the distinct
levels of each categorical input; the fitted statistics are a small table
that is stored and reloaded, so scoring applies exactly the training levels.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Encoder:
    nums: list[str]
    cats: list[str]
    stats: dict[str, tuple[float | None, float | None]] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, nums: list[str], cats: list[str]) -> Encoder:
        row = df.agg(
            *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(nums)],
            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(nums)],
        ).first()
        stats = {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(nums)} if nums else {}
        levels = {}
        if cats:
            # categorical levels: a small set per column, gathered in one aggregate
            sets = df.agg(*[F.collect_set(c).alias(f"l_{i}") for i, c in enumerate(cats)]).first()
            levels = {c: sorted(sets[f"l_{i}"]) for i, c in enumerate(cats)}
        return cls(nums, cats, stats, levels)

    def feature_names(self) -> list[str]:
        return list(self.nums) + [f"{c}={lv}" for c in self.cats for lv in self.levels[c]]

    def columns(self) -> list[F.Column]:
        """Encoded values as named double columns."""
        out = []
        for c in self.nums:
            mean, sd = self.stats[c]
            x = F.col(c).cast("double")
            if mean is None:
                out.append(F.lit(None).cast("double").alias(c))
            elif not sd:
                out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((x - mean) / sd).alias(c))
        for c in self.cats:
            for lv in self.levels[c]:
                out.append(F.coalesce((F.col(c) == lv).cast("double"), F.lit(0.0)).alias(f"{c}={lv}"))
        return out

    def transform_long(self, df: DataFrame, key: str) -> DataFrame:
        """One row per key and encoded feature: (key, feature, value)."""
        # positional aliases: level names may differ only in case, which Spark resolves as equal
        cols = [c.alias(f"_e{i}") for i, c in enumerate(self.columns())]
        names = self.feature_names()
        wide = df.select(key, *cols)
        return wide.select(
            key,
            F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"_e{i}").alias("value")) for i, n in enumerate(names)])).alias("_e"),
        ).select(key, "_e.feature", "_e.value")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, "numeric", self.stats[c][0], self.stats[c][1], None) for c in self.nums]
        rows += [(c, "category", None, None, lv) for c in self.cats for lv in self.levels[c]]
        return spark.createDataFrame(rows, "column string, kind string, mean double, sd double, level string")

    @classmethod
    def from_frame(cls, frame: DataFrame) -> Encoder:
        rows = frame.collect()
        nums = [r.column for r in rows if r.kind == "numeric"]
        cats = sorted({r.column for r in rows if r.kind == "category"})
        stats = {r.column: (r.mean, r.sd) for r in rows if r.kind == "numeric"}
        levels = {c: sorted(r.level for r in rows if r.kind == "category" and r.column == c) for c in cats}
        return cls(nums, cats, stats, levels)
