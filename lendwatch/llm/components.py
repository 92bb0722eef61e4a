"""Connected components of a link table, found by DataFrame joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there: survives lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from every id of a link table: columns ``id`` and ``component``.

    Alternates large-star and small-star steps: every id links its larger
    (then its smaller) neighbours to the least id it knows, until all links
    point from an id to the root of its component. Only a minimum per id is
    aggregated, so an id with very many links needs no list of them. Ids
    without a link to another id have no row.
    """
    now = stored(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi > lo").distinct())
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("least")).select("hi", F.least("hi", "least").alias("least"))
        now = both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")).distinct()
        least = now.groupBy("hi").agg(F.min("lo").alias("least"))
        pulled = now.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        now = stored(pulled.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct())
        state = now.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = now.groupBy("lo").agg(F.lit(1)).select(F.col("lo").alias("id"), F.col("lo").alias("component"))
    return now.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(roots)
