"""Append-only Parquet stores: stored tables, metrics, alerts, logs, snapshots and labels.

Parquet has no transactions and the jobs never delete files, so every store
is a log of runs:

* :func:`write_run` appends a table under a new ``run_id`` partition and
  reads back exactly that run (a lineage cut that survives lost executors);
* :func:`write_metrics` appends rows as one run;
* :func:`append_new` appends only rows whose stable id is not stored yet, so a
  rerun or a retried batch adds nothing; rows are dealt to buckets by their id,
  and only the buckets that a batch touches are read;
* :func:`new_generation` replaces a whole table: readers of
  :func:`current_generation` take the newest generation that was written to its end.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.session import store_dir


BUCKET = "id_bucket"
BUCKETS = 16


def new_run_id() -> str:
    """Sortable, unique id of one run of one job."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def store_path(spark: SparkSession, name: str) -> str:
    return f"{store_dir(spark)}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds any data file or partition folder (any file system Hadoop can reach)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(not st.getPath().getName().startswith((".", "_")) for st in fs.listStatus(hpath))


def read_store(spark: SparkSession, path: str, kind: str = "parquet") -> DataFrame | None:
    """The stored table (schemas of all appended files merged), or None when nothing was written yet."""
    return spark.read.option("mergeSchema", "true").format(kind).load(path) if _exists(spark, path) else None


def write_run(spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as a new run of table ``name`` and return that run read back.

    The run is read from its own folder, so its schema never mixes with
    earlier runs of the same table written with other columns.
    """
    rid = new_run_id()
    path = store_path(spark, name)
    df.withColumn("run_id", F.lit(rid)).write.mode("append").partitionBy("run_id", *partition_by).parquet(path)
    return spark.read.option("basePath", f"{path}/run_id={rid}").parquet(f"{path}/run_id={rid}")


def write_metrics(df: DataFrame, path: str) -> str:
    """Append metric rows as one run; returns the run id."""
    rid = new_run_id()
    df.withColumn("run_id", F.lit(rid)).write.mode("append").parquet(path)
    return rid


def append_new(spark: SparkSession, df: DataFrame, path: str, key: Sequence[str]) -> int:
    """Append the rows of ``df`` whose ``key`` is not in the store yet; returns rows added.

    ``df`` should hold each key once. Rows are stored by a hash of the first key
    column, so the anti join that makes reruns add nothing reads only the
    buckets in which the new rows may lie.
    """
    new = df.withColumn(BUCKET, F.pmod(F.xxhash64(key[0]), F.lit(BUCKETS)).cast("int"))
    if _exists(spark, path):
        new = new.persist()
        touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
        stored = spark.read.parquet(path).where(F.col(BUCKET).isin(touched)).select(BUCKET, *key)
        # keys take far more room in memory than in packed files: they are dealt out, not sent to every task
        fresh = new.join(stored.hint("merge"), [BUCKET, *key], "left_anti").persist()
    else:
        fresh = new.persist()
    try:
        added = fresh.count()
        if added:
            fresh.repartition(BUCKET).write.mode("append").partitionBy(BUCKET).parquet(path)
        return added
    finally:
        fresh.unpersist()
        new.unpersist()


def new_generation(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path``: store ``df`` as its next generation and return that, read back.

    Earlier generations stay on disk, so ``df`` may be computed from them, and
    a write that fails half-way leaves the table as it was.
    """
    folder = f"{path}/generation={new_run_id()}"
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def current_generation(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest generation that was written to its end, or None."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    folders = sorted((st.getPath().toString() for st in fs.listStatus(root)), reverse=True)
    return next((f for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{f}/_SUCCESS"))), None)


def content_key(df: DataFrame) -> str:
    """A short text that tells tables of different content apart, whatever the order of their rows."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1] or 0}"


def latest_window(df: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """Keep the first row per key under ``order`` (a per-key window, never global)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
