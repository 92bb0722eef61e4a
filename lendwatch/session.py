"""Spark session helpers: a tuned local session and the shared working folders.

Every job in the library takes an existing ``SparkSession``. On a cluster the
session is built by the platform; :func:`local_session` exists for tests and
single-machine runs. Lineage cuts and stores live under the folder the cluster
names in ``spark.checkpoint.dir``; a session without one gets a fresh private
folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "lendwatch.store.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lendwatch") -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on (UTC time zone)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, stores and stream state, from ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a new
    private folder is created and registered; on a cluster the setting is
    required, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="lendwatch-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def store_dir(spark: SparkSession) -> str:
    """Root folder of the stores the jobs append to (logs, metrics, alerts)."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    root = f"{checkpoint_dir(spark)}/stores"
    spark.conf.set(STORE_CONF, root)
    return root


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy.

    Used where a large input has just been reduced to an aggregate that
    several later steps read: the large scan runs once, and a lost executor
    re-reads the stored copy instead of recomputing the scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
