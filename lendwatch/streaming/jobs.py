"""Structured Streaming versions of scoring, serving statistics, evaluation and drift.

Every stream reads files with a declared schema, keeps its state in a
checkpoint folder, and writes through ``foreachBatch`` in a way that makes a
replayed micro-batch harmless:

* result rows are written under ``batch_id=<n>`` once (a replay of a batch
  whose folder exists writes nothing);
* windowed results are versioned by batch id and readers keep the latest
  version of each window, so "update" output replaces earlier values without
  rewriting files.

Each job's final result, after all input is processed, equals its batch twin
over the whole tables. ``trigger(availableNow=True)`` processes what is there
and stops; a later start resumes from the checkpoint without repeating or
losing rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.functions.common import is_error_row, ratio0
from lendwatch.session import checkpoint_dir, prepare
from lendwatch.sources.stores import read_store
from lendwatch.sources.tables import SCHEMAS

VERSION = ["model_name", "model_version"]


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over one table (a single file or a folder of files) with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # a one-character class turns the table path into a pattern, which the file source accepts for a file or a folder
    return reader.parquet(f"{data_dir}/{name}.parque[t]")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder (output and checkpoint) for one run of a streaming job."""
    return f"{checkpoint_dir(spark)}/streams/{job}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_batch_once(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` as ``<root>/batch_id=<n>`` unless that batch is already there; returns whether it wrote.

    The rows go to a fresh staging folder that is then renamed into place, so
    a failed attempt never leaves a half-written batch behind the final name.
    """
    spark = df.sparkSession
    fs, target = _fs(spark, f"{root}/batch_id={batch_id}")
    if fs.exists(target):
        return False
    staging = f"{root}/_staging-{batch_id}-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    _, src = _fs(spark, staging)
    fs.mkdirs(target.getParent())
    if not fs.rename(src, target):
        raise OSError(f"could not publish batch {batch_id} under {root}")
    return True


def latest_versions(stored: DataFrame, key: list[str]) -> DataFrame:
    """The row with the highest batch id per key (the window's current value)."""
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return stored.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


# ---- serving statistics ------------------------------------------------------


def serving_windows(logs: DataFrame, window: str = "1 hour", lateness: str = "48 hours") -> DataFrame:
    """Volume, errors, error rate and mean latency per model version and event-time window."""
    agg = (
        logs.withWatermark("prediction_timestamp", lateness)
        .groupBy(*VERSION, F.window("prediction_timestamp", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(is_error_row()).alias("errors"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
    )
    return agg.select(
        *VERSION,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "requests",
        "errors",
        ratio0(F.col("errors"), F.col("requests")).alias("error_rate"),
        "mean_latency_ms",
    )


def start_serving_stats(spark: SparkSession, data_dir: str, folder: str, window: str = "1 hour", lateness: str = "48 hours"):
    """Start the serving-statistics stream; every micro-batch stores the updated windows as a new version."""
    out = f"{folder}/windows"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, out, batch_id)

    agg = serving_windows(stream_table(spark, data_dir, "prediction_logs"), window, lateness)
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_serving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly serving volume, error rate and mean latency per model version, from the log read as a stream."""
    prepare(spark)
    folder = run_folder(spark, "serving_stats")
    _await(start_serving_stats(spark, data_dir, folder))
    stored = read_store(spark, f"{folder}/windows")
    return latest_versions(stored, [*VERSION, "window_start"])


# ---- evaluation ----------------------------------------------------------------


LATENESS = "3 days"  # rows arrive up to two days late, and a day is to spare


def matched_pairs_stream(logs: DataFrame, labels: DataFrame, max_delay_days: int = 240) -> DataFrame:
    """Stream-stream interval join of successful predictions and 0/1 labels on request id.

    A label matches when observed at most ``max_delay_days`` after the
    prediction; the watermarks let Spark drop predictions whose window has
    passed, so no prediction is held longer than the delay.
    """
    preds = (
        logs.where(F.col("status_code") == 200)
        .select("request_id", *VERSION, "prediction", "prediction_timestamp")
        .withWatermark("prediction_timestamp", LATENESS)
    )
    labs = (
        labels.where(F.col("true_label").isin(0, 1) & F.col("request_id").isNotNull())
        .select(F.col("request_id").alias("label_request"), F.col("id").alias("label_id"), "true_label", "observed_at")
        .withWatermark("observed_at", LATENESS)
    )
    cond = (
        (F.col("request_id") == F.col("label_request"))
        & (F.col("observed_at") >= F.col("prediction_timestamp"))
        & (F.col("observed_at") <= F.col("prediction_timestamp") + F.expr(f"INTERVAL {max_delay_days} DAYS"))
    )
    return preds.join(labs, cond)


def daily_confusion(pairs: DataFrame) -> DataFrame:
    y, d = F.col("true_label"), F.col("prediction")
    agg = pairs.groupBy(*VERSION, F.to_date("prediction_timestamp").alias("day")).agg(
        F.count_if((d == 1) & (y == 1)).alias("tp"),
        F.count_if((d == 1) & (y == 0)).alias("fp"),
        F.count_if((d == 0) & (y == 1)).alias("fn"),
        F.count_if((d == 0) & (y == 0)).alias("tn"),
    )
    return agg.withColumn("cost", (F.col("fn") * 10 + F.col("fp")).cast("bigint"))


def start_evaluation(spark: SparkSession, data_dir: str, folder: str, max_delay_days: int = 240):
    """Start the evaluation stream: store matched pairs per batch, then refresh the days they touch."""
    pairs_root, days_root = f"{folder}/pairs", f"{folder}/daily"

    def store(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("day", F.to_date("prediction_timestamp"))
        write_batch_once(dated, pairs_root, batch_id, ("day",))
        touched = [r[0] for r in dated.select("day").distinct().collect()]
        # the days one micro-batch touched: a short list; the store is partitioned by day, so only they are read
        everything = read_store(spark, pairs_root)
        if everything is None or not touched:
            return
        days = everything.where(F.col("day").isin(*touched)).drop("day", "batch_id")
        write_batch_once(daily_confusion(days), days_root, batch_id)

    pairs = matched_pairs_stream(stream_table(spark, data_dir, "prediction_logs"), stream_table(spark, data_dir, "ground_truth_labels"), max_delay_days)
    return (
        pairs.writeStream.foreachBatch(store)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily confusion counts and cost per model version, matching labels to predictions as both stream in."""
    prepare(spark)
    folder = run_folder(spark, "evaluation")
    _await(start_evaluation(spark, data_dir, folder))
    stored = read_store(spark, f"{folder}/daily")
    if stored is None:
        return spark.createDataFrame([], "model_name string, model_version string, day date, tp bigint, fp bigint, fn bigint, tn bigint, cost bigint")
    return latest_versions(stored, [*VERSION, "day"]).select(*VERSION, "day", "tp", "fp", "fn", "tn", "cost")


# ---- scoring -----------------------------------------------------------------


def start_scoring(spark: SparkSession, data_dir: str, folder: str, model):
    """Start the scoring stream. Every micro-batch stores the score of each request's first delivery in it;
    a redelivery is stored as well, since the earlier one may be still to come, and readers keep the first."""
    from lendwatch.plans.scoring import first_requests, log_request_results, score_request_batch
    from lendwatch.sources.tables import read_table

    apps = read_table(spark, data_dir, "applications")
    results_root = f"{folder}/results"

    def store(batch: DataFrame, batch_id: int) -> None:
        feats, scored = score_request_batch(batch, apps, model)
        bodies = first_requests(batch).select("request_id", "payload")
        write_batch_once(scored.join(bodies.hint("merge"), "request_id"), results_root, batch_id)
        # the log skips what it holds, so a batch replayed after a failure completes it
        log_request_results(spark, feats, spark.read.parquet(f"{results_root}/batch_id={batch_id}"))

    reqs = stream_table(spark, data_dir, "scoring_requests").where(F.col("request_id").isNotNull())
    return reqs.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as they arrive, once per request id, with one model fixed for the run."""
    from lendwatch.plans.scoring import default_model_for, first_requests

    prepare(spark)
    model = default_model_for(spark, data_dir)
    folder = run_folder(spark, "scoring")
    _await(start_scoring(spark, data_dir, folder, model))
    stored = read_store(spark, f"{folder}/results")
    return first_requests(stored).drop("batch_id", "payload", "input_data")


# ---- drift -------------------------------------------------------------------


def start_drift(spark: SparkSession, data_dir: str, folder: str, version: str = "2.0.0", start: str = "2026-06-01", end: str = "2026-07-01"):
    """Start the drift stream: store qualifying snapshot rows, then recompute the days a batch touched."""
    from lendwatch.functions.features import MODEL_FEATURES
    from lendwatch.plans.drift import feature_drift_rows, request_values, served_rows
    from lendwatch.sources.tables import read_table

    apps = read_table(spark, data_dir, "applications")
    # one fixed list, so that the rows of a day do not depend on how its files arrive
    names = [f for f in MODEL_FEATURES if f in apps.columns]
    rows_root, days_root = f"{folder}/snapshots", f"{folder}/daily"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, rows_root, batch_id, ("window_start",))
        touched = [r[0] for r in batch.select("window_start").distinct().collect()]
        # the touched days of one micro-batch: a short list; the store is partitioned by day, so only they are read
        if not touched:
            return
        every = read_store(spark, rows_root).where(F.col("window_start").isin(*touched)).drop("batch_id")
        cur = request_values(every, keys=("window_start",))
        write_batch_once(feature_drift_rows(apps, cur, ["window_start"], names=names), days_root, batch_id)

    snaps = served_rows(stream_table(spark, data_dir, "feature_snapshots")).where(
        (F.col("model_version") == version)
        & (F.col("snapshot_timestamp") >= F.to_timestamp(F.lit(start)))
        & (F.col("snapshot_timestamp") < F.to_timestamp(F.lit(end)))
    )
    snaps = snaps.withColumn("window_start", F.date_trunc("day", "snapshot_timestamp"))
    return snaps.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day drift of the logged features against the training applications, recomputed as snapshots arrive."""
    prepare(spark)
    folder = run_folder(spark, "drift")
    _await(start_drift(spark, data_dir, folder))
    stored = read_store(spark, f"{folder}/daily")
    if stored is None:
        return spark.createDataFrame(
            [], "window_start timestamp, feature_name string, metric_name string, metric_value double, threshold_value double, drift_detected boolean"
        )
    return latest_versions(stored, ["window_start", "feature_name"]).select(
        "window_start", "feature_name", "metric_name", "metric_value", "threshold_value", "drift_detected"
    )
