"""Profiling, association statistics and the column-pruning rules of the training run.

Per-column statistics are computed on an unpivoted (column, value) view, so
one grouped aggregate serves every column and the work is split by column
*and* value rather than by column alone. Only per-column summaries (one row
per column) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, TimestampType

from lendwatch.operators.ordered import exact_percentiles
from lendwatch.operators.stats import pairwise_moments, pearson_from_moments
from lendwatch.session import prepare
from lendwatch.sources.stores import write_run
from lendwatch.sources.tables import CREDIT_TABLES, MONITORING_TABLES, SCHEMAS, numeric_columns, read_table, string_columns

_TYPE_NAMES = {LongType: "bigint", IntegerType: "int", DoubleType: "double", StringType: "string", TimestampType: "timestamp"}


def _type_name(dt) -> str:
    return _TYPE_NAMES.get(type(dt), dt.simpleString())


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "applications")


def unpivot_text(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """(column_name, value) rows, values as text (null kept), one per input row and column."""
    return df.select(
        *keep,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_u"),
    ).select(*keep, "_u.column_name", "_u.value")


def profile_columns(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: type, null count, null percentage and distinct non-null count.

    Exact distinct counts come from the unpivoted (column, value) groups;
    the approximate form uses a HyperLogLog sketch per column and then counts
    exactly every column whose estimate is small, so small counts are exact.
    """
    cols = df.columns
    types = {f.name: _type_name(f.dataType) for f in df.schema.fields}
    spark = df.sparkSession
    nulls = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols]).first()
    rows = nulls["_rows"]
    if approximate:
        est = df.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols]).first().asDict()
        small = [c for c in cols if est[c] <= 1000]
        if small:
            exact = df.agg(*[F.count_distinct(c).alias(c) for c in small]).first().asDict()
            est.update(exact)
        distinct = est
    else:
        counted = (
            unpivot_text(df, cols)
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.lit(1).alias("_one"))
            .groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("distinct_count"))
            .collect()
        )
        distinct = {c: 0 for c in cols}
        distinct.update({r.column_name: r.distinct_count for r in counted})
    # one summary row per column: bounded by the schema, not by the data
    data = [
        (c, types[c], rows - nulls[c], (100.0 * (rows - nulls[c]) / rows) if rows else 0.0, int(distinct[c]))
        for c in cols
    ]
    return spark.createDataFrame(
        data, "column_name string, data_type string, null_count bigint, null_pct double, distinct_count bigint"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every application column: type, nulls and distinct values."""
    return profile_columns(_apps(spark, data_dir))


def missing_values(profile: DataFrame) -> DataFrame:
    """Columns with nulls, worst first."""
    return profile.where(F.col("null_count") > 0).orderBy(F.col("null_pct").desc(), "column_name")


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application columns that hold nulls, worst first, with their profile."""
    return missing_values(column_profile(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick profile of the snapshot store (largest table) with sketched distinct counts."""
    prepare(spark)
    return profile_columns(read_table(spark, data_dir, "feature_snapshots"), approximate=True)


def duplicate_rows_of(df: DataFrame) -> DataFrame:
    """Rows and rows repeating an earlier identical row (null equals null)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: row count and the number of rows repeating an earlier identical row."""
    prepare(spark)
    parts = [
        duplicate_rows_of(read_table(spark, data_dir, t)).select(F.lit(t).alias("table_name"), "*")
        for t in (*CREDIT_TABLES, *MONITORING_TABLES)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, quartiles, extremes, null rate, adjusted skewness and excess kurtosis per numeric column."""
    apps = _apps(spark, data_dir)
    cols = numeric_columns(apps, exclude=("SK_ID_CURR",))
    long = apps.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])).alias("_u")
    ).select("_u.column_name", "_u.x")
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("x").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.var_pop("x").alias("_m2"),
        F.skewness("x").alias("_g1"),
        F.kurtosis("x").alias("_g2"),
    )
    quart = exact_percentiles(long, ["column_name"], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    n = F.col("count").cast("double")
    nonflat = F.col("_m2") > 0
    return moments.join(quart, "column_name", "left").select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        "q1",
        "median",
        "q3",
        "max",
        (F.lit(1.0) - n / F.col("_rows")).alias("null_rate"),
        F.when(nonflat & (n >= 3), F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)).alias("skewness"),
        F.when(nonflat, F.col("_g2")).alias("kurtosis"),
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and rank of every value of every text column, plus the TARGET class balance."""
    apps = _apps(spark, data_dir)
    cols = string_columns(apps) + ["TARGET"]
    counts = (
        unpivot_text(apps, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # windows are per column over its distinct values (categorical, small)
    per_col = Window.partitionBy("column_name")
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select(
        "column_name",
        "value",
        "count",
        (F.col("count") / F.sum("count").over(per_col)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def target_by_quantile(spark: SparkSession, data_dir: str, col: str = "AMT_CREDIT", bins: int = 10) -> DataFrame:
    """Share of each credit-amount decile (right-closed, repeated edges dropped) within each target class."""
    rows = _apps(spark, data_dir).where(F.col(col).isNotNull() & F.col("TARGET").isin(0, 1)).select(
        F.col(col).cast("double").alias("x"), "TARGET"
    )
    n_distinct = rows.agg(F.count_distinct("x")).first()[0]
    if n_distinct <= 2 * bins:
        ranks = rows.select("x").distinct().select(
            "x", F.dense_rank().over(Window.orderBy("x")).cast("int").alias("bin")
        )
        binned = rows.join(ranks, "x").select("bin", F.col("x").alias("bin_low"), F.col("x").alias("bin_high"), "TARGET")
    else:
        qs = {f"q{i}": i / bins for i in range(bins + 1)}
        edges_row = exact_percentiles(rows, [], "x", qs).first()
        # at most bins + 1 edges: a constant-size list
        edges = sorted(set(edges_row[f"q{i}"] for i in range(bins + 1)))
        e = F.array(*[F.lit(v) for v in edges])
        b = F.greatest(F.size(F.filter(e, lambda v: v < F.col("x"))), F.lit(1))
        binned = rows.select(
            b.cast("int").alias("bin"), F.element_at(e, b).alias("bin_low"), F.element_at(e, b + 1).alias("bin_high"), "TARGET"
        )
    counts = binned.groupBy("bin", "bin_low", "bin_high", "TARGET").agg(F.count(F.lit(1)).alias("count"))
    per_class = Window.partitionBy("TARGET")
    return counts.select(
        "bin", "bin_low", "bin_high", "TARGET", "count", (F.col("count") / F.sum("count").over(per_class)).alias("share")
    )


TARGET_BY_QUANTILE_SQL = """
WITH r AS (SELECT AMT_CREDIT AS x, TARGET FROM applications WHERE AMT_CREDIT IS NOT NULL AND TARGET IN (0, 1)),
q AS (SELECT list_sort(list_distinct(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
      FROM r),
b AS (
  SELECT GREATEST(len(list_filter(q.e, lambda v: v < r.x)), 1) AS bin, q.e, r.TARGET FROM r, q),
c AS (SELECT bin, e[bin] AS bin_low, e[bin + 1] AS bin_high, TARGET, COUNT(*) AS count FROM b GROUP BY ALL)
SELECT CAST(bin AS INTEGER) AS bin, bin_low, bin_high, TARGET, count,
       count * 1.0 / SUM(count) OVER (PARTITION BY TARGET) AS share
FROM c
"""


def target_by_category(spark: SparkSession, data_dir: str, col: str = "NAME_INCOME_TYPE") -> DataFrame:
    """Share of each income type within defaulters and within non-defaulters."""
    rows = _apps(spark, data_dir).where(
        F.col("TARGET").isin(0, 1) & F.col(col).isNotNull() & (F.col(col) != "<na>")
    )
    counts = rows.groupBy("TARGET", F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "TARGET", "value", "count", (F.col("count") / F.sum("count").over(Window.partitionBy("TARGET"))).alias("share")
    )


TARGET_BY_CATEGORY_SQL = """
WITH c AS (
  SELECT TARGET, NAME_INCOME_TYPE AS value, COUNT(*) AS count FROM applications
  WHERE TARGET IN (0, 1) AND NAME_INCOME_TYPE IS NOT NULL AND NAME_INCOME_TYPE <> '<na>' GROUP BY 1, 2)
SELECT TARGET, value, count, count * 1.0 / SUM(count) OVER (PARTITION BY TARGET) AS share FROM c
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric application columns on pairwise-complete rows.

    One scan: each task reduces its rows to centred Gram sums per column
    pair, and a grouped sum combines them (see :mod:`lendwatch.operators.stats`).
    """
    apps = _apps(spark, data_dir)
    cols = numeric_columns(apps, exclude=("SK_ID_CURR",))
    corr = pearson_from_moments(pairwise_moments(apps, cols))
    return corr.select("column_a", "column_b", "n", "corr")


def correlation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eta squared between every text column and every numeric column (no square root)."""
    apps = _apps(spark, data_dir)
    cats = string_columns(apps)
    nums = numeric_columns(apps, exclude=("SK_ID_CURR",))
    by_cat = apps.select(
        *[F.col(c).cast("double").alias(c) for c in nums],
        F.explode(F.array(*[F.struct(F.lit(c).alias("cat_column"), F.col(c).alias("g")) for c in cats])).alias("_u"),
    ).select("_u.cat_column", "_u.g", *nums).where(F.col("g").isNotNull())
    groups = by_cat.groupBy("cat_column", "g").agg(
        *[a for c in nums for a in (F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__m"), F.var_pop(c).alias(f"{c}__v"))]
    )
    long = groups.select(
        "cat_column",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("num_column"),
                        F.col(f"{c}__n").alias("n"),
                        F.col(f"{c}__m").alias("m"),
                        F.col(f"{c}__v").alias("v"),
                    )
                    for c in nums
                ]
            )
        ).alias("_s"),
    ).select("cat_column", "_s.*").where(F.col("n") > 0)
    w = Window.partitionBy("cat_column", "num_column")
    with_mean = long.withColumn("_mean", F.sum(F.col("n") * F.col("m")).over(w) / F.sum("n").over(w))
    agg = with_mean.groupBy("cat_column", "num_column").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * (F.col("m") - F.col("_mean")) ** 2).alias("_between"),
        F.sum(F.col("n") * F.col("v")).alias("_within"),
    )
    total = F.col("_between") + F.col("_within")
    pairs = apps.sparkSession.createDataFrame([(c, n) for c in cats for n in nums], "cat_column string, num_column string")
    out = pairs.join(agg, ["cat_column", "num_column"], "left")
    return out.select(
        "cat_column",
        "num_column",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.when(total > 0, F.col("_between") / total).otherwise(F.lit(0.0))).alias("eta_squared"),
    )


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V of every pair of text application columns (Yates' correction on 2x2 tables)."""
    apps = _apps(spark, data_dir)
    cols = string_columns(apps)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    cells = (
        apps.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).alias("u"), F.col(b).alias("v"))
                        for a, b in pairs
                    ]
                )
            ).alias("_p")
        )
        .select("_p.*")
        .where(F.col("u").isNotNull() & F.col("v").isNotNull())
        .groupBy("column_a", "column_b", "u", "v")
        .agg(F.count(F.lit(1)).alias("o"))
    )
    key = ["column_a", "column_b"]
    rows_m = cells.groupBy(*key, "u").agg(F.sum("o").alias("ru"))
    cols_m = cells.groupBy(*key, "v").agg(F.sum("o").alias("cv"))
    tot = cells.groupBy(*key).agg(
        F.sum("o").alias("n"), F.count_distinct("u").alias("r"), F.count_distinct("v").alias("k")
    )
    # every (u, v) cell of the pair's table, empty ones included: r x k cells per pair
    grid = rows_m.join(cols_m, key).join(tot, key).join(cells, [*key, "u", "v"], "left")
    e = F.col("ru") * F.col("cv") / F.col("n")
    o = F.coalesce(F.col("o"), F.lit(0)).cast("double")
    yates = (F.col("r") == 2) & (F.col("k") == 2)
    dev = F.when(yates, F.greatest(F.abs(o - e) - 0.5, F.lit(0.0))).otherwise(F.abs(o - e))
    chi = grid.groupBy(*key).agg(
        F.sum(dev * dev / e).alias("chi2"), F.max("n").alias("n"), F.max("r").alias("r"), F.max("k").alias("k")
    )
    all_pairs = apps.sparkSession.createDataFrame(pairs, "column_a string, column_b string")
    out = all_pairs.join(chi, key, "left")
    m = F.least(F.col("r"), F.col("k")) - 1
    return out.select(
        *key,
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when((F.col("n") > 0) & (m > 0), F.sqrt(F.col("chi2") / (F.col("n") * m))).alias("cramers_v"),
    )


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns holding no value are dropped, then rows that are entirely null; the result is stored."""
    apps = _apps(spark, data_dir)
    counts = apps.agg(*[F.count(F.col(c)).alias(c) for c in apps.columns]).first()
    kept = [c for c in apps.columns if counts[c] > 0]
    table = apps.select(*kept).dropna(how="all")
    write_run(spark, table, "applications_non_empty")
    # one row per column of the table
    return spark.createDataFrame([(c, counts[c] > 0) for c in apps.columns], "column_name string, kept boolean")


def prune_rules(train: DataFrame, id_cols=("SK_ID_CURR",), skip=("TARGET",), missing=0.95, top_freq=0.995) -> DataFrame:
    """Columns to drop with the reason: id, all_null, missing, constant, quasi_constant.

    Null counts as a value for the constant and frequency rules.
    """
    cols = [c for c in train.columns if c not in skip and c not in id_cols]
    counts = unpivot_text(train, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("cnt")).otherwise(0)).alias("nulls"),
        F.count(F.lit(1)).alias("values_with_null"),
        F.max("cnt").alias("top"),
    )
    reason = (
        F.when(F.col("nulls") == F.col("rows"), F.lit("all_null"))
        .when(F.col("nulls") / F.col("rows") >= missing, F.lit("missing"))
        .when(F.col("values_with_null") <= 1, F.lit("constant"))
        .when(F.col("top") / F.col("rows") >= top_freq, F.lit("quasi_constant"))
    )
    ids = train.sparkSession.createDataFrame([(c, "id") for c in id_cols if c in train.columns], "column_name string, reason string")
    return ids.unionByName(per.select("column_name", reason.alias("reason")).where(F.col("reason").isNotNull()))


def prune_uninformative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application columns the training run drops, with the reason (checked on the labelled rows)."""
    apps = _apps(spark, data_dir)
    return prune_rules(apps.where(F.col("TARGET").isin(0, 1)))


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric application columns equal on every row to an earlier column: hash first, then confirm."""
    apps = _apps(spark, data_dir)
    cols = numeric_columns(apps, exclude=("SK_ID_CURR", "TARGET"))

    def norm(c):
        x = F.col(c).cast("double")
        return F.when(x == 0, F.lit(0.0)).otherwise(x)

    prints = apps.agg(*[F.bit_xor(F.xxhash64("SK_ID_CURR", norm(c))).alias(c) for c in cols]).first()
    # candidate pairs share a fingerprint; the fingerprints are one number per column
    cands = [(cols[j], cols[i]) for i in range(len(cols)) for j in range(i) if prints[cols[i]] == prints[cols[j]]]
    found: dict[str, str] = {}
    if cands:
        checks = apps.agg(
            *[F.bool_and(norm(a).eqNullSafe(norm(b))).alias(f"p{k}") for k, (a, b) in enumerate(cands)]
        ).first()
        for k, (earlier, later) in enumerate(cands):
            if checks[f"p{k}"] and later not in found:
                found[later] = earlier
    return spark.createDataFrame(sorted(found.items(), key=lambda kv: cols.index(kv[0])), "column_name string, duplicate_of string")


def load_credit_files(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the seven credit files with their declared schemas and store them; fail on a missing or empty source."""
    prepare(spark)
    counts = []
    for name in CREDIT_TABLES:
        path = f"{data_dir}/{name}.{fmt}" if fmt != "csv" else f"{data_dir}/{name}.csv"
        try:
            reader = spark.read.schema(SCHEMAS[name])
            df = reader.option("header", True).csv(path) if fmt == "csv" else reader.format(fmt).load(path)
            n = df.count()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                raise FileNotFoundError(f"credit source {name} is missing: {path}") from err
            raise
        if n == 0:
            raise ValueError(f"credit source {name} is empty: {path}")
        stored = write_run(spark, df, f"credit_{name}")
        counts.append((name, stored.count()))
    # one row per credit table
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


LOAD_CREDIT_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in CREDIT_TABLES
)

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, SUM(n) AS row_count, SUM(n - 1) AS duplicate_rows "
    f"FROM (SELECT *, COUNT(*) AS n FROM {t} GROUP BY ALL)"
    for t in (*CREDIT_TABLES, *MONITORING_TABLES)
)


def _numeric_apps_columns() -> list[str]:
    return [f.name for f in SCHEMAS["applications"].fields if f.dataType.simpleString() in ("bigint", "int", "double") and f.name != "SK_ID_CURR"]


def _string_apps_columns() -> list[str]:
    return [f.name for f in SCHEMAS["applications"].fields if f.dataType.simpleString() == "string"]


NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, "
    f"CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, CAST(MAX({c}) AS DOUBLE) AS max, 1 - COUNT({c}) * 1.0 / COUNT(*) AS null_rate, "
    f"CASE WHEN VAR_POP({c}) > 0 AND COUNT({c}) >= 3 THEN SKEWNESS({c}) END AS skewness, "
    f"CASE WHEN VAR_POP({c}) > 0 THEN KURTOSIS_POP({c}) END AS kurtosis FROM applications"
    for c in _numeric_apps_columns()
)

CATEGORY_FREQUENCIES_SQL = (
    "WITH u AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM applications"
        for c in _string_apps_columns() + ["TARGET"]
    )
    + "), c AS (SELECT column_name, value, COUNT(*) AS count FROM u WHERE value IS NOT NULL GROUP BY 1, 2) "
    "SELECT column_name, value, count, count * 1.0 / SUM(count) OVER (PARTITION BY column_name) AS share, "
    "CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank FROM c"
)


def _pairs_sql() -> str:
    cols = _numeric_apps_columns()
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
                f"CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
                f"AND STDDEV_POP({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND STDDEV_POP({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
                f"THEN CORR({a}, {b}) END AS corr FROM applications"
            )
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _pairs_sql()

CRAMERS_V_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, (SELECT COUNT(*) FROM applications WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
  (WITH t AS (SELECT {a} AS u, {b} AS v, COUNT(*) AS o FROM applications WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2),
        ru AS (SELECT u, SUM(o) AS ru FROM t GROUP BY 1), cv AS (SELECT v, SUM(o) AS cv FROM t GROUP BY 1),
        tt AS (SELECT SUM(o) AS n, COUNT(DISTINCT u) AS r, COUNT(DISTINCT v) AS k FROM t),
        g AS (SELECT ru.u, cv.v, ru.ru * cv.cv * 1.0 / tt.n AS e, COALESCE(t.o, 0) AS o, tt.n, tt.r, tt.k
              FROM ru CROSS JOIN cv CROSS JOIN tt LEFT JOIN t ON t.u = ru.u AND t.v = cv.v)
   SELECT CASE WHEN MAX(n) > 0 AND LEAST(MAX(r), MAX(k)) - 1 > 0 THEN
     SQRT(SUM(POW(CASE WHEN r = 2 AND k = 2 THEN GREATEST(ABS(o - e) - 0.5, 0) ELSE ABS(o - e) END, 2) / e)
          / (MAX(n) * (LEAST(MAX(r), MAX(k)) - 1))) END FROM g) AS cramers_v"""
    for i, a in enumerate(_string_apps_columns())
    for b in _string_apps_columns()[i + 1 :]
)

CORRELATION_RATIO_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS cat_column, '{n}' AS num_column, COUNT(*) AS n,
  CASE WHEN COUNT(*) = 0 THEN NULL
       WHEN SUM(POW({n} - m, 2)) = 0 THEN 0.0
       ELSE (SELECT SUM(cnt * POW(gm - (SELECT AVG({n}) FROM applications WHERE {c} IS NOT NULL AND {n} IS NOT NULL), 2))
             FROM (SELECT COUNT(*) AS cnt, AVG({n}) AS gm FROM applications WHERE {c} IS NOT NULL AND {n} IS NOT NULL GROUP BY {c}))
            / SUM(POW({n} - m, 2)) END AS eta_squared
FROM applications, (SELECT AVG({n}) AS m FROM applications WHERE {c} IS NOT NULL AND {n} IS NOT NULL)
WHERE {c} IS NOT NULL AND {n} IS NOT NULL"""
    for c in _string_apps_columns()
    for n in _numeric_apps_columns()
)

PRUNE_UNINFORMATIVE_SQL = (
    "SELECT 'SK_ID_CURR' AS column_name, 'id' AS reason UNION ALL SELECT column_name, reason FROM ("
    + " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name,
  CASE WHEN COUNT({c}) = 0 THEN 'all_null'
       WHEN 1 - COUNT({c}) * 1.0 / COUNT(*) >= 0.95 THEN 'missing'
       WHEN COUNT(DISTINCT {c}) + (CASE WHEN COUNT({c}) < COUNT(*) THEN 1 ELSE 0 END) <= 1 THEN 'constant'
       WHEN (SELECT MAX(k) FROM (SELECT COUNT(*) AS k FROM applications WHERE TARGET IN (0, 1) GROUP BY {c})) * 1.0
            / COUNT(*) >= 0.995 THEN 'quasi_constant' END AS reason
FROM applications WHERE TARGET IN (0, 1)"""
        for c in [f.name for f in SCHEMAS["applications"].fields if f.name not in ("SK_ID_CURR", "TARGET")]
    )
    + ") WHERE reason IS NOT NULL"
)


def _apps_types() -> list[tuple[str, str]]:
    return [(f.name, _type_name(f.dataType)) for f in SCHEMAS["applications"].fields]


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, COUNT(*) - COUNT({c}) AS null_count, "
    f"100.0 * (COUNT(*) - COUNT({c})) / COUNT(*) AS null_pct, COUNT(DISTINCT {c}) AS distinct_count FROM applications"
    for c, t in _apps_types()
)

DROP_EMPTY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) > 0 AS kept FROM applications" for c, _ in _apps_types()
)
