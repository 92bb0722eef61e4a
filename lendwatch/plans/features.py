"""Feature jobs: served features, child-table features, cleaning and the client rollups.

Row-level jobs are one projection each (no shuffle). Rollups aggregate every
child table to its parent key *before* joining, so joins are always
one-row-per-key on the right side and never multiply rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.functions import features as fx
from lendwatch.operators.aggregation import STATS
from lendwatch.operators.aggregation import aggregate_counts as _aggregate_counts
from lendwatch.operators.aggregation import aggregate_numeric as _aggregate_numeric
from lendwatch.session import prepare
from lendwatch.sources.stores import write_run
from lendwatch.sources.tables import read_table


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "applications")


def tenure_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant age, employment, registration, id and phone-change tenure in years."""
    return _apps(spark, data_dir).select("SK_ID_CURR", *fx.tenure_years())


TENURE_YEARS_SQL = """
SELECT SK_ID_CURR, -DAYS_BIRTH / 365.25 AS AGE_YEARS,
       CASE WHEN DAYS_EMPLOYED <> 365243 THEN -DAYS_EMPLOYED / 365.25 END AS EMPLOYED_YEARS,
       -DAYS_REGISTRATION / 365.25 AS REGISTRATION_YEARS, -DAYS_ID_PUBLISH / 365.25 AS ID_PUBLISH_YEARS,
       CASE WHEN DAYS_LAST_PHONE_CHANGE <> 0 THEN -DAYS_LAST_PHONE_CHANGE / 365.25 END AS LAST_PHONE_CHANGE_YEARS
FROM applications
"""


def affordability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving-time affordability ratios and the over-indebtedness flag."""
    return _apps(spark, data_dir).select("SK_ID_CURR", *fx.affordability_ratios("serving"))


AFFORDABILITY_RATIOS_SQL = """
SELECT SK_ID_CURR,
       CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_CREDIT / AMT_INCOME_TOTAL END AS CREDIT_INCOME_RATIO,
       CASE WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_INCOME_RATIO,
       CASE WHEN AMT_CREDIT <> 0 THEN AMT_ANNUITY / AMT_CREDIT END AS ANNUITY_CREDIT_RATIO,
       CASE WHEN AMT_GOODS_PRICE <> 0 THEN AMT_CREDIT / AMT_GOODS_PRICE END AS CREDIT_GOODS_RATIO,
       CASE WHEN AMT_INCOME_TOTAL <> 0 AND AMT_ANNUITY / AMT_INCOME_TOTAL > 0.40 THEN 1 ELSE 0 END AS OVER_INDEBTED_40
FROM applications
"""


def log_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + max(x, 0)) of income, credit, annuity and goods price; missing reads as 0."""
    return _apps(spark, data_dir).select("SK_ID_CURR", *fx.log_amounts("serving"))


LOG_AMOUNTS_SQL = """
SELECT SK_ID_CURR, LN(1 + GREATEST(COALESCE(AMT_INCOME_TOTAL, 0), 0)) AS LOG_INCOME,
       LN(1 + GREATEST(COALESCE(AMT_CREDIT, 0), 0)) AS LOG_CREDIT,
       LN(1 + GREATEST(COALESCE(AMT_ANNUITY, 0), 0)) AS LOG_ANNUITY,
       LN(1 + GREATEST(COALESCE(AMT_GOODS_PRICE, 0), 0)) AS LOG_GOODS
FROM applications
"""


def social_default_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted share of each applicant's social circle at 30 and 60 days."""
    return _apps(spark, data_dir).select("SK_ID_CURR", *fx.social_default_ratios("serving"))


SOCIAL_DEFAULT_RATIOS_SQL = """
SELECT SK_ID_CURR,
       CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE + 1 <> 0 THEN DEF_30_CNT_SOCIAL_CIRCLE / (OBS_30_CNT_SOCIAL_CIRCLE + 1) END
         AS SOCIAL_DEFAULT_RATIO_30,
       CASE WHEN OBS_60_CNT_SOCIAL_CIRCLE + 1 <> 0 THEN DEF_60_CNT_SOCIAL_CIRCLE / (OBS_60_CNT_SOCIAL_CIRCLE + 1) END
         AS SOCIAL_DEFAULT_RATIO_60
FROM applications
"""


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents supplied, contact channels and address mismatches per applicant."""
    return _apps(spark, data_dir).select("SK_ID_CURR", *fx.flag_counts())


FLAG_COUNTS_SQL = (
    "SELECT SK_ID_CURR, "
    + " + ".join(f"COALESCE({c}, 0)" for c in fx.DOCUMENT_FLAGS)
    + " AS DOC_COUNT, "
    + " + ".join(f"COALESCE({c}, 0)" for c in fx.CONTACT_FLAGS)
    + " AS CONTACT_COUNT, "
    + " + ".join(f"COALESCE({c}, 0)" for c in fx.ADDRESS_FLAGS)
    + " AS ADDRESS_MISMATCH_COUNT FROM applications"
)


def external_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min, max, population deviation and range of the three external scores."""
    return _apps(spark, data_dir).select("SK_ID_CURR", *fx.external_score_stats())


EXTERNAL_SCORE_STATS_SQL = """
WITH v AS (
  SELECT SK_ID_CURR, list_filter([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], lambda x: x IS NOT NULL) AS xs
  FROM applications)
SELECT SK_ID_CURR, list_avg(xs) AS EXT_SOURCES_MEAN, list_min(xs) AS EXT_SOURCES_MIN, list_max(xs) AS EXT_SOURCES_MAX,
       CASE WHEN len(xs) > 0 THEN sqrt(list_sum(list_transform(xs, lambda x: (x - list_avg(xs)) ^ 2)) / len(xs)) END
         AS EXT_SOURCES_STD,
       list_max(xs) - list_min(xs) AS EXT_SOURCES_RANGE
FROM v
"""


def score_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise products and squares of the three external scores."""
    return _apps(spark, data_dir).select("SK_ID_CURR", *fx.score_interactions())


SCORE_INTERACTIONS_SQL = """
SELECT SK_ID_CURR, EXT_SOURCE_1 * EXT_SOURCE_2 AS EXT_INT__EXT_SOURCE_1_x_EXT_SOURCE_2,
       EXT_SOURCE_1 * EXT_SOURCE_3 AS EXT_INT__EXT_SOURCE_1_x_EXT_SOURCE_3,
       EXT_SOURCE_2 * EXT_SOURCE_3 AS EXT_INT__EXT_SOURCE_2_x_EXT_SOURCE_3,
       EXT_SOURCE_1 * EXT_SOURCE_1 AS EXT_POW2__EXT_SOURCE_1, EXT_SOURCE_2 * EXT_SOURCE_2 AS EXT_POW2__EXT_SOURCE_2,
       EXT_SOURCE_3 * EXT_SOURCE_3 AS EXT_POW2__EXT_SOURCE_3
FROM applications
"""


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten serving-time missing-value indicators, sentinels counted as missing."""
    return _apps(spark, data_dir).select("SK_ID_CURR", *fx.serving_missing_flags())


MISSING_FLAGS_SQL = "SELECT SK_ID_CURR, " + ", ".join(
    (
        f"CASE WHEN {c} IS NULL OR {c} = 365243 THEN 1 ELSE 0 END AS {c}__isna"
        if c == "DAYS_EMPLOYED"
        else f"CASE WHEN {c} IS NULL OR {c} = 0 THEN 1 ELSE 0 END AS {c}__isna"
        if c == "DAYS_LAST_PHONE_CHANGE"
        else f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END AS {c}__isna"
    )
    for c in fx.SERVING_MISSING_FLAGS
) + " FROM applications"


def build_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 98 ordered served features of every application (works on a stream too)."""
    return fx.build_model_features(_apps(spark, data_dir), keep_id=True)


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentinel codes and fake-missing strings of the applications become nulls; the cleaned table is stored."""
    cleaned = write_run(spark, fx.null_sentinels(_apps(spark, data_dir)), "applications_clean")
    return cleaned.select(
        "SK_ID_CURR", "DAYS_EMPLOYED", "DAYS_LAST_PHONE_CHANGE", *fx.APPLICATION_TEXT_COLUMNS
    )


NULL_SENTINELS_SQL = (
    "SELECT SK_ID_CURR, CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END AS DAYS_EMPLOYED, "
    "CASE WHEN DAYS_LAST_PHONE_CHANGE <> 0 THEN DAYS_LAST_PHONE_CHANGE END AS DAYS_LAST_PHONE_CHANGE, "
    + ", ".join(
        f"CASE WHEN {c} IN ('', '<na>', 'NA', 'N/A', 'None', 'null', 'XNA', 'nan') THEN NULL ELSE {c} END AS {c}"
        for c in fx.APPLICATION_TEXT_COLUMNS
    )
    + " FROM applications"
)


def enforce_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment and car ages impossible for the applicant's age become null; minors have no children."""
    return _apps(spark, data_dir).select("SK_ID_CURR", *fx.enforce_plausibility())


ENFORCE_PLAUSIBILITY_SQL = """
WITH a AS (
  SELECT SK_ID_CURR, -DAYS_BIRTH / 365.25 AS age,
         CASE WHEN DAYS_EMPLOYED <> 365243 THEN -DAYS_EMPLOYED / 365.25 END AS emp, OWN_CAR_AGE, CNT_CHILDREN
  FROM applications)
SELECT SK_ID_CURR,
       CASE WHEN COALESCE(age < 18, false) OR COALESCE(emp > age - 15, false) THEN NULL ELSE emp END AS EMPLOYED_YEARS,
       CASE WHEN COALESCE(age < 18, false) OR COALESCE(OWN_CAR_AGE > age, false) THEN NULL ELSE OWN_CAR_AGE END
         AS OWN_CAR_AGE,
       CAST(CASE WHEN COALESCE(age < 18, false) THEN 0 ELSE CNT_CHILDREN END AS INTEGER) AS CNT_CHILDREN
FROM a
"""


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary flags recoded to 0/1/-1 and free categories put in one trimmed lower-case form."""
    return _apps(spark, data_dir).select("SK_ID_CURR", *fx.normalize_categories())


NORMALIZE_CATEGORIES_SQL = (
    "SELECT SK_ID_CURR, "
    "CASE upper(trim(CODE_GENDER)) WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE -1 END AS CODE_GENDER, "
    "CASE upper(trim(FLAG_OWN_CAR)) WHEN 'N' THEN 0 WHEN 'Y' THEN 1 ELSE -1 END AS FLAG_OWN_CAR, "
    "CASE upper(trim(FLAG_OWN_REALTY)) WHEN 'N' THEN 0 WHEN 'Y' THEN 1 ELSE -1 END AS FLAG_OWN_REALTY, "
    + ", ".join(f"COALESCE(NULLIF(lower(trim({c})), ''), 'unknown') AS {c}" for c in fx.FREE_CATEGORIES)
    + " FROM applications"
)


def _child(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment delay, severe lateness and paid share of every instalment payment."""
    return _child(spark, data_dir, "installments_payments").select("*", *fx.installment_features())


INSTALLMENT_FEATURES_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT,
       AMT_INSTALMENT, AMT_PAYMENT, CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT IS NOT NULL THEN GREATEST(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0) END AS DPD_POS,
       CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 30 THEN 1 ELSE 0 END AS SEVERE_LATE_30,
       AMT_PAYMENT / (AMT_INSTALMENT + 1e-6) AS PAY_RATIO
FROM installments_payments
"""


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debt and overdue ratios, active and overdue flags and age of every bureau credit."""
    return _child(spark, data_dir, "bureau").select("SK_ID_BUREAU", "SK_ID_CURR", *fx.bureau_features())


BUREAU_FEATURES_SQL = """
SELECT SK_ID_BUREAU, SK_ID_CURR, AMT_CREDIT_SUM_DEBT / (AMT_CREDIT_SUM + 1e-6) AS DEBT_RATIO,
       AMT_CREDIT_SUM_OVERDUE / (AMT_CREDIT_SUM + 1e-6) AS OVERDUE_RATIO,
       CASE WHEN trim(CREDIT_ACTIVE) = 'Active' THEN 1 ELSE 0 END AS IS_ACTIVE,
       CASE WHEN CREDIT_DAY_OVERDUE > 0 THEN 1 ELSE 0 END AS HAS_OVERDUE, -DAYS_CREDIT AS CREDIT_AGE
FROM bureau
"""


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining-instalment share, clipped days past due and active flag of every cash-loan month."""
    return _child(spark, data_dir, "pos_cash_balance").select("*", *fx.pos_cash_features())


POS_CASH_FEATURES_SQL = """
SELECT *, CNT_INSTALMENT_FUTURE / (CNT_INSTALMENT + 1e-6) AS POS_REMAIN_RATIO, CASE WHEN SK_DPD IS NOT NULL THEN GREATEST(SK_DPD, 0) END AS POS_DPD_POS,
       CASE WHEN trim(NAME_CONTRACT_STATUS) = 'Active' THEN 1 ELSE 0 END AS POS_IS_ACTIVE
FROM pos_cash_balance
"""


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Granted-to-requested ratio, decision flags, decision age and planned duration of earlier applications."""
    prev = fx.previous_sentinels_to_null(_child(spark, data_dir, "previous_application"))
    return prev.select("SK_ID_PREV", "SK_ID_CURR", *fx.previous_application_features())


PREVIOUS_APPLICATION_FEATURES_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, AMT_CREDIT / (AMT_APPLICATION + 1e-6) AS PREV_CREDIT_APPLICATION_RATIO,
       CASE WHEN trim(NAME_CONTRACT_STATUS) = 'Approved' THEN 1 ELSE 0 END AS PREV_IS_APPROVED,
       CASE WHEN trim(NAME_CONTRACT_STATUS) = 'Refused' THEN 1 ELSE 0 END AS PREV_IS_REFUSED,
       -DAYS_DECISION AS PREV_DAYS_DECISION_AGE,
       NULLIF(DAYS_LAST_DUE, 365243) - NULLIF(DAYS_FIRST_DUE, 365243) AS PREV_CREDIT_DURATION
FROM previous_application
"""


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Utilisation, payment and receivable ratios and clipped days past due of every card month."""
    return _child(spark, data_dir, "credit_card_balance").select("*", *fx.credit_card_features())


CREDIT_CARD_FEATURES_SQL = """
SELECT *, AMT_BALANCE / (AMT_CREDIT_LIMIT_ACTUAL + 1e-6) AS CC_UTILIZATION_RATIO,
       AMT_PAYMENT_CURRENT / (AMT_INST_MIN_REGULARITY + 1e-6) AS CC_PAYMENT_MIN_RATIO,
       AMT_PAYMENT_TOTAL_CURRENT / (AMT_BALANCE + 1e-6) AS CC_PAYMENT_BALANCE_RATIO,
       AMT_RECIVABLE / (AMT_TOTAL_RECEIVABLE + 1e-6) AS CC_RECEIVABLE_RATIO, CASE WHEN SK_DPD IS NOT NULL THEN GREATEST(SK_DPD, 0) END AS CC_DPD_POS
FROM credit_card_balance
"""


def delinquency(bureau_balance: DataFrame) -> DataFrame:
    """Per bureau credit: lateness severity sum, late-month share and worst lateness in the last 7 months."""
    lvl = fx.lateness_level("STATUS")
    return bureau_balance.groupBy("SK_ID_BUREAU").agg(
        F.max(F.when(F.col("MONTHS_BALANCE") >= -6, lvl)).alias("bb__recent_max_dpd"),
        (F.count(F.when(lvl > 0, F.lit(1))) / (F.count("MONTHS_BALANCE") + 1e-6)).alias("bb__months_late_ratio"),
        F.sum(lvl).cast("bigint").alias("bb__late_severity_sum"),
    )


def delinquency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly status history of each bureau credit summarised into lateness figures."""
    return delinquency(_child(spark, data_dir, "bureau_balance"))


DELINQUENCY_SUMMARY_SQL = """
WITH b AS (
  SELECT SK_ID_BUREAU, MONTHS_BALANCE,
         CASE WHEN trim(STATUS) IN ('1', '2', '3', '4', '5') THEN CAST(trim(STATUS) AS INTEGER) ELSE 0 END AS lvl
  FROM bureau_balance)
SELECT SK_ID_BUREAU, CAST(MAX(CASE WHEN MONTHS_BALANCE >= -6 THEN lvl END) AS INTEGER) AS bb__recent_max_dpd,
       SUM(CASE WHEN lvl > 0 THEN 1 ELSE 0 END) / (COUNT(MONTHS_BALANCE) + 1e-6) AS bb__months_late_ratio,
       SUM(lvl) AS bb__late_severity_sum
FROM b GROUP BY 1
"""

INSTALMENT_NUMERIC = [
    "NUM_INSTALMENT_VERSION",
    "NUM_INSTALMENT_NUMBER",
    "DAYS_INSTALMENT",
    "DAYS_ENTRY_PAYMENT",
    "AMT_INSTALMENT",
    "AMT_PAYMENT",
]


def aggregate_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per earlier loan, mean/max/min/sum/sample deviation of every numeric instalment column."""
    inst = _child(spark, data_dir, "installments_payments")
    return _aggregate_numeric(inst, "SK_ID_PREV", "inst", columns=INSTALMENT_NUMERIC)


AGGREGATE_NUMERIC_SQL = (
    "SELECT SK_ID_PREV, "
    + ", ".join(
        f"AVG({c}) AS inst__{c}__mean, MAX({c}) AS inst__{c}__max, MIN({c}) AS inst__{c}__min, "
        f"COALESCE(SUM({c}), 0) AS inst__{c}__sum, STDDEV_SAMP({c}) AS inst__{c}__std"
        for c in INSTALMENT_NUMERIC
    )
    + " FROM installments_payments WHERE SK_ID_PREV IS NOT NULL GROUP BY 1"
)


def aggregate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's bureau rows and distinct bureau credits."""
    return _aggregate_counts(_child(spark, data_dir, "bureau"), "SK_ID_CURR", "bureau", "SK_ID_BUREAU")


AGGREGATE_COUNTS_SQL = """
SELECT SK_ID_CURR, COUNT(*) AS bureau__count_rows, COUNT(DISTINCT SK_ID_BUREAU) AS bureau__nunique_SK_ID_BUREAU
FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY 1
"""

BUREAU_KEYS = ("SK_ID_BUREAU", "SK_ID_CURR")
PREV_KEYS = ("SK_ID_PREV", "SK_ID_CURR")


def _feeding(prefix: str, wanted: Callable[[str], bool] | None) -> Callable[[str], bool] | None:
    """Which columns of a child table feed a ``wanted`` statistic, by their names."""
    return wanted and (lambda column: any(wanted(f"{prefix}__{column}__{s}") for s in STATS))


def bureau_rollup(bureau: DataFrame, bureau_balance: DataFrame, wanted: Callable[[str], bool] | None = None) -> DataFrame:
    """Months per credit, left-joined onto enriched credits, then (``wanted``) statistics per client."""
    credits = bureau.select("*", *fx.bureau_features()).join(delinquency(bureau_balance), "SK_ID_BUREAU", "left")
    stats = _aggregate_numeric(credits, "SK_ID_CURR", "bureau", exclude=BUREAU_KEYS, wanted=wanted)
    # the joined summary has one row per credit, so the credits alone give the same counts
    counts = _aggregate_counts(bureau, "SK_ID_CURR", "bureau", "SK_ID_BUREAU")
    return stats.join(counts, "SK_ID_CURR")


def previous_loans_rollup(
    previous: DataFrame, pos: DataFrame, cards: DataFrame, installments: DataFrame, wanted: Callable[[str], bool] | None = None
) -> DataFrame:
    """Three child tables per earlier loan, left-joined onto enriched applications, then (``wanted``) statistics per client."""

    def per_loan(rows: DataFrame, prefix: str) -> DataFrame:
        return _aggregate_numeric(rows, "SK_ID_PREV", prefix, exclude=PREV_KEYS, wanted=_feeding("prev", wanted))

    inst = per_loan(installments.select("*", *fx.installment_features()), "inst")
    posa = per_loan(pos.select("*", *fx.pos_cash_features()), "pos")
    cca = per_loan(cards.select("*", *fx.credit_card_features()), "cc")
    prev = fx.previous_sentinels_to_null(previous)
    prev = prev.select("*", *fx.previous_application_features())
    loans = prev.join(inst, "SK_ID_PREV", "left").join(posa, "SK_ID_PREV", "left").join(cca, "SK_ID_PREV", "left")
    stats = _aggregate_numeric(loans, "SK_ID_CURR", "prev", exclude=PREV_KEYS, wanted=wanted)
    # the joined histories have one row per loan, so the loans alone give the same counts
    counts = _aggregate_counts(previous, "SK_ID_CURR", "prev", "SK_ID_PREV")
    return stats.join(counts, "SK_ID_CURR")


def client_table(applications: DataFrame, bureau_agg: DataFrame, previous_agg: DataFrame) -> DataFrame:
    """One row per application with both rollups left-joined; no history gives nulls."""
    return applications.join(bureau_agg, "SK_ID_CURR", "left").join(previous_agg, "SK_ID_CURR", "left")


def client_features(spark: SparkSession, data_dir: str, wanted: Callable[[str], bool] | None = None) -> DataFrame:
    """The client table built from the seven credit tables (lazy).

    ``wanted`` says by name which statistics of the histories to compute; all by default.
    """
    prepare(spark)
    t = {n: read_table(spark, data_dir, n) for n in (
        "applications", "bureau", "bureau_balance", "previous_application", "installments_payments",
        "pos_cash_balance", "credit_card_balance",
    )}
    return client_table(
        t["applications"],
        bureau_rollup(t["bureau"], t["bureau_balance"], wanted),
        previous_loans_rollup(
            t["previous_application"], t["pos_cash_balance"], t["credit_card_balance"], t["installments_payments"], wanted
        ),
    )


def bureau_client_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: statistics of the enriched bureau credits with their monthly delinquency summary."""
    prepare(spark)
    return bureau_rollup(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"))


def previous_loans_client_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: statistics of earlier applications with their instalment, cash and card histories."""
    prepare(spark)
    t = {n: read_table(spark, data_dir, n) for n in ("previous_application", "pos_cash_balance", "credit_card_balance", "installments_payments")}
    return previous_loans_rollup(t["previous_application"], t["pos_cash_balance"], t["credit_card_balance"], t["installments_payments"])


def build_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the six history tables up per application and store the client table.

    Each level is aggregated before its join, and the stored table cuts the
    (wide) lineage: the returned DataFrame reads it back.
    """
    return write_run(spark, client_features(spark, data_dir), "client_features")
