"""Column expressions for the credit features.

Every function returns named ``Column`` expressions (or a ``DataFrame``
projection built from them), so a whole feature set compiles into one
projection inside whole-stage code generation, on batch and stream alike.
No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.functions.common import EPS, eps_ratio, safe_ratio

DAYS_PER_YEAR = 365.25
DAYS_SENTINEL = 365243

# The 98 served model features, in the scorer's input order.
MODEL_FEATURES = [
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "CNT_CHILDREN",
    "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "NAME_TYPE_SUITE",
    "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
    "REGION_POPULATION_RELATIVE", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH",
    "OWN_CAR_AGE", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_PHONE", "FLAG_EMAIL", "OCCUPATION_TYPE",
    "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT", "REGION_RATING_CLIENT_W_CITY", "WEEKDAY_APPR_PROCESS_START",
    "HOUR_APPR_PROCESS_START", "REG_REGION_NOT_LIVE_REGION", "REG_REGION_NOT_WORK_REGION",
    "LIVE_REGION_NOT_WORK_REGION", "REG_CITY_NOT_LIVE_CITY", "REG_CITY_NOT_WORK_CITY", "LIVE_CITY_NOT_WORK_CITY",
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "APARTMENTS_AVG", "BASEMENTAREA_AVG",
    "YEARS_BEGINEXPLUATATION_AVG", "ELEVATORS_AVG", "ENTRANCES_AVG", "FLOORSMAX_AVG", "LANDAREA_AVG",
    "LIVINGAREA_AVG", "NONLIVINGAREA_AVG", "OBS_30_CNT_SOCIAL_CIRCLE", "DEF_30_CNT_SOCIAL_CIRCLE",
    "OBS_60_CNT_SOCIAL_CIRCLE", "DEF_60_CNT_SOCIAL_CIRCLE", "DAYS_LAST_PHONE_CHANGE",
    "AMT_REQ_CREDIT_BUREAU_HOUR", "AMT_REQ_CREDIT_BUREAU_WEEK", "AMT_REQ_CREDIT_BUREAU_MON",
    "AMT_REQ_CREDIT_BUREAU_QRT", "AMT_REQ_CREDIT_BUREAU_YEAR", "AGE_YEARS", "EMPLOYED_YEARS",
    "REGISTRATION_YEARS", "ID_PUBLISH_YEARS", "LAST_PHONE_CHANGE_YEARS", "DAYS_EMPLOYED__isna",
    "OWN_CAR_AGE__isna", "EXT_SOURCE_1__isna", "EXT_SOURCE_3__isna", "DAYS_LAST_PHONE_CHANGE__isna",
    "AMT_REQ_CREDIT_BUREAU_HOUR__isna", "AMT_REQ_CREDIT_BUREAU_WEEK__isna", "AMT_REQ_CREDIT_BUREAU_MON__isna",
    "AMT_REQ_CREDIT_BUREAU_QRT__isna", "AMT_REQ_CREDIT_BUREAU_YEAR__isna", "CREDIT_INCOME_RATIO",
    "ANNUITY_INCOME_RATIO", "ANNUITY_CREDIT_RATIO", "CREDIT_GOODS_RATIO", "OVER_INDEBTED_40", "LOG_INCOME",
    "LOG_CREDIT", "LOG_ANNUITY", "LOG_GOODS", "SOCIAL_DEFAULT_RATIO_30", "SOCIAL_DEFAULT_RATIO_60", "DOC_COUNT",
    "CONTACT_COUNT", "ADDRESS_MISMATCH_COUNT", "EXT_SOURCES_MEAN", "EXT_SOURCES_MIN", "EXT_SOURCES_MAX",
    "EXT_SOURCES_STD", "EXT_SOURCES_RANGE", "EXT_INT__EXT_SOURCE_1_x_EXT_SOURCE_2",
    "EXT_INT__EXT_SOURCE_1_x_EXT_SOURCE_3", "EXT_INT__EXT_SOURCE_2_x_EXT_SOURCE_3", "EXT_POW2__EXT_SOURCE_1",
    "EXT_POW2__EXT_SOURCE_2", "EXT_POW2__EXT_SOURCE_3",
]

# Columns flagged as missing at serving time; the first and fifth also count their sentinel.
SERVING_MISSING_FLAGS = [
    "DAYS_EMPLOYED", "OWN_CAR_AGE", "EXT_SOURCE_1", "EXT_SOURCE_3", "DAYS_LAST_PHONE_CHANGE",
    "AMT_REQ_CREDIT_BUREAU_HOUR", "AMT_REQ_CREDIT_BUREAU_WEEK", "AMT_REQ_CREDIT_BUREAU_MON",
    "AMT_REQ_CREDIT_BUREAU_QRT", "AMT_REQ_CREDIT_BUREAU_YEAR",
]

DOCUMENT_FLAGS = [f"FLAG_DOCUMENT_{i}" for i in range(2, 22)]
CONTACT_FLAGS = ["FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_PHONE", "FLAG_EMAIL"]
ADDRESS_FLAGS = [
    "REG_REGION_NOT_LIVE_REGION", "REG_REGION_NOT_WORK_REGION", "LIVE_REGION_NOT_WORK_REGION",
    "REG_CITY_NOT_LIVE_CITY", "REG_CITY_NOT_WORK_CITY", "LIVE_CITY_NOT_WORK_CITY",
]
EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

# Strings that stand for a missing value in the raw files (exact, case-sensitive match).
FAKE_MISSING = ["", "<na>", "NA", "N/A", "None", "null", "XNA", "nan"]

APPLICATION_TEXT_COLUMNS = [
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE",
    "WEEKDAY_APPR_PROCESS_START",
]
BINARY_CATEGORIES = {"CODE_GENDER": {"M": 0, "F": 1}, "FLAG_OWN_CAR": {"N": 0, "Y": 1}, "FLAG_OWN_REALTY": {"N": 0, "Y": 1}}
FREE_CATEGORIES = [
    "NAME_CONTRACT_TYPE", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START",
]

# Earlier-loan day columns that hold the 365243 sentinel after the decision.
PREVIOUS_DAY_SENTINEL_COLUMNS = [
    "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE", "DAYS_TERMINATION",
]


def _years(days: str, sentinel: float | None = None) -> Column:
    c = F.col(days).cast("double")
    if sentinel is not None:
        c = F.when(c != sentinel, c)
    return -c / DAYS_PER_YEAR


def tenure_years() -> list[Column]:
    """Day offsets as positive years; 365243 employment and 0 phone change mean missing."""
    return [
        _years("DAYS_BIRTH").alias("AGE_YEARS"),
        _years("DAYS_EMPLOYED", DAYS_SENTINEL).alias("EMPLOYED_YEARS"),
        _years("DAYS_REGISTRATION").alias("REGISTRATION_YEARS"),
        _years("DAYS_ID_PUBLISH").alias("ID_PUBLISH_YEARS"),
        _years("DAYS_LAST_PHONE_CHANGE", 0).alias("LAST_PHONE_CHANGE_YEARS"),
    ]


def affordability_ratios(mode: str = "serving") -> list[Column]:
    """Credit, annuity and goods ratios; serving gives null on a zero divisor, training divides by b + eps."""
    div = safe_ratio if mode == "serving" else eps_ratio
    annuity_income = div("AMT_ANNUITY", "AMT_INCOME_TOTAL")
    return [
        div("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("CREDIT_INCOME_RATIO"),
        annuity_income.alias("ANNUITY_INCOME_RATIO"),
        div("AMT_ANNUITY", "AMT_CREDIT").alias("ANNUITY_CREDIT_RATIO"),
        div("AMT_CREDIT", "AMT_GOODS_PRICE").alias("CREDIT_GOODS_RATIO"),
        F.coalesce(annuity_income > 0.40, F.lit(False)).cast("int").alias("OVER_INDEBTED_40"),
    ]


def _log1p_pos(c: str, null_as_zero: bool) -> Column:
    x = F.col(c).cast("double")
    if null_as_zero:
        x = F.coalesce(x, F.lit(0.0))
    # greatest() skips nulls, so guard the null case explicitly
    return F.when(x.isNull(), F.lit(None)).otherwise(F.log1p(F.greatest(x, F.lit(0.0))))


def log_amounts(mode: str = "serving") -> list[Column]:
    """ln(1 + max(x, 0)) of the four amounts; serving reads a missing amount as 0."""
    serving = mode == "serving"
    return [
        _log1p_pos("AMT_INCOME_TOTAL", serving).alias("LOG_INCOME"),
        _log1p_pos("AMT_CREDIT", serving).alias("LOG_CREDIT"),
        _log1p_pos("AMT_ANNUITY", serving).alias("LOG_ANNUITY"),
        _log1p_pos("AMT_GOODS_PRICE", serving).alias("LOG_GOODS"),
    ]


def social_default_ratios(mode: str = "serving") -> list[Column]:
    """Defaulted share of the social circle, DEF / (OBS + 1), at 30 and 60 days."""
    extra = 1.0 if mode == "serving" else 1.0 + EPS
    return [
        F.try_divide(F.col(f"DEF_{d}_CNT_SOCIAL_CIRCLE").cast("double"), F.col(f"OBS_{d}_CNT_SOCIAL_CIRCLE") + extra).alias(
            f"SOCIAL_DEFAULT_RATIO_{d}"
        )
        for d in (30, 60)
    ]


def _row_sum(cols: list[str]) -> Column:
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("int"), F.lit(0))
    return total


def flag_counts() -> list[Column]:
    """Supplied documents, contact channels and address mismatches; a missing flag counts 0."""
    return [
        _row_sum(DOCUMENT_FLAGS).alias("DOC_COUNT"),
        _row_sum(CONTACT_FLAGS).alias("CONTACT_COUNT"),
        _row_sum(ADDRESS_FLAGS).alias("ADDRESS_MISMATCH_COUNT"),
    ]


def external_score_stats(cols: list[str] = EXT_SOURCES) -> list[Column]:
    """Mean, min, max, population deviation and range of the non-null external scores."""
    vals = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))
    n = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / n
    var = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n
    has = n > 0
    return [
        F.when(has, mean).alias("EXT_SOURCES_MEAN"),
        F.when(has, F.array_min(vals)).alias("EXT_SOURCES_MIN"),
        F.when(has, F.array_max(vals)).alias("EXT_SOURCES_MAX"),
        F.when(has, F.sqrt(var)).alias("EXT_SOURCES_STD"),
        F.when(has, F.array_max(vals) - F.array_min(vals)).alias("EXT_SOURCES_RANGE"),
    ]


def score_interactions(cols: list[str] = EXT_SOURCES) -> list[Column]:
    """Pairwise products EXT_INT__a_x_b and squares EXT_POW2__a; a null factor gives null."""
    out = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            out.append((F.col(a) * F.col(b)).alias(f"EXT_INT__{a}_x_{b}"))
    out += [(F.col(a) * F.col(a)).alias(f"EXT_POW2__{a}") for a in cols]
    return out


def serving_missing_flags() -> list[Column]:
    """The ten serving-time ``<col>__isna`` indicators; the two sentinels also count as missing."""
    out = []
    for c in SERVING_MISSING_FLAGS:
        miss = F.col(c).isNull()
        if c == "DAYS_EMPLOYED":
            miss = miss | (F.col(c) == DAYS_SENTINEL)
        if c == "DAYS_LAST_PHONE_CHANGE":
            miss = miss | (F.col(c) == 0)
        out.append(F.coalesce(miss, F.lit(True)).cast("int").alias(f"{c}__isna"))
    return out


def missing_flags(df: DataFrame, cols: list[str] | None = None) -> list[Column]:
    """``<col>__isna`` for the given columns (training flags every column that has a null)."""
    return [F.col(c).isNull().cast("int").alias(f"{c}__isna") for c in (cols or df.columns)]


def serving_derived_features() -> list[Column]:
    """The 40 derived served features, as named expressions over the raw columns."""
    return (
        tenure_years()
        + serving_missing_flags()
        + affordability_ratios("serving")
        + log_amounts("serving")
        + social_default_ratios("serving")
        + flag_counts()
        + external_score_stats()
        + score_interactions()
    )


def build_model_features(applications: DataFrame, keep_id: bool = True, keys: tuple[str, ...] = ()) -> DataFrame:
    """80 raw application columns in, the 98 ordered model features out (plus the key when kept).

    Missing raw inputs are added as typed nulls so the projection works on
    partial request payloads and on streams; Catalyst collapses the two
    projections into one.
    """
    from lendwatch.sources.tables import SCHEMAS

    app_types = {f.name: f.dataType for f in SCHEMAS["applications"].fields}
    present = set(applications.columns)
    missing = [c for c in app_types if c not in present and c != "TARGET"]
    base = applications
    if missing:
        base = base.select("*", *[F.lit(None).cast(app_types[c]).alias(c) for c in missing])
    enriched = base.select("*", *serving_derived_features())
    return enriched.select(*keys, *(["SK_ID_CURR"] if keep_id else []), *MODEL_FEATURES)


# ---- child-table features ----------------------------------------------------


def installment_features() -> list[Column]:
    delay = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    return [
        F.when(delay.isNotNull(), F.greatest(delay, F.lit(0.0))).alias("DPD_POS"),
        F.coalesce(delay > 30, F.lit(False)).cast("int").alias("SEVERE_LATE_30"),
        eps_ratio("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAY_RATIO"),
    ]


def bureau_features() -> list[Column]:
    return [
        eps_ratio("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM").alias("DEBT_RATIO"),
        eps_ratio("AMT_CREDIT_SUM_OVERDUE", "AMT_CREDIT_SUM").alias("OVERDUE_RATIO"),
        F.coalesce(F.trim("CREDIT_ACTIVE") == "Active", F.lit(False)).cast("int").alias("IS_ACTIVE"),
        F.coalesce(F.col("CREDIT_DAY_OVERDUE") > 0, F.lit(False)).cast("int").alias("HAS_OVERDUE"),
        (-F.col("DAYS_CREDIT")).alias("CREDIT_AGE"),
    ]


def pos_cash_features() -> list[Column]:
    dpd = F.col("SK_DPD")
    return [
        eps_ratio("CNT_INSTALMENT_FUTURE", "CNT_INSTALMENT").alias("POS_REMAIN_RATIO"),
        F.when(dpd.isNotNull(), F.greatest(dpd, F.lit(0.0))).alias("POS_DPD_POS"),
        F.coalesce(F.trim("NAME_CONTRACT_STATUS") == "Active", F.lit(False)).cast("int").alias("POS_IS_ACTIVE"),
    ]


def previous_sentinels_to_null(df: DataFrame) -> DataFrame:
    """365243 in the five post-decision day columns means missing."""
    return df.withColumns(
        {c: F.when(F.col(c) != DAYS_SENTINEL, F.col(c)) for c in PREVIOUS_DAY_SENTINEL_COLUMNS if c in df.columns}
    )


def previous_application_features() -> list[Column]:
    """Expects the sentinels already nulled (see :func:`previous_sentinels_to_null`)."""
    status = F.trim("NAME_CONTRACT_STATUS")
    return [
        eps_ratio("AMT_CREDIT", "AMT_APPLICATION").alias("PREV_CREDIT_APPLICATION_RATIO"),
        F.coalesce(status == "Approved", F.lit(False)).cast("int").alias("PREV_IS_APPROVED"),
        F.coalesce(status == "Refused", F.lit(False)).cast("int").alias("PREV_IS_REFUSED"),
        (-F.col("DAYS_DECISION")).alias("PREV_DAYS_DECISION_AGE"),
        (F.col("DAYS_LAST_DUE") - F.col("DAYS_FIRST_DUE")).alias("PREV_CREDIT_DURATION"),
    ]


def credit_card_features() -> list[Column]:
    dpd = F.col("SK_DPD")
    return [
        eps_ratio("AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL").alias("CC_UTILIZATION_RATIO"),
        eps_ratio("AMT_PAYMENT_CURRENT", "AMT_INST_MIN_REGULARITY").alias("CC_PAYMENT_MIN_RATIO"),
        eps_ratio("AMT_PAYMENT_TOTAL_CURRENT", "AMT_BALANCE").alias("CC_PAYMENT_BALANCE_RATIO"),
        eps_ratio("AMT_RECIVABLE", "AMT_TOTAL_RECEIVABLE").alias("CC_RECEIVABLE_RATIO"),
        F.when(dpd.isNotNull(), F.greatest(dpd, F.lit(0.0))).alias("CC_DPD_POS"),
    ]


def lateness_level(status: str = "STATUS") -> Column:
    """Trimmed status '1'..'5' is the lateness level; anything else (X, C, 0, null) is 0."""
    s = F.trim(F.col(status))
    return F.when(s.isin("1", "2", "3", "4", "5"), s.cast("int")).otherwise(F.lit(0))


# ---- cleaning ----------------------------------------------------------------


def null_sentinels(df: DataFrame, text_cols: list[str] = APPLICATION_TEXT_COLUMNS) -> DataFrame:
    """Sentinel codes and fake-missing strings become real nulls; every other value is kept."""
    repl = {}
    if "DAYS_EMPLOYED" in df.columns:
        repl["DAYS_EMPLOYED"] = F.when(F.col("DAYS_EMPLOYED") != DAYS_SENTINEL, F.col("DAYS_EMPLOYED"))
    if "DAYS_LAST_PHONE_CHANGE" in df.columns:
        repl["DAYS_LAST_PHONE_CHANGE"] = F.when(F.col("DAYS_LAST_PHONE_CHANGE") != 0, F.col("DAYS_LAST_PHONE_CHANGE"))
    for c in text_cols:
        if c in df.columns:
            repl[c] = F.when(~F.col(c).isin(*FAKE_MISSING), F.col(c))
    return df.withColumns(repl)


def enforce_plausibility() -> list[Column]:
    """Null employment and car ages impossible for the applicant's age; zero the children of minors."""
    age = -F.col("DAYS_BIRTH").cast("double") / DAYS_PER_YEAR
    emp = _years("DAYS_EMPLOYED", DAYS_SENTINEL)
    minor = F.coalesce(age < 18, F.lit(False))
    car = F.col("OWN_CAR_AGE").cast("double")
    return [
        F.when(minor | F.coalesce(emp > age - 15, F.lit(False)), F.lit(None)).otherwise(emp).alias("EMPLOYED_YEARS"),
        F.when(minor | F.coalesce(car > age, F.lit(False)), F.lit(None)).otherwise(car).alias("OWN_CAR_AGE"),
        F.when(minor, F.lit(0)).otherwise(F.col("CNT_CHILDREN")).cast("int").alias("CNT_CHILDREN"),
    ]


def normalize_categories() -> list[Column]:
    """Binary flags to 0/1 (else -1); free categories trimmed and lower-cased, blank as 'unknown'."""
    out = []
    for c, mapping in BINARY_CATEGORIES.items():
        v = F.upper(F.trim(F.col(c)))
        expr = F.lit(-1)
        for k, code in mapping.items():
            expr = F.when(v == k, F.lit(code)).otherwise(expr)
        out.append(expr.cast("int").alias(c))
    for c in FREE_CATEGORIES:
        v = F.lower(F.trim(F.col(c)))
        out.append(F.when(v.isNull() | (v == ""), F.lit("unknown")).otherwise(v).alias(c))
    return out
