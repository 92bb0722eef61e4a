"""Served features on two hand-computed applicants, and the 98-column layout."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lendwatch.functions import features as fx
from lendwatch.functions.common import safe_ratio
from lendwatch.sources.tables import SCHEMAS


def _two_clients(spark):
    # two applicants invented for this test: a salaried driver and a pensioner without income data
    empty = {f.name: None for f in SCHEMAS["applications"].fields}
    driver = dict(empty, SK_ID_CURR=7, AMT_INCOME_TOTAL=240000.0, AMT_CREDIT=600000.0, AMT_ANNUITY=108000.0, AMT_GOODS_PRICE=480000.0,
                  DAYS_BIRTH=-14610.0, DAYS_EMPLOYED=-2922.0, DAYS_LAST_PHONE_CHANGE=-61.0, EXT_SOURCE_1=0.6, EXT_SOURCE_2=0.3,
                  EXT_SOURCE_3=0.9, OBS_30_CNT_SOCIAL_CIRCLE=7.0, DEF_30_CNT_SOCIAL_CIRCLE=2.0, OBS_60_CNT_SOCIAL_CIRCLE=7.0,
                  DEF_60_CNT_SOCIAL_CIRCLE=0.0, FLAG_DOCUMENT_3=1, FLAG_DOCUMENT_8=1, FLAG_MOBIL=1, FLAG_EMAIL=1,
                  LIVE_CITY_NOT_WORK_CITY=1, REG_CITY_NOT_WORK_CITY=1)
    pensioner = dict(empty, SK_ID_CURR=8, AMT_CREDIT=90000.0, AMT_GOODS_PRICE=90000.0, DAYS_BIRTH=-25567.5, DAYS_EMPLOYED=365243.0,
                     DAYS_LAST_PHONE_CHANGE=0.0, EXT_SOURCE_2=0.4, FLAG_PHONE=1)
    return spark.createDataFrame([driver, pensioner], SCHEMAS["applications"])


@pytest.fixture(scope="module")
def served(spark):
    rows = fx.build_model_features(_two_clients(spark)).collect()
    return {r.SK_ID_CURR: r for r in rows}


def test_98_ordered_columns(spark):
    out = fx.build_model_features(_two_clients(spark), keep_id=False)
    assert out.columns == fx.MODEL_FEATURES
    assert len(out.columns) == 98


def test_missing_raw_columns_become_nulls(spark):
    partial = spark.createDataFrame([(1, 1000.0)], "SK_ID_CURR bigint, AMT_INCOME_TOTAL double")
    row = fx.build_model_features(partial).first()
    assert row.LOG_INCOME == pytest.approx(math.log(1001.0))
    assert row.EXT_SOURCES_MEAN is None and row.DOC_COUNT == 0


def test_salaried_driver(served):
    r = served[7]
    assert r.AGE_YEARS == pytest.approx(40.0) and r.EMPLOYED_YEARS == pytest.approx(8.0)
    assert r.DAYS_EMPLOYED__isna == 0 and r.DAYS_LAST_PHONE_CHANGE__isna == 0
    assert (r.CREDIT_INCOME_RATIO, r.ANNUITY_INCOME_RATIO, r.CREDIT_GOODS_RATIO) == (2.5, pytest.approx(0.45), 1.25)
    assert r.OVER_INDEBTED_40 == 1
    assert r.SOCIAL_DEFAULT_RATIO_30 == pytest.approx(2 / 8) and r.SOCIAL_DEFAULT_RATIO_60 == 0.0
    assert (r.DOC_COUNT, r.CONTACT_COUNT, r.ADDRESS_MISMATCH_COUNT) == (2, 2, 2)
    assert (r.EXT_SOURCES_MIN, r.EXT_SOURCES_MAX) == (0.3, 0.9)
    assert r.EXT_SOURCES_MEAN == pytest.approx(0.6) and r.EXT_SOURCES_RANGE == pytest.approx(0.6)
    assert r.EXT_SOURCES_STD == pytest.approx(math.sqrt(0.06))
    assert r["EXT_INT__EXT_SOURCE_1_x_EXT_SOURCE_3"] == pytest.approx(0.54)
    assert r.LOG_INCOME == pytest.approx(math.log(240001))


def test_pensioner_without_income(served):
    r = served[8]
    assert r.AGE_YEARS == pytest.approx(70.0) and r.EMPLOYED_YEARS is None
    assert r.DAYS_EMPLOYED__isna == 1 and r.DAYS_LAST_PHONE_CHANGE__isna == 1
    assert r.CREDIT_INCOME_RATIO is None and r.ANNUITY_INCOME_RATIO is None and r.CREDIT_GOODS_RATIO == 1.0
    assert (r.DOC_COUNT, r.CONTACT_COUNT, r.ADDRESS_MISMATCH_COUNT) == (0, 1, 0)
    assert r.EXT_SOURCES_MEAN == 0.4 and r["EXT_INT__EXT_SOURCE_1_x_EXT_SOURCE_2"] is None


def test_safe_division(spark):
    df = spark.createDataFrame([(10.0, 2.0), (20.0, 0.0), (30.0, None)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [5.0, None, None]


def test_cleaning_rules(spark):
    # made-up applicant rows exercising each cleaning rule
    rows = [
        (1, " Y", "xna", "XNA", 365243.0, 0.0, -3000.0, 20.0, 2),
        (2, "N", "", "Cash loan", -1000.0, -5.0, -20000.0, 10.0, 1),
        (3, "y", None, "CASH LOAN ", -20000.0, -5.0, -10000.0, 40.0, 0),
    ]
    df = spark.createDataFrame(
        rows, "SK_ID_CURR bigint, FLAG_OWN_CAR string, NAME_TYPE_SUITE string, NAME_CONTRACT_TYPE string, "
        "DAYS_EMPLOYED double, DAYS_LAST_PHONE_CHANGE double, DAYS_BIRTH double, OWN_CAR_AGE double, CNT_CHILDREN int"
    )
    nulled = {r.SK_ID_CURR: r for r in fx.null_sentinels(df).collect()}
    assert nulled[1].DAYS_EMPLOYED is None and nulled[1].DAYS_LAST_PHONE_CHANGE is None
    assert nulled[1].NAME_TYPE_SUITE == "xna" and nulled[1].NAME_CONTRACT_TYPE is None
    assert nulled[2].NAME_TYPE_SUITE is None
    plaus = {r.SK_ID_CURR: r for r in df.select("SK_ID_CURR", *fx.enforce_plausibility()).collect()}
    assert plaus[1].EMPLOYED_YEARS is None and plaus[1].OWN_CAR_AGE is None and plaus[1].CNT_CHILDREN == 0
    assert plaus[3].EMPLOYED_YEARS is None and plaus[3].OWN_CAR_AGE is None
    assert plaus[2].OWN_CAR_AGE == 10.0
    df2 = df.withColumns({c: F.lit(None).cast("string") for c in ("CODE_GENDER", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE",
                                                                    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
                                                                    "NAME_HOUSING_TYPE", "OCCUPATION_TYPE",
                                                                    "WEEKDAY_APPR_PROCESS_START")})
    norm = {r.SK_ID_CURR: r for r in df2.select("SK_ID_CURR", *fx.normalize_categories()).collect()}
    assert (norm[1].FLAG_OWN_CAR, norm[2].FLAG_OWN_CAR, norm[3].FLAG_OWN_CAR) == (1, 0, 1)
    assert norm[2].NAME_CONTRACT_TYPE == norm[3].NAME_CONTRACT_TYPE == "cash loan"
    assert norm[2].NAME_TYPE_SUITE == "unknown" and norm[1].CODE_GENDER == -1


def test_wide_statistics_shuffle_rows_once(spark):
    from lendwatch.operators.aggregation import WIDE_LIMIT, aggregate_numeric

    cols = [f"c{i}" for i in range(WIDE_LIMIT + 1)]
    rows = [(1, *[float(i) for i in range(len(cols))]), (1, *[float(i + 2) for i in range(len(cols))]), (2, *[None] * len(cols)), (None, *[1.0] * len(cols))]
    out = aggregate_numeric(spark.createDataFrame(rows, "k long, " + ", ".join(f"{c} double" for c in cols)), "k", "t")
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {r.k: r for r in out.collect()}
    assert set(got) == {1, 2}
    for i, c in enumerate(cols):
        assert [got[1][f"t__{c}__{s}"] for s in ("mean", "max", "min", "sum")] == [i + 1, i + 2, i, 2 * i + 2]
        assert abs(got[1][f"t__{c}__std"] - 2**0.5) < 1e-12
        assert [got[2][f"t__{c}__{s}"] for s in ("mean", "max", "min", "sum", "std")] == [None, None, None, 0, None]


def test_wide_statistics_make_no_row_per_column(spark):
    from lendwatch.operators.aggregation import WIDE_LIMIT, aggregate_numeric

    cols = [f"c{i}" for i in range(WIDE_LIMIT + 1)]
    df = spark.range(6).select((F.col("id") % 2).alias("k"), *[(F.col("id") * i).alias(c) for i, c in enumerate(cols)])
    out = aggregate_numeric(df, "k", "t", wanted=lambda name: name.endswith(("__mean", "c1__max")))
    assert "Generate" not in out._jdf.queryExecution().executedPlan().toString()
    assert out.columns == ["k", *[f"t__{c}__{s}" for c in cols for s in (("mean", "max") if c == "c1" else ("mean",))]]
    got = {r.k: r for r in out.collect()}
    assert [got[1][f"t__{c}__mean"] for c in cols] == [3.0 * i for i in range(len(cols))] and got[1].t__c1__max == 5


def test_loan_counts_need_no_history(spark):
    from lendwatch.plans.features import previous_loans_rollup
    from lendwatch.sources.tables import SCHEMAS

    names = ("previous_application", "pos_cash_balance", "credit_card_balance", "installments_payments")
    plan = previous_loans_rollup(*[spark.createDataFrame([], SCHEMAS[n]) for n in names])._jdf.queryExecution().analyzed().toString()
    assert plan.count("Join LeftOuter") == 3


def test_credit_counts_need_no_monthly_history(spark):
    from lendwatch.plans.features import bureau_rollup

    tables = [spark.createDataFrame([], SCHEMAS[n]) for n in ("bureau", "bureau_balance")]
    assert bureau_rollup(*tables)._jdf.queryExecution().analyzed().toString().count("Join LeftOuter") == 1
