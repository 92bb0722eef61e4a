"""Declared schemas of the credit and monitoring tables, and their readers.

Schemas are never inferred: every reader passes the declared ``StructType`` so
that a type change in the files fails loudly instead of silently re-typing a
column. Tables are stored as Parquet under one folder, one ``<name>.parquet``
entry per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_DOCS = ", ".join(f"FLAG_DOCUMENT_{i} INT" for i in range(2, 22))

APPLICATIONS_DDL = (
    "SK_ID_CURR BIGINT, TARGET INT, NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, FLAG_OWN_CAR STRING, "
    "FLAG_OWN_REALTY STRING, CNT_CHILDREN INT, AMT_INCOME_TOTAL DOUBLE, AMT_CREDIT DOUBLE, AMT_ANNUITY DOUBLE, "
    "AMT_GOODS_PRICE DOUBLE, NAME_TYPE_SUITE STRING, NAME_INCOME_TYPE STRING, NAME_EDUCATION_TYPE STRING, "
    "NAME_FAMILY_STATUS STRING, NAME_HOUSING_TYPE STRING, REGION_POPULATION_RELATIVE DOUBLE, DAYS_BIRTH DOUBLE, "
    "DAYS_EMPLOYED DOUBLE, DAYS_REGISTRATION DOUBLE, DAYS_ID_PUBLISH DOUBLE, OWN_CAR_AGE DOUBLE, FLAG_MOBIL INT, "
    "FLAG_EMP_PHONE INT, FLAG_WORK_PHONE INT, FLAG_PHONE INT, FLAG_EMAIL INT, OCCUPATION_TYPE STRING, "
    "CNT_FAM_MEMBERS DOUBLE, REGION_RATING_CLIENT INT, REGION_RATING_CLIENT_W_CITY INT, "
    "WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START INT, REG_REGION_NOT_LIVE_REGION INT, "
    "REG_REGION_NOT_WORK_REGION INT, LIVE_REGION_NOT_WORK_REGION INT, REG_CITY_NOT_LIVE_CITY INT, "
    "REG_CITY_NOT_WORK_CITY INT, LIVE_CITY_NOT_WORK_CITY INT, EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, "
    "EXT_SOURCE_3 DOUBLE, APARTMENTS_AVG DOUBLE, BASEMENTAREA_AVG DOUBLE, YEARS_BEGINEXPLUATATION_AVG DOUBLE, "
    "ELEVATORS_AVG DOUBLE, ENTRANCES_AVG DOUBLE, FLOORSMAX_AVG DOUBLE, LANDAREA_AVG DOUBLE, LIVINGAREA_AVG DOUBLE, "
    "NONLIVINGAREA_AVG DOUBLE, OBS_30_CNT_SOCIAL_CIRCLE DOUBLE, DEF_30_CNT_SOCIAL_CIRCLE DOUBLE, "
    "OBS_60_CNT_SOCIAL_CIRCLE DOUBLE, DEF_60_CNT_SOCIAL_CIRCLE DOUBLE, DAYS_LAST_PHONE_CHANGE DOUBLE, "
    "AMT_REQ_CREDIT_BUREAU_HOUR DOUBLE, AMT_REQ_CREDIT_BUREAU_WEEK DOUBLE, AMT_REQ_CREDIT_BUREAU_MON DOUBLE, "
    "AMT_REQ_CREDIT_BUREAU_QRT DOUBLE, AMT_REQ_CREDIT_BUREAU_YEAR DOUBLE, " + _DOCS
)

BUREAU_DDL = (
    "SK_ID_BUREAU BIGINT, SK_ID_CURR BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING, DAYS_CREDIT DOUBLE, "
    "CREDIT_DAY_OVERDUE DOUBLE, DAYS_CREDIT_ENDDATE DOUBLE, DAYS_ENDDATE_FACT DOUBLE, AMT_CREDIT_MAX_OVERDUE DOUBLE, "
    "CNT_CREDIT_PROLONG INT, AMT_CREDIT_SUM DOUBLE, AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE, "
    "AMT_CREDIT_SUM_OVERDUE DOUBLE, CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE DOUBLE, AMT_ANNUITY DOUBLE"
)

BUREAU_BALANCE_DDL = "SK_ID_BUREAU BIGINT, MONTHS_BALANCE INT, STATUS STRING"

PREVIOUS_APPLICATION_DDL = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE, AMT_APPLICATION DOUBLE, "
    "AMT_CREDIT DOUBLE, AMT_DOWN_PAYMENT DOUBLE, AMT_GOODS_PRICE DOUBLE, WEEKDAY_APPR_PROCESS_START STRING, "
    "HOUR_APPR_PROCESS_START INT, NAME_CONTRACT_STATUS STRING, DAYS_DECISION DOUBLE, CNT_PAYMENT DOUBLE, "
    "DAYS_FIRST_DRAWING DOUBLE, DAYS_FIRST_DUE DOUBLE, DAYS_LAST_DUE_1ST_VERSION DOUBLE, DAYS_LAST_DUE DOUBLE, "
    "DAYS_TERMINATION DOUBLE, NFLAG_INSURED_ON_APPROVAL DOUBLE"
)

INSTALLMENTS_PAYMENTS_DDL = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE, NUM_INSTALMENT_NUMBER INT, "
    "DAYS_INSTALMENT DOUBLE, DAYS_ENTRY_PAYMENT DOUBLE, AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE"
)

POS_CASH_BALANCE_DDL = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, CNT_INSTALMENT DOUBLE, CNT_INSTALMENT_FUTURE DOUBLE, "
    "NAME_CONTRACT_STATUS STRING, SK_DPD DOUBLE, SK_DPD_DEF DOUBLE"
)

CREDIT_CARD_BALANCE_DDL = (
    "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE INT, AMT_BALANCE DOUBLE, AMT_CREDIT_LIMIT_ACTUAL DOUBLE, "
    "AMT_DRAWINGS_CURRENT DOUBLE, AMT_INST_MIN_REGULARITY DOUBLE, AMT_PAYMENT_CURRENT DOUBLE, "
    "AMT_PAYMENT_TOTAL_CURRENT DOUBLE, AMT_RECEIVABLE_PRINCIPAL DOUBLE, AMT_RECIVABLE DOUBLE, "
    "AMT_TOTAL_RECEIVABLE DOUBLE, CNT_DRAWINGS_CURRENT DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD DOUBLE, "
    "SK_DPD_DEF DOUBLE"
)

SCORING_REQUESTS_DDL = "request_id STRING, client_id BIGINT, payload STRING, received_at TIMESTAMP, channel STRING"

PREDICTION_LOGS_DDL = (
    "id BIGINT, request_id STRING, client_id BIGINT, model_name STRING, model_version STRING, prediction INT, "
    "score DOUBLE, threshold_used DOUBLE, latency_ms DOUBLE, inference_latency_ms DOUBLE, input_data STRING, "
    "output_data STRING, prediction_timestamp TIMESTAMP, status_code INT, error_message STRING"
)

GROUND_TRUTH_LABELS_DDL = (
    "id BIGINT, request_id STRING, client_id BIGINT, true_label INT, label_source STRING, observed_at TIMESTAMP, "
    "notes STRING"
)

FEATURE_SNAPSHOTS_DDL = (
    "request_id STRING, client_id BIGINT, model_name STRING, model_version STRING, feature_name STRING, "
    "feature_value STRING, feature_type STRING, snapshot_timestamp TIMESTAMP, source_table STRING"
)

DRIFT_METRICS_DDL = (
    "id BIGINT, model_name STRING, model_version STRING, feature_name STRING, metric_name STRING, "
    "reference_window_start TIMESTAMP, reference_window_end TIMESTAMP, current_window_start TIMESTAMP, "
    "current_window_end TIMESTAMP, metric_value DOUBLE, threshold_value DOUBLE, drift_detected BOOLEAN, "
    "details STRING, computed_at TIMESTAMP"
)

EVALUATION_METRICS_DDL = (
    "id BIGINT, model_name STRING, model_version STRING, dataset_name STRING, window_start TIMESTAMP, "
    "window_end TIMESTAMP, roc_auc DOUBLE, pr_auc DOUBLE, precision_score DOUBLE, recall_score DOUBLE, "
    "f1_score DOUBLE, fbeta_score DOUBLE, business_cost DOUBLE, tn BIGINT, fp BIGINT, fn BIGINT, tp BIGINT, "
    "sample_size BIGINT, computed_at TIMESTAMP"
)

REGISTRATIONS_DDL = (
    "id BIGINT, model_name STRING, model_version STRING, stage STRING, is_active BOOLEAN, deployed_at TIMESTAMP, "
    "run_id STRING, training_data_version STRING, feature_list STRINGS, registered_at TIMESTAMP"
)

ALERTS_DDL = (
    "id BIGINT, alert_type STRING, severity STRING, model_name STRING, model_version STRING, feature_name STRING, "
    "title STRING, message STRING, context STRING, created_at TIMESTAMP"
)

ALERT_ACTIONS_DDL = "id BIGINT, alert_id BIGINT, action STRING, acted_at TIMESTAMP, actor STRING"

_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "STRINGS": ArrayType(StringType()),
    "TIMESTAMP": TimestampType(),
    "BOOLEAN": BooleanType(),
}


def _struct(ddl: str) -> StructType:
    """StructType of a flat ``name TYPE, ...`` column list."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    name: _struct(ddl)
    for name, ddl in {
        "applications": APPLICATIONS_DDL,
        "bureau": BUREAU_DDL,
        "bureau_balance": BUREAU_BALANCE_DDL,
        "previous_application": PREVIOUS_APPLICATION_DDL,
        "installments_payments": INSTALLMENTS_PAYMENTS_DDL,
        "pos_cash_balance": POS_CASH_BALANCE_DDL,
        "credit_card_balance": CREDIT_CARD_BALANCE_DDL,
        "scoring_requests": SCORING_REQUESTS_DDL,
        "prediction_logs": PREDICTION_LOGS_DDL,
        "ground_truth_labels": GROUND_TRUTH_LABELS_DDL,
        "feature_snapshots": FEATURE_SNAPSHOTS_DDL,
        "drift_metrics": DRIFT_METRICS_DDL,
        "evaluation_metrics": EVALUATION_METRICS_DDL,
        "registrations": REGISTRATIONS_DDL,
        "alerts": ALERTS_DDL,
        "alert_actions": ALERT_ACTIONS_DDL,
    }.items()
}

CREDIT_TABLES = (
    "applications",
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)

MONITORING_TABLES = (
    "scoring_requests",
    "prediction_logs",
    "ground_truth_labels",
    "feature_snapshots",
    "drift_metrics",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (Parquet, column pruning and filter pushdown apply)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Numeric columns of ``df`` in table order."""
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    from pyspark.sql.types import StringType

    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
