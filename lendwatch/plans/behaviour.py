"""How a client's credit behaviour changed lately, from the histories of payments, cards and credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.functions.common import safe_ratio
from lendwatch.session import prepare
from lendwatch.sources.tables import read_table

ID = "SK_ID_CURR"
RECENT_DAYS, RECENT_MONTHS = -180, -6


def spread_and_change(value: Column, recent: Column, name: str) -> list[Column]:
    """Population deviation of ``value``, and its recent mean less its earlier mean."""
    return [
        F.stddev_pop(value).alias(f"{name}_std"),
        (F.avg(F.when(recent, value)) - F.avg(F.when(~recent, value))).alias(f"{name}_change"),
    ]


def payment_trend(payments: DataFrame) -> DataFrame:
    """How late instalments were paid, in days, over payments whose two days are known."""
    delay = (F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")).cast("double")
    return payments.where(delay.isNotNull()).groupBy(ID).agg(
        *spread_and_change(delay, F.col("DAYS_INSTALMENT") >= RECENT_DAYS, "payment_delay")
    )


def card_debt_trend(cards: DataFrame) -> DataFrame:
    """Monthly debt over all cards of a client; months without a balance are left out."""
    months = (
        cards.where(F.col("AMT_BALANCE").isNotNull() & F.col("MONTHS_BALANCE").isNotNull())
        .groupBy(ID, "MONTHS_BALANCE")
        .agg(F.sum(F.col("AMT_BALANCE").cast("double")).alias("debt"))
    )
    return months.groupBy(ID).agg(*spread_and_change(F.col("debt"), F.col("MONTHS_BALANCE") >= RECENT_MONTHS, "card_debt"))


def recent_borrowing(bureau: DataFrame) -> DataFrame:
    """Share of the amounts borrowed elsewhere that was borrowed lately."""
    amount = F.coalesce(F.col("AMT_CREDIT_SUM").cast("double"), F.lit(0.0))
    recent = F.sum(F.when(F.col("DAYS_CREDIT") >= RECENT_DAYS, amount).otherwise(0.0))
    return bureau.where(F.col("DAYS_CREDIT").isNotNull()).groupBy(ID).agg(safe_ratio(recent, F.sum(amount)).alias("recent_credit_share"))


def first_arrears(cash: DataFrame, cards: DataFrame) -> DataFrame:
    """Clients whose first days past due, over cash loans and cards, fall into the recent months."""
    late = cash.select(ID, "MONTHS_BALANCE", "SK_DPD").unionByName(cards.select(ID, "MONTHS_BALANCE", "SK_DPD"))
    late = late.where((F.col("SK_DPD") > 0) & F.col("MONTHS_BALANCE").isNotNull())
    return late.groupBy(ID).agg((F.min("MONTHS_BALANCE") >= RECENT_MONTHS).cast("int").alias("first_arrears"))


def client_behaviour_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of payment regularity, card debt, new borrowing and arrears per application.

    Every history is reduced to one row per client before it is joined.
    Clients without a history keep their row.
    """
    prepare(spark)

    def table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    cards = table("credit_card_balance")
    out = table("applications").select(ID)
    for part in (
        payment_trend(table("installments_payments")),
        card_debt_trend(cards),
        recent_borrowing(table("bureau")),
        first_arrears(table("pos_cash_balance"), cards),
    ):
        out = out.join(part, ID, "left")
    return out.fillna(0, ["first_arrears"])


CLIENT_BEHAVIOUR_TRENDS_SQL = """
WITH p AS (
  SELECT SK_ID_CURR, DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS d, DAYS_INSTALMENT >= -180 AS recent
  FROM installments_payments WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND DAYS_INSTALMENT IS NOT NULL),
pt AS (SELECT SK_ID_CURR, stddev_pop(d) AS s, AVG(d) FILTER (recent) - AVG(d) FILTER (NOT recent) AS c FROM p GROUP BY 1),
m AS (SELECT SK_ID_CURR, MONTHS_BALANCE >= -6 AS recent, SUM(AMT_BALANCE) AS d FROM credit_card_balance
      WHERE AMT_BALANCE IS NOT NULL AND MONTHS_BALANCE IS NOT NULL GROUP BY SK_ID_CURR, MONTHS_BALANCE),
ct AS (SELECT SK_ID_CURR, stddev_pop(d) AS s, AVG(d) FILTER (recent) - AVG(d) FILTER (NOT recent) AS c FROM m GROUP BY 1),
b AS (SELECT SK_ID_CURR, SUM(CASE WHEN DAYS_CREDIT >= -180 THEN COALESCE(AMT_CREDIT_SUM, 0) ELSE 0 END)
             / NULLIF(SUM(COALESCE(AMT_CREDIT_SUM, 0)), 0) AS share
      FROM bureau WHERE DAYS_CREDIT IS NOT NULL GROUP BY 1),
a AS (SELECT SK_ID_CURR, MONTHS_BALANCE AS mb FROM pos_cash_balance WHERE SK_DPD > 0
      UNION ALL SELECT SK_ID_CURR, MONTHS_BALANCE FROM credit_card_balance WHERE SK_DPD > 0)
SELECT x.SK_ID_CURR, pt.s AS payment_delay_std, pt.c AS payment_delay_change, ct.s AS card_debt_std,
       ct.c AS card_debt_change, b.share AS recent_credit_share,
       CASE WHEN EXISTS (SELECT 1 FROM a WHERE a.SK_ID_CURR = x.SK_ID_CURR AND mb >= -6)
             AND NOT EXISTS (SELECT 1 FROM a WHERE a.SK_ID_CURR = x.SK_ID_CURR AND mb < -6) THEN 1 ELSE 0 END AS first_arrears
FROM applications x LEFT JOIN pt ON pt.SK_ID_CURR = x.SK_ID_CURR LEFT JOIN ct ON ct.SK_ID_CURR = x.SK_ID_CURR
LEFT JOIN b ON b.SK_ID_CURR = x.SK_ID_CURR
"""
