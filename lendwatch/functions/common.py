"""Small column helpers shared by the feature, metric and report code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-6


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio0(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0 when the divisor is 0 or either side is null."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null on a null operand or a zero divisor."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def eps_ratio(num: str | Column, den: str | Column, eps: float = EPS) -> Column:
    """num / (den + eps), the smoothed ratio of the training formulas; null propagates."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double") + F.lit(eps))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as a bigint (never null)."""
    return F.count(F.when(cond, F.lit(1)))


def is_error_row(status_code: str = "status_code", error_message: str = "error_message") -> Column:
    """A logged request failed: no or non-2xx status, or a non-blank error message."""
    msg = F.trim(F.col(error_message))
    return (
        F.col(status_code).isNull()
        | (F.col(status_code) < 200)
        | (F.col(status_code) > 299)
        | (F.coalesce(F.length(msg), F.lit(0)) > 0)
    )


def f_beta(precision: Column, recall: Column, beta: float) -> Column:
    b2 = beta * beta
    return ratio0((1 + b2) * precision * recall, b2 * precision + recall)


def month_text(ts: str | Column) -> Column:
    """'YYYY-MM' of a timestamp in the session time zone (UTC)."""
    return F.date_format(col(ts), "yyyy-MM")
