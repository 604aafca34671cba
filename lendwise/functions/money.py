"""Money and the overdue-fee rule.

Money is ``decimal(19,4)`` throughout; sums widen to ``decimal(29,4)`` in Spark and
are cast back, never passed through floating point.

The fee rule: a loan that has ended, later than it started, costs ``rate`` per
day from its due date to its end date (never below zero). Open loans and loans
that ended on or before their start keep their stored fee.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise.schema import MONEY

DEFAULT_RATE = Decimal("10")


def money(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY)


def rate_literal(rate) -> Column:
    return F.lit(Decimal(str(rate))).cast(MONEY)


def sum_money(c: str | Column) -> Column:
    """Sum of a money column, 0 for no rows, cast back to decimal(19,4)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def fee_applies(end: str = "loan_end", start: str = "loan_start") -> Column:
    return F.col(end).isNotNull() & (F.col(end) > F.col(start))


def days_late(due: str = "loan_due", end: str = "loan_end") -> Column:
    return F.greatest(F.datediff(F.col(end), F.col(due)), F.lit(0))


def recalculated_fee(rate=DEFAULT_RATE, stored: str = "overdue_fee") -> Column:
    """The overdue fee of a loan row under the fee rule."""
    charge = days_late().cast("decimal(10,0)") * rate_literal(rate)
    return F.when(fee_applies(), charge.cast(MONEY)).otherwise(money(stored))


def with_recalculated_fee(loans, rate=DEFAULT_RATE):
    """``loans`` with ``overdue_fee`` replaced by the recalculated fee (no shuffle)."""
    return loans.withColumn("overdue_fee", recalculated_fee(rate))
