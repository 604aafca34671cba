"""Who still owes what, and how the library's total debt moves from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.clock import DEFAULT_AS_OF, date_before
from lendwise.functions.money import DEFAULT_RATE, money, sum_money
from lendwise.plans.ledger import payment_totals, priced_loans
from lendwise.sources.tables import Tables

FEE_COLUMNS = ["loan_id", "member_id", "loan_start", "loan_due", "loan_end", "overdue_fee"]


def charged_loans(loans: DataFrame, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    """Loans that ended before ``as_of``, once each, with their recalculated fee."""
    return priced_loans(loans.select(*FEE_COLUMNS).filter(date_before("loan_end", as_of)), rate)


def settle_fines(loans: DataFrame, payment: DataFrame, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    """How much of each late loan's fee its member's payments cover, oldest loan first.

    What a member owed before a loan is the sum of their earlier days plus the sum within
    the day. Days are summed from one row per member and day, so the loans of a member
    who holds a large share of the table never have to be sorted in one task.
    """
    late = charged_loans(loans, as_of, rate).filter(F.col("overdue_fee") > 0)
    days = late.groupBy("member_id", "loan_end").agg(F.sum("overdue_fee").alias("day_fees"))
    earlier = Window.partitionBy("member_id").orderBy("loan_end").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(payment_totals(payment), "member_id", "left").select(
        "member_id",
        "loan_end",
        (F.greatest(F.coalesce("amount_paid", F.lit(0)), F.lit(0)) - F.coalesce(F.sum("day_fees").over(earlier), F.lit(0))).alias("money_left"),
    )
    same_day = Window.partitionBy("member_id", "loan_end").orderBy("loan_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("money_left") - F.coalesce("owed_that_day", F.lit(0))
    return (
        late.withColumn("owed_that_day", F.sum("overdue_fee").over(same_day))
        .join(days, ["member_id", "loan_end"])
        .withColumn("settled", money(F.greatest(F.least(F.col("overdue_fee"), left), F.lit(0))))
        .select(
            "loan_id",
            "member_id",
            "loan_end",
            F.col("overdue_fee").alias("fee"),
            "settled",
            money(F.col("overdue_fee") - F.col("settled")).alias("still_open"),
        )
    )


def debt_by_month(loans: DataFrame, payment: DataFrame, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    """Month-end accounts: debt brought forward, fees charged, money received, debt carried
    forward. Loans and payments are summed per month first; the running debt goes over
    one row per month."""
    zero = money(F.lit(0))
    fees = charged_loans(loans, as_of, rate).select(
        F.trunc("loan_end", "month").alias("month"), F.col("overdue_fee").alias("charged"), zero.alias("received")
    )
    money_in = payment.filter(date_before("payment_date", as_of)).select(
        F.trunc("payment_date", "month").alias("month"), zero.alias("charged"), F.col("amount_paid").alias("received")
    )
    booked = fees.unionByName(money_in).groupBy("month").agg(sum_money("charged").alias("charged"), sum_money("received").alias("received"))
    months = booked.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    )
    so_far = Window.orderBy("month")
    filled = months.join(booked, "month", "left").select(
        "month", money(F.coalesce("charged", F.lit(0))).alias("charged"), money(F.coalesce("received", F.lit(0))).alias("received")
    )
    closing = F.sum(F.col("charged") - F.col("received")).over(so_far)
    return filled.withColumn("closing_debt", money(closing)).select(
        "month",
        money(F.col("closing_debt") - F.col("charged") + F.col("received")).alias("opening_debt"),
        "charged",
        "received",
        "closing_debt",
    )


def run_settle_fines(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    t = Tables(spark, folder)
    return settle_fines(t.loans, t.payment, as_of, rate)


def run_debt_by_month(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    t = Tables(spark, folder)
    return debt_by_month(t.loans, t.payment, as_of, rate)
