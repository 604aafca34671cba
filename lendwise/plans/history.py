"""Dated accounts: what members were charged and paid on each day, and their debt after it.

A fee is charged on the day its loan ended, and a payment counts on its own day. The history
is written in folders by month, sorted by day, so the changes of one day are read alone. The
fines ledger of a later day is that of an earlier one plus the days between, without adding
up all loans again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.clock import first_date_at_or_after, parse_as_of
from lendwise.functions.money import DEFAULT_RATE, money, sum_money
from lendwise.plans.ledger import ACCOUNT_COLUMNS, priced_loans
from lendwise.sources.tables import Tables
from lendwise.sources.workspace import run_folder

HISTORY_COLUMNS = ["member_id", "day", "charged", "received", "debt"]


def daily_amounts(loans: DataFrame, payment: DataFrame, rate=DEFAULT_RATE) -> DataFrame:
    """``member_id, day, charged, received`` for days with a fee other than 0 or any payment."""
    ended = priced_loans(loans, rate).filter(F.col("loan_end").isNotNull() & (F.col("overdue_fee") != 0))
    charges = ended.select("member_id", F.col("loan_end").alias("day"), F.col("overdue_fee").alias("charged"), money(F.lit(0)).alias("received"))
    receipts = payment.select("member_id", F.col("payment_date").alias("day"), money(F.lit(0)).alias("charged"), F.col("amount_paid").alias("received"))
    moves = charges.unionByName(receipts)
    return moves.groupBy("member_id", "day").agg(sum_money("charged").alias("charged"), sum_money("received").alias("received"))


def debt_history(loans: DataFrame, payment: DataFrame, rate=DEFAULT_RATE) -> DataFrame:
    """The daily amounts with each member's debt after the day.

    The running sum holds one row per member and day, so the member with most loans has no
    more rows than there are days.
    """
    so_far = Window.partitionBy("member_id").orderBy("day")
    debt = F.sum(F.col("charged") - F.col("received")).over(so_far)
    return daily_amounts(loans, payment, rate).withColumn("debt", money(debt)).select(*HISTORY_COLUMNS)


def write_history(history: DataFrame, path: str) -> None:
    """Write the history in folders by month, each sorted by day."""
    by_month = history.withColumn("month", F.trunc("day", "month"))
    by_month.repartitionByRange("month", "day").sortWithinPartitions("month", "day").write.mode("overwrite").partitionBy("month").parquet(path)


def read_history(spark: SparkSession, path: str, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """The days from ``since`` to before ``until``; only their months and row groups are read."""
    history = spark.read.parquet(path)
    if since is not None:
        history = history.filter((F.col("month") >= F.lit(since.replace(day=1))) & (F.col("day") >= F.lit(since)))
    if until is not None:
        history = history.filter((F.col("month") <= F.lit(until)) & (F.col("day") < F.lit(until)))
    return history.select(*HISTORY_COLUMNS)


def move_ledger(spark: SparkSession, accounts: DataFrame, history_path: str, since, until) -> DataFrame:
    """The fines ledger as of ``until``, from that as of ``since``: only the days between are read.

    A later ledger charges more loans; payments count whatever their day. If ``until`` is
    earlier, the fees of the days between are taken off.
    """
    start, end = (first_date_at_or_after(parse_as_of(x)) for x in (since, until))
    sign = 1 if start <= end else -1
    days = read_history(spark, history_path, min(start, end), max(start, end))
    fees = days.filter("charged <> 0").groupBy("member_id").agg(sum_money(sign * F.col("charged")).alias("moved"))
    total = money(F.col("total_fine") + F.coalesce("moved", F.lit(0)))
    return (
        accounts.join(fees, "member_id", "left")
        .withColumn("total_fine", total)
        .withColumn("outstanding_debt", money(F.col("total_fine") - F.col("amount_paid")))
        .select(*ACCOUNT_COLUMNS)
    )


def run_debt_history(spark: SparkSession, folder: str, rate=DEFAULT_RATE, out: str | None = None) -> DataFrame:
    """Writes the history to ``out`` and returns it."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "debt_history")
    write_history(debt_history(t.loans, t.payment, rate), out)
    return read_history(spark, out)
