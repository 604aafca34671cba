"""Undoing a faulty delivery of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.clock import date_before
from lendwise.functions.money import DEFAULT_RATE, money, recalculated_fee, sum_money
from lendwise.operators.dealing import deal, tasks_for
from lendwise.operators.merge import latest_changes
from lendwise.plans.changes import merge_loan_changes, merge_payment_changes
from lendwise.plans.ledger import account_values, fee_totals, payment_totals
from lendwise.schema import LOAN_VALUE_COLUMNS, PAYMENT_VALUE_COLUMNS
from lendwise.sources.tables import Tables, write_table
from lendwise.sources.workspace import materialize, run_folder


def _altered(feed: DataFrame, faulty: Column, corrected: DataFrame, key: str, values: list[str], fee: Column | None) -> DataFrame:
    """Rows that the faulty changes altered, with their values before and after the correction.

    Only keys that a faulty change names can differ, and all of these have a latest change.
    """
    keys = feed.filter(faulty).select(key).distinct()
    before = latest_changes(feed.join(keys, key, "left_semi"), key, values, tasks_for(feed))
    if fee is not None:
        before = before.withColumn("overdue_fee", fee)
    after = deal(corrected, key, tasks_for(corrected)).join(keys, key, "left_semi")
    both = before.select(key, F.struct(*values).alias("before")).join(after.select(key, F.struct(*values).alias("after")), key, "left")
    return both.filter(~F.col("before").eqNullSafe(F.col("after")))


def _side(altered: DataFrame, side: str, sign: int, amount: str) -> DataFrame:
    kept = altered.filter(F.col(side).isNotNull()).select(f"{side}.*")
    return kept.withColumn("amount", F.col(amount) * F.lit(sign))


def _entity(altered: DataFrame, entity: str, key: str, amount: str) -> DataFrame:
    return altered.select(
        F.lit(entity).alias("entity"),
        F.col(key).alias("entity_id"),
        F.when(F.col("after").isNull(), F.lit("removed")).otherwise(F.lit("restored")).alias("action"),
        money(f"before.{amount}").alias("amount_before"),
        money(f"after.{amount}").alias("amount_after"),
    )


def back_out_changes(
    spark: SparkSession,
    folder: str,
    since: str = "2026-12-10 00:00:00",
    until: str = "2026-12-12 00:00:00",
    as_of: str = "2027-01-01 00:00:00",
    rate=DEFAULT_RATE,
    out: str | None = None,
) -> DataFrame:
    """Rebuild loans, payments and fine accounts without the changes that arrived from ``since``
    to before ``until``.

    Writes the corrected ``loans``, ``payment`` and ``fine_account``, both feeds without the faulty
    changes, and those changes under ``set_aside``; later jobs given this folder first skip them.
    Returns one row per loan, payment or account that the faulty changes had altered.
    """
    t = Tables(spark, folder)
    out = out or run_folder(spark, "back_out_changes")
    arrived = F.col("ingested_at")
    faulty = F.coalesce((arrived >= F.lit(since).cast("timestamp")) & (arrived < F.lit(until).cast("timestamp")), F.lit(False))
    for name in ("loan_changes", "payment_changes"):
        write_table(t.table(name).filter(~faulty), out, name)
        write_table(t.table(name).filter(faulty), f"{out}/set_aside", name)
    sound = Tables(spark, out)

    fee = recalculated_fee(rate)
    loans = write_table(merge_loan_changes(t.loans, sound.loan_changes).withColumn("overdue_fee", fee), out, "loans")
    payment = write_table(merge_payment_changes(t.payment, sound.payment_changes), out, "payment")
    loans_altered = materialize(_altered(t.loan_changes, faulty, loans, "loan_id", LOAN_VALUE_COLUMNS, fee), f"{out}/altered/loans")
    payment_altered = materialize(
        _altered(t.payment_changes, faulty, payment, "payment_id", PAYMENT_VALUE_COLUMNS, None), f"{out}/altered/payment"
    )

    fees, paid = fee_totals(loans, as_of), payment_totals(payment)
    accounts = write_table(account_values(t.fine_account, fees, paid), out, "fine_account")
    # What the faulty changes had added to a member's sums follows from the altered rows alone.
    fee_error = _side(loans_altered, "before", 1, "overdue_fee").unionByName(_side(loans_altered, "after", -1, "overdue_fee"))
    paid_error = _side(payment_altered, "before", 1, "amount_paid").unionByName(_side(payment_altered, "after", -1, "amount_paid"))
    errors = (
        fee_error.filter(date_before("loan_end", as_of)).select("member_id", F.col("amount").alias("fee"), F.lit(0).alias("paid"))
        .unionByName(paid_error.select("member_id", F.lit(0).alias("fee"), F.col("amount").alias("paid")))
        .groupBy("member_id")
        .agg(sum_money("fee").alias("fee"), sum_money("paid").alias("paid"))
        .filter((F.col("fee") != 0) | (F.col("paid") != 0))
    )
    accounts_altered = accounts.join(errors, "member_id").select(
        F.lit("fine_account").alias("entity"),
        F.col("fine_id").alias("entity_id"),
        F.lit("restored").alias("action"),
        money(F.col("outstanding_debt") + F.col("fee") - F.col("paid")).alias("amount_before"),
        F.col("outstanding_debt").alias("amount_after"),
    )
    return (
        _entity(loans_altered, "loan", "loan_id", "overdue_fee")
        .unionByName(_entity(payment_altered, "payment", "payment_id", "amount_paid"))
        .unionByName(accounts_altered)
    )


def run_back_out_changes(spark: SparkSession, folder: str) -> DataFrame:
    return back_out_changes(spark, folder)
