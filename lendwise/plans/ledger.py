"""The fines ledger: loan fees, then each account's total fines, total paid and
outstanding debt, always in that order.

The order matters: totals are sums of fees, and debt is total minus paid, so the
job recalculates fees first, writes them, and computes the accounts from the
written loans. Per-member sums are partial aggregations (a hot member contributes
one partial row per task), joined to the accounts by member id. A member with two
accounts gets the same values on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.clock import DEFAULT_AS_OF, date_before
from lendwise.functions.money import DEFAULT_RATE, money, recalculated_fee, sum_money
from lendwise.operators.dealing import deal, tasks_for
from lendwise.operators.dedup import distinct_loans
from lendwise.operators.ids import assign_ids, max_id
from lendwise.operators.merge import latest_changes
from lendwise.operators.ranking import top_k
from lendwise.plans.changes import merge_loan_changes, merge_payment_changes
from lendwise.sources.tables import Tables, write_table
from lendwise.sources.workspace import materialize, run_folder

ACCOUNT_COLUMNS = ["fine_id", "member_id", "total_fine", "amount_paid", "outstanding_debt"]


def priced_loans(loans: DataFrame, rate=DEFAULT_RATE) -> DataFrame:
    """Loans once per id with ``overdue_fee`` recalculated under the fee rule."""
    return distinct_loans(loans).withColumn("overdue_fee", recalculated_fee(rate))


def fee_totals(loans: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per member: the sum of ``overdue_fee`` of loans that ended before ``as_of``.

    ``loans`` must hold one row per loan id.
    """
    return (
        loans.filter(date_before("loan_end", as_of))
        .groupBy("member_id")
        .agg(sum_money("overdue_fee").alias("total_fine"))
    )


def payment_totals(payment: DataFrame) -> DataFrame:
    """Per member: everything ever paid, zero and negative amounts included."""
    return payment.groupBy("member_id").agg(sum_money("amount_paid").alias("amount_paid"))


def _zero_money(c: str):
    return money(F.coalesce(F.col(c), F.lit(0)))


def account_values(fine: DataFrame, fees: DataFrame | None, paid: DataFrame | None, stored_total: bool = False) -> DataFrame:
    """Fine accounts with totals joined from per-member sums (0 where none)."""
    accounts = fine.select("fine_id", "member_id", *(["total_fine"] if stored_total else []))
    if fees is not None:
        accounts = accounts.join(fees, "member_id", "left")
    if paid is not None:
        accounts = accounts.join(paid, "member_id", "left")
    return accounts.select(
        "fine_id",
        "member_id",
        _zero_money("total_fine").alias("total_fine"),
        _zero_money("amount_paid").alias("amount_paid"),
        money(F.coalesce(F.col("total_fine"), F.lit(0)) - F.coalesce(F.col("amount_paid"), F.lit(0))).alias(
            "outstanding_debt"
        ),
    )


def ledger_from_priced(priced: DataFrame, payment: DataFrame, fine: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Account values from loans that already carry their recalculated fee."""
    return account_values(fine, fee_totals(priced, as_of), payment_totals(payment))


def fine_ledger(loans, payment, fine, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    """Every fine account's total fines, total paid and debt after recalculating fees."""
    return ledger_from_priced(priced_loans(loans, rate), payment, fine, as_of)


def total_fines(fine, loans, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account: the sum of stored fees of the member's loans ended before ``as_of``."""
    fees = fee_totals(distinct_loans(loans.select("loan_id", "member_id", "loan_end", "overdue_fee")), as_of)
    return fine.select("fine_id", "member_id").join(fees, "member_id", "left").select(
        "fine_id", "member_id", _zero_money("total_fine").alias("total_fine")
    )


def total_payments(fine, payment) -> DataFrame:
    """Per account: the total the member has ever paid."""
    return fine.select("fine_id", "member_id").join(payment_totals(payment), "member_id", "left").select(
        "fine_id", "member_id", _zero_money("amount_paid").alias("amount_paid")
    )


def outstanding_debt(fine, payment) -> DataFrame:
    """Per account: the stored total fine minus everything the member has paid."""
    return account_values(fine, None, payment_totals(payment), stored_total=True)


def missing_accounts(members, fine, loans, payment, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    """Current members with no account who owe a fee or have paid, with their totals
    (no ids yet)."""
    ended = priced_loans(loans.select("loan_id", "member_id", "loan_start", "loan_due", "loan_end", "overdue_fee"), rate)
    ended = ended.filter(date_before("loan_end", as_of))
    fees = ended.groupBy("member_id").agg(
        sum_money("overdue_fee").alias("total_fine"),
        F.max((F.col("overdue_fee") > 0).cast("int")).alias("has_fee"),
    )
    paid = payment.groupBy("member_id").agg(sum_money("amount_paid").alias("amount_paid"), F.count(F.lit(1)).alias("payments"))
    candidates = members.select("member_id").join(fine.select("member_id"), "member_id", "left_anti")
    return (
        candidates.join(fees, "member_id", "left")
        .join(paid, "member_id", "left")
        .filter((F.col("has_fee") == 1) | (F.col("payments") > 0))
        .select(
            "member_id",
            _zero_money("total_fine").alias("total_fine"),
            _zero_money("amount_paid").alias("amount_paid"),
        )
        .withColumn("outstanding_debt", money(F.col("total_fine") - F.col("amount_paid")))
    )


def debtors_ranked(ledger: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` members owing most, one row per member, ties by smaller member id."""
    owing = (
        ledger.select("member_id", "total_fine", "amount_paid", "outstanding_debt")
        .dropDuplicates(["member_id"])
        .filter(F.col("outstanding_debt") > 0)
    )
    ranked = top_k(owing, k, [F.col("outstanding_debt").desc(), F.col("member_id").asc()])
    return ranked.select("rank", "member_id", "total_fine", "amount_paid", "outstanding_debt")


def touched_members(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Member ids before and after each winning change of a feed (distinct)."""
    tasks = tasks_for(base, changes)
    winners = latest_changes(changes, key, ["member_id"], tasks)
    after = winners.select("member_id")
    before = deal(base.select(key, "member_id"), key, tasks).join(winners.select(key), key, "left_semi").select("member_id")
    return after.unionByName(before).filter(F.col("member_id").isNotNull()).distinct()


def refresh_accounts(fine, merged_loans, merged_payment, touched, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    """Accounts of ``touched`` members get fresh ledger values; others keep theirs.
    ``merged_loans`` must hold one row per loan id. Loans and payments are summed up before they
    meet the accounts, so only one row per member and task is shuffled."""
    fine_t = fine.join(touched, "member_id", "left_semi")
    priced = merged_loans.withColumn("overdue_fee", recalculated_fee(rate))
    fresh = ledger_from_priced(priced, merged_payment, fine_t, as_of).select(
        "fine_id",
        F.col("total_fine").alias("new_total"),
        F.col("amount_paid").alias("new_paid"),
        F.col("outstanding_debt").alias("new_debt"),
        F.lit(True).alias("refreshed"),
    )
    hit = F.col("refreshed").isNotNull()
    return fine.join(fresh, "fine_id", "left").select(
        "fine_id",
        "member_id",
        F.when(hit, F.col("new_total")).otherwise(money("total_fine")).alias("total_fine"),
        F.when(hit, F.col("new_paid")).otherwise(money("amount_paid")).alias("amount_paid"),
        F.when(hit, F.col("new_debt")).otherwise(money("outstanding_debt")).alias("outstanding_debt"),
    )


def run_fine_ledger(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE, out: str | None = None
) -> DataFrame:
    """Batch ledger job: writes loans with recalculated fees, then the refreshed accounts
    computed from the written loans, and returns the accounts."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "fine_ledger")
    loans = write_table(priced_loans(t.loans, rate), out, "loans")
    accounts = ledger_from_priced(loans, t.payment, t.fine_account, as_of)
    return write_table(accounts, out, "fine_account")


def run_total_fines(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return total_fines(t.fine_account, t.loans, as_of)


def run_total_payments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return total_payments(t.fine_account, t.payment)


def run_outstanding_debt(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return outstanding_debt(t.fine_account, t.payment)


def run_open_missing_accounts(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE, out: str | None = None
) -> DataFrame:
    """Opens accounts for members who owe or have paid but have none, numbered after
    the highest existing ``fine_id`` in member order, and appends them to a copy of
    ``fine_account``. Returns the new accounts."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "open_missing_accounts")
    fine = t.fine_account
    start = max_id((fine, "fine_id"))
    new = assign_ids(missing_accounts(t.members, fine, t.loans, t.payment, as_of, rate), "member_id", "fine_id", start, out)
    new = materialize(new.select(*ACCOUNT_COLUMNS), f"{out}/new_accounts")
    write_table(fine.select(*ACCOUNT_COLUMNS).unionByName(new), out, "fine_account")
    return new


def run_debtors_ranked(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    t = Tables(spark, folder)
    return debtors_ranked(fine_ledger(t.loans, t.payment, t.fine_account, as_of, rate))


def run_incremental_fine_refresh(
    spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE, out: str | None = None
) -> DataFrame:
    """Nightly job: merge both change feeds, write the merged loans and payments, and
    refresh only the accounts of members the winning changes touch (before and after)."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "incremental_fine_refresh")
    loans_m = write_table(merge_loan_changes(t.loans, t.loan_changes), out, "loans")
    pay_m = write_table(merge_payment_changes(t.payment, t.payment_changes), out, "payment")
    touched = touched_members(t.loans, t.loan_changes, "loan_id").unionByName(
        touched_members(t.payment, t.payment_changes, "payment_id")
    ).distinct()
    accounts = refresh_accounts(t.fine_account, loans_m, pay_m, touched, as_of, rate)
    return write_table(accounts, out, "fine_account")
