"""Structured Streaming jobs over the loan and payment change feeds.

Every job consumes its feed with the file source and ``foreachBatch``. A micro-batch
is first reduced to the winning change per key and logged (see
:mod:`lendwise.streaming.feeds`); then the job refreshes what the batch touched:
the touched rows themselves, and derived values of the members or items those rows
belonged to before and after the batch. Sums per member or item move by the difference
between the touched rows after and before the batch, so a member with a third of all
loans costs no more than others. Differences are stored per batch, so a replayed, late or
corrected change is not counted twice. Fees are summed per member and end date, so a later
``as_of`` goes on with the stored sums.

No watermark is used: payment totals and loan fees have no time bound, and a
watermark would silently drop late money. The final state of each job is the
stored table with the whole log applied; it equals the batch merge of the whole
feed for any split into micro-batches and after a stop and restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.clock import DEFAULT_AS_OF, date_before
from lendwise.functions.money import DEFAULT_RATE, money, recalculated_fee
from lendwise.operators.dealing import tasks_for
from lendwise.plans.ledger import account_values, fee_totals, payment_totals
from lendwise.schema import LOAN_VALUE_COLUMNS, MONEY, PAYMENT_VALUE_COLUMNS, SCHEMAS
from lendwise.sources.tables import Tables
from lendwise.sources.workspace import run_folder
from lendwise.streaming.feeds import ChangeLog, RunningSums, batch_folder, feed_stream, run_to_end

LOAN_COLUMNS = SCHEMAS["loans"].fieldNames()
PAYMENT_COLUMNS = SCHEMAS["payment"].fieldNames()


def loan_log(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(spark, root, "loan_changes", "loan_id", LOAN_VALUE_COLUMNS)


def payment_log(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(spark, root, "payment_changes", "payment_id", PAYMENT_VALUE_COLUMNS)


def _with_fee(loans: DataFrame, rate) -> DataFrame:
    return loans.withColumn("overdue_fee", recalculated_fee(rate))


def _fee_amounts(loans: DataFrame, rate) -> DataFrame:
    """``member_id, day, amount``: each loan's fee on the day it ended, 0 for open loans."""
    fee = F.when(F.col("loan_end").isNotNull(), recalculated_fee(rate)).otherwise(F.lit(0))
    return loans.select("member_id", F.col("loan_end").alias("day"), money(fee).alias("amount"))


def _paid_amounts(payment: DataFrame) -> DataFrame:
    return payment.select("member_id", F.col("amount_paid").alias("amount"))


def _open_amounts(loans: DataFrame) -> DataFrame:
    """``item_id, amount``: 1 for each open loan, else 0."""
    return loans.select("item_id", F.col("loan_end").isNull().cast("long").alias("amount"))


def _fee_sums(spark: SparkSession, out: str, rate) -> RunningSums:
    return RunningSums(spark, f"{out}/fee_sums/rate-{rate}", "member_id", MONEY, by_day=True)


def _ids(*frames: DataFrame, column: str) -> DataFrame:
    out = frames[0].select(column)
    for df in frames[1:]:
        out = out.unionByName(df.select(column))
    return out.filter(F.col(column).isNotNull()).distinct()


def _write(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def _item_status(items: DataFrame, log: ChangeLog, touched: DataFrame, batch_id: int) -> DataFrame:
    """Current status of the ``touched`` items: available if a loan of theirs was returned
    and not reopened since, else as stored. All logged changes count, however they were batched."""
    logged = log.entries(batch_id)
    loans = logged.join(touched, "item_id", "left_semi").select("loan_id").distinct()
    latest = log.winners(logged.join(loans, "loan_id", "left_semi"))
    returned = latest.filter((F.col("op") == "update") & F.col("loan_end").isNotNull())
    released = returned.select("item_id", F.lit("Available").alias("released")).distinct()
    return items.join(touched, "item_id", "left_semi").join(released, "item_id", "left").select(
        "item_id", F.coalesce("released", "current_status").alias("current_status")
    )


def stream_loan_changes(
    spark: SparkSession,
    loans: DataFrame,
    items: DataFrame,
    fine: DataFrame,
    feed: str,
    out: str,
    checkpoint: str | None = None,
    rate=DEFAULT_RATE,
    as_of=DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep loan fees current from the loan feed, releasing returned items and
    refreshing the fine totals of touched members, batch by batch.

    Per batch it writes, under ``out``: the touched loans with their fees
    (``loans/``), the status of their items (``item_status/``) and the refreshed
    totals of touched members' accounts (``fine_totals/``). Returns the merged loans
    with fees once the available feed is consumed.
    """
    base = loans
    log = loan_log(spark, f"{out}/log")
    sums = _fee_sums(spark, out, rate)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        before, after = log.states(base, batch_id)
        _write(_with_fee(after, rate).select(*LOAN_COLUMNS), f"{out}/loans", batch_id)
        _write(_item_status(items, log, _ids(before, after, column="item_id"), batch_id), f"{out}/item_status", batch_id)
        totals = sums.update(
            batch_id,
            lambda: _fee_amounts(log.merged(base, before_batch=batch_id), rate),
            gained=_fee_amounts(after, rate),
            lost=_fee_amounts(before, rate),
            counted=date_before("day", as_of),
            tasks=tasks_for(base),
        )
        refreshed = fine.join(totals, "member_id").select("fine_id", "member_id", F.col("amount").alias("total_fine"))
        _write(refreshed, f"{out}/fine_totals", batch_id)

    run_to_end(feed_stream(spark, feed, "loan_changes", max_files_per_trigger), handle, checkpoint or f"{out}/checkpoint")
    return _with_fee(log.merged(base), rate).select(*LOAN_COLUMNS)


def stream_payments(
    spark: SparkSession,
    payment: DataFrame,
    fine: DataFrame,
    feed: str,
    out: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each account's amount paid and outstanding debt current from the payment
    feed. A correction replaces the earlier amount, never adds to it.

    Per batch it writes the touched payments (``payment/``) and the refreshed
    accounts of touched members (``fine_account/``). Returns every account.
    """
    log = payment_log(spark, f"{out}/log")
    sums = RunningSums(spark, f"{out}/paid_sums", "member_id", MONEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        before, after = log.states(payment, batch_id)
        _write(after.select(*PAYMENT_COLUMNS), f"{out}/payment", batch_id)
        paid = sums.update(
            batch_id,
            lambda: _paid_amounts(log.merged(payment, before_batch=batch_id)),
            gained=_paid_amounts(after),
            lost=_paid_amounts(before),
        ).withColumnRenamed("amount", "amount_paid")
        accounts = account_values(fine.join(paid, "member_id", "left_semi"), None, paid, stored_total=True)
        _write(accounts, f"{out}/fine_account", batch_id)

    run_to_end(feed_stream(spark, feed, "payment_changes", max_files_per_trigger), handle, checkpoint or f"{out}/checkpoint")
    return account_values(fine, None, payment_totals(log.merged(payment)), stored_total=True)


def _new_loans(log: ChangeLog, changes: DataFrame) -> DataFrame:
    """``loan_start, amount``: 1 for each loan that any of the changes inserted."""
    return log.winners(changes).filter("inserted").select("loan_start", F.lit(1).cast("long").alias("amount"))


def stream_daily_checkouts(
    spark: SparkSession, feed: str, out: str, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of new loans per start day from the loan feed.

    New loans are loan ids with at least one insert; a loan's day is the start of its
    highest-seq row. A batch may bring new loans or move earlier ones to another day. It looks
    up what was logged of its own loans only, adds the difference to the days' counts, and
    writes the days that it touched (``daily/``). Returns the count of every day with new loans.
    """
    log = ChangeLog(spark, f"{out}/log", "loan_changes", "loan_id", ["loan_start"])
    sums = RunningSums(spark, f"{out}/day_sums", "loan_start", T.LongType(), T.DateType())

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        before, after = log.touched(batch_id)
        counts = sums.update(
            batch_id,
            lambda: _new_loans(log, log.batches.before(batch_id)),
            gained=_new_loans(log, after),
            lost=_new_loans(log, before),
        )
        _write(counts.withColumnRenamed("amount", "new_loans"), f"{out}/daily", batch_id)

    run_to_end(feed_stream(spark, feed, "loan_changes", max_files_per_trigger), handle, checkpoint or f"{out}/checkpoint")
    return _new_loans(log, log.entries()).groupBy("loan_start").agg(F.sum("amount").alias("new_loans"))


def _open_counts(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("loan_end").isNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("open_loans"))


def stream_item_availability(
    spark: SparkSession,
    loans: DataFrame,
    items: DataFrame,
    feed: str,
    out: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep item availability current: an item is out while any of its merged loans
    is open. Per batch the items of touched loans (before and after) are recounted
    and written (``item_open/``). Returns every catalogue item."""
    base = loans
    log = loan_log(spark, f"{out}/log")
    sums = RunningSums(spark, f"{out}/open_sums", "item_id", T.LongType())

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.append(batch, batch_id)
        before, after = log.states(base, batch_id)
        refreshed = sums.update(
            batch_id,
            lambda: _open_amounts(log.merged(base, before_batch=batch_id)),
            gained=_open_amounts(after),
            lost=_open_amounts(before),
        ).withColumnRenamed("amount", "open_loans")
        _write(refreshed.withColumn("available", F.col("open_loans") == 0), f"{out}/item_open", batch_id)

    run_to_end(feed_stream(spark, feed, "loan_changes", max_files_per_trigger), handle, checkpoint or f"{out}/checkpoint")
    counts = _open_counts(log.merged(base))
    return items.select("item_id").join(counts, "item_id", "left").select(
        "item_id",
        F.coalesce("open_loans", F.lit(0)).cast("long").alias("open_loans"),
        (F.coalesce("open_loans", F.lit(0)) == 0).alias("available"),
    )


def member_balances(loans: DataFrame, payment: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per member id in ``loans`` or ``payment``: fees of loans ended before ``as_of``,
    total paid and balance (absent parts are 0). ``loans`` carry their fees."""
    members = _ids(loans, payment, column="member_id")
    joined = members.join(fee_totals(loans, as_of), "member_id", "left").join(payment_totals(payment), "member_id", "left")
    return joined.select(
        "member_id",
        money(F.coalesce("total_fine", F.lit(0))).alias("total_fine"),
        money(F.coalesce("amount_paid", F.lit(0))).alias("amount_paid"),
    ).withColumn("balance", money(F.col("total_fine") - F.col("amount_paid")))


def stream_member_balances(
    spark: SparkSession,
    loans: DataFrame,
    payment: DataFrame,
    loan_feed: str,
    payment_feed: str,
    out: str,
    checkpoint: str | None = None,
    as_of=DEFAULT_AS_OF,
    rate=DEFAULT_RATE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep every member's fees, payments and balance current from both feeds in one
    streaming query (the two file sources are unioned, so one checkpoint covers both).
    Per batch the balances of touched members are written (``balances/``)."""
    base_loans = loans
    loans_log = loan_log(spark, f"{out}/loan_log")
    pay_log = payment_log(spark, f"{out}/payment_log")
    fee_sums = _fee_sums(spark, out, rate)
    paid_sums = RunningSums(spark, f"{out}/paid_sums", "member_id", MONEY)
    loan_cols = SCHEMAS["loan_changes"].fieldNames()
    pay_cols = SCHEMAS["payment_changes"].fieldNames()
    loan_type = SCHEMAS["loan_changes"].simpleString()
    pay_type = SCHEMAS["payment_changes"].simpleString()
    loan_stream = feed_stream(spark, loan_feed, "loan_changes", max_files_per_trigger).select(
        F.lit("loan").alias("feed"), F.struct(*loan_cols).alias("loan"), F.lit(None).cast(pay_type).alias("payment")
    )
    pay_stream = feed_stream(spark, payment_feed, "payment_changes", max_files_per_trigger).select(
        F.lit("payment").alias("feed"), F.lit(None).cast(loan_type).alias("loan"), F.struct(*pay_cols).alias("payment")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        loans_log.append(batch.filter(F.col("feed") == "loan").select("loan.*"), batch_id)
        pay_log.append(batch.filter(F.col("feed") == "payment").select("payment.*"), batch_id)
        fees_before, fees_after = (_fee_amounts(loans, rate) for loans in loans_log.states(base_loans, batch_id))
        paid_before, paid_after = map(_paid_amounts, pay_log.states(payment, batch_id))
        # A member touched in one feed needs both sums, so each also takes the other's members, at no amount.
        members = _ids(fees_after, fees_before, paid_after, paid_before, column="member_id").withColumn("amount", money(F.lit(0)))
        fees = fee_sums.update(
            batch_id,
            lambda: _fee_amounts(loans_log.merged(base_loans, before_batch=batch_id), rate),
            gained=fees_after.unionByName(members, allowMissingColumns=True),
            lost=fees_before,
            counted=date_before("day", as_of),
        )
        paid = paid_sums.update(
            batch_id,
            lambda: _paid_amounts(pay_log.merged(payment, before_batch=batch_id)),
            gained=paid_after.unionByName(members),
            lost=paid_before,
        )
        balances = fees.withColumnRenamed("amount", "total_fine").join(paid.withColumnRenamed("amount", "amount_paid"), "member_id")
        balances = balances.withColumn("balance", money(F.col("total_fine") - F.col("amount_paid")))
        _write(balances, f"{out}/balances", batch_id)

    run_to_end(loan_stream.unionByName(pay_stream), handle, checkpoint or f"{out}/checkpoint")
    return member_balances(_with_fee(loans_log.merged(base_loans), rate), pay_log.merged(payment), as_of)


def _feed(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}*.parquet"


def run_stream_loan_changes(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    out = out or run_folder(spark, "stream_loan_changes")
    return stream_loan_changes(
        spark, t.loans, t.catalogue_item, t.fine_account, _feed(folder, "loan_changes"), out,
        max_files_per_trigger=max_files_per_trigger,
    )


def run_stream_payments(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    out = out or run_folder(spark, "stream_payments")
    return stream_payments(
        spark, t.payment, t.fine_account, _feed(folder, "payment_changes"), out, max_files_per_trigger=max_files_per_trigger
    )


def run_stream_daily_checkouts(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_daily_checkouts")
    return stream_daily_checkouts(spark, _feed(folder, "loan_changes"), out, max_files_per_trigger=max_files_per_trigger)


def run_stream_item_availability(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    out = out or run_folder(spark, "stream_item_availability")
    return stream_item_availability(
        spark, t.loans, t.catalogue_item, _feed(folder, "loan_changes"), out, max_files_per_trigger=max_files_per_trigger
    )


def run_stream_member_balances(spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    t = Tables(spark, folder)
    out = out or run_folder(spark, "stream_member_balances")
    return stream_member_balances(
        spark, t.loans, t.payment, _feed(folder, "loan_changes"), _feed(folder, "payment_changes"), out,
        max_files_per_trigger=max_files_per_trigger,
    )
