"""Catalogue and circulation reports.

Each report is a pure function from table DataFrames to a result DataFrame, plus a
``run_*`` entry that reads the tables of a folder. Loans may repeat a row exactly,
so every report that counts or lists loans collapses them to one row per loan id,
after its filters so that pushed-down predicates shrink the shuffle.

Joins carry no hints: the catalogue, members and authors grow with the library,
so Spark picks broadcast only when the measured side is under the broadcast
threshold. Reports that list every loan deal large tables out by the key of each join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.clock import DEFAULT_AS_OF, as_of_date, date_within
from lendwise.functions.money import DEFAULT_RATE, money, rate_literal, recalculated_fee
from lendwise.functions.text import folded, folded_literal, starts_with_pattern
from lendwise.operators.dealing import deal, tasks_for
from lendwise.operators.dedup import distinct_loans, one_per_key
from lendwise.sources.tables import Tables

LOAN_HISTORY_COLUMNS = [
    "loan_id",
    "member_id",
    "first_name",
    "last_name",
    "item_id",
    "title",
    "author_first_name",
    "author_last_name",
    "item_type",
    "published_year",
    "isbn",
    "date_added",
    "loan_start",
    "loan_due",
    "overdue_fee",
]


def item_details(items: DataFrame, authors: DataFrame, item_types: DataFrame) -> DataFrame:
    """Catalogue items with their type name and author names (inner matches only).

    The item's own ``member_id`` is dropped: reports use the loan's member.
    """
    return (
        items.drop("member_id")
        .join(item_types.select("type_id", "item_type"), "type_id")
        .join(authors.select("author_id", "author_first_name", "author_last_name"), "author_id")
    )


def _looked_up(loans: DataFrame, tasks: int, **lookups: DataFrame) -> DataFrame:
    """Loans, each once, joined to each lookup table on the column it is given for (inner matches only).

    Large tables are shuffled for each join, so the table that adds least to a row comes first.
    Each time the loans are dealt out to ``tasks`` tasks, so that a task's share stays the same
    as the library grows; only a member or item with more loans than that makes a larger one.
    Repeats of a loan are exact copies, so they meet where the first join needs them and are
    dropped there, without a shuffle of their own.
    """
    first = next(iter(lookups))
    loans = one_per_key(deal(loans, first, tasks), ["loan_id", first]).join(lookups.pop(first), first)
    for key, lookup in lookups.items():
        loans = deal(loans, key, tasks).join(lookup, key)
    return loans


def _loan_history(loans, members, items, authors, item_types) -> DataFrame:
    # Items get their author and type before they meet the loans: there are far fewer of them.
    found = items.select("item_id", "title", "author_id", "type_id", "published_year", "isbn", "date_added")
    details = (
        found.join(item_types.select("type_id", "item_type"), "type_id")
        .join(authors.select("author_id", "author_first_name", "author_last_name"), "author_id")
        .drop("type_id", "author_id")
    )
    tasks = tasks_for(loans)
    loans = loans.select("loan_id", "member_id", "item_id", "loan_start", "loan_due", "overdue_fee")
    borrowers = members.select("member_id", "first_name", "last_name")
    return _looked_up(loans, tasks, member_id=borrowers, item_id=details).select(*LOAN_HISTORY_COLUMNS)


def loan_history(loans, members, items, authors, item_types) -> DataFrame:
    """Every loan with borrower names, item, author and type, and the stored fee."""
    return _loan_history(loans, members, items, authors, item_types)


def loan_history_with_fees(loans, members, items, authors, item_types, rate=DEFAULT_RATE) -> DataFrame:
    """Who borrowed what, and what the late fee is under the fee rule."""
    priced = loans.withColumn("overdue_fee", recalculated_fee(rate))
    return _loan_history(priced, members, items, authors, item_types)


def title_search(items, item_types, authors, prefix: str | None = "The") -> DataFrame:
    """Items whose title starts with ``prefix`` (case-insensitive, ``%``/``_`` wildcards),
    newest publication first, then by item id."""
    found = item_details(items.filter(starts_with_pattern("title", prefix)), authors, item_types)
    return found.select(
        "item_id",
        "title",
        "published_year",
        "isbn",
        "item_type",
        "author_first_name",
        "author_last_name",
        "current_status",
    ).orderBy(F.col("published_year").desc(), F.col("item_id").asc())


def loans_due_soon(loans, items, as_of=DEFAULT_AS_OF, days: int = 5) -> DataFrame:
    """Loans due between ``as_of`` and ``as_of + days`` whose item is marked on loan.

    The loan's end date is not tested: a returned loan whose item is out again is
    listed, as the desk expects.
    """
    due = distinct_loans(loans.filter(date_within("loan_due", as_of, days)))
    on_loan = items.filter(folded("current_status") == F.lit("loan")).select("item_id", "title", "current_status")
    return due.join(on_loan, "item_id").select(
        "loan_id", "item_id", "member_id", "title", "current_status", "loan_start", "loan_due"
    )


def books_by_author(authors, items) -> DataFrame:
    """Every author with the number of catalogue items credited to them, 0 included."""
    counts = items.groupBy("author_id").agg(F.count(F.lit(1)).alias("item_count"))
    return authors.join(counts, "author_id", "left").select(
        "author_id",
        "author_first_name",
        "author_last_name",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"),
    )


def _date_literal(day) -> F.Column:
    if day is None:
        return F.lit(None).cast("date")
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def total_loans_on(loans, day="2023-04-05") -> DataFrame:
    """One row: the number of distinct loans that started on ``day`` (0 for none or null)."""
    return loans.filter(F.col("loan_start") == _date_literal(day)).agg(
        F.count_distinct("loan_id").cast("long").alias("total_loan")
    )


def loans_per_start_date(loans) -> DataFrame:
    """For every start date with loans, the number of distinct loans started that day."""
    return (
        distinct_loans(loans.select("loan_id", "loan_start"))
        .groupBy("loan_start")
        .agg(F.count(F.lit(1)).alias("total_loan"))
    )


MEMBER_PUBLIC_COLUMNS = [
    "member_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "user_name",
    "email",
    "telephone",
    "address_id",
]


def members_by_first_name(members, name: str | None = "Lika") -> DataFrame:
    """Members whose first name equals ``name`` ignoring case and trailing blanks."""
    return members.filter(folded("first_name") == folded_literal(name)).select(*MEMBER_PUBLIC_COLUMNS)


def loan_with_item(loans, items, loan_id: int = 11) -> DataFrame:
    """One loan with its catalogue item; the item's own member id is ``item_member_id``."""
    loan = distinct_loans(loans.filter(F.col("loan_id") == F.lit(loan_id)))
    item = items.withColumnRenamed("member_id", "item_member_id")
    return loan.join(item, "item_id").select(
        "loan_id",
        "member_id",
        "item_id",
        "loan_start",
        "loan_due",
        "loan_end",
        "overdue_fee",
        "title",
        "author_id",
        "type_id",
        "published_year",
        "isbn",
        "date_added",
        "current_status",
        "item_member_id",
    )


def loan_fee_report(loans, members, items, rate=DEFAULT_RATE) -> DataFrame:
    """Every loan with its recalculated fee, its borrower's contact details and its item."""
    priced = loans.withColumn("overdue_fee", recalculated_fee(rate))
    borrowers = members.select("member_id", "first_name", "last_name", "email", "telephone")
    found = items.select("item_id", "title", "current_status")
    return _looked_up(priced, tasks_for(loans), item_id=found, member_id=borrowers).select(
        "loan_id",
        "member_id",
        "item_id",
        "loan_start",
        "loan_due",
        "loan_end",
        "overdue_fee",
        "first_name",
        "last_name",
        "email",
        "telephone",
        "title",
        "current_status",
    )


def member_fines_report(fine, members) -> DataFrame:
    """Fine accounts with the account holder's details; unknown members are left out."""
    return fine.join(members.select("member_id", "first_name", "last_name", "email", "telephone"), "member_id").select(
        "fine_id",
        "member_id",
        "total_fine",
        "amount_paid",
        "outstanding_debt",
        "first_name",
        "last_name",
        "email",
        "telephone",
    )


def member_payments_report(payment, members) -> DataFrame:
    """Payments with the paying member's details; unknown members are left out."""
    return payment.join(members.select("member_id", "first_name", "last_name", "email"), "member_id").select(
        "payment_id",
        "member_id",
        "payment_date",
        "payment_time",
        "amount_paid",
        "method",
        "first_name",
        "last_name",
        "email",
    )


def published_year_of(items: DataFrame, column: str = "published_year"):
    """The publication value reduced to a year: a date gives its year, an integer
    year passes through unchanged (it is never read as a day count)."""
    dtype = items.schema[column].dataType
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.year(F.col(column)).cast("int")
    return F.col(column).cast("int")


def normalize_published_year(items) -> DataFrame:
    return items.select("item_id", published_year_of(items).alias("published_year"))


def overdue_fees(loans, rate=DEFAULT_RATE) -> DataFrame:
    """Every loan's overdue fee recalculated from its dates (open loans keep theirs)."""
    return distinct_loans(loans).select(
        "loan_id", "loan_start", "loan_due", "loan_end", recalculated_fee(rate).alias("overdue_fee")
    )


def stale_fee_audit(loans, rate=DEFAULT_RATE) -> DataFrame:
    """Loans whose stored fee differs from the fee recalculated from their dates."""
    priced = distinct_loans(loans).select(
        "loan_id", "member_id", money("overdue_fee").alias("stored_fee"), recalculated_fee(rate).alias("recalculated_fee")
    )
    return priced.filter(~F.col("stored_fee").eqNullSafe(F.col("recalculated_fee"))).withColumn(
        "difference", money(F.col("recalculated_fee") - F.col("stored_fee"))
    )


def overdue_open_loans(loans, members, items, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    """Overdue notices: open loans past due at ``as_of``'s date, with the fee accrued."""
    day = as_of_date(as_of)
    late = distinct_loans(
        loans.filter(
            F.col("loan_end").isNull() & (F.col("loan_start") <= F.lit(day)) & (F.col("loan_due") < F.lit(day))
        )
    )
    days_overdue = F.datediff(F.lit(day), F.col("loan_due"))
    return (
        late.join(items.select("item_id", "title"), "item_id", "left")
        .join(members.select("member_id", "email"), "member_id", "left")
        .select(
            "loan_id",
            "member_id",
            "item_id",
            "title",
            "email",
            "loan_due",
            days_overdue.cast("int").alias("days_overdue"),
            money(days_overdue.cast("decimal(10,0)") * rate_literal(rate)).alias("accrued_fee"),
        )
    )


def item_status_reconcile(items, loans) -> DataFrame:
    """Items whose status disagrees with their open loans."""
    open_counts = (
        distinct_loans(loans.filter(F.col("loan_end").isNull()).select("loan_id", "item_id"))
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("open_loans"))
    )
    status = folded("current_status")
    checked = items.select("item_id", "current_status").filter(status.isin("loan", "available"))
    joined = checked.join(open_counts, "item_id", "left").withColumn(
        "open_loans", F.coalesce(F.col("open_loans"), F.lit(0)).cast("long")
    )
    issue = (
        F.when((status == "loan") & (F.col("open_loans") == 0), F.lit("no_open_loan"))
        .when((status == "available") & (F.col("open_loans") > 0), F.lit("available_but_out"))
    )
    return joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())


def run_loan_history_with_fees(spark: SparkSession, folder: str, rate=DEFAULT_RATE) -> DataFrame:
    t = Tables(spark, folder)
    return loan_history_with_fees(t.loans, t.members, t.catalogue_item, t.author, t.item_type, rate)


def run_loan_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loan_history(t.loans, t.members, t.catalogue_item, t.author, t.item_type)


def run_title_search(spark: SparkSession, folder: str, prefix: str | None = "The") -> DataFrame:
    t = Tables(spark, folder)
    return title_search(t.catalogue_item, t.item_type, t.author, prefix)


def run_loans_due_soon(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 5) -> DataFrame:
    t = Tables(spark, folder)
    return loans_due_soon(t.loans, t.catalogue_item, as_of, days)


def run_books_by_author(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return books_by_author(t.author, t.catalogue_item)


def run_total_loans_on(spark: SparkSession, folder: str, day="2023-04-05") -> DataFrame:
    return total_loans_on(Tables(spark, folder).loans, day)


def run_loans_per_start_date(spark: SparkSession, folder: str) -> DataFrame:
    return loans_per_start_date(Tables(spark, folder).loans)


def run_members_by_first_name(spark: SparkSession, folder: str, name: str | None = "Lika") -> DataFrame:
    return members_by_first_name(Tables(spark, folder).members, name)


def run_loan_with_item(spark: SparkSession, folder: str, loan_id: int = 11) -> DataFrame:
    t = Tables(spark, folder)
    return loan_with_item(t.loans, t.catalogue_item, loan_id)


def run_loan_fee_report(spark: SparkSession, folder: str, rate=DEFAULT_RATE) -> DataFrame:
    t = Tables(spark, folder)
    return loan_fee_report(t.loans, t.members, t.catalogue_item, rate)


def run_member_fines_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return member_fines_report(t.fine_account, t.members)


def run_member_payments_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return member_payments_report(t.payment, t.members)


def run_normalize_published_year(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_published_year(Tables(spark, folder).catalogue_item)


def run_overdue_fees(spark: SparkSession, folder: str, rate=DEFAULT_RATE) -> DataFrame:
    return overdue_fees(Tables(spark, folder).loans, rate)


def run_stale_fee_audit(spark: SparkSession, folder: str, rate=DEFAULT_RATE) -> DataFrame:
    return stale_fee_audit(Tables(spark, folder).loans, rate)


def run_overdue_open_loans(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, rate=DEFAULT_RATE) -> DataFrame:
    t = Tables(spark, folder)
    return overdue_open_loans(t.loans, t.members, t.catalogue_item, as_of, rate)


def run_item_status_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return item_status_reconcile(t.catalogue_item, t.loans)
