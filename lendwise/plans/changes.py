"""Applying change feeds to tables: upserts, change reports and releasing the items
of returned loans.

Per key the change with the highest ``seq`` wins, whatever its op or how late it
arrived; replays (same ``seq``) are exact copies. Nothing here depends on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.merge import latest_changes, merge_changes
from lendwise.schema import LOAN_VALUE_COLUMNS, PAYMENT_VALUE_COLUMNS, SCHEMAS
from lendwise.sources.tables import Tables, write_table
from lendwise.sources.workspace import run_folder


def merge_loan_changes(loans: DataFrame, loan_changes: DataFrame) -> DataFrame:
    """Loans after upserting the whole feed: one row per loan id in either table."""
    merged = merge_changes(loans, loan_changes, "loan_id", LOAN_VALUE_COLUMNS)
    return merged.select(*SCHEMAS["loans"].fieldNames())


def merge_payment_changes(payment: DataFrame, payment_changes: DataFrame) -> DataFrame:
    """Payments after upserting the whole feed: one row per payment id in either table."""
    merged = merge_changes(payment, payment_changes, "payment_id", PAYMENT_VALUE_COLUMNS)
    return merged.select(*SCHEMAS["payment"].fieldNames())


def change_set(loans: DataFrame, loan_changes: DataFrame) -> DataFrame:
    """Per loan touched by the feed: the winning op, the stored values before, the
    values after, and the names of the value columns whose value actually changed
    (null-safe, in table column order)."""
    values = LOAN_VALUE_COLUMNS
    touched = loans.join(loan_changes.select("loan_id"), "loan_id", "left_semi")
    stored = touched.select("loan_id", F.struct(*values).alias("before"), F.lit(None).alias("after"))
    changed = loan_changes.select(
        "loan_id",
        F.lit(None).alias("before"),
        F.struct(F.col("seq"), F.col("op"), *values).alias("after"),
    )
    both = stored.unionByName(changed, allowMissingColumns=False)
    per_loan = both.groupBy("loan_id").agg(F.max("before").alias("before"), F.max("after").alias("win"))
    after = F.struct(*[F.col(f"win.{v}").alias(v) for v in values])
    diff = F.array_compact(
        F.array(*[F.when(~F.col(f"before.{v}").eqNullSafe(F.col(f"win.{v}")), F.lit(v)) for v in values])
    )
    return per_loan.select(
        "loan_id",
        F.col("win.op").alias("op"),
        "before",
        after.alias("after"),
        diff.alias("changed_columns"),
    )


def returned_item_ids(loan_changes: DataFrame) -> DataFrame:
    """Item ids of loans whose latest change is an update that sets an end date."""
    winners = latest_changes(loan_changes, "loan_id", ["item_id", "loan_end"])
    return (
        winners.filter((F.col("op") == "update") & F.col("loan_end").isNotNull())
        .select("item_id")
        .distinct()
    )


def release_returned_items(items: DataFrame, loan_changes: DataFrame) -> DataFrame:
    """Catalogue items with ``current_status`` set to Available for the items of
    returned loans (the loan's item, never the item whose id equals the loan id);
    other items keep their stored status."""
    released = returned_item_ids(loan_changes).withColumn("released", F.lit(True))
    return items.join(released, "item_id", "left").withColumn(
        "current_status",
        F.when(F.col("released"), F.lit("Available")).otherwise(F.col("current_status")),
    ).drop("released")


def run_merge_loan_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the merged loans table and returns it."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "merge_loan_changes")
    return write_table(merge_loan_changes(t.loans, t.loan_changes), out, "loans")


def run_merge_payment_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the merged payment table and returns it."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "merge_payment_changes")
    return write_table(merge_payment_changes(t.payment, t.payment_changes), out, "payment")


def run_change_set(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return change_set(t.loans, t.loan_changes)


def run_release_returned_items(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the updated catalogue and returns item id, title and status."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "release_returned_items")
    updated = write_table(release_returned_items(t.catalogue_item, t.loan_changes), out, "catalogue_item")
    return updated.select("item_id", "title", "current_status")
