"""Folding member records that share a user name into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.clock import DEFAULT_AS_OF, as_of_date
from lendwise.functions.text import folded
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import Tables, write_table
from lendwise.sources.workspace import materialize, run_folder


def repeated_members(members: DataFrame) -> DataFrame:
    """``(member_id, survivor)`` of the members whose user name, ignoring case and trailing
    blanks, a record with a smaller id has too."""
    named = members.select("member_id", folded("user_name").alias("name")).filter(F.col("name").isNotNull())
    first = named.groupBy("name").agg(F.min("member_id").alias("survivor"))
    return named.join(first, "name").filter(F.col("member_id") > F.col("survivor")).select("member_id", "survivor").distinct()


def name_survivor(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with the ids of merged records replaced by those of their survivors."""
    return rows.join(merged, "member_id", "left").withColumn("member_id", F.coalesce("survivor", "member_id")).select(*rows.columns)


def run_merge_duplicate_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Keep the smallest id of each user name and archive the other records.

    Writes members, the member archive, and loans, payments, fine accounts and items that
    name the survivor; of a survivor's accounts the oldest stays. Returns, per survivor, the
    merged ids and what names it now.
    """
    t = Tables(spark, folder)
    out = out or run_folder(spark, "merge_duplicate_members")
    members = t.members.distinct()
    merged = materialize(repeated_members(members), f"{out}/merged")
    survivors = merged.select(F.col("survivor").alias("member_id")).distinct()

    archived = members.join(merged, "member_id", "left_semi").withColumn("end_date", F.lit(as_of_date(as_of)))
    write_table(t.member_exit.unionByName(archived.select(*SCHEMAS["member_exit"].fieldNames())), out, "member_exit")
    write_table(members.join(merged, "member_id", "left_anti"), out, "members")
    loans = write_table(name_survivor(t.loans, merged), out, "loans")
    payment = write_table(name_survivor(t.payment, merged), out, "payment")
    items = write_table(name_survivor(t.catalogue_item, merged), out, "catalogue_item")

    accounts = name_survivor(t.fine_account, merged)
    oldest = accounts.join(survivors, "member_id", "left_semi").groupBy("member_id").agg(F.min("fine_id").alias("fine_id"))
    oldest = materialize(oldest, f"{out}/kept_accounts")
    others = accounts.join(survivors, "member_id", "left_anti")
    write_table(others.unionByName(accounts.join(oldest, ["member_id", "fine_id"], "left_semi")), out, "fine_account")

    report = merged.groupBy(F.col("survivor").alias("member_id")).agg(F.sort_array(F.collect_list("member_id")).alias("merged_ids"))
    for rows, key, name in ((loans, "loan_id", "loans"), (payment, "payment_id", "payments"), (items, "item_id", "items")):
        naming = rows.select("member_id", key).join(survivors, "member_id", "left_semi").distinct()
        report = report.join(naming.groupBy("member_id").agg(F.count(F.lit(1)).alias(name)), "member_id", "left")
    return report.join(oldest, "member_id", "left").select(
        "member_id", "merged_ids", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loans", "payments", "items")], "fine_id"
    )
