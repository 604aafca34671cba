"""Data protection: publishing loan figures that single nobody out, and forgetting who
borrowed what long ago."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.money import DEFAULT_RATE, recalculated_fee
from lendwise.operators.dedup import distinct_loans
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import Tables, write_table
from lendwise.sources.workspace import materialize, run_folder

DEFAULT_LIMIT = dt.date(2023, 11, 20)


def loan_figures(loans, members, addresses, items, item_types, k: int = 10) -> DataFrame:
    """Loans and distinct borrowers by year, item type, decade of birth and state.

    A group with fewer than ``k`` borrowers is not published. Its loans lose their state and
    are grouped again, then their decade of birth; what is still too small is withheld.
    """
    people = members.join(addresses.select("address_id", "state"), "address_id").select(
        "member_id", (F.floor(F.year("date_of_birth") / 10) * 10).cast("int").alias("birth_decade"), F.btrim("state").alias("state")
    )
    catalogue = items.select("item_id", "type_id").join(item_types, "type_id").select("item_id", "item_type")
    started = distinct_loans(loans.select("loan_id", "member_id", "item_id", "loan_start"))
    # Loans shrink to one row per member, year and type before they meet the members.
    per_member = (
        started.join(catalogue, "item_id")
        .groupBy(F.year("loan_start").alias("year"), "item_type", "member_id")
        .agg(F.count(F.lit(1)).alias("loans"))
        .join(people, "member_id")
    )
    # A member has one state and one decade of birth, so borrowers of joined groups add up.
    totals = [F.sum("loans").alias("loans"), F.sum("members").alias("members")]
    by_state = per_member.withColumn("members", F.lit(1)).groupBy("year", "item_type", "birth_decade", "state").agg(*totals)
    too_few = F.col("members") < k
    by_decade = by_state.filter(too_few).groupBy("year", "item_type", "birth_decade").agg(*totals)
    by_type = by_decade.filter(too_few).groupBy("year", "item_type").agg(*totals)
    groups = by_state.unionByName(by_decade, allowMissingColumns=True).unionByName(by_type, allowMissingColumns=True)
    return groups.filter(~too_few).select("year", "item_type", "birth_decade", "state", "loans", "members")


def run_publish_loan_figures(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    t = Tables(spark, folder)
    return loan_figures(t.loans, t.members, t.member_address, t.catalogue_item, t.item_type, k)


def purge_personal_data(
    spark: SparkSession, folder: str, limit: dt.date = DEFAULT_LIMIT, rate=DEFAULT_RATE, out: str | None = None
) -> DataFrame:
    """Forget who borrowed what before ``limit``, and erase members who left before it.

    Loans that ended before ``limit`` without a fee stay as loans of nobody, so loan counts,
    fines and debts do not change. Archived members who left before ``limit`` are erased, with
    their address unless someone else lives there. Writes ``loans``, ``member_exit`` and
    ``member_address``. Returns one row per member concerned.
    """
    t = Tables(spark, folder)
    out = out or run_folder(spark, "purge_personal_data")
    forgotten = F.coalesce((F.col("loan_end") < F.lit(limit)) & (recalculated_fee(rate) == 0), F.lit(False))
    loans = distinct_loans(t.loans)
    detached = (
        loans.filter(forgotten & F.col("member_id").isNotNull()).groupBy("member_id").agg(F.count(F.lit(1)).alias("loans_detached"))
    )
    write_table(loans.withColumn("member_id", F.when(~forgotten, F.col("member_id"))), out, "loans")

    left_long_ago = F.coalesce(F.col("end_date") < F.lit(limit), F.lit(False))
    remaining = write_table(t.member_exit.filter(~left_long_ago), out, "member_exit")
    erased = t.member_exit.filter(left_long_ago).select("member_id", "address_id")
    in_use = t.members.select("address_id").unionByName(remaining.select("address_id"))
    unused = erased.select("address_id").distinct().join(in_use, "address_id", "left_anti")
    gone = t.member_address.select("address_id").join(unused, "address_id", "left_semi").withColumn("address_erased", F.lit(True))
    write_table(t.member_address.join(unused, "address_id", "left_anti").select(*SCHEMAS["member_address"].fieldNames()), out, "member_address")

    exits = erased.join(gone, "address_id", "left").groupBy("member_id").agg(F.max(F.coalesce("address_erased", F.lit(False))).alias("address_erased"))
    concerned = detached.join(exits.withColumn("exit_erased", F.lit(True)), "member_id", "full").select(
        "member_id",
        F.coalesce("loans_detached", F.lit(0)).cast("long").alias("loans_detached"),
        F.coalesce("exit_erased", F.lit(False)).alias("exit_erased"),
        F.coalesce("address_erased", F.lit(False)).alias("address_erased"),
    )
    return materialize(concerned, f"{out}/concerned")


def run_purge_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return purge_personal_data(spark, folder)
