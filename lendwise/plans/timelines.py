"""Loans over time: their recorded versions, overlapping loans of one item, the number
of items out on each day, and which author a member borrows next.

An institutional member or a popular item may hold a large share of all loans, so no
job here sorts all loans of one member or item in one task. Windows cover the loans of
one member or item on one day; what must look across days works on one summary row per
day, or per pair of days.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.clock import DEFAULT_AS_OF, as_of_date
from lendwise.operators.dealing import gather, tasks_for
from lendwise.operators.dedup import distinct_loans, one_per_key
from lendwise.schema import LOAN_VALUE_COLUMNS
from lendwise.sources.tables import Tables

#: The day number on which a loan without an end date comes back.
NEVER = 2**31 - 1


def loan_versions(loans: DataFrame, loan_changes: DataFrame) -> DataFrame:
    """Every recorded state of every loan, with the span in which it was the latest known.

    The stored loan comes first, then its changes by ``seq``. Repeats and replays count
    once. One shuffle by loan id serves both the removal of repeats and the numbering.
    """
    stored = loans.select(
        "loan_id", F.lit(None).cast("long").alias("seq"), *LOAN_VALUE_COLUMNS, F.lit(None).cast("timestamp").alias("recorded_from")
    )
    changed = loan_changes.select("loan_id", "seq", *LOAN_VALUE_COLUMNS, F.col("ingested_at").alias("recorded_from"))
    recorded, tasks = stored.unionByName(changed), tasks_for(loans, loan_changes)
    states = one_per_key(gather(recorded, "loan_id", tasks), ["loan_id", "seq"])
    order = Window.partitionBy("loan_id").orderBy(F.col("seq").asc_nulls_first())
    return states.select(
        "loan_id",
        F.row_number().over(order).alias("version"),
        "seq",
        *LOAN_VALUE_COLUMNS,
        "recorded_from",
        F.lead("recorded_from").over(order).alias("recorded_to"),
        F.lead(F.lit(False), 1, True).over(order).alias("is_current"),
    )


def _still_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each item and day: the earlier loans still out on that day, and which of them began last.

    Takes rows ``item_id, day, until, loans, last_id`` sorted by item, day and last id, each for
    the loans that went out on ``day`` and came back on ``until``. Days without such earlier loans
    give no row.
    """
    item = day = None
    returns, latest, out = [], [], 0  # a heap of (until, loans), and a stack of (until, last_id)
    for batch in batches:
        found = []
        for row_item, row_day, until, loans, last_id in zip(*(batch[c].tolist() for c in ("item_id", "day", "until", "loans", "last_id"))):
            if row_item != item:
                item, day = row_item, None
                returns, latest, out = [], [], 0
            if row_day != day:
                day = row_day
                while returns and returns[0][0] <= day:
                    out -= heapq.heappop(returns)[1]
                while latest and latest[-1][0] <= day:
                    latest.pop()
                if out:
                    found.append((item, day, out, latest[-1][1]))
            if until > day:
                heapq.heappush(returns, (until, loans))
                latest.append((until, last_id))
                out += loans
        yield pd.DataFrame(found, columns=["item_id", "day", "earlier", "latest_id"])


def overlapping_loans(loans: DataFrame) -> DataFrame:
    """Loans that began while their item was still out on an earlier loan.

    The loans of an item that began and ended on the same days are first summed up in one row.
    An item's rows are then gone through by day, so a popular item costs at most one row per pair
    of days, however many loans it has. Loans of the same day are compared in a window of
    their own, since there the smaller loan id came first.

    Repeated rows are equal in every column, so they meet where an item's loans of a day do.
    """
    tasks, of_day = tasks_for(loans), ["item_id", "loan_start"]
    columns = ["loan_id", "item_id", "member_id", "loan_start"]
    loans = one_per_key(gather(loans.select(*columns, "loan_end"), of_day, tasks), [*of_day, "loan_id"])
    stays_out = F.col("loan_end").isNull() | (F.col("loan_end") > F.col("loan_start"))

    until = F.when(stays_out, F.coalesce(F.unix_date("loan_end"), F.lit(NEVER))).otherwise(F.unix_date("loan_start"))
    spans = (
        loans.filter(F.col("item_id").isNotNull() & F.col("loan_start").isNotNull())
        .groupBy(*of_day, until.alias("until"))
        .agg(F.count(F.lit(1)).alias("loans"), F.max("loan_id").alias("last_id"))
        .select("item_id", F.unix_date("loan_start").alias("day"), "until", "loans", "last_id")
    )
    by_item = gather(spans, "item_id", tasks).sortWithinPartitions("item_id", "day", "last_id")
    earlier = by_item.mapInPandas(_still_out, "item_id long, day int, earlier long, latest_id long").select(
        "item_id", F.date_from_unix_date("day").alias("loan_start"), "earlier", "latest_id"
    )
    same_day = Window.partitionBy(*of_day).orderBy("loan_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        loans.join(earlier, of_day, "left")
        .select(
            *columns,
            (F.coalesce("earlier", F.lit(0)) + F.count(F.when(stays_out, F.lit(1))).over(same_day)).alias("still_out"),
            F.coalesce(F.max(F.when(stays_out, F.col("loan_id"))).over(same_day), "latest_id").alias("previous_loan_id"),
        )
        .filter("still_out > 0")
    )


def items_out_by_day(loans: DataFrame, items: DataFrame, item_types: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans out on each day per item type, from the first loan to ``as_of``.

    Each loan adds one on its first day and takes one off on the day it ends. The running
    sum then goes over one row per type and day, however many loans there are.
    """
    last = F.lit(as_of_date(as_of))
    started = distinct_loans(loans.select("loan_id", "item_id", "loan_start", "loan_end").filter(F.col("loan_start") <= last))
    typed = started.join(items.select("item_id", "type_id"), "item_id").join(item_types.select("type_id", "item_type"), "type_id")
    goes_out = F.col("loan_end").isNull() | (F.col("loan_end") > F.col("loan_start"))
    steps = F.array(
        F.struct(F.col("loan_start").alias("day"), goes_out.cast("long").alias("change")),
        F.when(goes_out & (F.col("loan_end") <= last), F.struct(F.col("loan_end").alias("day"), F.lit(-1).cast("long").alias("change"))),
    )
    changes = (
        typed.select("item_type", F.explode(F.array_compact(steps)).alias("step"))
        .groupBy("item_type", "step.day")
        .agg(F.sum("step.change").alias("change"))
    )
    days = changes.agg(F.min("day").alias("first")).select(F.explode(F.sequence("first", last)).alias("day"))
    every_day = days.join(changes.select("item_type").distinct())  # one row per day and type name
    so_far = Window.partitionBy("item_type").orderBy("day")
    return every_day.join(changes, ["day", "item_type"], "left").select(
        "day", "item_type", F.sum(F.coalesce("change", F.lit(0))).over(so_far).alias("loans_out")
    )


def next_authors(loans: DataFrame, items: DataFrame, authors: DataFrame, k: int = 5) -> DataFrame:
    """For each author, the ``k`` authors whose items most members borrowed right after.

    A member's next loan is either later the same day, found within the loans of that day,
    or the first loan of their next day with loans, found from one summary row per day.
    """
    known = items.select("item_id", "author_id").join(authors.select("author_id"), "author_id", "left_semi")
    borrowed = distinct_loans(loans.select("loan_id", "member_id", "item_id", "loan_start")).join(known, "item_id")
    in_day = Window.partitionBy("member_id", "loan_start").orderBy("loan_id")
    within = borrowed.select("member_id", "author_id", F.lead("author_id").over(in_day).alias("next_author_id"))
    ends = borrowed.groupBy("member_id", "loan_start").agg(
        F.min(F.struct("loan_id", "author_id")).alias("first"), F.max(F.struct("loan_id", "author_id")).alias("last")
    )
    by_day = Window.partitionBy("member_id").orderBy("loan_start")
    across = ends.select(
        "member_id", F.col("last.author_id").alias("author_id"), F.lead("first.author_id").over(by_day).alias("next_author_id")
    )
    moves = within.unionByName(across).filter(F.col("author_id") != F.col("next_author_id")).distinct()
    members = moves.groupBy("author_id", "next_author_id").agg(F.count(F.lit(1)).alias("members"))
    best = Window.partitionBy("author_id").orderBy(F.col("members").desc(), "next_author_id")
    ranked = members.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    names = authors.select(F.col("author_id").alias("next_author_id"), "author_first_name", "author_last_name")
    return ranked.join(names, "next_author_id").select(
        "author_id", "rank", "next_author_id", "author_first_name", "author_last_name", "members"
    )


def run_loan_versions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return loan_versions(t.loans, t.loan_changes)


def run_overlapping_loans(spark: SparkSession, folder: str) -> DataFrame:
    return overlapping_loans(Tables(spark, folder).loans)


def run_items_out_by_day(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return items_out_by_day(t.loans, t.catalogue_item, t.item_type, as_of)


def run_next_authors(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return next_authors(t.loans, t.catalogue_item, t.author)
