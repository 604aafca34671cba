"""Loading tables and new loans under every rule of the library's schema.

A row is written only if its values, its references and its unique texts are in order, and
rejected rows are kept with the reason, so they can be mended and loaded later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.text import folded, id_text
from lendwise.plans.maintenance import accept_in_order
from lendwise.plans.storage import coerced_columns, screen_table
from lendwise.schema import FOREIGN_KEYS, REQUIRED, SCHEMAS, UNIQUE_TEXT, key_column
from lendwise.sources.tables import read_table, write_table
from lendwise.sources.workspace import materialize, run_folder

# Parents before the tables that refer to them.
LOAD_ORDER = ["item_type", "author", "member_address", "members", "member_exit", "catalogue_item", "loans", "fine_account", "payment"]


def _flag_missing_parents(rows: DataFrame, table: str, accepted: dict[str, DataFrame], scratch: str) -> DataFrame:
    """``rows`` with ``_orphan``: true if a reference has no accepted parent row.

    Each reference is first reduced to its distinct values, so a member named by a large
    share of the rows counts once; only the values without a parent return to the rows.
    """
    orphan = F.lit(False)
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child != table:
            continue
        used = rows.select(column).filter(F.col(column).isNotNull()).distinct()
        parents = accepted[parent].select(F.col(parent_column).alias(column))
        missing = materialize(used.join(parents, column, "left_anti"), f"{scratch}/missing_{column}")
        rows = rows.join(missing.withColumn(f"_no_{column}", F.lit(True)), column, "left")
        orphan = orphan | F.col(f"_no_{column}").isNotNull()
    return rows.withColumn("_orphan", orphan)


def repeated_texts(rows: DataFrame, table: str, scratch: str) -> DataFrame:
    """Keys of the rows that repeat a unique text of an accepted row with a smaller key.

    Only rows that share a text with another one have to be decided in order.
    """
    key = key_column(table)
    texts = [F.concat(F.lit(f"{column}:"), folded(column)) for owner, column in UNIQUE_TEXT if owner == table]
    held = rows.select(F.col(key).alias("request_id"), F.explode(F.array_compact(F.array(*texts))).alias("key"))
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    decided = accept_in_order(held.join(shared, "key", "left_semi"), scratch)
    return decided.filter(~F.col("accepted")).select(F.col("request_id").alias(key))


def load_enforced_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the nine base tables, parents first, each row only if it breaks no rule.

    Accepted rows are written unchanged to ``out``, rejected ones to ``out/rejected`` with
    table, first fault ('column', 'reference' or 'unique') and row key. Exact repeats count
    once. Returns one row of counts per table.
    """
    out = out or run_folder(spark, "load_enforced_tables")
    accepted, rejected, counts = {}, [], []
    for table in LOAD_ORDER:
        key, scratch = key_column(table), f"{out}/stage/{table}"
        rows = _flag_missing_parents(screen_table(read_table(spark, folder, table), table), table, accepted, scratch)
        fault = F.when(F.size("_broken") > 0, F.lit("column")).when(F.col("_orphan"), F.lit("reference"))
        rows = materialize(rows.select(*SCHEMAS[table].fieldNames(), fault.alias("fault")), f"{scratch}/screened")
        if any(owner == table for owner, _ in UNIQUE_TEXT):
            repeats = repeated_texts(rows.filter(F.col("fault").isNull()), table, f"{scratch}/order")
            rows = rows.join(repeats.withColumn("_repeats", F.lit(True)), key, "left")
            rows = rows.withColumn("fault", F.coalesce("fault", F.when(F.col("_repeats"), F.lit("unique"))))
        accepted[table] = write_table(rows.filter(F.col("fault").isNull()), out, table)
        rejected.append(
            rows.filter(F.col("fault").isNotNull()).select(F.lit(table).alias("table_name"), "fault", id_text(key).alias("row_key"))
        )
        counts.append(
            rows.agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows_distinct"),
                *[F.count(F.when(F.col("fault") == f, F.lit(1))).alias(f"rejected_{f}") for f in ("column", "reference", "unique")],
                F.count(F.when(F.col("fault").isNull(), F.lit(1))).alias("rows_written"),
            )
        )
    materialize(reduce(DataFrame.unionByName, rejected), f"{out}/rejected")
    return reduce(DataFrame.unionByName, counts)


def append_loans(text_rows: DataFrame, loans: DataFrame, members: DataFrame, items: DataFrame, out: str) -> DataFrame:
    """Append new loans delivered as text to ``loans``.

    ``text_rows`` has ``seq``, unique per row, and the loan columns as text. A row is refused
    for the first of: a value that cannot be coerced, a missing value, an unknown member or
    item, a loan id that is stored already or that a good row with a smaller ``seq`` has.
    Writes the extended table to ``out`` and the refused rows, as delivered and with the
    reason, to ``out/rejected``. Returns seq, loan_id, accepted and reason per row.
    """
    values, failed = coerced_columns("loans")
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED["loans"]])
    delivered = F.struct(*[F.col(c).alias(c) for c in SCHEMAS["loans"].fieldNames()]).alias("delivered")
    typed = text_rows.select("seq", *values, failed.alias("failed"), delivered)
    known_members = members.select("member_id").distinct().withColumn("member_known", F.lit(True))
    known_items = items.select("item_id").distinct().withColumn("item_known", F.lit(True))
    fault = (
        F.when(F.col("failed").isNotNull(), F.lit("bad value"))
        .when(missing, F.lit("missing value"))
        .when(F.col("member_known").isNull(), F.lit("unknown member"))
        .when(F.col("item_known").isNull(), F.lit("unknown item"))
    )
    screened = typed.join(known_members, "member_id", "left").join(known_items, "item_id", "left").withColumn("fault", fault)
    screened = materialize(screened.drop("failed", "member_known", "item_known"), f"{out}/stage/screened")

    good = screened.filter(F.col("fault").isNull())
    free = good.select("loan_id", "seq").join(loans.select("loan_id"), "loan_id", "left_anti")
    first = free.groupBy("loan_id").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("accepted"))
    accepted = F.coalesce("accepted", F.lit(False))
    decided = screened.join(first, "seq", "left").withColumn("accepted", accepted)
    decided = decided.withColumn("reason", F.when(~F.col("accepted"), F.coalesce("fault", F.lit("repeated id"))))
    decided = materialize(decided, f"{out}/stage/decided")

    columns = SCHEMAS["loans"].fieldNames()
    write_table(loans.select(*columns).unionByName(decided.filter("accepted").select(*columns)), out, "loans")
    materialize(decided.filter(~F.col("accepted")).select("seq", "delivered.*", "reason"), f"{out}/rejected")
    return decided.select("seq", "loan_id", "accepted", "reason")
