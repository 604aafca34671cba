"""Integrity rules as table-wide validation jobs.

Parquet tables do not enforce NOT NULL, widths, keys, references or CHECK
constraints, so each rule is a job that returns its violations as rows
``(table_name, rule, column_name, row_key)``, row_key being the row's first column
as decimal text.

Column rules (required values, widths, email shape, type names) look at one row at
a time: all of a table's column rules run in a single scan. Rows that keep every rule
are filtered out first; the others produce an array of the rules they break, which is
exploded. Key rules group by rule and compared value, all tables in one shuffle (partial
aggregation, so a value held by a huge number of rows costs one partial count per task).
Reference rules first reduce the child to its distinct non-null reference values (partial
on the map side, so a hot value costs one row per task) and anti-join those with the
parent keys. Only when some values are missing are the child rows holding them fetched,
by a semi-join. A clean reference never shuffles the child table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.text import email_shape_ok, folded, id_text, too_long
from lendwise.schema import (
    ALLOWED_ITEM_TYPES,
    BASE_TABLES,
    FOREIGN_KEYS,
    REQUIRED,
    TEXT_WIDTHS,
    UNIQUE_TEXT,
    key_column,
    text_columns,
)
from lendwise.sources.tables import Tables
from lendwise.sources.workspace import materialize, run_folder

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_key"]
COLUMN_RULES = ("not_null", "length", "pattern", "domain")
EMAIL_TABLES = ("members", "member_exit")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _conditions(table: str, rules) -> list[tuple[Column, str, str]]:
    """``(condition, column, rule)`` for each rule of ``table``; rows that meet the condition break it."""
    found: list[tuple[Column, str, str]] = []
    if "not_null" in rules:
        found += [(F.col(c).isNull(), c, "not_null") for c in REQUIRED.get(table, [])]
    if "length" in rules:
        found += [(too_long(c, TEXT_WIDTHS[c]), c, "length") for c in text_columns(table)]
    if "pattern" in rules and table in EMAIL_TABLES:
        found.append((~email_shape_ok("email"), "email", "pattern"))
    if "domain" in rules and table == "item_type":
        allowed = [v.lower() for v in ALLOWED_ITEM_TYPES]
        found.append((~folded("item_type").isin(*allowed), "item_type", "domain"))
    return found


def broken_rules(table: str, rules=COLUMN_RULES) -> list[Column]:
    """Per row of ``table``: one ``struct(column_name, rule)`` for each rule it breaks
    (null where it keeps the rule)."""
    return [
        F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))
        for broken, column, rule in _conditions(table, rules)
    ]


def _table_violations(df: DataFrame, table: str, rules) -> DataFrame:
    """Violations of the column rules of one table, in one scan; repeated rows repeat theirs."""
    breaks_any = reduce(lambda a, b: a | b, [broken for broken, _, _ in _conditions(table, rules)])
    return df.filter(breaks_any).select(
        id_text(key_column(table)).alias("row_key"), F.explode(F.array_compact(F.array(*broken_rules(table, rules)))).alias("v")
    ).select(F.lit(table).alias("table_name"), "v.rule", "v.column_name", "row_key")


def column_violations(tables: dict[str, DataFrame], rules=COLUMN_RULES) -> DataFrame:
    """Violations of the column rules of all ``tables``, each once."""
    frames = [_table_violations(df, table, rules) for table, df in tables.items() if broken_rules(table, rules)]
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, rule string, column_name string, row_key string")
    return _union(frames).distinct()


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return column_violations(tables, ("not_null",))


def check_length(tables: dict[str, DataFrame]) -> DataFrame:
    return column_violations(tables, ("length",))


def check_patterns(tables: dict[str, DataFrame]) -> DataFrame:
    return column_violations(tables, ("pattern",))


def check_domain(item_type: DataFrame) -> DataFrame:
    return column_violations({"item_type": item_type}, ("domain",))


def _repeated(checked: list[tuple[DataFrame, Column, str, str, str]]) -> DataFrame:
    """Values held by several rows, for each (table, value, table name, rule, column name).
    The values must have one type."""
    rows = _union([df.select(F.lit(i).alias("check"), value.alias("value")) for i, (df, value, *_) in enumerate(checked)])
    names = F.array(
        *[
            F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))
            for _, _, table, rule, column in checked
        ]
    )
    return (
        rows.filter(F.col("value").isNotNull())
        .groupBy("check", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.get(names, F.col("check")).alias("names"), F.col("value").cast("string").alias("row_key"), "occurrences")
        .select("names.*", "row_key", "occurrences")
    )


def _reused_ids(members: DataFrame, member_exit: DataFrame) -> DataFrame:
    """Member ids that both a current and an archived member hold."""
    rows = members.select("member_id", F.lit(False).alias("archived")).unionByName(
        member_exit.select("member_id", F.lit(True).alias("archived"))
    )
    return (
        rows.filter(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("archived").alias("all_archived"), F.max("archived").alias("any_archived"))
        .filter("any_archived AND NOT all_archived")
        .select(
            F.lit("member_exit").alias("table_name"),
            F.lit("archived_id_reused").alias("rule"),
            F.lit("member_id").alias("column_name"),
            id_text("member_id").alias("row_key"),
            "occurrences",
        )
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary keys, repeated unique text values, and current member ids
    that the archive reuses. Exact repeated rows count as separate rows."""
    keys = [(df, F.col(key_column(t)).cast("long"), t, "primary_key", key_column(t)) for t, df in tables.items()]
    texts = [(tables[t], folded(c), t, "unique", c) for t, c in UNIQUE_TEXT if t in tables]
    frames = [_repeated(checked) for checked in (keys, texts) if checked]
    if "members" in tables and "member_exit" in tables:
        frames.append(_reused_ids(tables["members"], tables["member_exit"]))
    return _union(frames)


def _missing_references(tables: dict[str, DataFrame], refs: list[tuple[str, str, str, str]]) -> DataFrame:
    """``(ref, missing_id)``: for each reference (its position in ``refs``), the distinct
    non-null child values with no parent row. All references run as one job, whose result is written."""
    frames = []
    for i, (child, column, parent, parent_column) in enumerate(refs):
        used = tables[child].select(F.col(column).alias("missing_id")).filter(F.col("missing_id").isNotNull()).distinct()
        keys = tables[parent].select(F.col(parent_column).alias("missing_id"))
        frames.append(used.join(keys, "missing_id", "left_anti").select(F.lit(i).alias("ref"), "missing_id"))
    return materialize(_union(frames), run_folder(frames[0].sparkSession, "missing_references"))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    spark = next(iter(tables.values())).sparkSession
    refs = [fk for fk in FOREIGN_KEYS if fk[0] in tables and fk[2] in tables]
    frames = []
    if refs:
        missing = _missing_references(tables, refs)
        # One row per reference with a missing value: a bound fixed by the schema.
        counts = {r["ref"]: r["n"] for r in missing.groupBy("ref").agg(F.count(F.lit(1)).alias("n")).collect()}
        for i, (child, column, _, _) in enumerate(refs):
            if i not in counts:
                continue
            side = missing.filter(F.col("ref") == i).select("missing_id")
            rows = tables[child].select(id_text(key_column(child)).alias("row_key"), F.col(column).alias("missing_id"))
            frames.append(
                rows.join(side, "missing_id", "left_semi")
                .select(
                    F.lit(child).alias("table_name"),
                    F.lit("foreign_key").alias("rule"),
                    F.lit(column).alias("column_name"),
                    "row_key",
                    "missing_id",
                )
            )
    if not frames:
        return spark.createDataFrame(
            [], "table_name string, rule string, column_name string, row_key string, missing_id bigint"
        )
    return _union(frames).distinct()


def all_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation row of every rule, in the common four-column shape."""
    column_rules = column_violations(tables)
    keys = check_unique(tables).select(*VIOLATION_COLUMNS)
    refs = check_foreign_keys(tables).select(*VIOLATION_COLUMNS)
    return _union([column_rules, keys, refs])


def integrity_report(violations: DataFrame) -> DataFrame:
    """Violation counts per table, rule and column."""
    return violations.groupBy("table_name", "rule", "column_name").agg(F.count(F.lit(1)).alias("violations"))


def base_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {name: t.table(name) for name in BASE_TABLES}


def run_check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return check_not_null(base_tables(spark, folder))


def run_check_length(spark: SparkSession, folder: str) -> DataFrame:
    return check_length(base_tables(spark, folder))


def run_check_patterns(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return check_patterns({"members": t.members, "member_exit": t.member_exit})


def run_check_domain(spark: SparkSession, folder: str) -> DataFrame:
    return check_domain(Tables(spark, folder).item_type)


def run_check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return check_unique(base_tables(spark, folder))


def run_check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return check_foreign_keys(base_tables(spark, folder))


def run_integrity_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One integrity run: writes every violation row to a quality table, returns counts."""
    out = out or run_folder(spark, "integrity_report")
    violations = materialize(all_violations(base_tables(spark, folder)), f"{out}/violations")
    return integrity_report(violations)
