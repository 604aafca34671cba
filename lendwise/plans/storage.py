"""Typed storage: loading the base tables into catalog databases grouped by subject,
round-tripping every table through the catalog, and loading loan rows supplied as text.

Comparisons of a written table with its source use an order-independent digest of
the multiset of rows (:func:`lendwise.functions.hashing.table_checksum`): one scan
per side and no shuffle, instead of an ``exceptAll`` that would shuffle both copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.hashing import table_checksum
from lendwise.plans.quality import broken_rules
from lendwise.schema import ALL_TABLES, BASE_TABLES, MONEY, SCHEMAS
from lendwise.sources.tables import catalog_name, read_table, save_in_catalog
from lendwise.sources.workspace import checkpoint_root, materialize, run_folder

SUBJECT_DATABASES = ("members", "items", "loans", "transactions")
QUALITY_DATABASE = "quality"


def catalog_root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/lendwise-catalog"


def ensure_databases(spark: SparkSession, names=SUBJECT_DATABASES) -> None:
    """Create the subject databases (once) inside the shared catalog folder."""
    root = catalog_root(spark)
    for db in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/{db}.db'")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def screen_table(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of ``df`` with their number of copies (``_copies``) and the list of
    (column, rule) pairs each breaks (``_broken``): required values, widths, email
    shape and item type names. Keys and references are not screened here."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    checks = broken_rules(table)
    broken = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<struct<column_name:string,rule:string>>")
    return distinct.withColumn("_broken", broken)


def load_lending_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read the nine base tables with their schemas, drop exact repeats, quarantine rows
    that break a column rule, and write the rest unchanged as typed catalog tables.

    Returns one row per table: rows_read, rows_distinct, rows_rejected, rows_written.
    """
    out = out or run_folder(spark, "load_lending_tables")
    ensure_databases(spark, SUBJECT_DATABASES + (QUALITY_DATABASE,))
    stats, quarantined = [], []
    for table in BASE_TABLES:
        staged = materialize(screen_table(read_table(spark, folder, table), table), f"{out}/staged/{table}")
        rejected = F.size("_broken") > 0
        save_in_catalog(staged.filter(~rejected).drop("_copies", "_broken"), table)
        cols = [c for c in staged.columns if not c.startswith("_")]
        quarantined.append(
            staged.filter(rejected).select(
                F.lit(table).alias("table_name"),
                F.explode("_broken").alias("v"),
                F.to_json(F.struct(*cols)).alias("row"),
            ).select("table_name", "v.column_name", "v.rule", "row")
        )
        stats.append(
            staged.agg(
                F.lit(table).alias("table_name"),
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
                F.count(F.lit(1)).alias("rows_distinct"),
                F.count(F.when(rejected, F.lit(1))).alias("rows_rejected"),
            )
        )
    _union(quarantined).write.mode("overwrite").saveAsTable(f"{QUALITY_DATABASE}.quarantine")
    return _union(stats).withColumn("rows_written", F.col("rows_distinct") - F.col("rows_rejected"))


def _checksums(df: DataFrame) -> tuple[int, str]:
    row = table_checksum(df).first()
    return int(row["row_count"]), row["checksum"]


def table_roundtrip(spark: SparkSession, folder: str, tables=ALL_TABLES) -> DataFrame:
    """Store every table in its subject's database, read it back and compare.

    ``identical`` requires equal column names and types and an equal multiset digest.
    One result row per table (a handful of rows, built on the driver).
    """
    ensure_databases(spark)
    results = []
    for table in tables:
        source = read_table(spark, folder, table)
        copy = f"{catalog_name(table)}_roundtrip"  # the loaded table of this name stays as it is
        source.write.mode("overwrite").saveAsTable(copy)
        back = spark.table(copy)
        written, written_sum = _checksums(source)
        read, read_sum = _checksums(back)
        same_schema = [(f.name, f.dataType) for f in source.schema] == [(f.name, f.dataType) for f in back.schema]
        results.append((table, written, read, same_schema and written == read and written_sum == read_sum))
    schema = "table_name string, rows_written bigint, rows_read bigint, identical boolean"
    return spark.createDataFrame(results, schema)


# Year, month and day; a cast alone would also take a bare year or ignore what follows the day.
DATE_TEXT = r"^\d{4}-\d{1,2}-\d{1,2}$"
LOAN_TEXT_COLUMNS = ["loan_id", "member_id", "item_id", "loan_start", "loan_due", "loan_end", "overdue_fee"]


def _coerce(c: str, dtype: T.DataType):
    """(value, failed) for one text column: a blank date is null, blank money is 0,
    anything else must cast cleanly to the column type."""
    text = F.col(c)
    blank = F.trim(text) == ""
    if isinstance(dtype, T.DateType):
        value = F.when(blank, F.lit(None).cast("date")).when(F.trim(text).rlike(DATE_TEXT), F.trim(text).try_cast("date"))
    elif isinstance(dtype, T.DecimalType):
        value = F.when(blank, F.lit(0).cast(MONEY)).otherwise(F.trim(text).try_cast(MONEY))
    else:
        value = F.trim(text).try_cast(dtype)
    failed = text.isNotNull() & ~blank & value.isNull()
    if not isinstance(dtype, (T.DateType, T.DecimalType)):
        failed = failed | (text.isNotNull() & blank)
    return value, failed


def coerced_columns(table: str) -> tuple[list[Column], Column]:
    """The columns of ``table`` made from text columns of the same names, and the name of
    the first one that cannot be coerced (null if all can)."""
    values, failures = [], []
    for field in SCHEMAS[table]:
        value, failed = _coerce(field.name, field.dataType)
        values.append(value.alias(field.name))
        failures.append(F.when(failed, F.lit(field.name)))
    return values, F.coalesce(*failures)


def load_rows(text_rows: DataFrame, table: str = "loans") -> tuple[DataFrame, DataFrame]:
    """Coerce rows supplied as text to the types of ``table``, by column name.

    Returns ``(loaded, rejects)``: loaded rows typed as the table, and the rows that
    could not be coerced, with the first offending column as ``reason``.
    """
    values, failed = coerced_columns(table)
    coerced = text_rows.select(*values, failed.alias("_failed"), F.to_json(F.struct(*text_rows.columns)).alias("_text"))
    loaded = coerced.filter(F.col("_failed").isNull()).select(*SCHEMAS[table].fieldNames())
    rejects = coerced.filter(F.col("_failed").isNotNull()).select(
        F.col("_text").alias("row"), F.concat(F.lit("cannot coerce "), F.col("_failed")).alias("reason")
    )
    return loaded, rejects


def run_load_lending_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load_lending_tables(spark, folder)


def run_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return table_roundtrip(spark, folder)
