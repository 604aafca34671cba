"""Bringing the text of the base tables into one written form."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.schema import SCHEMAS
from lendwise.sources.tables import read_table, write_table
from lendwise.sources.workspace import materialize, run_folder

CLEANED_TABLES = ["item_type", "member_address", "members", "member_exit", "author", "catalogue_item", "payment"]
#: Salts are part of password hashes and stay as they are.
KEPT_COLUMNS = {"salt"}
#: The one spelling of each value of current_status, method and item_type.
SPELLINGS = ["Available", "Loan", "Card", "Cash", "Book", "Journal", "DVD", "Other Media"]
LISTED_COLUMNS = {"current_status", "method", "item_type"}


def clean_text(name: str) -> Column:
    """The clean form of text column ``name``: no outer white space, single blanks inside, and
    the column's own spelling rules. Only the letters A to Z are compared without case."""
    text = F.btrim(F.regexp_replace(F.col(name), r"\p{IsWhite_Space}+", " "))
    if name == "postcode":
        return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    if name == "payment_time":
        return F.regexp_replace(text, r"^([0-9]:)", "0$1")
    if name in LISTED_COLUMNS:
        spellings = {value.lower(): value for value in SPELLINGS}
        if name == "item_type":
            spellings["others"] = "Other Media"
        known = F.create_map(*[F.lit(part) for pair in spellings.items() for part in pair])
        return F.coalesce(F.try_element_at(known, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)), text)
    return text


def text_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table] if isinstance(f.dataType, T.StringType) and f.name not in KEPT_COLUMNS]


def changed_values(df: DataFrame, table: str) -> DataFrame:
    """One row per value of ``df`` that cleaning alters."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), clean_text(c).alias("new_value")) for c in text_columns(table)]
    altered = F.filter(F.array(*cells), lambda cell: cell["old_value"] != cell["new_value"])
    return df.select(F.lit(table).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"), F.inline(altered))


def clean_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the seven tables that hold text in their clean form, and the list of changed values,
    which is returned. Rows are neither added nor lost, and a second run changes nothing."""
    out = out or run_folder(spark, "clean_tables")
    changes = []
    for table in CLEANED_TABLES:
        rows = read_table(spark, folder, table)
        write_table(rows.withColumns({c: clean_text(c) for c in text_columns(table)}), out, table)
        changes.append(changed_values(rows, table))
    return materialize(reduce(DataFrame.unionByName, changes), f"{out}/changed_values")


def run_clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    return clean_tables(spark, folder)
