"""The library's SQL surface: views and SQL functions for ``spark.sql`` users.

The SQL functions are plain Spark SQL functions over temporary views of the tables.
Catalyst decorrelates the day-count function into one aggregation of the loans
joined to the calendar, so evaluating it for every day is a single pass, not one
query per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lendwise.plans.reports import books_by_author, loan_history
from lendwise.sources.tables import Tables

TITLE_SEARCH_COLUMNS = (
    "item_id BIGINT, title STRING, published_year INT, isbn STRING, item_type STRING, "
    "author_first_name STRING, author_last_name STRING, current_status STRING"
)


def register_tables(spark: SparkSession, folder: str, names=("loans", "catalogue_item", "item_type", "author", "members")) -> None:
    """Temporary views named after the tables of ``folder``."""
    t = Tables(spark, folder)
    for name in names:
        t.table(name).createOrReplaceTempView(name)


def register_total_loan(spark: SparkSession, folder: str) -> None:
    """``total_loan(day)``: distinct loans that started on ``day``; 0 for none or null."""
    register_tables(spark, folder, ("loans",))
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION total_loan(day DATE) RETURNS BIGINT "
        "RETURN (SELECT count(DISTINCT loan_id) FROM loans WHERE loan_start = day)"
    )


def register_title_search(spark: SparkSession, folder: str) -> None:
    """``title_search(prefix)``: the catalogue search as a table function. Only ``%``
    and ``_`` are wildcards in the prefix (a backslash is doubled so it stays literal)."""
    register_tables(spark, folder, ("catalogue_item", "item_type", "author"))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION title_search(prefix STRING) RETURNS TABLE ({TITLE_SEARCH_COLUMNS}) "
        "RETURN SELECT i.item_id, i.title, i.published_year, i.isbn, t.item_type, "
        "a.author_first_name, a.author_last_name, i.current_status "
        "FROM catalogue_item i JOIN item_type t ON t.type_id = i.type_id "
        "JOIN author a ON a.author_id = i.author_id "
        "WHERE i.title ILIKE replace(prefix, '\\\\', '\\\\\\\\') || '%'"
    )


def register_views(spark: SparkSession, folder: str) -> None:
    """Views ``loan_history`` and ``books_by_author`` over the tables of ``folder``."""
    t = Tables(spark, folder)
    loan_history(t.loans, t.members, t.catalogue_item, t.author, t.item_type).createOrReplaceTempView("loan_history")
    books_by_author(t.author, t.catalogue_item).createOrReplaceTempView("books_by_author")


def drop_views(spark: SparkSession) -> None:
    for name in ("loan_history", "books_by_author"):
        spark.catalog.dropTempView(name)


def daily_loan_totals(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """``total_loan`` evaluated for every day from ``first`` to ``last``."""
    return spark.sql(
        "SELECT day, total_loan(day) AS total_loan FROM "
        f"(SELECT explode(sequence(DATE '{first.isoformat()}', DATE '{last.isoformat()}', INTERVAL 1 DAY)) AS day)"
    )


def run_sql_scalar_function(spark: SparkSession, folder: str) -> DataFrame:
    register_total_loan(spark, folder)
    return daily_loan_totals(spark, dt.date(2019, 1, 1), dt.date(2026, 12, 31))


def run_sql_table_function(spark: SparkSession, folder: str, prefix: str = "The") -> DataFrame:
    register_title_search(spark, folder)
    return spark.sql("SELECT * FROM title_search(:prefix)", args={"prefix": prefix})


def run_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    register_views(spark, folder)
    return spark.sql("SELECT * FROM books_by_author")
