"""The SQL surface equals the DataFrame queries and the SQL statements."""

from __future__ import annotations

import pytest

from lendwise.plans import reports
from lendwise.plans import sqlapi as sq
from tests.oracle import  spark_rows

CASES = {
    "sql_scalar_function": sq.run_sql_scalar_function,
    "sql_table_function": sq.run_sql_table_function,
    "sql_views": sq.run_sql_views,
}


def test_total_loan_accepts_literal_null_and_column(spark, tiny):
    sq.register_total_loan(spark, tiny)
    row = spark.sql("SELECT total_loan(DATE '2023-04-05') AS a, total_loan(NULL) AS b").first()
    assert row.b == 0
    assert row.a == reports.run_total_loans_on(spark, tiny).first().total_loan


@pytest.mark.parametrize("prefix", ["The", "the", "", "%e", "_h", "\\", "[a", "Zzzz"])
def test_table_function_equals_dataframe_search(spark, tiny, prefix):
    sq.register_title_search(spark, tiny)
    got = sorted(spark_rows(spark.sql("SELECT * FROM title_search(:p)", args={"p": prefix})))
    want = sorted(spark_rows(reports.run_title_search(spark, tiny, prefix)))
    assert got == want


def test_views_can_be_dropped(spark, tiny):
    sq.register_views(spark, tiny)
    assert spark.sql("SELECT count(*) FROM loan_history").first()[0] > 0
    sq.drop_views(spark)
    assert not spark.catalog.tableExists("books_by_author")
