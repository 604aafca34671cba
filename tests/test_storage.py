"""Typed loading, catalog round trips and text-row loading."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lendwise.plans import reference_sql
from lendwise.plans import storage as st
from lendwise.schema import SCHEMAS
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_load_lending_tables_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(st.run_load_lending_tables(spark, path), duck(path), reference_sql("load_lending_tables"))
    written = spark.table("loans.loans").count()
    quarantined = spark.table("quality.quarantine")
    assert written > 0 and set(quarantined.columns) == {"table_name", "column_name", "rule", "row"}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_roundtrip_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(st.run_table_roundtrip(spark, path), duck(path), reference_sql("table_roundtrip"))


def test_checksum_sees_value_moved_into_null_neighbour(spark):
    from lendwise.functions.hashing import table_checksum

    a = spark.createDataFrame([("x", None), ("y", "z")], "a string, b string")
    b = spark.createDataFrame([(None, "x"), ("y", "z")], "a string, b string")
    assert table_checksum(a).first()["checksum"] != table_checksum(b).first()["checksum"]
    same = spark.createDataFrame([("y", "z"), ("x", None)], "a string, b string")
    assert table_checksum(a).first()["checksum"] == table_checksum(same).first()["checksum"]


def test_load_rows_blank_rules_and_rejects(spark):
    text = spark.createDataFrame(
        [
            ("1", "2", "3", "2023-4-5", "2023-4-19", "", ""),
            ("2", "2", "3", "2023-04-05", "2023-04-19", "2023-4-20", "10.5"),
            ("3", "2", "3", "2023-13-45", "2023-04-19", "", ""),
            ("x", "2", "3", "2023-04-05", "2023-04-19", "", "1"),
        ],
        ", ".join(f"{c} string" for c in st.LOAN_TEXT_COLUMNS),
    )
    loaded, rejects = st.load_rows(text)
    assert loaded.schema == SCHEMAS["loans"]
    rows = sorted(loaded.collect())
    assert rows[0] == (1, 2, 3, dt.date(2023, 4, 5), dt.date(2023, 4, 19), None, Decimal("0.0000"))
    assert rows[1].loan_end == dt.date(2023, 4, 20) and rows[1].overdue_fee == Decimal("10.5000")
    assert sorted(r.reason for r in rejects.collect()) == ["cannot coerce loan_id", "cannot coerce loan_start"]


def test_load_rows_takes_whole_dates_only(spark):
    starts = ["2023-04-05", " 2023-4-5 ", "2023-04-05 rubbish", "2023", "2023-04"]
    text = spark.createDataFrame(
        [(str(i), "2", "3", s, "2023-04-19", "", "") for i, s in enumerate(starts)],
        ", ".join(f"{c} string" for c in st.LOAN_TEXT_COLUMNS),
    )
    loaded, rejects = st.load_rows(text)
    assert {r.loan_id: r.loan_start for r in loaded.collect()} == {0: dt.date(2023, 4, 5), 1: dt.date(2023, 4, 5)}
    assert rejects.count() == 3


def test_roundtrip_leaves_loaded_tables_alone(spark, tiny):
    st.load_lending_tables(spark, tiny).collect()
    loaded = spark.table(st.catalog_name("loans")).count()
    st.table_roundtrip(spark, tiny, ["loans"])
    assert spark.table(st.catalog_name("loans")).count() == loaded
