"""Integrity checks against their SQL statements, and on injected faults."""

from __future__ import annotations

import datetime as dt

import pytest

from lendwise.plans import quality as q
from lendwise.plans import reference_sql
from lendwise.schema import SCHEMAS
from tests.oracle import assert_same, duck

CASES = {
    "check_not_null": q.run_check_not_null,
    "check_length": q.run_check_length,
    "check_unique": q.run_check_unique,
    "check_foreign_keys": q.run_check_foreign_keys,
    "check_patterns": q.run_check_patterns,
    "check_domain": q.run_check_domain,
    "integrity_report": q.run_integrity_report,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_check_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same(CASES[name](spark, path), duck(path), reference_sql(name))


def _members(spark, rows):
    """Made-up member records for rule tests."""
    full = []
    for member_id, first, user, email in rows:
        full.append((member_id, first, "Example", dt.date(1990, 1, 1), user, b"\x00" * 64, None, email, None, 1))
    return spark.createDataFrame(full, SCHEMAS["members"])


def test_email_shapes(spark):
    members = _members(
        spark,
        [
            (1, "A", "u1", "a@b.c"),
            (2, "B", "u2", "a b@@c.d"),
            (3, "C", "u3", "@b.c"),
            (4, "D", "u4", "a@b"),
            (5, "E", "u5", "a@.c"),
            (6, "F", "u6", None),
        ],
    )
    bad = {r.row_key for r in q.check_patterns({"members": members}).collect()}
    assert bad == {"3", "4", "5"}


def test_unique_text_ignores_case_trailing_blanks_and_nulls(spark):
    members = _members(
        spark,
        [(1, "A", "Sam", None), (2, "B", "sam  ", None), (3, "C", " sam", "x@y.z"), (4, "D", "kim", "X@Y.Z ")],
    )
    rows = {(r.column_name, r.row_key, r.occurrences) for r in q.check_unique({"members": members}).collect()}
    assert rows == {("user_name", "sam", 2), ("email", "x@y.z", 2)}


def test_not_null_and_length_in_one_scan(spark):
    members = _members(spark, [(1, None, "u1", None), (2, "N" * 51, "u2", None), (3, "Ok ", "u3", None)])
    rows = {(r.rule, r.column_name, r.row_key) for r in q.column_violations({"members": members}).collect()}
    assert rows == {("not_null", "first_name", "1"), ("length", "first_name", "2")}


def test_multibyte_letters_count_once(spark):
    members = _members(spark, [(1, "é" * 50, "u1", None), (2, "é" * 51, "u2", None)])
    rows = {r.row_key for r in q.check_length({"members": members}).collect()}
    assert rows == {"2"}
