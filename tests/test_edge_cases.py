"""Hand-built edge cases: title search patterns, the due-soon window, the fee rule
and publication years."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lendwise.plans import reports as r
from lendwise.schema import SCHEMAS

D = dt.date


def _items(spark, rows):
    # rows: (item_id, title, type_id, published_year, current_status)
    return spark.createDataFrame(
        [(i, t, 1, ty, y, None, D(2020, 1, 1), s, None) for i, t, ty, y, s in rows], SCHEMAS["catalogue_item"]
    )


@pytest.fixture(scope="module")
def catalogue(spark):
    items = _items(
        spark,
        [
            (1, "The Hobbit", 1, 1937, "Available"),
            (2, "the hobbit", 1, 1937, "Loan"),
            (3, "THEORY", 2, 2001, "Available"),
            (4, "50% Off", 1, 1999, "Available"),
            (5, "50 Ways", 1, 1999, "Available"),
            (6, "a_b", 1, 2010, "Available"),
            (7, "axb", 1, 2011, "Available"),
            (8, "back\\slash", 1, 2012, "Available"),
            (9, "[a-c] bracket", 1, 2013, "Available"),
            (10, "bracket", 1, 2014, "Available"),
            (11, None, 1, 2015, "Available"),
            (12, "The End", 9, 2016, "Available"),  # unknown type: not listed
        ],
    )
    types = spark.createDataFrame([(1, "Book"), (2, "Journal")], SCHEMAS["item_type"])
    authors = spark.createDataFrame([(1, "Ann", "Lee")], SCHEMAS["author"])
    return items, types, authors


@pytest.mark.parametrize(
    "prefix,expected",
    [
        ("the", [3, 1, 2]),  # case-insensitive; newest year first, then item id
        ("THE HOBBIT", [1, 2]),
        ("", [10, 9, 8, 7, 6, 3, 4, 5, 1, 2]),  # '' matches every titled item
        (None, []),  # a null prefix matches nothing
        ("50%", [4, 5]),  # % stays a wildcard
        ("a_b", [7, 6]),  # _ matches one character
        ("back\\", [8]),  # a backslash is literal
        ("[a-c]", [9]),  # brackets are literal, not a class
    ],
)
def test_title_search_patterns_and_order(spark, catalogue, prefix, expected):
    items, types, authors = catalogue
    got = [row.item_id for row in r.title_search(items, types, authors, prefix).collect()]
    assert got == expected


def test_title_search_names_the_item_type(spark, catalogue):
    items, types, authors = catalogue
    rows = r.title_search(items, types, authors, "THEORY").collect()
    assert [(row.item_type, row.author_first_name) for row in rows] == [("Journal", "Ann")]


def _loans(spark, rows):
    # rows: (loan_id, item_id, start, due, end, stored_fee)
    return spark.createDataFrame(
        [(i, 100 + i, item, s, d, e, Decimal(f)) for i, item, s, d, e, f in rows], SCHEMAS["loans"]
    )


def test_due_soon_window_at_noon_and_midnight(spark):
    start = D(2024, 1, 1)
    loans = _loans(
        spark,
        [
            (1, 1, start, D(2024, 3, 10), None, "0"),  # due today
            (2, 1, start, D(2024, 3, 15), None, "0"),  # due in 5 days
            (3, 1, start, D(2024, 3, 16), None, "0"),  # due in 6 days
            (4, 1, start, D(2024, 3, 9), None, "0"),  # due yesterday
            (5, 2, start, D(2024, 3, 12), D(2024, 3, 1), "0"),  # returned, but its item is out again
            (6, 3, start, D(2024, 3, 12), None, "0"),  # item marked available
        ],
    )
    items = _items(spark, [(1, "A", 1, 2000, "Loan"), (2, "B", 1, 2000, "loan "), (3, "C", 1, 2000, "Available")])

    def due(as_of):
        return sorted(row.loan_id for row in r.loans_due_soon(loans, items, as_of, 5).collect())

    # At midnight a loan due that day is still in the window; at noon it has passed.
    assert due("2024-03-10 00:00:00") == [1, 2, 5]
    assert due("2024-03-10 12:00:00") == [2, 5]


def test_fee_rule_cases(spark):
    loans = _loans(
        spark,
        [
            (1, 1, D(2024, 1, 1), D(2024, 1, 10), D(2024, 1, 5), "7"),  # early: 0
            (2, 1, D(2024, 1, 1), D(2024, 1, 10), D(2024, 1, 10), "7"),  # on time: 0
            (3, 1, D(2024, 1, 1), D(2024, 1, 10), D(2024, 1, 13), "0"),  # 3 days late
            (4, 1, D(2024, 1, 1), D(2024, 1, 10), None, "4.5"),  # open: stored fee kept
            (5, 1, D(2024, 1, 10), D(2024, 1, 5), D(2024, 1, 10), "2"),  # ended on its start: kept
            (6, 1, D(2024, 1, 10), D(2024, 1, 5), D(2024, 1, 8), "1"),  # ended before its start: kept
            (7, 1, D(2024, 1, 10), D(2024, 1, 5), D(2024, 1, 12), "0"),  # due before start, ended after it
        ],
    )
    got = {row.loan_id: row.overdue_fee for row in r.overdue_fees(loans, Decimal("10")).collect()}
    assert got == {
        1: Decimal(0),
        2: Decimal(0),
        3: Decimal(30),
        4: Decimal("4.5"),
        5: Decimal(2),
        6: Decimal(1),
        7: Decimal(70),
    }


def test_publication_years_from_integers_and_dates(spark):
    ints = spark.createDataFrame([(1, 1937), (2, None)], "item_id bigint, published_year int")
    dates = spark.createDataFrame([(1, D(1937, 9, 21)), (2, None)], "item_id bigint, published_year date")
    for df in (ints, dates):
        got = {row.item_id: row.published_year for row in r.normalize_published_year(df).collect()}
        assert got == {1: 1937, 2: None}


def test_fee_waiver_grace_boundary(spark):
    from lendwise.plans import analytics

    start, due = D(2024, 1, 1), D(2024, 1, 10)
    loans = _loans(
        spark,
        [
            (1, 1, start, due, D(2024, 1, 13), "0"),  # member 101: 3 days late, within grace
            (2, 1, start, due, D(2024, 1, 14), "0"),  # member 102: 4 days late, beyond grace
            (3, 1, start, due, D(2024, 1, 12), "0"),  # member 103: 2 days late, but paid in full
            (3, 1, start, due, D(2024, 1, 12), "0"),  # the same loan repeated
        ],
    )
    payment = spark.createDataFrame(
        [(1, 103, D(2024, 2, 1), None, Decimal(20), "Card")], SCHEMAS["payment"]
    )
    rows = analytics.fee_waiver_candidates(loans, payment, "2024-06-01", Decimal(10), grace_days=3).collect()
    assert [(r.member_id, r.late_within_grace, r.total_fine, r.outstanding_debt) for r in rows] == [
        (101, 1, Decimal(30), Decimal(30))
    ]


def test_fee_waiver_judges_lateness_by_the_return_date(spark):
    from lendwise.plans import analytics

    start = D(2024, 1, 20)
    loans = _loans(
        spark,
        [
            (1, 1, start, D(2024, 1, 10), start, "5"),  # member 101: ended on its start date, ten days late
            (2, 1, start, D(2024, 1, 30), start, "5"),  # member 102: a stored fee, but not late
        ],
    )
    none = spark.createDataFrame([], SCHEMAS["payment"])
    rows = analytics.fee_waiver_candidates(loans, none, "2024-06-01", Decimal(10), grace_days=3).collect()
    assert [(r.member_id, r.late_within_grace, r.total_fine) for r in rows] == [(102, 0, Decimal(5))]
