"""Circulation analytics against SQL; approximate reports against exact counts."""

from __future__ import annotations

import math

import pytest

from lendwise.plans import analytics as a
from lendwise.plans import reference_sql
from tests.oracle import duck, sql_rows

CASES = {
    "monthly_circulation_by_type": a.run_monthly_circulation_by_type,
    "author_circulation": a.run_author_circulation,
    "top_titles_by_loans": a.run_top_titles_by_loans,
    "top_borrowers": a.run_top_borrowers,
    "payment_revenue_by_month": a.run_payment_revenue_by_month,
    "loan_duration_stats": a.run_loan_duration_stats,
    "late_return_rate": a.run_late_return_rate,
    "shared_address_members": a.run_shared_address_members,
    "member_account_statement": a.run_member_account_statement,
    "overdue_aging": a.run_overdue_aging,
    "never_borrowed_items": a.run_never_borrowed_items,
    "author_late_return_rate": a.run_author_late_return_rate,
    "item_turnover": a.run_item_turnover,
    "member_first_loan_cohorts": a.run_member_first_loan_cohorts,
    "fee_waiver_candidates": a.run_fee_waiver_candidates,
}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_distinct_borrower_estimates_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, exact = sql_rows(duck(path), reference_sql("exact_distinct_borrowers"))
    got = {(r.month, r.item_type): r.borrowers_estimate for r in a.run_approx_distinct_borrowers(spark, path).collect()}
    assert set(got) == {(m, t) for m, t, _ in exact}
    for month, item_type, n in exact:
        assert abs(got[(month, item_type)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_duration_quantiles_within_one_percent_of_rank(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, ranks = sql_rows(duck(path), reference_sql("exact_loan_duration_ranks"))
    by_type: dict[str, list[int]] = {}
    for item_type, days, pos, n in ranks:
        by_type.setdefault(item_type, []).append(days)
    rows = a.run_approx_loan_duration_quantiles(spark, path).collect()
    assert {r.item_type for r in rows} == set(by_type)
    for r in rows:
        values = sorted(by_type[r.item_type])
        n = len(values)
        assert r.returned == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days), (0.99, r.p99_days)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{v} is not a value of {r.item_type}"
            assert min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_popular_items_cover_heavy_hitters(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, counts = sql_rows(duck(path), reference_sql("exact_item_loan_counts"))
    exact = dict(counts)
    total = sum(exact.values())
    got = {r.item_id: r.loans_estimate for r in a.run_approx_popular_items(spark, path).collect()}
    for item, n in exact.items():
        if n >= 0.01 * total:
            assert item in got
    for item, estimate in got.items():
        assert exact[item] >= 0.005 * total
        assert abs(estimate - exact[item]) <= 0.001 * total


def test_overdue_aging_bucket_edges(spark):
    import datetime as dt
    from decimal import Decimal

    from lendwise.schema import SCHEMAS

    day = dt.date(2024, 1, 31)

    def due(days_overdue):
        return day - dt.timedelta(days=days_overdue)

    start = dt.date(2020, 1, 1)
    loans = spark.createDataFrame(
        [
            (1, 1, 10, start, due(1), None, Decimal(0)),
            (2, 1, 10, start, due(7), None, Decimal(0)),
            (2, 1, 10, start, due(7), None, Decimal(0)),  # an exact repeat counts once
            (3, 2, 10, start, due(8), None, Decimal(0)),
            (4, 2, 11, start, due(365), None, Decimal(0)),
            (5, 3, 11, start, due(366), None, Decimal(0)),
            (6, 3, 99, start, due(30), None, Decimal(0)),  # unknown item
            (7, 3, 10, start, due(0), None, Decimal(0)),  # due today: not overdue yet
            (8, 3, 10, start, due(40), due(1), Decimal(0)),  # returned
            (9, 3, 10, day, due(-5), None, Decimal(0)),  # not due yet
        ],
        SCHEMAS["loans"],
    )
    items = spark.createDataFrame(
        [(10, "A", 1, 1, 2000, None, start, "Loan", None), (11, "B", 1, 2, 2001, None, start, "Loan", None)],
        SCHEMAS["catalogue_item"],
    )
    types = spark.createDataFrame([(1, "Book"), (2, "DVD")], SCHEMAS["item_type"])
    got = {
        (r.item_type, r.aging_bucket): (r.loans, r.oldest_due, r.accrued_fee)
        for r in a.overdue_aging(loans, items, types, day, Decimal(2)).collect()
    }
    assert got == {
        ("Book", "1-7 days"): (2, due(7), Decimal(16)),
        ("Book", "8-30 days"): (1, due(8), Decimal(16)),
        ("DVD", "91-365 days"): (1, due(365), Decimal(730)),
        ("DVD", "over 365 days"): (1, due(366), Decimal(732)),
        (None, "8-30 days"): (1, due(30), Decimal(60)),
    }


def test_borrower_estimates_hold_for_groups_of_any_size(spark):
    sizes = {1: 10, 2: 900, 3: 1100, 4: 100_000}
    loans = spark.range(100_000).selectExpr("id AS member_id", "explode(sequence(1, 4)) AS item_id", "DATE'2024-05-02' AS loan_start")
    loans = loans.filter("member_id < element_at(array(10, 900, 1100, 100000), item_id)")
    items = spark.createDataFrame([(i, i) for i in sizes], "item_id int, type_id int")
    types = spark.createDataFrame([(i, str(i)) for i in sizes], "type_id int, item_type string")
    for row in a.approx_distinct_borrowers(loans, items, types).collect():
        size = sizes[int(row.item_type)]
        assert abs(row.borrowers_estimate - size) <= (0.05 * size if size > 10_000 else 0)
