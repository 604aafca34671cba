"""Loans over time and the accounts built on them, against their SQL statements and brute force."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from lendwise.plans import accounts, reference_sql, timelines
from lendwise.plans.changes import run_merge_loan_changes
from lendwise.schema import SCHEMAS
from tests.oracle import assert_same, duck, spark_rows

CASES = {
    "loan_versions": timelines.run_loan_versions,
    "overlapping_loans": timelines.run_overlapping_loans,
    "items_out_by_day": timelines.run_items_out_by_day,
    "next_authors": timelines.run_next_authors,
    "settle_fines": accounts.run_settle_fines,
    "debt_by_month": accounts.run_debt_by_month,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_timelines_match_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same(CASES[name](spark, path), duck(path), reference_sql(name))


def test_current_versions_are_the_merged_loans(spark, tiny):
    current = timelines.run_loan_versions(spark, tiny).filter("is_current").select(*SCHEMAS["loans"].fieldNames())
    assert sorted(map(repr, spark_rows(current))) == sorted(map(repr, spark_rows(run_merge_loan_changes(spark, tiny))))


def test_overlaps_of_one_busy_item(spark):
    """Made-up loans of two items over 70 days, many open, of no length or on the same day."""
    rng, start = random.Random(5), dt.date(2024, 1, 1)
    rows = []
    for i in range(300):
        begins = start + dt.timedelta(days=rng.randrange(70))
        ends = None if rng.random() < 0.03 else begins + dt.timedelta(days=rng.choice([-2, 0, 1, 2, 3, 9, 40]))
        rows.append((i, i % 7, i % 2, begins, begins, ends, Decimal(0)))
    expected = {}
    for a in rows:
        before = [b for b in rows if b[2] == a[2] and (b[3], b[0]) < (a[3], a[0]) and (b[5] is None or b[5] > a[3])]
        if before:
            expected[a[0]] = (len(before), max((b[3], b[0]) for b in before)[1])
    found = timelines.overlapping_loans(spark.createDataFrame(rows, SCHEMAS["loans"])).collect()
    assert {r.loan_id: (r.still_out, r.previous_loan_id) for r in found} == expected


def test_overlaps_are_found_without_multiplying_loans(spark, tiny):
    plan = timelines.run_overlapping_loans(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan


def test_no_loans_give_no_rows(spark):
    loans, payment = (spark.createDataFrame([], SCHEMAS[t]) for t in ("loans", "payment"))
    items, types = (spark.createDataFrame([], SCHEMAS[t]) for t in ("catalogue_item", "item_type"))
    assert timelines.overlapping_loans(loans).count() == 0
    assert timelines.items_out_by_day(loans, items, types).count() == 0
    assert accounts.debt_by_month(loans, payment).count() == 0
