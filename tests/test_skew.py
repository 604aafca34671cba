"""A member holding a third of all loans: results equal a brute-force computation, and
per-member sums are pre-aggregated before they shuffle."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest

from lendwise.functions.money import DEFAULT_RATE
from lendwise.plans import analytics, ledger
from lendwise.schema import SCHEMAS

AS_OF = "2025-01-01 00:00:00"


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up loans: member 1 holds a third of them, with some rows repeated as exact copies.
    rng = random.Random(11)
    rows = []
    for loan_id in range(1, 3001):
        member = 1 if loan_id % 3 == 0 else rng.randint(2, 400)
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 300))
        due = start + dt.timedelta(days=14)
        end = None if rng.random() < 0.2 else start + dt.timedelta(days=rng.randint(1, 40))
        rows.append((loan_id, member, rng.randint(1, 50), start, due, end, Decimal(rng.randint(0, 3))))
    rows += rows[:200]
    loans = spark.createDataFrame(rows, SCHEMAS["loans"]).repartition(6)
    payment = spark.createDataFrame(
        [
            (p, 1 if p % 2 == 0 else rng.randint(2, 400), dt.date(2024, 6, 1), None, Decimal(rng.randint(1, 30)), "Card")
            for p in range(1, 801)
        ],
        SCHEMAS["payment"],
    )
    fine = spark.createDataFrame(
        [(m, m, Decimal(0), Decimal(0), Decimal(0)) for m in range(1, 401)], SCHEMAS["fine_account"]
    )
    members = spark.createDataFrame(
        [(m, "F", "L", dt.date(1990, 1, 1), f"u{m}", b"\x00", None, None, None, m) for m in range(1, 401)],
        SCHEMAS["members"],
    )
    return loans, payment, fine, members, pd.DataFrame(rows[:3000], columns=SCHEMAS["loans"].fieldNames())


def _brute_force_totals(loans_pd: pd.DataFrame) -> dict[int, Decimal]:
    totals: dict[int, Decimal] = {}
    cutoff = dt.date(2025, 1, 1)
    for r in loans_pd.itertuples():
        fee = r.overdue_fee
        if r.loan_end is not None and r.loan_end > r.loan_start:
            fee = Decimal(max((r.loan_end - r.loan_due).days, 0)) * DEFAULT_RATE
        if r.loan_end is not None and r.loan_end < cutoff:
            totals[r.member_id] = totals.get(r.member_id, Decimal(0)) + fee
    return totals


def test_ledger_with_a_hot_member_matches_brute_force(spark, skewed):
    loans, payment, fine, _, loans_pd = skewed
    fees = _brute_force_totals(loans_pd)
    paid: dict[int, Decimal] = {}
    for r in payment.collect():
        paid[r.member_id] = paid.get(r.member_id, Decimal(0)) + r.amount_paid
    got = {r.member_id: r for r in ledger.fine_ledger(loans, payment, fine, AS_OF).collect()}
    assert len(got) == 400
    for m, row in got.items():
        assert row.total_fine == fees.get(m, Decimal(0))
        assert row.amount_paid == paid.get(m, Decimal(0))
        assert row.outstanding_debt == row.total_fine - row.amount_paid


def test_statement_counts_the_hot_member_once_per_loan(spark, skewed):
    loans, payment, _, members, loans_pd = skewed
    rows = {r.member_id: r for r in analytics.member_account_statement(members, loans, payment, AS_OF).collect()}
    hot = loans_pd[loans_pd.member_id == 1]
    assert rows[1].loans == len(hot) == 1000
    assert rows[1].open_loans == int(hot.loan_end.isna().sum())


def test_per_member_sums_aggregate_before_the_shuffle(spark, skewed):
    loans, payment, fine, _, _ = skewed
    plan = ledger.fine_ledger(loans, payment, fine, AS_OF)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    # The operator printed right below an exchange is what feeds it.
    fed_by = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning(member_id" in line]
    partial = [child for child in fed_by if "partial_sum" in child]
    assert len(partial) == 2  # loan fees and payments
    # Anything else shuffled on member_id is the accounts table, one row per account.
    assert all("partial_sum" in child or "fine_id" in child for child in fed_by)
