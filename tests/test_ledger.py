"""The fines ledger: SQL statements, the worked example and the ledger's laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendwise.plans import ledger as lg
from lendwise.schema import SCHEMAS

CASES = {
    "fine_ledger": lg.run_fine_ledger,
    "total_fines": lg.run_total_fines,
    "total_payments": lg.run_total_payments,
    "outstanding_debt": lg.run_outstanding_debt,
    "open_missing_accounts": lg.run_open_missing_accounts,
    "debtors_ranked": lg.run_debtors_ranked,
    "incremental_fine_refresh": lg.run_incremental_fine_refresh,
}


def _d(s):
    return dt.date.fromisoformat(s)


def _example(spark):
    """A made-up library: seven loans of four members, one of them stored twice, three accounts, three payments."""
    loans = [
        (21, 11, 5, "2024-03-01", "2024-03-15", "2024-03-19", "0"),  # four days late
        (22, 11, 6, "2024-03-02", "2024-03-16", "2024-03-10", "0"),  # early
        (23, 12, 7, "2024-01-05", "2024-01-19", "2024-01-26", "3"),  # seven days late, stale fee
        (23, 12, 7, "2024-01-05", "2024-01-19", "2024-01-26", "3"),
        (24, 12, 8, "2024-02-01", "2024-01-20", "2024-02-01", "2.5"),  # ended on its start date: the stored fee stands
        (25, 13, 5, "2024-06-20", "2024-07-04", None, "0"),  # still out
        (26, 13, 9, "2024-05-01", "2024-05-15", "2024-08-20", "1"),  # returned after the ledger's day
        (27, 14, 9, "2024-04-01", "2024-04-15", "2024-04-20", "0"),  # no account
    ]
    rows = [(a, b, c, _d(s), _d(d), _d(e) if e else None, Decimal(f)) for a, b, c, s, d, e, f in loans]
    nothing = (Decimal(0),) * 3
    fine = spark.createDataFrame([(1, 11, *nothing), (2, 12, *nothing), (3, 13, *nothing)], SCHEMAS["fine_account"])
    payments = [
        (1, 11, _d("2024-04-01"), "10:00:00", Decimal(15), "Card"),
        (2, 12, _d("2024-04-02"), None, Decimal("72.5"), "Cash"),
        (3, 13, _d("2024-04-03"), "9:05:00", Decimal(1), "Card"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["loans"]), spark.createDataFrame(payments, SCHEMAS["payment"]), fine


@pytest.mark.parametrize(
    "rate,expected",
    [
        (10, {11: ("40", "15", "25"), 12: ("72.5", "72.5", "0"), 13: ("0", "1", "-1")}),
        ("0.10", {11: ("0.4", "15", "-14.6"), 12: ("3.2", "72.5", "-69.3"), 13: ("0", "1", "-1")}),
    ],
)
def test_worked_example(spark, rate, expected):
    rows = lg.fine_ledger(*_example(spark), "2024-07-01", rate).collect()
    found = {r.member_id: (r.total_fine, r.amount_paid, r.outstanding_debt) for r in rows}
    assert found == {m: tuple(map(Decimal, amounts)) for m, amounts in expected.items()}


def test_ledger_laws(spark, tiny):
    accounts = lg.run_fine_ledger(spark, tiny)
    bad = accounts.filter(F.col("outstanding_debt") + F.col("amount_paid") != F.col("total_fine")).count()
    assert bad == 0
    again = lg.run_fine_ledger(spark, tiny)
    assert accounts.exceptAll(again).count() == 0 and again.exceptAll(accounts).count() == 0


def test_missing_account_ids_are_new(spark, tiny):
    from lendwise.sources.tables import read_table

    new = lg.run_open_missing_accounts(spark, tiny)
    top = read_table(spark, tiny, "fine_account").agg(F.max("fine_id")).first()[0]
    ids = [r.fine_id for r in new.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > top
