"""The dated accounts and ledgers moved along them."""

from __future__ import annotations

import datetime as dt

import pytest

from lendwise.plans import history, reference_sql
from lendwise.plans.ledger import fine_ledger
from lendwise.sources.tables import Tables
from tests.oracle import assert_same, duck, spark_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_history_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(history.run_debt_history(spark, path), duck(path), reference_sql("debt_history")) > 0


@pytest.mark.parametrize("since,until", [("2025-03-01", "2025-03-02"), ("2025-02-20 12:00:00", "2025-04-03"), ("2026-01-01", "2025-06-15")])
def test_a_moved_ledger_equals_a_fresh_one(spark, tiny, tmp_path, since, until):
    t = Tables(spark, tiny)
    history.run_debt_history(spark, tiny, out=str(tmp_path / "history"))
    before, after = (fine_ledger(t.loans, t.payment, t.fine_account, as_of) for as_of in (since, until))
    moved = history.move_ledger(spark, before, str(tmp_path / "history"), since, until)
    assert sorted(spark_rows(moved)) == sorted(spark_rows(after))


def test_one_day_reads_one_month(spark, tiny, tmp_path):
    path = str(tmp_path / "history")
    whole = history.run_debt_history(spark, tiny, out=path)
    day = whole.groupBy("day").count().orderBy("count", ascending=False).first()["day"]
    one = history.read_history(spark, path, day, day + dt.timedelta(days=1))
    assert sorted(spark_rows(one)) == sorted(spark_rows(whole.filter(whole.day == day)))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "GreaterThanOrEqual(day" in plan
