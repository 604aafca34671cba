"""Large tables are dealt out to as many tasks as their rows ask for."""

from __future__ import annotations

import re
import sys

import pytest
from pyspark.sql import functions as F

from lendwise.operators import dealing
from lendwise.operators.dedup import distinct_loans
from lendwise.plans.back_out import run_back_out_changes
from lendwise.plans.changes import merge_loan_changes
from lendwise.plans.ledger import run_incremental_fine_refresh
from lendwise.plans.nightly import table_difference
from lendwise.plans.reports import run_loan_fee_report, run_loan_history, run_loan_history_with_fees
from lendwise.plans.timelines import loan_versions
from lendwise.sources.tables import Tables
from lendwise.streaming.jobs import run_stream_item_availability, run_stream_member_balances
from tests.oracle import spark_rows

MODULE_THAT_DEALS = {
    run_back_out_changes: "lendwise.plans.back_out",
    run_incremental_fine_refresh: "lendwise.plans.ledger",
    run_stream_item_availability: "lendwise.streaming.feeds",
    run_stream_member_balances: "lendwise.streaming.feeds",
}


@pytest.mark.parametrize("job", ["distinct_loans", "merge_loan_changes", "loan_versions"])
def test_tasks_follow_the_rows_and_results_stay(spark, tiny, monkeypatch, job):
    t = Tables(spark, tiny)
    run = {
        "distinct_loans": lambda: distinct_loans(t.loans),
        "merge_loan_changes": lambda: merge_loan_changes(t.loans, t.loan_changes),
        "loan_versions": lambda: loan_versions(t.loans, t.loan_changes),
    }[job]
    expected = sorted(spark_rows(run()), key=repr)
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    dealt = run()
    rows_of_a_task = dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert rows_of_a_task < 300
    assert sorted(spark_rows(dealt), key=repr) == expected


@pytest.mark.parametrize("run", [run_loan_history, run_loan_history_with_fees, run_loan_fee_report])
def test_lists_of_all_loans_deal_their_joins_out(spark, tiny, monkeypatch, run):
    expected = sorted(spark_rows(run(spark, tiny)), key=repr)
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 100)
    listed = run(spark, tiny)
    plan = listed._jdf.queryExecution().optimizedPlan().toString()
    # Repeated loans are dropped where the first join has gathered them, not after a shuffle by loan.
    assert sorted(re.findall(r"RepartitionByExpression \[(\w+)#", plan)) == ["item_id", "member_id"]
    assert sorted(spark_rows(listed), key=repr) == expected


def test_authors_meet_the_items_before_the_loans_do(spark, tiny):
    lines = run_loan_history(spark, tiny)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [key for line in lines if "Join Inner" in line for key in ("item_id", "author_id") if key in line]
    assert joins == ["item_id", "author_id"]


@pytest.mark.parametrize("run", list(MODULE_THAT_DEALS))
def test_jobs_give_the_same_rows_when_their_tables_are_dealt_out(spark, tiny, monkeypatch, run):
    expected = sorted(spark_rows(run(spark, tiny)), key=repr)
    dealt = []

    def recorded(df, *args, deal=dealing.deal):
        out = deal(df, *args)
        dealt.append(out is not df)
        return out

    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(sys.modules[MODULE_THAT_DEALS[run]], "deal", recorded)
    assert sorted(spark_rows(run(spark, tiny)), key=repr) == expected
    assert any(dealt)


def test_comparing_large_tables_deals_their_rows_out(spark, tiny, monkeypatch):
    t = Tables(spark, tiny)
    merged = merge_loan_changes(t.loans, t.loan_changes)
    expected = table_difference(t.loans, merged, "loans").collect()
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 400)
    compared = table_difference(t.loans, merged, "loans")
    tasks = dealing.tasks_for(t.loans, merged)
    assert tasks > 8
    assert f"hashpartitioning(loan_id, {tasks})" in re.sub(r"#\d+L?", "", compared._jdf.queryExecution().executedPlan().toString())
    assert compared.collect() == expected
