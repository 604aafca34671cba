"""Change feeds: merges, change reports and releasing items, with the feed laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lendwise.plans import changes as ch
from lendwise.plans import reference_sql
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import read_table
from tests.oracle import assert_same, duck, spark_rows

CASES = {
    "merge_loan_changes": ch.run_merge_loan_changes,
    "merge_payment_changes": ch.run_merge_payment_changes,
    "change_set": ch.run_change_set,
    "release_returned_items": ch.run_release_returned_items,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_changes_match_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same(CASES[name](spark, path), duck(path), reference_sql(name))


def test_merge_is_idempotent_and_order_free(spark, tiny):
    loans = read_table(spark, tiny, "loans")
    feed = read_table(spark, tiny, "loan_changes")
    once = ch.merge_loan_changes(loans, feed)
    twice = ch.merge_loan_changes(once, feed)
    shuffled = ch.merge_loan_changes(loans, feed.unionByName(feed).orderBy("ingested_at").repartition(5))
    base = sorted(spark_rows(once))
    assert sorted(spark_rows(twice)) == base
    assert sorted(spark_rows(shuffled)) == base


def _change(seq, op, loan_id, item_id, end):
    """A made-up loan change row."""
    ts = dt.datetime(2026, 12, 1, 10, 0, 0)
    return (seq, op, loan_id, 7, item_id, dt.date(2026, 11, 1), dt.date(2026, 11, 15), end, Decimal(0), ts, ts)


def test_release_uses_the_loans_item_and_latest_change(spark):
    items = spark.createDataFrame(
        [(i, f"Title {i}", 1, 1, 2000, None, dt.date(2020, 1, 1), "Loan", None) for i in (1, 2, 3, 50)],
        SCHEMAS["catalogue_item"],
    )
    feed = spark.createDataFrame(
        [
            _change(1, "update", 2, 50, dt.date(2026, 11, 20)),
            _change(2, "update", 3, 3, dt.date(2026, 11, 20)),
            _change(3, "update", 3, 3, None),
            _change(4, "insert", 1, 1, dt.date(2026, 11, 20)),
        ],
        SCHEMAS["loan_changes"],
    )
    status = {r.item_id: r.current_status for r in ch.release_returned_items(items, feed).collect()}
    assert status == {1: "Loan", 2: "Loan", 3: "Loan", 50: "Available"}
