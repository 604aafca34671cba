"""Jobs over catalog tables that are stored in buckets."""

from __future__ import annotations

from lendwise.plans import changes, reports, storage
from lendwise.plans.ledger import priced_loans
from lendwise.sources.tables import CATALOG, Tables
from tests.oracle import spark_rows


def test_stored_loans_are_not_shuffled_to_drop_repeats(spark, tiny):
    storage.load_lending_tables(spark, tiny)
    stored, plain = Tables(spark, CATALOG), Tables(spark, tiny)

    def shuffles_by_loan(df):
        return df._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(loan_id")

    def history(t):
        return reports.loan_history(t.loans, t.members, t.catalogue_item, t.author, t.item_type)

    assert [shuffles_by_loan(priced_loans(t.loans)) for t in (plain, stored)] == [1, 0]
    assert [shuffles_by_loan(history(t)) for t in (plain, stored)] == [1, 0]
    # What is left is the feed's own reduction to its latest changes.
    assert [shuffles_by_loan(changes.merge_loan_changes(t.loans, plain.loan_changes)) for t in (plain, stored)] == [2, 1]

    merged = changes.run_merge_loan_changes(spark, [CATALOG, tiny])
    assert sorted(spark_rows(merged), key=repr) == sorted(spark_rows(changes.merge_loan_changes(stored.loans, plain.loan_changes)), key=repr)
