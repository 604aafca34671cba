"""Reports checked against their SQL statement, on generated and on odd tables."""

from __future__ import annotations

import pytest

from lendwise.plans import reference_sql
from lendwise.plans import reports as r
from tests.oracle import assert_same, duck

CASES = {
    "loan_history_with_fees": r.run_loan_history_with_fees,
    "loan_history": r.run_loan_history,
    "loans_due_soon": r.run_loans_due_soon,
    "books_by_author": r.run_books_by_author,
    "total_loans_on": r.run_total_loans_on,
    "loans_per_start_date": r.run_loans_per_start_date,
    "members_by_first_name": r.run_members_by_first_name,
    "loan_with_item": r.run_loan_with_item,
    "loan_fee_report": r.run_loan_fee_report,
    "member_fines_report": r.run_member_fines_report,
    "member_payments_report": r.run_member_payments_report,
    "normalize_published_year": r.run_normalize_published_year,
    "overdue_fees": r.run_overdue_fees,
    "stale_fee_audit": r.run_stale_fee_audit,
    "overdue_open_loans": r.run_overdue_open_loans,
    "item_status_reconcile": r.run_item_status_reconcile,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same(CASES[name](spark, path), duck(path), reference_sql(name))
