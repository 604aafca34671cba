"""The loan forecast learns from earlier weeks only, and beats or nearly equals a constant."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendwise.plans.forecast import forecast_loans, run_forecast_loans
from lendwise.sources.tables import Tables

AS_OF = dt.date(2026, 11, 20)
FIRST_PAST = AS_OF - dt.timedelta(days=55)


def _loans(spark, per_week):
    """Loans of one item made up for the test: ``per_week(week)`` of them start in each week up to ``AS_OF``."""
    days = [AS_OF - dt.timedelta(days=7 * back + 3) for back in range(130) for _ in range(per_week(back))]
    loans = spark.createDataFrame([(i, 1, day) for i, day in enumerate(days)], "loan_id long, item_id long, loan_start date")
    return loans, spark.createDataFrame([(1, 1)], "item_id long, type_id long"), spark.createDataFrame([(1, "Book")], "type_id long, item_type string")


def test_counts_and_weeks(spark, small):
    t, rows = Tables(spark, small), run_forecast_loans(spark, small).collect()
    known = t.loans.dropDuplicates(["loan_id"]).join(t.catalogue_item.select("item_id", "type_id"), "item_id").join(t.item_type, "type_id")
    past = known.filter(F.col("loan_start").between(FIRST_PAST, AS_OF))
    assert sum(r.actual for r in rows if r.actual is not None) == past.count()
    starts = sorted({r.week_start for r in rows})
    assert starts == [FIRST_PAST + dt.timedelta(days=7 * i) for i in range(16)]
    assert all((r.actual is None) == (r.week_start > AS_OF) and r.forecast >= 0 for r in rows)
    before = known.filter(F.col("loan_start").between(FIRST_PAST - dt.timedelta(days=56), FIRST_PAST - dt.timedelta(days=1)))
    constant = {r.item_type: r["count"] / 8 for r in before.groupBy("item_type").count().collect()}
    judged = [r for r in rows if r.actual is not None]
    plain = sum(abs(constant.get(r.item_type, 0) - r.actual) for r in judged)
    assert sum(abs(r.forecast - r.actual) for r in judged) <= 1.5 * plain + len(judged)


@pytest.mark.parametrize("last_day, unchanged", [(FIRST_PAST - dt.timedelta(days=1), 8), (AS_OF, 16)])
def test_later_loans_change_no_forecast(spark, small, last_day, unchanged):
    t = Tables(spark, small)

    def forecasts(loans):
        rows = forecast_loans(loans, t.catalogue_item, t.item_type).collect()
        weeks = sorted({r.week_start for r in rows})[:unchanged]
        return {(r.week_start, r.item_type): r.forecast for r in rows if r.week_start in weeks}

    assert forecasts(t.loans) == forecasts(t.loans.filter((F.col("loan_start") <= F.lit(last_day)) | (F.col("loan_id") % 2 == 0)))


def test_a_yearly_peak_is_foreseen(spark):
    rows = forecast_loans(*_loans(spark, lambda back: 60 if back % 52 < 6 else 20)).collect()
    peak = [r for r in rows if r.actual == 60]
    assert len(peak) == 6 and sum(r.forecast for r in peak) / 6 > 45


def test_no_loans(spark):
    assert forecast_loans(*_loans(spark, lambda back: 0)).isEmpty()
