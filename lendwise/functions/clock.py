"""The job clock.

Every job that depends on "now" takes it as an explicit ``as_of`` timestamp read
once per job, so reruns are reproducible and all actions of one job agree. A date
given as ``as_of`` means its midnight. Comparisons of date columns with ``as_of``
are rewritten into date comparisons with literal bounds, which Parquet can use to
skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-11-20 12:00:00"


def parse_as_of(as_of: str | dt.date | dt.datetime | None) -> dt.datetime:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    text = str(as_of).strip().replace("T", " ")
    if len(text) == 10:
        return dt.datetime.strptime(text, "%Y-%m-%d")
    return dt.datetime.fromisoformat(text)


def as_of_date(as_of) -> dt.date:
    return parse_as_of(as_of).date()


def _is_midnight(ts: dt.datetime) -> bool:
    return ts.time() == dt.time(0, 0)


def date_before(c: str | Column, as_of) -> Column:
    """``date < as_of`` where the date stands for its midnight."""
    ts = parse_as_of(as_of)
    c = F.col(c) if isinstance(c, str) else c
    if _is_midnight(ts):
        return c < F.lit(ts.date())
    return c <= F.lit(ts.date())


def first_date_at_or_after(ts: dt.datetime) -> dt.date:
    """The earliest date whose midnight is not before ``ts``."""
    return ts.date() if _is_midnight(ts) else ts.date() + dt.timedelta(days=1)


def date_within(c: str | Column, as_of, days: int) -> Column:
    """``as_of <= date <= as_of + days`` with exact time arithmetic.

    A date compares as its midnight, so with a non-midnight ``as_of`` a date equal
    to ``as_of``'s own date falls before it and is excluded.
    """
    ts = parse_as_of(as_of)
    lower = first_date_at_or_after(ts)
    upper = (ts + dt.timedelta(days=days)).date()
    c = F.col(c) if isinstance(c, str) else c
    return c.between(F.lit(lower), F.lit(upper))
