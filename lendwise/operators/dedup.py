"""Collapsing repeated rows.

Loans, change feeds and desk requests may repeat a row exactly (same key, same
values). ``one_per_key`` keeps one row per key with a hash aggregation on the key
alone, partial on the map side, so a repeated hot key costs one row per map task in
the shuffle. Apply filters before calling it: Catalyst does not push a filter on a
non-key column through the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendwise.operators.dealing import deal, tasks_for


def one_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def distinct_loans(loans: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per ``loan_id`` (repeated loan rows are exact copies).

    ``tasks`` is for callers who know how many the rows are worth; without it they are counted.
    """
    return one_per_key(deal(loans, "loan_id", tasks or tasks_for(loans)), "loan_id")
