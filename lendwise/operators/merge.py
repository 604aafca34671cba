"""Upserting a change feed into a table: for each key, the change with the highest
``seq`` wins and replaces every value column, nulls included.

The feed, which is small next to the table, is reduced to its winners by one aggregation
that is partial on the map side and ignores row order and replays (a replay is an equal
struct). Stored rows with a change are dropped by an anti-join on the key alone, the rest
pass through, so merging the same feed twice changes nothing. Large tables are dealt out
together with their feed, to as many tasks as they have rows for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.operators.dealing import deal, tasks_for
from lendwise.operators.dedup import one_per_key


def latest_changes(changes: DataFrame, key: str, values: list[str], tasks: int | None = None) -> DataFrame:
    """Per key, the winning change: ``key, seq, op, values...``.

    ``tasks`` is for callers who know how many the rows are worth; without it they are counted.
    """
    return (
        deal(changes.select(key, "seq", "op", *values), key, tasks or tasks_for(changes))
        .groupBy(key)
        .agg(F.max(F.struct("seq", "op", *values)).alias("w"))
        .select(key, *[F.col(f"w.{c}").alias(c) for c in ["seq", "op", *values]])
    )


def merge_changes(base: DataFrame, changes: DataFrame, key: str, values: list[str], tasks: int | None = None) -> DataFrame:
    """The table after applying every change of the feed.

    Keys without a change keep their stored row (repeats collapse to one); changes
    for unknown keys add a row. ``tasks`` is as for ``latest_changes``.
    """
    tasks = tasks or tasks_for(base, changes)
    changed = deal(changes.select(key), key, tasks)
    untouched = deal(base.select(key, *values), key, tasks).join(changed, key, "left_anti")
    return one_per_key(untouched, key).unionByName(latest_changes(changes, key, values, tasks).select(key, *values))
