"""Dealing the rows of a large table out by key, to as many tasks as its size asks for.

A task that drops repeats, merges changes or sorts by key holds its rows in memory, and a
fixed number of tasks would each hold more as the library grows. Here the number of tasks
follows the number of rows, so what one task holds stays the same.

A stored table's rows are counted from the footers of its files. Small tables are left to
the session's own number of shuffle partitions, as are tables stored in buckets until they
are large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task gets, about 100 MB in memory for the widest of the loan jobs.
ROWS_PER_TASK = 250_000
#: Tables of fewer tasks are small.
FEW_TASKS = 4


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks the rows of all ``tables`` together are worth."""
    return sum(table.count() for table in tables) // ROWS_PER_TASK + 1


def deal(df: DataFrame, key: str | list[str], tasks: int) -> DataFrame:
    """``df`` dealt out by ``key`` to at least ``tasks`` tasks, or as it is if those are few.

    Frames dealt by the same key with the same ``tasks`` are joined without another shuffle.
    """
    if tasks <= FEW_TASKS:
        return df
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [key] if isinstance(key, str) else key
    return df.repartition(max(tasks, usual), *keys)


def gather(df: DataFrame, key: str | list[str], tasks: int) -> DataFrame:
    """As ``deal``, but the rows of a key come together in one task however few the rows are."""
    keys = [key] if isinstance(key, str) else key
    return deal(df, keys, tasks) if tasks > FEW_TASKS else df.repartition(*keys)
