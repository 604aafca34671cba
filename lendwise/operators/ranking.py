"""Top-k reports.

``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of k rows
per partition, so no full sort or single-task shuffle of the input happens. Ranks are
then numbered over at most k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must be a total order), numbered 1..k."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
