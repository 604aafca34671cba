"""Comparing all rows of a group without gathering a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparison_cells(rows: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """``rows`` with a ``cell``, in which a task compares rows with equal ``keys``.

    A group of at most ``size`` rows is one cell. The rows of a larger one are dealt into
    blocks by ``member``, and repeated so that every two blocks meet in a cell of about ``size``.
    """
    large = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > size)
    large = large.select(*keys, F.ceil(2 * F.col("_rows") / size).alias("_blocks"))
    own, other = F.pmod(F.xxhash64(member), F.col("_blocks")), F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)
    return (
        rows.join(large, keys, "left")
        .withColumn("_blocks", F.coalesce("_blocks", F.lit(1).cast("long")))
        .select(*rows.columns, "_blocks", own.alias("_own"), F.explode(other).alias("_other"))
        .withColumn("cell", F.least("_own", "_other") * F.col("_blocks") + F.greatest("_own", "_other"))
        .select(*rows.columns, "cell")
    )
