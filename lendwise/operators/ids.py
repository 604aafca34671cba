"""Dense, increasing ids for new rows, without funnelling rows through one task.

A global ``row_number`` would sort everything in a single task. Instead the rows are
range-partitioned and sorted on the ordering column, numbered inside each partition,
written once (so a recomputed task cannot renumber them), and shifted by the number
of rows in all earlier partitions. The per-partition counts have one row per
partition, a bound fixed by the partition count, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.sources.workspace import materialize


def assign_ids(df: DataFrame, order_col: str, id_col: str, start_after: int, scratch: str) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + 1, 2, ... in ascending ``order_col`` order.

    ``order_col`` must be unique. ``scratch`` is a new folder for the numbered copy.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    numbered = materialize(numbered, f"{scratch}/numbered")
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_mono").alias("first_mono"))
    rows = sorted(counts.collect(), key=lambda r: r["_part"])
    offsets, running = [], 0
    for r in rows:
        offsets.append((r["_part"], running, r["first_mono"]))
        running += r["n"]
    schema = T.StructType(
        [
            T.StructField("_part", T.IntegerType()),
            T.StructField("_offset", T.LongType()),
            T.StructField("_first_mono", T.LongType()),
        ]
    )
    offset_df = spark.createDataFrame(offsets, schema)
    return (
        numbered.join(F.broadcast(offset_df), "_part")
        .withColumn(
            id_col,
            F.lit(int(start_after)) + F.col("_offset") + (F.col("_mono") - F.col("_first_mono")) + F.lit(1),
        )
        .drop("_part", "_mono", "_offset", "_first_mono")
    )


def max_id(*columns: tuple[DataFrame, str]) -> int:
    """The largest value over several id columns, 0 when all are empty."""
    best = 0
    for df, c in columns:
        value = df.agg(F.max(F.col(c))).first()[0]
        if value is not None and value > best:
            best = int(value)
    return best
