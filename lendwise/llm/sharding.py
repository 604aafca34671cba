"""Dealing documents into shards by a computable shuffle.

Every document gets a row number, the row numbers are permuted by a Feistel network over
[0, n), and the permuted number gives the shard (remainder) and the slot (quotient). So
shards differ by one row at most, slots have no gaps, the same seed always gives the same
shuffle, and the place of a row number can be computed without the data.

Row numbers follow the documents' ids within hash buckets, so no task numbers all rows.
Rows without an id, and rows with equal ids, are told apart by the text's checksum and
size; rows equal in all of these are interchangeable. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.corpus import read_corpus, text_or_empty
from lendwise.sources.workspace import materialize, run_folder

SHARDS = 16
SEED = 2024
BUCKETS = 8192
ROUNDS = 6


def row_numbers(rows: DataFrame, keys: list[str], scratch: str) -> tuple[DataFrame, int]:
    """``rows`` with ``_row`` 0, 1, ..., the same for equal tables, and their count."""
    bucketed = materialize(rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))), f"{scratch}/rows")
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # over at most BUCKETS rows
    starts = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys))
    numbered = bucketed.withColumn("_inside", inside).join(F.broadcast(starts), "_bucket")
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    return numbered.withColumn("_row", F.col("_start") + F.col("_inside") - 1).drop("_bucket", "_inside", "_start"), total


def permuted(number: Column, n: int, seed: int = SEED) -> Column:
    """A permutation of [0, ``n``).

    The network works on pairs (left, right) of a grid just larger than ``n``. A number that
    leaves [0, n) goes through the network again until it is back. There are fewer numbers
    outside than the grid has columns, which bounds the walk.
    """
    rows = max(1, int(n**0.5))
    columns = -(-n // rows) or 1

    def network(x: Column) -> Column:
        pair = F.struct(F.floor(x / columns).cast("long").alias("left"), F.pmod(x, F.lit(columns)).alias("right"))

        def mix(p: Column, i: Column) -> Column:
            left = F.pmod(p["left"] + F.pmod(F.xxhash64(F.lit(seed), i, p["right"]), F.lit(rows)), F.lit(rows))
            right = F.pmod(p["right"] + F.pmod(F.xxhash64(F.lit(~seed), i, left), F.lit(columns)), F.lit(columns))
            return F.struct(left.alias("left"), right.alias("right"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), pair, mix, lambda p: p["left"] * columns + p["right"])

    def walk(x: Column, _: Column) -> Column:
        return F.when(x < n, x).otherwise(network(x))

    first = network(number.cast("long"))
    outside = F.sequence(F.lit(1), F.lit(max(1, rows * columns - n)))
    return F.transform(F.array(first), lambda x: F.when(x < n, x).otherwise(F.aggregate(outside, x, walk)))[0]


def deal_into_shards(rows: DataFrame, keys: list[str], n_shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``; equal ``keys`` mark interchangeable rows."""
    numbered, total = row_numbers(rows, keys, run_folder(rows.sparkSession, "shards"))
    place = numbered.withColumn("_place", permuted(F.col("_row"), total, seed))
    return place.select(
        *rows.columns,
        F.pmod("_place", F.lit(n_shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / n_shards).alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, n_shards: int = SHARDS, seed: int = SEED) -> None:
    """Write ``docs`` as one folder per shard, each sorted by slot."""
    placed = docs.withColumn("_text", F.crc32(F.encode(text_or_empty(), "UTF-8")))
    dealt = deal_into_shards(placed, ["doc_id", "_text"], n_shards, seed).drop("_text")
    dealt.repartition(n_shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with its size and a checksum of its text."""
    utf8 = F.encode(text_or_empty(), "UTF-8")
    sizes = read_corpus(spark, folder).select(
        "doc_id", (F.octet_length(text_or_empty()) + 1).cast("long").alias("size"), F.crc32(utf8).alias("text_crc32")
    )
    return deal_into_shards(sizes, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
