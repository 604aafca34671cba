"""Saved copies of the tables: writing them, checking them, and mending damaged parts.

A copy is stored in ranges of each table's key (its first column), one folder per range.
The manifest holds the row count and checksum of every range, and the sums over a table's
ranges are the table's own, so damage is traced to its ranges by reading the copy once and
shuffling only one short row per range and task.

Nothing in a snapshot is ever overwritten. Mended ranges are written beside the damaged ones,
and a manifest entry added last says which rows count. A run that dies before that leaves the
snapshot as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.hashing import row_hashes
from lendwise.schema import ALL_TABLES, SCHEMAS
from lendwise.sources.tables import MISSING, read_table
from lendwise.sources.workspace import materialize, run_folder

#: Fewest key values in a range; tables with a wider span of keys get wider ranges.
RANGE_KEYS = 100_000
#: Most ranges a table is cut into when it is first written.
MAX_RANGES = 10_000
#: So many tables are written at the same time, so that small ones do not leave the cluster idle.
TABLES_AT_ONCE = 4

SUM = "decimal(38,0)"
DIGEST = ["row_count", "sum1", "sum2"]
MANIFEST_TYPES = {
    "table_name": "string",
    "key_range": "bigint",
    "range_keys": "bigint",
    "part": "string",
    "version": "int",
    "row_count": "bigint",
    "sum1": SUM,
    "sum2": SUM,
}
MANIFEST_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in MANIFEST_TYPES.items())


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def for_each_table(work: Callable[[str], object], tables: Iterable[str]) -> list:
    """The results of ``work`` for every table, in the order of ``tables``."""
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return list(pool.map(work, tables))


def _range_of(key: str, range_keys: int) -> Column:
    """The number of the key's range; rows without a key go to range 0."""
    return F.coalesce(F.floor(F.col(key) / F.lit(range_keys)).cast("long"), F.lit(0).cast("long"))


def _exact_sum(numbers: Column) -> Column:
    """The sum of 64-bit numbers as a decimal, 0 for no rows.

    Their upper, middle and lower bits are summed up as plain integers, which takes far less time
    than adding decimals row by row and holds for 2^41 rows.
    """
    mask = F.lit((1 << 22) - 1).cast("long")
    parts = [F.shiftright(numbers, 44), F.shiftright(numbers, 22).bitwiseAND(mask), numbers.bitwiseAND(mask)]
    upper, middle, lower = (F.coalesce(F.sum(part), F.lit(0)).cast("decimal(19,0)") for part in parts)
    unit = F.lit(1 << 22).cast("decimal(7,0)")
    return ((upper * unit + middle) * unit + lower).cast(SUM)


def _digest_columns(table: str, df: DataFrame) -> list[Column]:
    first, second = row_hashes(df.select(*SCHEMAS[table].fieldNames()))
    return [
        F.count(F.lit(1)).alias("row_count"),
        _exact_sum(first).alias("sum1"),
        _exact_sum(second).alias("sum2"),
    ]


def _range_digests(table: str, ranged: DataFrame) -> DataFrame:
    digests = ranged.groupBy("key_range").agg(*_digest_columns(table, ranged))
    return digests.select(F.lit(table).alias("table_name"), "key_range", *DIGEST)


def _ranged(spark: SparkSession, folder, table: str, range_keys: int) -> DataFrame:
    rows = read_table(spark, folder, table)
    return rows.withColumn("key_range", _range_of(rows.columns[0], range_keys))


def _new_part() -> str:
    """A name for the rows that one run writes. It starts with a letter, so that no reader takes it for a number."""
    return f"copy-{uuid.uuid4().hex}"


def _write_part(ranged: DataFrame, snapshot: str, table: str, part: str) -> None:
    """Add rows to the copy of ``table``. Callers deal every range to one task, so it is one file."""
    ranged.withColumn("part", F.lit(part)).write.mode("append").partitionBy("part", "key_range").parquet(f"{snapshot}/tables/{table}")


def _read_parts(spark: SparkSession, snapshot: str, table: str) -> DataFrame:
    """All rows stored for ``table``, replaced ranges included. Files that cannot be read
    count as lost rows."""
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField("part", T.StringType()), T.StructField("key_range", T.LongType())])
    try:
        reader = spark.read.schema(schema).option("ignoreCorruptFiles", True).option("ignoreMissingFiles", True)
        return reader.parquet(f"{snapshot}/tables/{table}")
    except AnalysisException as error:
        if error.getCondition() not in MISSING:
            raise
        return spark.createDataFrame([], schema)


def read_manifest(spark: SparkSession, snapshot: str) -> DataFrame:
    """The latest entry of every range, and one entry without a range for every table."""
    entries = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{snapshot}/manifest")
    latest = F.max_by(F.struct("range_keys", "part", "version", *DIGEST), "version")
    return entries.groupBy("table_name", "key_range").agg(latest.alias("e")).select("table_name", "key_range", "e.*")


def _current(parts: DataFrame, manifest: DataFrame, table: str) -> DataFrame:
    counted = manifest.filter((F.col("table_name") == table) & F.col("key_range").isNotNull())
    return parts.join(counted.select("part", "key_range"), ["part", "key_range"], "left_semi")


def read_copy(spark: SparkSession, snapshot: str, table: str) -> DataFrame:
    """The saved rows of ``table``, to restore or query them."""
    copy = _current(_read_parts(spark, snapshot, table), read_manifest(spark, snapshot), table)
    return copy.select(*SCHEMAS[table].fieldNames())


def _append_manifest(entries: DataFrame, snapshot: str) -> None:
    typed = [F.col(name).cast(kind).alias(name) for name, kind in MANIFEST_TYPES.items()]
    entries.select(*typed).coalesce(1).write.mode("append").parquet(f"{snapshot}/manifest")


def write_snapshot(spark: SparkSession, folder, snapshot: str, tables=ALL_TABLES, range_keys: int = RANGE_KEYS) -> DataFrame:
    """Copy every table to the new folder ``snapshot`` and write its manifest.

    Rows are counted and summed up while they are written. The ranges are summed up from the
    written files, so a copy that differs from its source is noticed here. Returns one row per
    table: row_count and checksum of the source.
    """
    part = _new_part()

    def copied(table: str) -> tuple[tuple, DataFrame]:
        key = SCHEMAS[table].fieldNames()[0]
        low, high = read_table(spark, folder, table).agg(F.min(key), F.max(key)).first()
        width = max(range_keys, ((high or 0) - (low or 0)) // MAX_RANGES + 1)
        ranged = _ranged(spark, folder, table, width).repartition("key_range")
        seen = Observation()
        _write_part(ranged.observe(seen, *_digest_columns(table, ranged)), snapshot, table, part)
        total = (table, width, *(seen.get.get(name, 0) for name in DIGEST))
        return total, _range_digests(table, _read_parts(spark, snapshot, table)).withColumn("range_keys", F.lit(width))

    totals, digests = zip(*for_each_table(copied, tables))
    source = spark.createDataFrame(
        [(table, width, count, str(sum1), str(sum2)) for table, width, count, sum1, sum2 in totals],
        "table_name string, range_keys bigint, row_count bigint, sum1 string, sum2 string",
    )
    ranges = materialize(_union(digests), f"{run_folder(spark, 'snapshot-ranges')}/ranges")
    written = ranges.groupBy("table_name").agg(*[F.sum(name).alias(f"written_{name}") for name in DIGEST])
    lost = source.join(written, "table_name", "left").filter(
        reduce(lambda a, b: a | b, [F.col(name).cast(SUM) != F.coalesce(F.col(f"written_{name}"), F.lit(0)).cast(SUM) for name in DIGEST])
    )
    differing = [row["table_name"] for row in lost.select("table_name").collect()]
    if differing:
        raise RuntimeError(f"the written copy differs from its source: {', '.join(differing)}")
    whole = source.select("table_name", F.lit(None).cast("long").alias("key_range"), "range_keys", *[F.lit(0).cast(SUM).alias(name) for name in DIGEST])
    entries = ranges.unionByName(whole).withColumn("part", F.lit(part)).withColumn("version", F.lit(0))
    _append_manifest(entries, snapshot)
    return source.select("table_name", "row_count", F.concat_ws(":", "sum1", "sum2").alias("checksum"))


def _prefixed(digests: DataFrame, prefix: str) -> DataFrame:
    return digests.select("table_name", "key_range", *[F.col(name).alias(f"{prefix}_{name}") for name in DIGEST])


def _differ(left: str, right: str) -> Column:
    return reduce(lambda a, b: a | b, [F.col(f"{left}_{name}") != F.col(f"{right}_{name}") for name in DIGEST])


def _side_by_side(*sides: tuple[str, DataFrame]) -> DataFrame:
    """One row per table and range with the digests of every side; a side without rows has zeros."""
    joined = reduce(lambda a, b: a.join(b, ["table_name", "key_range"], "full"), [_prefixed(df, name) for name, df in sides])
    return joined.fillna(0)


def verify_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read the copy again: per table its rows, and ``ok`` if every range has the row count and
    checksum that the manifest states. Rows in unreadable files are missing from ``row_count``."""
    manifest = read_manifest(spark, snapshot)
    tables = manifest.filter(F.col("key_range").isNull()).select("table_name")
    names = [row["table_name"] for row in tables.collect()]
    copy = _union([_range_digests(name, _current(_read_parts(spark, snapshot, name), manifest, name)) for name in names])
    compared = _side_by_side(("copy", copy), ("stated", manifest.filter(F.col("key_range").isNotNull())))
    found = compared.groupBy("table_name").agg(F.sum("copy_row_count").alias("row_count"), F.max(_differ("copy", "stated")).alias("differs"))
    return tables.join(found, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), (~F.coalesce("differs", F.lit(False))).alias("ok")
    )


def _row_differences(table: str, live: DataFrame, copy: DataFrame) -> DataFrame:
    """Per range, how many rows only the live table has and how many only the copy has.
    Rows travel as two hashes, and repeats count."""
    signed = []
    for rows, sign in ((live, 1), (copy, -1)):
        first, second = row_hashes(rows.select(*SCHEMAS[table].fieldNames()))
        signed.append(rows.select("key_range", first.alias("h1"), second.alias("h2"), F.lit(sign).alias("sign")))
    surplus = _union(signed).groupBy("key_range", "h1", "h2").agg(F.sum("sign").alias("n"))
    return surplus.groupBy("key_range").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("extra_rows")
    ).withColumn("table_name", F.lit(table))


def repair_snapshot(spark: SparkSession, folder, snapshot: str) -> DataFrame:
    """Find the ranges in which the copy differs from the live tables, and write only those anew.

    Returns one row per table: missing_rows that the copy lacked, extra_rows it had beyond the
    table's, row_count of the mended copy, and ``ok`` if that copy equals the table. Each mended
    range is listed with its keys in ``snapshot/damage``. A sound copy is only read.
    """
    work, part = run_folder(spark, "repair_snapshot"), _new_part()
    manifest = materialize(read_manifest(spark, snapshot), f"{work}/manifest")
    widths = {row["table_name"]: row["range_keys"] for row in manifest.filter(F.col("key_range").isNull()).collect()}
    version = manifest.agg(F.max("version")).first()[0] + 1
    live = {table: _ranged(spark, folder, table, width) for table, width in widths.items()}
    copy = {table: _current(_read_parts(spark, snapshot, table), manifest, table) for table in widths}
    compared = materialize(
        _side_by_side(
            ("live", _union([_range_digests(table, rows) for table, rows in live.items()])),
            ("copy", _union([_range_digests(table, rows) for table, rows in copy.items()])),
            ("stated", manifest.filter(F.col("key_range").isNotNull())),
        ).withColumn("damaged", _differ("live", "copy") | _differ("live", "stated")),
        f"{work}/compared",
    )
    damaged = compared.filter("damaged")
    damaged_tables = [row["table_name"] for row in damaged.select("table_name").distinct().collect()]
    sound = compared.filter("NOT damaged").groupBy("table_name").agg(F.sum("copy_row_count").alias("sound_rows"))
    tables = spark.createDataFrame(list(widths.items()), "table_name string, range_keys bigint")
    if not damaged_tables:
        return tables.join(sound, "table_name", "left").select(
            "table_name",
            F.lit(0).cast("long").alias("missing_rows"),
            F.lit(0).cast("long").alias("extra_rows"),
            F.coalesce("sound_rows", F.lit(0)).cast("long").alias("row_count"),
            F.lit(True).alias("ok"),
        )

    differences = []
    for table in damaged_tables:
        ranges = damaged.filter(F.col("table_name") == table).select("key_range")
        wanted = live[table].join(ranges, "key_range", "left_semi")
        differences.append(_row_differences(table, wanted, copy[table].join(ranges, "key_range", "left_semi")))
    report = materialize(_union(differences), f"{work}/differences")

    def mended(table: str) -> DataFrame:
        ranges = damaged.filter(F.col("table_name") == table).select("key_range")
        _write_part(live[table].join(ranges, "key_range", "left_semi").repartition("key_range"), snapshot, table, part)
        return _range_digests(table, _read_parts(spark, snapshot, table).filter(F.col("part") == part))

    reread = _prefixed(_union(for_each_table(mended, damaged_tables)), "new")
    checked = materialize(
        damaged.join(reread, ["table_name", "key_range"], "left").join(report, ["table_name", "key_range"], "left").fillna(0),
        f"{work}/mended",
    ).join(tables, "table_name")
    first_key = F.col("key_range") * F.col("range_keys")
    checked.select(
        "table_name", first_key.alias("first_key"), (first_key + F.col("range_keys") - 1).alias("last_key"), "missing_rows", "extra_rows", F.lit(part).alias("part")
    ).coalesce(1).write.mode("append").parquet(f"{snapshot}/damage")
    _append_manifest(
        checked.select("table_name", "key_range", "range_keys", F.lit(part).alias("part"), F.lit(version).alias("version"), *[F.col(f"new_{name}").alias(name) for name in DIGEST]),
        snapshot,
    )
    totals = checked.groupBy("table_name").agg(
        F.sum("missing_rows").alias("missing_rows"),
        F.sum("extra_rows").alias("extra_rows"),
        F.sum("new_row_count").alias("new_rows"),
        F.max(_differ("new", "live")).alias("differs"),
    )
    return tables.join(sound, "table_name", "left").join(totals, "table_name", "left").select(
        "table_name",
        F.coalesce("missing_rows", F.lit(0)).cast("long").alias("missing_rows"),
        F.coalesce("extra_rows", F.lit(0)).cast("long").alias("extra_rows"),
        (F.coalesce("sound_rows", F.lit(0)) + F.coalesce("new_rows", F.lit(0))).cast("long").alias("row_count"),
        (~F.coalesce("differs", F.lit(False))).alias("ok"),
    )


def run_write_snapshot(spark: SparkSession, folder: str, snapshot: str | None = None) -> DataFrame:
    return write_snapshot(spark, folder, snapshot or run_folder(spark, "snapshot"))
