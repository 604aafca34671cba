"""Snapshots: tampering is found, and only damaged key ranges are written anew."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from lendwise.plans import snapshots as sn
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import read_table, write_table


def test_snapshot_verifies_and_detects_tampering(spark, tiny):
    snap = tempfile.mkdtemp(prefix="snapshot-test-")
    sn.write_snapshot(spark, tiny, snap, tables=["item_type", "author", "payment", "loans"])
    assert all(r.ok for r in sn.verify_snapshot(spark, snap).collect())

    def rewrite(name, change):
        copy = spark.read.parquet(f"{snap}/tables/{name}")
        changed = change(copy)
        target = tempfile.mkdtemp(prefix="tampered-")
        changed.write.mode("overwrite").parquet(target)
        spark.read.parquet(target).write.mode("overwrite").parquet(f"{snap}/tables/{name}")

    rewrite("author", lambda df: df.withColumn("author_last_name", F.when(F.col("author_id") == 1, F.lit("Changed")).otherwise(F.col("author_last_name"))))
    rewrite("payment", lambda df: df.filter(F.col("payment_id") != 1))
    rewrite("loans", lambda df: df.unionByName(df.limit(1)))
    result = {r.table_name: r.ok for r in sn.verify_snapshot(spark, snap).collect()}
    assert result == {"item_type": True, "author": False, "payment": False, "loans": False}


def test_snapshot_reports_a_damaged_file(spark, tiny, tmp_path):
    snap = str(tmp_path / "snap")
    sn.write_snapshot(spark, tiny, snap, tables=["item_type", "author"])
    for part in Path(snap, "tables", "author").rglob("*part-*"):
        part.write_bytes(b"")  # a file cut off for the test
    assert {r.table_name: r.ok for r in sn.verify_snapshot(spark, snap).collect()} == {"item_type": True, "author": False}


def test_checksums_are_exact_sums_without_adding_decimals_row_by_row(spark):
    numbers = [2**63 - 1] * 5 + [-(2**63)] * 2 + [-1, 0, 1, 2**44, -(2**22) - 7]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    summed = df.agg(sn._exact_sum(F.col("n")).alias("s"))
    assert summed.first().s == sum(numbers)
    assert df.filter("n = 5").agg(sn._exact_sum(F.col("n"))).first()[0] == 0
    digests = sn._range_digests("item_type", spark.createDataFrame([(1, "Book", 0)], "type_id long, item_type string, key_range long"))
    assert "sum(cast(" not in digests._jdf.queryExecution().optimizedPlan().toString()


def _files(snap):
    return {str(path): path.stat().st_mtime_ns for path in Path(snap).rglob("*.parquet")}


def _same_rows(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_repair_writes_only_the_damaged_ranges(spark, tiny, tmp_path):
    snap, tables = str(tmp_path / "snap"), ["author", "loans", "item_type"]
    sn.write_snapshot(spark, tiny, snap, tables, range_keys=500)
    ranges = sorted(Path(snap, "tables", "loans").glob("part=*/key_range=*"))
    assert len(ranges) > 5
    for file in ranges[2].glob("*part-*"):
        file.write_bytes(b"")  # a file cut off for the test
    lost = int(ranges[2].name.split("=")[1])
    before = _files(snap)

    loans = read_table(spark, tiny, "loans")
    expected = loans.filter(F.floor(F.col("loan_id") / 500) == lost).count()
    result = {r.table_name: r[1:] for r in sn.repair_snapshot(spark, tiny, snap).collect()}
    assert result["loans"] == (expected, 0, loans.count(), True)
    assert result["author"][:2] == (0, 0) and result["item_type"] == (0, 0, 5, True)

    after = _files(snap)
    assert before.items() <= after.items()
    written = [path for path in after.keys() - before.keys() if "/tables/" in path]
    assert written and all("/loans/" in path and f"key_range={lost}/" in path for path in written)
    damage = spark.read.parquet(f"{snap}/damage").collect()
    assert [(r.table_name, r.first_key, r.last_key, r.missing_rows) for r in damage] == [("loans", lost * 500, lost * 500 + 499, expected)]
    assert _same_rows(sn.read_copy(spark, snap, "loans"), loans)
    assert all(r.ok for r in sn.verify_snapshot(spark, snap).collect())

    again = sn.repair_snapshot(spark, tiny, snap).collect()
    assert all(r.missing_rows == r.extra_rows == 0 and r.ok for r in again)
    assert _files(snap) == after


def test_repair_follows_the_live_tables(spark, tmp_path):
    live, later, snap = (str(tmp_path / name) for name in ("live", "later", "snap"))
    schema = SCHEMAS["author"]
    rows = [(1, "A", "B"), (1, "A", "B"), (250, None, "C"), (-5, "", "D"), (None, "x", "y")]
    write_table(spark.createDataFrame(rows, schema), live, "author")
    write_table(spark.createDataFrame([], SCHEMAS["item_type"]), live, "item_type")
    sn.write_snapshot(spark, live, snap, ["author", "item_type"], range_keys=100)
    assert {r.table_name: (r.row_count, r.ok) for r in sn.verify_snapshot(spark, snap).collect()} == {"author": (5, True), "item_type": (0, True)}

    # One repeat gone, null became '', one range emptied, one new range.
    changed = [(1, "A", "B"), (250, "", "C"), (None, "x", "y"), (999, "n", "n")]
    write_table(spark.createDataFrame(changed, schema), later, "author")
    write_table(spark.createDataFrame([(1, "Book")], SCHEMAS["item_type"]), later, "item_type")
    result = {r.table_name: r[1:] for r in sn.repair_snapshot(spark, later, snap).collect()}
    assert result == {"author": (2, 3, 4, True), "item_type": (1, 0, 1, True)}
    assert _same_rows(sn.read_copy(spark, snap, "author"), read_table(spark, later, "author"))
