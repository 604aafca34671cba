"""Streaming jobs equal the batch answer for any batch split, replays and a restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.plans import reference_sql
from lendwise.plans.ledger import total_fines
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import Tables, table_path
from lendwise.streaming import jobs
from lendwise.streaming.feeds import ChangeLog, FoldedBatches, RunningSums
from tests.oracle import assert_same, duck

CASES = {
    "stream_loan_changes": jobs.run_stream_loan_changes,
    "stream_payments": jobs.run_stream_payments,
    "stream_daily_checkouts": jobs.run_stream_daily_checkouts,
    "stream_item_availability": jobs.run_stream_item_availability,
    "stream_member_balances": jobs.run_stream_member_balances,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_in_one_batch_matches_sql(spark, tiny, name):
    assert_same(CASES[name](spark, tiny), duck(tiny), reference_sql(name))


def _split_feed(spark, folder, table, parts, target, replay=False, shuffle=False):
    """Write the feed as several files, optionally with every row repeated and the
    files out of seq order."""
    feed = spark.read.parquet(table_path(folder, table))
    if replay:
        feed = feed.unionByName(feed)
    bucket = F.pmod(F.xxhash64("seq"), F.lit(parts)) if shuffle else F.floor(F.col("seq") * parts / (feed.agg(F.max("seq")).first()[0] + 1))
    rows = feed.withColumn("_part", bucket)
    for p in range(parts):
        rows.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{target}/part-{p:03d}")
    return [f"{target}/part-{p:03d}" for p in range(parts)]


def _copy_into(parts, feed_dir):
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(feed_dir, f"{os.path.basename(p)}-{f}"))


@pytest.mark.parametrize("replay,shuffle", [(False, False), (True, True)])
def test_loan_stream_any_split_and_restart(spark, tiny, replay, shuffle):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_feed(spark, tiny, "loan_changes", 4, f"{scratch}/parts", replay=replay, shuffle=shuffle)
    feed_dir = f"{scratch}/feed"
    os.makedirs(feed_dir)
    t = Tables(spark, tiny)
    out, ck = f"{scratch}/out", f"{scratch}/checkpoint"
    _copy_into(parts[:2], feed_dir)
    jobs.stream_loan_changes(spark, t.loans, t.catalogue_item, t.fine_account, feed_dir, out, ck, max_files_per_trigger=1)
    _copy_into(parts[2:], feed_dir)
    result = jobs.stream_loan_changes(spark, t.loans, t.catalogue_item, t.fine_account, feed_dir, out, ck, max_files_per_trigger=1)
    assert_same(result, duck(tiny), reference_sql("stream_loan_changes"))
    fees = _latest(spark, f"{out}/fine_totals", "fine_id", "total_fine")
    final = {r.fine_id: r.total_fine for r in total_fines(t.fine_account, result).collect()}
    assert fees and all(final[k] == v for k, v in fees.items())
    batches = sorted(os.listdir(f"{out}/loans"))
    assert len([b for b in batches if b.startswith("batch=")]) == 4


def _latest(spark, folder, key, value):
    """Per key, the value that the last batch naming it wrote."""
    rows = spark.read.parquet(folder).groupBy(key).agg(F.max(F.struct("batch", value)).alias("w"))
    return {r[key]: r.w[value] for r in rows.collect()}


def _stop_halfway(parts, feed_dir, run):
    """The result of ``run`` after it took the first files, stopped, and went on with the others."""
    os.makedirs(feed_dir)
    _copy_into(parts[:2], feed_dir)
    run()
    _copy_into(parts[2:], feed_dir)
    return run()


def test_payment_stream_resumes_after_stop_with_replays(spark, tiny):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_feed(spark, tiny, "payment_changes", 4, f"{scratch}/parts", replay=True, shuffle=True)
    t = Tables(spark, tiny)
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/checkpoint"
    result = _stop_halfway(
        parts, feed, lambda: jobs.stream_payments(spark, t.payment, t.fine_account, feed, out, ck, max_files_per_trigger=1)
    )
    assert_same(result, duck(tiny), reference_sql("stream_payments"))
    running = _latest(spark, f"{out}/fine_account", "fine_id", "amount_paid")
    final = {r.fine_id: r.amount_paid for r in result.collect()}
    assert running and all(final[k] == v for k, v in running.items())


def test_daily_checkouts_split_matches_sql(spark, tiny):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_feed(spark, tiny, "loan_changes", 3, f"{scratch}/parts", shuffle=True)
    feed_dir = f"{scratch}/feed"
    os.makedirs(feed_dir)
    _copy_into(parts, feed_dir)
    result = jobs.stream_daily_checkouts(spark, feed_dir, f"{scratch}/out", max_files_per_trigger=1)
    assert_same(result, duck(tiny), reference_sql("stream_daily_checkouts"))


def test_daily_checkouts_resume_after_stop_with_replays(spark, tiny):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_feed(spark, tiny, "loan_changes", 4, f"{scratch}/parts", replay=True, shuffle=True)
    feed_dir = f"{scratch}/feed"
    os.makedirs(feed_dir)
    out, ck = f"{scratch}/out", f"{scratch}/checkpoint"
    _copy_into(parts[:2], feed_dir)
    jobs.stream_daily_checkouts(spark, feed_dir, out, ck, max_files_per_trigger=1)
    _copy_into(parts[2:], feed_dir)
    result = jobs.stream_daily_checkouts(spark, feed_dir, out, ck, max_files_per_trigger=1)
    assert_same(result, duck(tiny), reference_sql("stream_daily_checkouts"))
    assert len([b for b in os.listdir(f"{out}/daily") if b.startswith("batch=")]) == 4


def test_item_availability_resumes_and_its_running_table_agrees(spark, tiny):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    parts = _split_feed(spark, tiny, "loan_changes", 4, f"{scratch}/parts", shuffle=True)
    t = Tables(spark, tiny)
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/checkpoint"
    result = _stop_halfway(
        parts, feed, lambda: jobs.stream_item_availability(spark, t.loans, t.catalogue_item, feed, out, ck, max_files_per_trigger=1)
    )
    assert_same(result, duck(tiny), reference_sql("stream_item_availability"))
    running = _latest(spark, f"{out}/item_open", "item_id", "open_loans")
    final = {r.item_id: r.open_loans for r in result.collect()}
    assert running and all(final.get(k, v) == v for k, v in running.items())


def test_member_balances_resume_with_two_feeds(spark, tiny):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    loan_dir, pay_dir = f"{scratch}/loan_feed", f"{scratch}/pay_feed"
    os.makedirs(pay_dir)
    payments = _split_feed(spark, tiny, "payment_changes", 2, f"{scratch}/pp", replay=True)
    t = Tables(spark, tiny)

    def run():
        _copy_into([payments.pop()], pay_dir)
        return jobs.stream_member_balances(
            spark, t.loans, t.payment, loan_dir, pay_dir, f"{scratch}/out", f"{scratch}/checkpoint", max_files_per_trigger=1
        )

    result = _stop_halfway(_split_feed(spark, tiny, "loan_changes", 3, f"{scratch}/lp", shuffle=True), loan_dir, run)
    assert_same(result, duck(tiny), reference_sql("stream_member_balances"))
    running = _latest(spark, f"{scratch}/out/balances", "member_id", "balance")
    final = {r.member_id: r.balance for r in result.collect()}
    assert running and all(final.get(k, 0) == v for k, v in running.items())


def test_running_sums_replace_a_replayed_batch_and_start_again_after_a_gap(spark, tmp_path):
    def rows(*pairs):
        return spark.createDataFrame(pairs, "k long, amount long")

    def update(batch, whole, gained, lost):
        return {r.k: r.amount for r in sums.update(batch, lambda: rows(*whole), rows(*gained), rows(*lost)).collect()}

    sums = RunningSums(spark, str(tmp_path / "sums"), "k", T.LongType())
    assert update(0, [(1, 10), (1, 5), (2, 7)], [(1, 3)], [(1, 5)]) == {1: 13}
    assert update(1, [], [(2, 1), (3, 4)], []) == {2: 8, 3: 4}
    assert update(1, [], [(2, 2)], []) == {2: 9}
    assert update(5, [(2, 100)], [(2, 1)], []) == {2: 101}
    assert update(6, [], [(2, 1)], [(None, 1)]) == {2: 102}


@pytest.mark.parametrize("batches", [1, 2])
def test_item_status_does_not_depend_on_the_batches(spark, tiny, tmp_path, batches):
    """A made-up loan is returned and then reopened; its item keeps the stored status."""
    t = Tables(spark, tiny)
    loan = t.loans.filter("loan_end IS NOT NULL").join(t.catalogue_item.filter("current_status = 'Loan'"), "item_id", "left_semi").limit(1)
    change = loan.withColumns({"op": F.lit("update"), "changed_at": F.current_timestamp(), "ingested_at": F.current_timestamp()})
    returned = change.withColumn("seq", F.lit(1).cast("long"))
    reopened = change.withColumns({"seq": F.lit(2).cast("long"), "loan_end": F.lit(None).cast("date")})
    columns, feed = SCHEMAS["loan_changes"].fieldNames(), str(tmp_path / "feed")
    if batches == 1:
        returned.unionByName(reopened).select(*columns).coalesce(1).write.parquet(feed)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for part in [returned, reopened][: 2 if batches == 2 else 0]:
        part.select(*columns).coalesce(1).write.mode("append").parquet(feed)
        jobs.stream_loan_changes(spark, t.loans, t.catalogue_item, t.fine_account, feed, out, checkpoint)
    if batches == 1:
        jobs.stream_loan_changes(spark, t.loans, t.catalogue_item, t.fine_account, feed, out, checkpoint)
    statuses = spark.read.parquet(f"{out}/item_status").orderBy(F.col("batch").desc()).collect()
    assert len(statuses) == batches and statuses[0].current_status == "Loan"


def test_batches_are_folded_into_few_folders_and_folding_again_changes_nothing(spark, tmp_path):
    for batch in range(1, 300):
        spans = FoldedBatches.spans(batch)
        assert [b for first, end in spans for b in range(first, end)] == list(range(batch))
        assert len(spans) == batch.bit_count()

    log = ChangeLog(spark, str(tmp_path / "log"), "loan_changes", "loan_id", ["loan_start"])

    def add(batch):
        # Made-up changes: every batch moves loan 0 and inserts a loan of its own.
        rows = [(0, 2 * batch, "update", None), (batch + 1, 2 * batch + 1, "insert", None)]
        log.append(spark.createDataFrame(rows, "loan_id long, seq long, op string, loan_start date"), batch)

    def held(batch):
        return {(r.loan_id, r.seq, r.inserted) for r in log.winners(log.batches.before(batch)).collect()}

    for batch in range(9):
        add(batch)
    expected = {(0, 14, False)} | {(b + 1, 2 * b + 1, True) for b in range(8)}
    assert held(8) == expected
    assert len(log.batches.before(8).inputFiles()) <= 8 and log.batches.before(8).count() == len(expected)
    add(8)  # the batch is run again after a stop, so what lies before it is folded again
    assert held(8) == expected
    assert {r.loan_id: r.seq for r in log.winners(log.entries(8)).collect()} == {0: 16} | {b + 1: 2 * b + 1 for b in range(9)}


def test_a_later_date_goes_on_with_the_stored_fee_sums(spark, tiny, tmp_path, monkeypatch):
    parts = _split_feed(spark, tiny, "loan_changes", 2, str(tmp_path / "parts"), shuffle=True)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(feed)
    t = Tables(spark, tiny)
    _copy_into(parts[:1], feed)
    jobs.stream_loan_changes(spark, t.loans, t.catalogue_item, t.fine_account, feed, out, as_of="2026-06-01")
    _copy_into(parts[1:], feed)
    # Only a first batch needs the sums over all loans.
    monkeypatch.setattr(ChangeLog, "merged", lambda self, base, before_batch=None: _fail() if before_batch is not None else base)
    jobs.stream_loan_changes(spark, t.loans, t.catalogue_item, t.fine_account, feed, out, as_of="2027-01-05")
    monkeypatch.undo()
    result = jobs.stream_loan_changes(spark, t.loans, t.catalogue_item, t.fine_account, feed, out)
    final = {r.fine_id: r.total_fine for r in total_fines(t.fine_account, result, as_of="2027-01-05").collect()}
    last = spark.read.parquet(f"{out}/fine_totals").filter("batch = 1").collect()
    assert last and all(final[r.fine_id] == r.total_fine for r in last)


def _fail():
    raise AssertionError("summed all loans again")
