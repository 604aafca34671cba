"""Loading under every rule, appending loans, and merging repeated member records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise.plans import loading, member_merge, quality, reference_sql
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import Tables
from tests.oracle import assert_same, duck


def _fold(text):
    return None if text is None else text.rstrip(" ").lower()


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_loaded_tables_break_no_rule(spark, request, folder, tmp_path):
    path, out = request.getfixturevalue(folder), str(tmp_path / "out")
    counts = {r.table_name: r for r in loading.load_enforced_tables(spark, path, out).collect()}
    rejected = spark.read.parquet(f"{out}/rejected")
    source, written = Tables(spark, path), Tables(spark, out)
    for name, r in counts.items():
        assert r.rows_distinct == source.table(name).distinct().count()
        assert r.rows_written == written.table(name).count()
        assert r.rows_distinct - r.rows_written == rejected.filter(F.col("table_name") == name).count()
    assert {r.rule for r in quality.run_integrity_report(spark, out).collect()} <= {"archived_id_reused"}

    # Walk the members without other faults in order: each is kept unless a kept one has its texts.
    faulty = {int(r.row_key) for r in rejected.filter("table_name = 'members' AND fault <> 'unique' AND row_key IS NOT NULL").collect()}
    users, emails, kept = set(), set(), set()
    for m in sorted((m for m in source.members.distinct().collect() if m.member_id not in faulty), key=lambda m: m.member_id):
        if _fold(m.user_name) not in users and (m.email is None or _fold(m.email) not in emails):
            users.add(_fold(m.user_name))
            emails.add(_fold(m.email))
            kept.add(m.member_id)
    assert {m.member_id for m in written.members.collect()} == kept


def test_appended_loans(spark, tiny, tmp_path):
    """Made-up deliveries, each but the first with one fault."""
    t = Tables(spark, tiny)
    member, item = t.members.first().member_id, t.catalogue_item.first().item_id
    stored = t.loans.first().loan_id
    good = {"loan_id": "9000001", "member_id": str(member), "item_id": str(item), "loan_start": "2027-1-2", "loan_due": "2027-1-16", "loan_end": "", "overdue_fee": ""}
    cases = [
        ({"loan_start": "2027-1-2 x"}, "bad value"),
        ({}, None),
        ({}, "repeated id"),
        ({"loan_id": str(stored)}, "repeated id"),
        ({"loan_due": ""}, "missing value"),
        ({"loan_id": None}, "missing value"),
        ({"member_id": "-1"}, "unknown member"),
        ({"item_id": "-1"}, "unknown item"),
    ]
    rows = [(seq, *{**good, **change}.values()) for seq, (change, _) in enumerate(cases)]
    text = spark.createDataFrame(rows, "seq bigint, " + ", ".join(f"{c} string" for c in good))
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    outcomes = loading.append_loans(text, t.loans, t.members, t.catalogue_item, first)
    assert {r.seq: r.reason for r in outcomes.collect()} == {seq: reason for seq, (_, reason) in enumerate(cases)}
    extended = Tables(spark, first).loans
    assert extended.exceptAll(t.loans).select("loan_id").collect() == [(9000001,)] and t.loans.exceptAll(extended).count() == 0
    refused = spark.read.parquet(f"{first}/rejected")
    assert refused.filter("seq = 0").first().loan_start == "2027-1-2 x" and refused.count() == len(cases) - 1
    again = loading.append_loans(text, extended, t.members, t.catalogue_item, second)
    assert again.filter("accepted").count() == 0


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_merged_members_match_sql_and_lose_nothing(spark, request, folder, tmp_path):
    path, out = request.getfixturevalue(folder), str(tmp_path / "out")
    assert assert_same(member_merge.run_merge_duplicate_members(spark, path, out=out), duck(path), reference_sql("merge_duplicate_members")) > 0
    before, after = Tables(spark, path), Tables(spark, out)
    gone = before.members.select("member_id").distinct().join(after.members, "member_id", "left_anti")
    assert after.member_exit.count() == before.member_exit.count() + gone.count()
    for name in ("loans", "payment", "catalogue_item", "fine_account"):
        assert after.table(name).join(gone, "member_id", "left_semi").count() == 0
        if name != "fine_account":
            assert after.table(name).count() == before.table(name).count()
    assert after.members.schema == SCHEMAS["members"]
