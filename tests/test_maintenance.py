"""Record maintenance: archives, delete restrictions, updates and registration."""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile

import pytest
from pyspark.sql import functions as F

from lendwise.plans import maintenance as mt
from lendwise.plans import reference_sql
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import Tables
from tests.oracle import assert_same, duck

CASES = {
    "archive_exited_members": mt.run_archive_exited_members,
    "archive_removed_items": mt.run_archive_removed_items,
    "removed_items_report": mt.run_removed_items_report,
    "check_delete_restrict": mt.run_check_delete_restrict,
    "update_members": mt.run_update_members,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_maintenance_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    assert_same(CASES[name](spark, path), duck(path), reference_sql(name))


def test_archive_law(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    outcomes, after, exit_after = mt.archive_exited_members(
        t.desk_requests, t.members, t.member_exit, t.loans, t.catalogue_item, t.fine_account, t.payment, str(tmp_path)
    )
    archived = outcomes.filter(F.col("outcome") == "archived").select("member_id")
    assert after.count() + archived.count() == t.members.count()
    assert exit_after.count() == t.member_exit.count() + archived.count()
    assert "salt" not in exit_after.columns


def _fold(s):
    return None if s is None else s.rstrip(" ").lower()


def _sequential_registration(requests, existing_users, existing_emails):
    """Brute force: walk the requests in order, keeping the keys of accepted ones."""
    users, emails, accepted = set(existing_users), set(existing_emails), {}
    for r in sorted(requests, key=lambda r: r.request_id):
        ok = all(getattr(r, c) is not None for c in mt.REGISTER_REQUIRED)
        ok = ok and all(getattr(r, c) is None or len(getattr(r, c).rstrip(" ")) <= w for c, w in mt.REGISTER_WIDTHS.items())
        if r.email is not None:
            at = r.email.find("@", 1)
            ok = ok and at > 0 and r.email.find(".", at + 2) > at + 1 and r.email.find(".", at + 2) < len(r.email) - 1
        ok = ok and _fold(r.user_name) not in users and (r.email is None or _fold(r.email) not in emails)
        accepted[r.request_id] = ok
        if ok:
            users.add(_fold(r.user_name))
            if r.email is not None:
                emails.add(_fold(r.email))
    return accepted


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_registration_matches_sequential_order(spark, request, folder):
    path = request.getfixturevalue(folder)
    t = Tables(spark, path)
    scratch = tempfile.mkdtemp(prefix="register-test-")
    outcomes, new_addresses, new_members, rejects = mt.register_members(
        t.desk_requests, t.members, t.member_exit, t.member_address, scratch
    )
    reqs = t.desk_requests.filter(F.col("request_kind") == "register").dropDuplicates(["request_id"]).collect()
    users = {_fold(r.user_name) for r in t.members.unionByName(t.member_exit.withColumn("salt", F.lit(None)), allowMissingColumns=True).collect() if r.user_name}
    emails = {_fold(r.email) for r in t.members.select("email").union(t.member_exit.select("email")).collect() if r.email}
    expected = _sequential_registration(reqs, users, emails)
    got = {r.request_id: r for r in outcomes.collect()}
    assert {k: v.accepted for k, v in got.items()} == expected
    accepted = sorted((r for r in got.values() if r.accepted), key=lambda r: r.request_id)
    top_member = max(
        [r.member_id for r in t.members.select("member_id").collect()]
        + [r.member_id for r in t.member_exit.select("member_id").collect()]
    )
    ids = [r.member_id for r in accepted]
    assert ids == sorted(ids) and len(set(ids)) == len(ids) and (not ids or ids[0] > top_member)
    assert new_members.count() == new_addresses.count() == len(accepted)
    by_id = {r.request_id: r for r in reqs}
    for r in accepted[:20]:
        raw = (by_id[r.request_id].password + r.salt.upper()).encode("utf-16-le")
        assert bytes(r.password_hash) == hashlib.sha512(raw).digest()
    assert rejects.count() == len(expected) - len(accepted)


def test_password_hash_vector(spark):
    from lendwise.functions.hashing import password_hash

    # Made-up password and salt used only as a test vector.
    df = spark.createDataFrame([("example-only", "0A1B2C3D-0000-4000-8000-00000000ABCD")], "p string, s string")
    digest = df.select(F.hex(password_hash("p", "s"))).first()[0].lower()
    assert digest.startswith("d277c8867ba90245aa59d82f02c9611af03e8f0e")


def test_update_rules(spark):
    """Made-up members and requests: unknown member, shared address, null email, two changes."""
    members = spark.createDataFrame(
        [(1, "Ann", "Lee", dt.date(1990, 1, 1), "ann", b"\x01" * 64, None, "a@b.c", "1", 10),
         (2, "Bo", "Ray", dt.date(1991, 1, 1), "bo", b"\x02" * 64, None, "b@b.c", "2", 10)],
        SCHEMAS["members"],
    )
    addresses = spark.createDataFrame([(10, "1 Road", "Town", "Shire", "AB1 2CD")], SCHEMAS["member_address"])
    ts = dt.datetime(2026, 12, 1)

    def req(rid, member, first, email, address_id, line):
        return (rid, "update", member, None, first, "Lee", dt.date(1990, 1, 1), None, None, email, None, line, "Town", "Shire", "AB1 2CD", address_id, None, ts)

    desk = spark.createDataFrame(
        [req(1, 1, "Anne", None, 10, "2 Road"), req(2, 1, "Annie", None, 10, "3 Road"), req(3, 99, "X", None, 10, "9 Road")],
        SCHEMAS["desk_requests"],
    )
    after, addr, applied, rejects = mt.update_members(desk, members, addresses)
    rows = {r.member_id: r for r in after.collect()}
    assert rows[1].first_name == "Annie" and rows[1].email is None and rows[1].user_name == "ann"
    assert rows[2].first_name == "Bo"
    assert addr.first().address1 == "3 Road"
    assert [r.request_id for r in rejects.collect()] == [3]


def test_updates_without_a_member_id_are_rejected(spark, odd):
    t = Tables(spark, odd)
    asked = t.desk_requests.filter("request_kind = 'update' AND member_id IS NULL").select("request_id").distinct()
    rejects = mt.update_members(t.desk_requests, t.members, t.member_address)[3].filter("member_id IS NULL")
    assert asked.count() > 0
    assert {(r.request_id, r.reason) for r in rejects.collect()} == {(r.request_id, "no member id") for r in asked.collect()}


def test_desk_run_answers_every_request_and_writes_its_tables(spark, odd, tmp_path):
    t, out = Tables(spark, odd), str(tmp_path / "run")
    outcomes = {r.request_id: r for r in mt.process_desk_requests(spark, odd, out=out).collect()}
    requests = {r.request_id: r for r in t.desk_requests.collect()}
    assert set(outcomes) == set(requests)
    for i, r in requests.items():
        if r.request_kind == "update" and r.member_id is None:
            assert (outcomes[i].outcome, outcomes[i].reason) == ("rejected", "no member id")

    written = Tables(spark, out)
    members = {r.member_id: r for r in written.members.collect()}
    for i, r in outcomes.items():
        if r.request_kind == "register" and r.outcome == "accepted":
            assert members[r.member_id].user_name == requests[i].user_name
            assert requests[i].salt is None or members[r.member_id].salt == requests[i].salt
        if r.outcome == "archived":
            assert r.member_id not in members or r.request_kind != "exit"
    added = sum(r.request_kind == "register" and r.outcome == "accepted" for r in outcomes.values())
    assert written.member_address.count() == t.member_address.count() + added


def test_a_long_chain_of_requests_takes_few_jobs_more_than_a_short_one(spark, tmp_path):
    """Made-up requests: each shares a user name with the one before and an email with the next."""

    def decide(n):
        keys = spark.createDataFrame([(i, f"key {i + side}") for i in range(n) for side in (0, 1)], "request_id long, key string")
        spark.sparkContext.setJobGroup(f"chain-{n}", "")
        accepted = {r.request_id: r.accepted for r in mt.accept_in_order(keys, str(tmp_path / str(n))).collect()}
        assert accepted == {i: i % 2 == 0 for i in range(n)}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain-{n}"))

    assert decide(1000) < 3 * decide(10)
