"""Record maintenance from front-desk requests: registrations, member updates, exits
and item removals, each applied to whole tables at once with rejects returned.

Every change is a function from the old tables to new ones; jobs write the new
tables to a fresh run folder and never overwrite a path they read.

Deletion is restricted: a member still referred to by a loan, an item, a fine
account or a payment, and an item still referred to by a loan, stays and is
reported as blocked. Reference tables are first filtered by the requested ids, so only
the rows of a few members or items are shuffled.

Registrations are accepted in request order: a request is rejected when its user
name or email collides with a current or archived member, or with an earlier
request that was itself accepted. That is a greedy choice along the order, which
is computed in rounds: in each round every undecided request that is the earliest
undecided holder of each of its keys is accepted, and the undecided requests
sharing a key with it are rejected. Each round is a pair of aggregations and joins
on the keys; the rounds needed equal the longest chain of requests that depend on
one another, and each round's survivors are written out to cut the lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.clock import DEFAULT_AS_OF, as_of_date
from lendwise.functions.hashing import new_salt, password_hash
from lendwise.functions.text import email_shape_ok, folded, too_long
from lendwise.operators.components import connected_labels
from lendwise.operators.dedup import one_per_key
from lendwise.operators.ids import assign_ids, max_id
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import Tables, read_table_if_any, write_table
from lendwise.sources.workspace import materialize, run_folder

MEMBER_COLUMNS = SCHEMAS["members"].fieldNames()
ADDRESS_COLUMNS = SCHEMAS["member_address"].fieldNames()
EXIT_COLUMNS = SCHEMAS["member_exit"].fieldNames()
ARCHIVE_ITEM_COLUMNS = SCHEMAS["lost_removed"].fieldNames()
MEMBER_PUBLIC_COLUMNS = [c for c in MEMBER_COLUMNS if c not in ("password_hash", "salt")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def requests_of(desk_requests: DataFrame, kind: str) -> DataFrame:
    """Requests of one kind, once per request id."""
    return one_per_key(desk_requests.filter(F.col("request_kind") == kind), "request_id")


def requested_ids(desk_requests: DataFrame, kind: str, key: str) -> DataFrame:
    return desk_requests.filter((F.col("request_kind") == kind) & F.col(key).isNotNull()).select(key).distinct()


def referred_ids(requested: DataFrame, tables: list[tuple[DataFrame, str]]) -> DataFrame:
    """The ``requested`` ids (one column) that any of the (table, column) pairs refers to.

    The tables meet the few requested ids first, so only matching rows are shuffled.
    """
    key = requested.columns[0]
    frames = [df.select(F.col(c).alias(key)).join(requested, key, "left_semi").distinct() for df, c in tables]
    return _union(frames).distinct()


def member_references(loans, items, fine, payment) -> list[tuple[str, DataFrame, str]]:
    return [("loans", loans, "member_id"), ("catalogue_item", items, "member_id"), ("fine_account", fine, "member_id"), ("payment", payment, "member_id")]


def removal_outcomes(requested: DataFrame, tables: list[tuple[DataFrame, str]], day_column: str, as_of) -> DataFrame:
    """Per requested id: 'blocked' if a table refers to it, else 'archived' with the day."""
    key = requested.columns[0]
    blocked = referred_ids(requested, tables).withColumn("blocked", F.lit(True))
    free = F.col("blocked").isNull()
    return requested.join(blocked, key, "left").select(
        key,
        F.when(free, F.lit("archived")).otherwise(F.lit("blocked")).alias("outcome"),
        F.when(free, F.lit(as_of_date(as_of))).alias(day_column),
    )


def archive_exited_members(desk_requests, members, member_exit, loans, items, fine, payment, scratch: str, as_of=DEFAULT_AS_OF):
    """Split the current members who asked to leave into archived and blocked.

    Returns ``(outcomes, members_after, member_exit_after)``; outcomes has one row per
    requested current member: member_id, outcome, end_date (null when blocked). It is
    written to ``scratch``, so the large tables are read once.
    """
    requested = requested_ids(desk_requests, "exit", "member_id").join(members, "member_id", "left_semi")
    requested = materialize(requested, f"{scratch}/requested_exits")
    references = [(df, c) for _, df, c in member_references(loans, items, fine, payment)]
    outcomes = materialize(removal_outcomes(requested, references, "end_date", as_of), f"{scratch}/exits")
    leaving = outcomes.filter(F.col("outcome") == "archived").select("member_id", "end_date")
    exit_rows = members.join(leaving, "member_id").select(*EXIT_COLUMNS)
    return outcomes, members.join(leaving, "member_id", "left_anti"), member_exit.select(*EXIT_COLUMNS).unionByName(exit_rows)


def archive_removed_items(desk_requests, items, loans, scratch: str, as_of=DEFAULT_AS_OF):
    """Split the catalogue items to be removed into archived and blocked.

    Returns ``(outcomes, items_after, archived_rows)``, outcomes written to ``scratch``.
    """
    requested = requested_ids(desk_requests, "remove_item", "item_id").join(items, "item_id", "left_semi")
    requested = materialize(requested, f"{scratch}/requested_removals")
    outcomes = materialize(removal_outcomes(requested, [(loans, "item_id")], "date_identified", as_of), f"{scratch}/removals")
    removed = outcomes.filter(F.col("outcome") == "archived").select("item_id", "date_identified")
    archived_rows = items.join(removed, "item_id").select(*ARCHIVE_ITEM_COLUMNS)
    return outcomes, items.join(removed, "item_id", "left_anti"), archived_rows


def check_delete_restrict(desk_requests, members, items, loans, fine, payment) -> DataFrame:
    """Requested exits and removals that other records still refer to, with the
    referring table and the number of referring rows."""
    req_members = members.select("member_id").join(requested_ids(desk_requests, "exit", "member_id"), "member_id", "left_semi").distinct()
    req_items = items.select("item_id").join(requested_ids(desk_requests, "remove_item", "item_id"), "item_id", "left_semi").distinct()
    frames = []
    for name, df, c in member_references(loans, items, fine, payment):
        asked = df.select(F.col(c).alias("member_id")).join(req_members, "member_id", "left_semi")
        frames.append(
            asked.groupBy("member_id").agg(F.count(F.lit(1)).alias("references")).select(
                F.lit("member").alias("entity"), F.col("member_id").alias("key_id"), F.lit(name).alias("referenced_by"), "references"
            )
        )
    asked = loans.select("item_id").join(req_items, "item_id", "left_semi")
    frames.append(
        asked.groupBy("item_id").agg(F.count(F.lit(1)).alias("references")).select(
            F.lit("item").alias("entity"), F.col("item_id").alias("key_id"), F.lit("loans").alias("referenced_by"), "references"
        )
    )
    return _union(frames)


def removed_items_report(archived_rows, item_types, authors) -> DataFrame:
    """Archived items with their type name and author names (inner matches)."""
    return (
        archived_rows.join(item_types.select("type_id", "item_type"), "type_id")
        .join(authors.select("author_id", "author_first_name", "author_last_name"), "author_id")
        .select("item_id", "title", "isbn", "date_identified", "item_type", "author_first_name", "author_last_name")
    )


# Registration rules: required request fields and the widths they must fit.
REGISTER_REQUIRED = ["first_name", "last_name", "date_of_birth", "user_name", "password", "address1", "address2", "state", "postcode"]
REGISTER_WIDTHS = {
    "first_name": 50,
    "last_name": 50,
    "user_name": 50,
    "state": 50,
    "address1": 100,
    "address2": 100,
    "email": 100,
    "postcode": 7,
    "telephone": 20,
}


def _static_reason(taken_users: DataFrame, taken_emails: DataFrame, reqs: DataFrame) -> DataFrame:
    """Requests with ``reason`` set when they fail on their own or collide with a
    current or archived member."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REGISTER_REQUIRED]
    checks += [F.when(too_long(c, w), F.lit(f"{c} too long")) for c, w in REGISTER_WIDTHS.items()]
    checks.append(F.when(~email_shape_ok("email"), F.lit("malformed email")))
    checks.append(F.when(F.col("_user_taken"), F.lit("user name already registered")))
    checks.append(F.when(F.col("_email_taken"), F.lit("email already registered")))
    flagged = (
        reqs.withColumn("_user_key", folded("user_name"))
        .withColumn("_email_key", folded("email"))
        .join(taken_users.withColumn("_user_taken", F.lit(True)), "_user_key", "left")
        .join(taken_emails.withColumn("_email_taken", F.lit(True)), "_email_key", "left")
        .withColumn("_user_taken", F.coalesce("_user_taken", F.lit(False)))
        .withColumn("_email_taken", F.coalesce("_email_taken", F.lit(False)))
    )
    return flagged.withColumn("reason", F.coalesce(*checks))


def _decide_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ``group, request_id, keys`` in this order → whether each request is accepted."""
    group, taken = None, set()
    for rows in batches:
        accepted = []
        for of_group, keys in zip(rows["group"], rows["keys"]):
            if of_group != group:
                group, taken = of_group, set()
            accepted.append(taken.isdisjoint(keys))
            if accepted[-1]:
                taken.update(keys)
        yield pd.DataFrame({"request_id": rows["request_id"], "accepted": accepted})


def accept_in_order(keys: DataFrame, scratch: str) -> DataFrame:
    """Greedy acceptance along ``request_id``: a request is accepted unless an earlier
    accepted request shares one of its keys (one row per request_id and key). Returns
    request_id, accepted.

    Requests that share keys, directly or through others, form a group, and each group is
    decided in one pass in the order of its requests. A task only remembers the keys taken in
    the group it reads, not its requests. Requests that share no key are accepted at once.
    """
    edges = materialize(keys.select("request_id", "key").distinct(), f"{scratch}/edges")
    shared = edges.groupBy("key").count().filter("count > 1").select("key")
    shared = materialize(edges.join(shared, "key", "left_semi"), f"{scratch}/shared")
    groups = connected_labels(shared.select(F.col("request_id").alias("node"), "key"), f"{scratch}/groups")
    requests = shared.groupBy("request_id").agg(F.collect_set("key").alias("keys"))
    requests = requests.join(groups.select(F.col("node").alias("request_id"), F.col("label").alias("group")), "request_id")
    in_order = requests.select("group", "request_id", "keys").repartition("group").sortWithinPartitions("group", "request_id")
    decided = materialize(in_order.mapInPandas(_decide_groups, "request_id long, accepted boolean"), f"{scratch}/decided")
    alone = edges.select("request_id").distinct().join(decided, "request_id", "left_anti")
    return decided.unionByName(alone.withColumn("accepted", F.lit(True)))


def register_members(desk_requests, members, member_exit, addresses, scratch: str):
    """Turn registration requests into new addresses and members, both or neither.

    Returns ``(outcomes, new_addresses, new_members, rejects)``. outcomes has one row
    per request: request_id, accepted, member_id, address_id, salt, password_hash.
    """
    spark = desk_requests.sparkSession
    reqs = requests_of(desk_requests, "register").withColumn("salt", F.coalesce(F.col("salt"), new_salt()))
    # Salts may be random: write them once so every later stage reads the same value.
    reqs = materialize(reqs, f"{scratch}/requests")
    taken_users = members.select(folded("user_name").alias("_user_key")).unionByName(
        member_exit.select(folded("user_name").alias("_user_key"))
    ).filter(F.col("_user_key").isNotNull()).distinct()
    taken_emails = members.select(folded("email").alias("_email_key")).unionByName(
        member_exit.select(folded("email").alias("_email_key"))
    ).filter(F.col("_email_key").isNotNull()).distinct()
    screened = materialize(_static_reason(taken_users, taken_emails, reqs), f"{scratch}/screened")
    valid = screened.filter(F.col("reason").isNull()).withColumn(
        "_keys",
        F.array_compact(
            F.array(
                F.concat(F.lit("user:"), F.col("_user_key")),
                F.when(F.col("_email_key").isNotNull(), F.concat(F.lit("email:"), F.col("_email_key"))),
            )
        ),
    )
    decisions = accept_in_order(valid.select("request_id", F.explode("_keys").alias("key")), f"{scratch}/order")
    accepted = valid.join(decisions.filter("accepted"), "request_id", "left_semi")
    start_after = max_id(
        (members, "member_id"), (member_exit, "member_id"), (addresses, "address_id"), (members, "address_id"), (member_exit, "address_id")
    )
    numbered = assign_ids(accepted, "request_id", "_position", 0, f"{scratch}/ids")
    numbered = numbered.withColumn("member_id", F.col("_position") + F.lit(start_after)).withColumn(
        "address_id", F.col("_position") + F.lit(start_after)
    ).withColumn("password_hash", password_hash("password", "salt"))
    numbered = materialize(numbered, f"{scratch}/accepted")
    new_addresses = numbered.select(*ADDRESS_COLUMNS)
    new_members = numbered.select(*MEMBER_COLUMNS)
    in_batch = decisions.filter(~F.col("accepted")).select("request_id", F.lit("collides with an earlier request").alias("reason"))
    rejects = screened.filter(F.col("reason").isNotNull()).select("request_id", "reason").unionByName(in_batch)
    outcomes = (
        reqs.select("request_id", "salt")
        .join(numbered.select("request_id", "member_id", "address_id", "password_hash"), "request_id", "left")
        .select(
            "request_id",
            F.col("member_id").isNotNull().alias("accepted"),
            "member_id",
            "address_id",
            "salt",
            "password_hash",
        )
    )
    return outcomes, new_addresses, new_members, rejects


def update_members(desk_requests, members, addresses):
    """Apply member update requests; the highest request id per member applies.

    Returns ``(members_after, addresses_after, applied, rejects)``. The member's user
    name, hash, salt and address id never change; the address named by the request
    gets the request's address lines (highest applied request id per address wins).
    """
    fields = ["first_name", "last_name", "date_of_birth", "email", "telephone"]
    address_fields = ["address1", "address2", "state", "postcode"]
    reqs = requests_of(desk_requests, "update")
    latest = reqs.filter(F.col("member_id").isNotNull()).groupBy("member_id").agg(F.max("request_id").alias("request_id"))
    winners = reqs.join(latest, ["member_id", "request_id"])
    applied = winners.join(members.select("member_id"), "member_id", "left_semi")
    rejects = reqs.join(members.select("member_id"), "member_id", "left_anti").select(
        "request_id",
        "member_id",
        F.when(F.col("member_id").isNull(), F.lit("no member id")).otherwise(F.lit("unknown member")).alias("reason"),
    )
    changes = applied.select("member_id", *[F.col(c).alias(f"_new_{c}") for c in fields], F.lit(True).alias("_hit"))
    members_after = members.join(changes, "member_id", "left").select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
            for c in MEMBER_COLUMNS
        ]
    )
    per_address = applied.filter(F.col("address_id").isNotNull())
    address_latest = per_address.groupBy("address_id").agg(F.max("request_id").alias("request_id"))
    address_changes = per_address.join(address_latest, ["address_id", "request_id"]).select(
        "address_id", *[F.col(c).alias(f"_new_{c}") for c in address_fields], F.lit(True).alias("_hit")
    )
    addresses_after = addresses.join(address_changes, "address_id", "left").select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in address_fields else F.col(c)
            for c in ADDRESS_COLUMNS
        ]
    )
    return members_after, addresses_after, applied.select("request_id", "member_id"), rejects


def run_archive_exited_members(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Writes the remaining members and the extended archive; returns the outcomes."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "archive_exited_members")
    outcomes, members_after, exit_after = archive_exited_members(
        t.desk_requests, t.members, t.member_exit, t.loans, t.catalogue_item, t.fine_account, t.payment, out, as_of
    )
    write_table(exit_after, out, "member_exit")
    write_table(members_after, out, "members")
    return outcomes


def run_archive_removed_items(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Writes the remaining catalogue and the item archive, which extends the one in
    ``folder`` if there is one; returns the outcomes."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "archive_removed_items")
    outcomes, items_after, archived_rows = archive_removed_items(t.desk_requests, t.catalogue_item, t.loans, out, as_of)
    write_table(read_table_if_any(spark, folder, "lost_removed").unionByName(archived_rows), out, "lost_removed")
    write_table(items_after, out, "catalogue_item")
    return outcomes


def run_check_delete_restrict(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return check_delete_restrict(t.desk_requests, t.members, t.catalogue_item, t.loans, t.fine_account, t.payment)


def run_removed_items_report(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    scratch = run_folder(spark, "removed_items_report")
    _, _, archived = archive_removed_items(t.desk_requests, t.catalogue_item, t.loans, scratch, as_of)
    return removed_items_report(archived, t.item_type, t.author)


def run_register_members(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes new addresses, new members and rejects; returns one row per request."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "register_members")
    outcomes, new_addresses, new_members, rejects = register_members(
        t.desk_requests, t.members, t.member_exit, t.member_address, f"{out}/work"
    )
    write_table(t.member_address.unionByName(new_addresses), out, "member_address")
    write_table(t.members.unionByName(new_members), out, "members")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return materialize(outcomes, f"{out}/outcomes")


def run_update_members(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes updated members, updated addresses and rejects; returns the members."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "update_members")
    members_after, addresses_after, _applied, rejects = update_members(t.desk_requests, t.members, t.member_address)
    members_after = write_table(members_after, out, "members")
    write_table(addresses_after, out, "member_address")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return members_after.select(*MEMBER_PUBLIC_COLUMNS)


ANSWER_COLUMNS = ["request_id", "request_kind", "outcome", "reason", "member_id", "item_id"]


def _answers(requests: DataFrame, outcome, reason) -> DataFrame:
    return requests.withColumn("outcome", outcome).withColumn("reason", reason).select(*ANSWER_COLUMNS)


def update_answers(desk: DataFrame, applied: DataFrame, rejects: DataFrame) -> DataFrame:
    """What became of each update request: applied, rejected, or superseded by a later one."""
    asked = (
        requests_of(desk, "update")
        .join(applied.select("request_id", F.lit("applied").alias("done")), "request_id", "left")
        .join(rejects.select("request_id", "reason"), "request_id", "left")
    )
    rejected = F.when(F.col("reason").isNotNull(), F.lit("rejected"))
    return _answers(asked, F.coalesce("done", rejected, F.lit("superseded")), F.col("reason"))


def registration_answers(outcomes: DataFrame, rejects: DataFrame) -> DataFrame:
    """What became of each registration, with the new member's id."""
    asked = outcomes.join(rejects, "request_id", "left").select(
        "request_id", F.lit("register").alias("request_kind"), "accepted", "reason", "member_id", F.lit(None).cast("long").alias("item_id")
    )
    return _answers(asked, F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")), F.col("reason"))


def removal_answers(desk: DataFrame, kind: str, outcomes: DataFrame, unknown: str) -> DataFrame:
    """What became of each exit or item removal; ``unknown`` is the reason given when the
    id is not in the table."""
    key = outcomes.columns[0]
    asked = requests_of(desk, kind).join(outcomes.select(key, "outcome"), key, "left")
    reason = F.when(F.col("outcome").isNull(), F.lit(unknown)).when(F.col("outcome") == "blocked", F.lit("still referred to"))
    return asked.withColumn("reason", reason).withColumn("outcome", F.coalesce("outcome", F.lit("ignored"))).select(*ANSWER_COLUMNS)


def known_exits(desk: DataFrame, members: DataFrame) -> DataFrame:
    """``desk`` without exits of ids that are not among ``members``: a registration may give
    a new member the id that an exit request got wrong."""
    strangers = requests_of(desk, "exit").join(members, "member_id", "left_anti").select("request_id")
    return desk.join(strangers, "request_id", "left_anti")


def process_desk_requests(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Apply a day's requests in a fixed order: member updates, registrations (checked
    against the updated members and the archive), exits, then item removals.

    Writes members, addresses, the member archive, the catalogue and the item archive
    to the run folder; returns one row per request with its outcome and reason.
    """
    t = Tables(spark, folder)
    out = out or run_folder(spark, "process_desk_requests")
    desk = one_per_key(t.desk_requests, "request_id")

    members_u, addresses_u, applied, update_rejects = update_members(desk, t.members, t.member_address)
    members_u = materialize(members_u, f"{out}/stage/members_updated")
    addresses_u = materialize(addresses_u, f"{out}/stage/addresses_updated")
    registered, new_addresses, new_members, reg_rejects = register_members(
        desk, members_u, t.member_exit, addresses_u, f"{out}/stage/register"
    )
    exits, members_after, exit_after = archive_exited_members(
        known_exits(desk, t.members), members_u.unionByName(new_members), t.member_exit,
        t.loans, t.catalogue_item, t.fine_account, t.payment, f"{out}/stage", as_of,
    )
    removals, items_after, archived_rows = archive_removed_items(desk, t.catalogue_item, t.loans, f"{out}/stage", as_of)

    write_table(members_after, out, "members")
    write_table(addresses_u.unionByName(new_addresses), out, "member_address")
    write_table(exit_after, out, "member_exit")
    write_table(items_after, out, "catalogue_item")
    write_table(read_table_if_any(spark, folder, "lost_removed").unionByName(archived_rows), out, "lost_removed")
    answers = _union([
        update_answers(desk, applied, update_rejects),
        registration_answers(registered, reg_rejects),
        removal_answers(desk, "exit", exits, "not a current member"),
        removal_answers(desk, "remove_item", removals, "not a catalogue item"),
    ])
    return materialize(answers, f"{out}/outcomes")
