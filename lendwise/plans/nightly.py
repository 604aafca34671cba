"""The library's whole night, as one job whose tables the next night starts from.

Desk requests and both change feeds are applied first, then items and members that nothing
refers to any more are archived, and last the fines ledger is refreshed. Every table is
written once, under the name that the next run reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.hashing import row_hashes
from lendwise.functions.money import DEFAULT_RATE, with_recalculated_fee
from lendwise.operators.dealing import gather, tasks_for
from lendwise.operators.dedup import one_per_key
from lendwise.operators.ids import assign_ids, max_id
from lendwise.plans import ledger, maintenance
from lendwise.plans.changes import merge_loan_changes, merge_payment_changes, release_returned_items
from lendwise.schema import SCHEMAS, key_column
from lendwise.sources.tables import Tables, read_table_if_any, write_table
from lendwise.sources.workspace import materialize, run_folder

NIGHT_AS_OF = "2027-01-01 00:00:00"
NIGHT_TABLES = ["member_address", "members", "member_exit", "catalogue_item", "lost_removed", "loans", "payment", "fine_account"]


def table_difference(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """One row: how many rows of ``table`` were added, changed and removed.

    Only the key and a 64-bit hash of each row are shuffled. Exact repeats count as one row.
    An archive may hold several rows of one key: of those that differ, as many count as changed
    as there are on both sides, and the others as added or removed.
    """
    key = key_column(table)

    def hashed(df: DataFrame, is_new: bool) -> DataFrame:
        df = df.select(*SCHEMAS[table].fieldNames())
        return df.select(F.col(key), row_hashes(df)[0].alias("row"), F.lit(not is_new).alias("was"), F.lit(is_new).alias("is_now"))

    rows = gather(hashed(before, False).unionByName(hashed(after, True)), key, tasks_for(before, after))
    distinct = rows.groupBy(key, "row").agg(F.max("was").alias("was"), F.max("is_now").alias("is_now"))
    counts = distinct.groupBy(key).agg(
        F.count_if("was").alias("old"),
        F.count_if("is_now").alias("new"),
        F.count_if(F.col("was") & ~F.col("is_now")).alias("gone"),
        F.count_if(F.col("is_now") & ~F.col("was")).alias("come"),
    )
    changed = F.least("gone", "come")
    totals = {
        "rows_before": F.col("old"),
        "rows_added": F.col("come") - changed,
        "rows_changed": changed,
        "rows_removed": F.col("gone") - changed,
        "rows_after": F.col("new"),
    }
    return counts.agg(F.lit(table).alias("table_name"), *(F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in totals.items()))


def run_nightly(
    spark: SparkSession, folder: str | Sequence[str], as_of=NIGHT_AS_OF, rate=DEFAULT_RATE, out: str | None = None
) -> DataFrame:
    """Apply the desk requests and change feeds in ``folder``, refresh the fines ledger and
    write all tables to ``out``, and the refused requests with a reason to
    ``out/refused_requests``. Returns one row of counts per table.

    For the next night, pass the new feeds' folder, then ``out``, then the original folder.
    Updates and exits apply only to members present before the run.
    """
    t = Tables(spark, folder)
    out = out or run_folder(spark, "nightly")
    stage = f"{out}/stage"
    desk = materialize(one_per_key(t.desk_requests, "request_id"), f"{stage}/requests")

    members, addresses, applied, update_rejects = maintenance.update_members(desk, t.members.distinct(), t.member_address.distinct())
    members = materialize(members, f"{stage}/members_updated")
    addresses = materialize(addresses, f"{stage}/addresses_updated")
    registered, new_addresses, new_members, register_rejects = maintenance.register_members(
        desk, members, t.member_exit, addresses, f"{stage}/register"
    )
    write_table(addresses.unionByName(new_addresses), out, "member_address")

    # The fee rule looks at one loan at a time and archiving at ids only, so fees can be set here.
    loans = write_table(with_recalculated_fee(merge_loan_changes(t.loans, t.loan_changes), rate), out, "loans")
    payment = write_table(merge_payment_changes(t.payment, t.payment_changes), out, "payment")

    items = release_returned_items(t.catalogue_item.distinct(), t.loan_changes)
    removals, items, removed = maintenance.archive_removed_items(desk, items, loans, stage, as_of)
    items = write_table(items, out, "catalogue_item")
    write_table(read_table_if_any(spark, folder, "lost_removed").unionByName(removed), out, "lost_removed")

    accounts = t.fine_account.distinct()
    exits, members, member_exit = maintenance.archive_exited_members(
        maintenance.known_exits(desk, t.members), members.unionByName(new_members), t.member_exit.distinct(),
        loans, items, accounts, payment, stage, as_of,
    )
    members = write_table(members, out, "members")
    write_table(member_exit, out, "member_exit")

    missing = ledger.missing_accounts(members, accounts, loans, payment, as_of, rate)
    opened = assign_ids(missing, "member_id", "fine_id", max_id((accounts, "fine_id")), f"{stage}/accounts")
    accounts = accounts.select("fine_id", "member_id").unionByName(opened.select("fine_id", "member_id"))
    write_table(ledger.ledger_from_priced(loans, payment, accounts, as_of), out, "fine_account")

    answers = [
        maintenance.update_answers(desk, applied, update_rejects),
        maintenance.registration_answers(registered, register_rejects),
        maintenance.removal_answers(desk, "remove_item", removals, "not a catalogue item"),
        maintenance.removal_answers(desk, "exit", exits, "not a current member"),
    ]
    refused = reduce(DataFrame.unionByName, answers).filter(F.col("reason").isNotNull())
    materialize(refused, f"{out}/refused_requests")

    after = Tables(spark, out)
    differences = [table_difference(read_table_if_any(spark, folder, name), after.table(name), name) for name in NIGHT_TABLES]
    return reduce(DataFrame.unionByName, differences)
