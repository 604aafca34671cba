"""The nightly run and jobs that start from another job's tables."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.plans import ledger, maintenance, nightly
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import Tables, write_table


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_second_night_without_news_changes_nothing(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    first, second, quiet = (str(tmp_path / name) for name in ("first", "second", "quiet"))
    counts = {r.table_name: r for r in nightly.run_nightly(spark, path, out=first).collect()}
    assert set(counts) == set(nightly.NIGHT_TABLES)
    for r in counts.values():
        assert r.rows_after == r.rows_before + r.rows_added - r.rows_removed
        assert r.rows_before == (0 if r.table_name == "lost_removed" else Tables(spark, path).table(r.table_name).distinct().count())
    assert counts["members"].rows_added == counts["member_address"].rows_added > 0
    assert counts["members"].rows_removed == counts["member_exit"].rows_added
    assert counts["catalogue_item"].rows_removed == counts["lost_removed"].rows_added

    accounts = Tables(spark, first).fine_account
    fresh = ledger.run_fine_ledger(spark, [first, path], as_of=nightly.NIGHT_AS_OF)
    assert accounts.exceptAll(fresh).count() == fresh.exceptAll(accounts).count() == 0
    assert spark.read.parquet(f"{first}/refused_requests").filter("reason IS NULL").count() == 0

    write_table(spark.createDataFrame([], SCHEMAS["desk_requests"]), quiet, "desk_requests")
    for r in nightly.run_nightly(spark, [quiet, first, path], out=second).collect():
        assert (r.rows_added, r.rows_changed, r.rows_removed) == (0, 0, 0), r
        assert r.rows_before == counts[r.table_name].rows_after


def test_a_registered_member_can_be_updated_the_next_day(spark, tiny, tmp_path):
    registered, news, updated = (str(tmp_path / name) for name in ("registered", "news", "updated"))
    outcomes = maintenance.run_register_members(spark, tiny, out=registered)
    new = outcomes.filter("accepted").agg(F.max("member_id")).first()[0]
    # A made-up request of the next day.
    request = Tables(spark, tiny).desk_requests.filter("request_kind = 'update'").limit(1)
    request = request.withColumn("member_id", F.lit(new)).withColumn("first_name", F.lit("Renamed"))
    write_table(request, news, "desk_requests")
    maintenance.run_update_members(spark, [news, registered, tiny], out=updated)
    assert Tables(spark, updated).members.filter(F.col("member_id") == new).first().first_name == "Renamed"


def test_item_archive_grows_from_run_to_run(spark, tiny, tmp_path):
    t = Tables(spark, tiny)
    unused = [r.item_id for r in t.catalogue_item.join(t.loans, "item_id", "left_anti").orderBy("item_id").limit(2).collect()]
    request = t.desk_requests.filter("request_kind = 'remove_item'").limit(1)
    folder, archived = [tiny], set()
    for day, item in enumerate(unused):
        news, out = str(tmp_path / f"news{day}"), str(tmp_path / f"out{day}")
        write_table(request.withColumn("item_id", F.lit(item)), news, "desk_requests")
        maintenance.run_archive_removed_items(spark, [news, *folder], out=out)
        archived.add(item)
        folder = [out, *folder]
        assert {r.item_id for r in Tables(spark, out).lost_removed.collect()} == archived
    assert len(archived) == 2


def test_rows_of_one_key_are_counted_one_by_one(spark, tiny):
    row = Tables(spark, tiny).member_exit.limit(1)

    def exits(*names):
        """Made-up archive rows of one member id."""
        return [row.withColumn("first_name", F.lit(name)) for name in names]

    def counts(before, after):
        empty = spark.createDataFrame([], SCHEMAS["member_exit"])
        tables = [empty.unionByName(reduce(DataFrame.unionByName, rows)) if rows else empty for rows in (before, after)]
        return tuple(nightly.table_difference(*tables, "member_exit").first())[1:]

    assert counts(exits("A"), exits("A", "B")) == (1, 1, 0, 0, 2)
    assert counts(exits("A", "A", "B"), exits("A", "C", "D")) == (2, 1, 1, 0, 3)
    assert counts(exits("A", "B"), exits("B")) == (2, 0, 0, 1, 1)
    assert counts([], []) == (0, 0, 0, 0, 0)
