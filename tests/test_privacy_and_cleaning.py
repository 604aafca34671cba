"""Published figures, forgotten borrowers, clean text and backed-out changes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise.plans import accounts, back_out, cleaning, ledger, privacy, reference_sql
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import read_table, write_table
from tests.oracle import assert_same, duck, spark_rows

JOBS = {
    "publish_loan_figures": privacy.run_publish_loan_figures,
    "purge_personal_data": privacy.run_purge_personal_data,
    "clean_tables": cleaning.run_clean_tables,
    "back_out_changes": back_out.run_back_out_changes,
}


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    rows = assert_same(JOBS[name](spark, path), duck(path), reference_sql(name))
    assert rows > 0 or folder == "odd"


def test_purging_keeps_the_accounts_right(spark, tiny, tmp_path):
    out = str(tmp_path)
    assert privacy.purge_personal_data(spark, tiny, out=out).count() > 0
    for job in (ledger.run_fine_ledger, accounts.run_debt_by_month):
        assert sorted(spark_rows(job(spark, tiny)), key=repr) == sorted(spark_rows(job(spark, [out, tiny])), key=repr)
    assert read_table(spark, out, "loans").count() == read_table(spark, tiny, "loans").select("loan_id").distinct().count()
    assert privacy.purge_personal_data(spark, [out, tiny]).count() == 0


def test_cleaning_rules(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    for table in cleaning.CLEANED_TABLES:
        write_table(spark.createDataFrame([], SCHEMAS[table]), folder, table)
    types = [(1, " dvd\t"), (2, "OTHERS"), (3, None), (4, " 　"), (5, "Book"), (6, "other \n media"), (7, "boK")]
    write_table(spark.createDataFrame(types, SCHEMAS["item_type"]), folder, "item_type")
    changed = {int(r.row_key): r.new_value for r in cleaning.clean_tables(spark, folder, out).collect()}
    assert changed == {1: "DVD", 2: "Other Media", 4: "", 6: "Other Media"}
    assert read_table(spark, out, "item_type").filter(F.col("item_type").isNull()).count() == 1
    assert cleaning.clean_tables(spark, out).count() == 0


def test_an_empty_span_backs_out_nothing(spark, tiny, tmp_path):
    moment = "2026-12-10 00:00:00"
    assert back_out.back_out_changes(spark, tiny, since=moment, until=moment).isEmpty()
    out = str(tmp_path)
    back_out.back_out_changes(spark, tiny, out=out)
    assert back_out.back_out_changes(spark, [out, tiny]).isEmpty()
