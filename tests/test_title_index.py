"""Searches through the title index return what a search of the whole catalogue returns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendwise.plans import title_index
from lendwise.plans.reports import title_search
from lendwise.sources.tables import Tables
from tests.oracle import spark_rows


@pytest.fixture(scope="module")
def index(spark, small):
    return title_index.write_title_index(spark, small)


@pytest.mark.parametrize("prefix", ["The", "the s", "", None, "%a", "T_e", "th%er", " ", "100\\", "É", "no such title"])
def test_same_rows_as_a_full_search(spark, small, index, prefix):
    t = Tables(spark, small)
    expected = title_search(t.catalogue_item, t.item_type, t.author, prefix)
    assert spark_rows(title_index.search_titles(index, prefix)) == spark_rows(expected)


def test_the_range_reaches_the_scan(index, capsys):
    title_index.search_titles(index, "The S%n").explain("formatted")
    plan = capsys.readouterr().out
    assert "StringStartsWith(title_key,the s)" in plan and "Join" not in plan


def test_titles_are_stored_in_order(index):
    stored = index.withColumn("place", F.monotonically_increasing_id()).orderBy(F.input_file_name(), "place")
    keys = [row.title_key for row in stored.collect()]
    assert len(keys) > 1000 and keys == sorted(keys)
