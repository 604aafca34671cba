"""A stored index for title searches.

The index holds the catalogue with type and author names, in order of the lower-cased titles.
A search for a prefix becomes a range of that order, so Parquet's statistics skip every row
group outside it, and no table has to be joined. Write the index anew when the catalogue changes.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.text import starts_with_pattern
from lendwise.plans.reports import item_details
from lendwise.sources.tables import Tables
from lendwise.sources.workspace import materialize, run_folder

FOUND_COLUMNS = ["item_id", "title", "published_year", "isbn", "item_type", "author_first_name", "author_last_name", "current_status"]


def write_title_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the index of the catalogue in ``folder`` and return a reader of it."""
    t = Tables(spark, folder)
    out = out or run_folder(spark, "title_index")
    details = item_details(t.catalogue_item, t.author, t.item_type).select(F.lower("title").alias("title_key"), *FOUND_COLUMNS)
    return materialize(details.repartitionByRange("title_key").sortWithinPartitions("title_key"), f"{out}/titles")


def search_titles(index: DataFrame, prefix: str | None) -> DataFrame:
    """The rows and order of a title search for ``prefix``, wildcards included, from the index."""
    found = index.filter(starts_with_pattern("title", prefix))
    literal = re.split("[%_]", prefix or "")[0]
    if literal:
        found = found.filter(F.col("title_key").startswith(F.lower(F.lit(literal))))
    return found.select(*FOUND_COLUMNS).orderBy(F.col("published_year").desc(), F.col("item_id").asc())
