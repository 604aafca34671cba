"""Reading and writing the lending tables.

Each table is one Parquet dataset named after the table inside a folder. Readers use
the declared schema from :mod:`lendwise.schema`, so column pruning and filter
pushdown reach the Parquet scan and a drifting file fails loudly.

Jobs write the tables they change into a folder of their own, under the same names. To
start from what an earlier job left, give its folder first and the original one after it:
each table is read from the first folder that has it.

``CATALOG`` stands for the tables of the session's catalog and can be given in place of a
folder. Large tables are stored there in buckets by key, so a job that drops repeated rows or
merges changes needs no shuffle of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lendwise.schema import SCHEMAS, SUBJECT_DATABASE
from lendwise.sources.workspace import materialize


CATALOG = "catalog:"
#: Tables kept in buckets, by the key that their jobs group and merge on.
BUCKET_KEYS = {"loans": "loan_id", "payment": "payment_id"}


def catalog_name(table: str) -> str:
    return f"{SUBJECT_DATABASE[table]}.{table}"


def save_in_catalog(df: DataFrame, table: str, buckets: int | None = None) -> None:
    """Replace the catalog's ``table`` by ``df``; ``buckets`` defaults to the number of shuffle partitions.

    Rows are dealt out by key before they are written, so every bucket is one sorted file.
    """
    key = BUCKET_KEYS.get(table)
    if key is None:
        df.write.mode("overwrite").saveAsTable(catalog_name(table))
        return
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(buckets, key)
    dealt.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(catalog_name(table))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


MISSING = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")


def read_table(spark: SparkSession, folder: str | Sequence[str], name: str) -> DataFrame:
    """Read table ``name`` with its declared schema from ``folder``, or from the first of
    several folders that has it."""

    def read(place: str) -> DataFrame:
        return spark.table(catalog_name(name)) if place == CATALOG else spark.read.schema(SCHEMAS[name]).parquet(table_path(place, name))

    *newer, oldest = [folder] if isinstance(folder, str) else folder
    for place in newer:
        try:
            return read(place)
        except AnalysisException as error:
            if error.getCondition() not in MISSING:
                raise
    return read(oldest)


def read_table_if_any(spark: SparkSession, folder: str | Sequence[str], name: str) -> DataFrame:
    """As ``read_table``, but a table that no folder has yet is empty."""
    try:
        return read_table(spark, folder, name)
    except AnalysisException as error:
        if error.getCondition() not in MISSING:
            raise
    return spark.createDataFrame([], SCHEMAS[name])


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` where ``read_table`` finds table ``name``; return a reader of it."""
    return materialize(df.select(*SCHEMAS[name].fieldNames()), table_path(folder, name))


class Tables:
    """Lazy access to the tables of a folder, or of several: ``Tables(spark, folder).loans``.

    Nothing is read until an attribute is used, and every use builds a fresh
    scan, so each query prunes the columns it needs.
    """

    def __init__(self, spark: SparkSession, folder: str | Sequence[str]):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
