"""Groups of member records, current or archived, that likely belong to one person.

Two records are linked when their user names or non-null emails are equal ignoring
case and trailing blanks, or their non-null phone numbers are equal; groups are the
connected components of these links. Each record is a node numbered
``2 * member_id`` (current) or ``2 * member_id + 1`` (archived), so the smallest node
of a component also carries the component's smallest member id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.text import folded
from lendwise.operators.components import connected_labels
from lendwise.sources.tables import Tables
from lendwise.sources.workspace import run_folder


def _record_keys(records: DataFrame, archived: bool) -> DataFrame:
    node = F.col("member_id") * 2 + F.lit(1 if archived else 0)
    keys = F.array_compact(
        F.array(
            F.when(F.col("user_name").isNotNull(), F.concat(F.lit("user:"), folded("user_name"))),
            F.when(F.col("email").isNotNull(), F.concat(F.lit("email:"), folded("email"))),
            F.when(F.col("telephone").isNotNull(), F.concat(F.lit("phone:"), F.col("telephone"))),
        )
    )
    return records.filter(F.col("member_id").isNotNull()).select(node.alias("node"), F.explode(keys).alias("key"))


def duplicate_member_groups(members: DataFrame, member_exit: DataFrame, scratch: str) -> DataFrame:
    """One row per record in a group of two or more: source, member_id, group_id,
    group_size."""
    edges = _record_keys(members, False).unionByName(_record_keys(member_exit, True))
    labels = connected_labels(edges, scratch)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return labels.join(sizes, "label").select(
        F.when(F.col("node") % 2 == 0, F.lit("members")).otherwise(F.lit("member_exit")).alias("source"),
        F.shiftright("node", 1).alias("member_id"),
        F.shiftright("label", 1).alias("group_id"),
        "group_size",
    )


def run_duplicate_member_groups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    out = out or run_folder(spark, "duplicate_member_groups")
    return duplicate_member_groups(t.members, t.member_exit, out)
