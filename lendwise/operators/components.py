"""Connected components of records linked through shared keys.

The graph is bipartite: records on one side, key values (a user name, an email, a
phone) on the other, one edge per (record, key). Labels start as each record's own
order value and propagate by alternating minima: each key takes the smallest
label of its records, each record the smallest label of its keys. Every round is
two aggregations and two joins over the edge list; a key shared by a huge number
of records is pre-aggregated on the map side and its join partition split by
adaptive execution. After each propagation, every node also takes the label of
its label (pointer jumping). A label is always a node of the same component and
never above the node's own value, so the fixpoint is still each component's
smallest node, while long chains shorten by about half per round instead of one
step. Rounds repeat until no label changes; each round's labels are written out
to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.sources.workspace import materialize


def connected_labels(edges: DataFrame, scratch: str) -> DataFrame:
    """``edges(node, key)`` with a long ``node`` → ``(node, label)``, label = the
    smallest node of the node's component."""
    edges = materialize(edges.select("node", "key").distinct(), f"{scratch}/edges")
    labels = materialize(edges.select("node").distinct().withColumn("label", F.col("node")), f"{scratch}/labels-0")
    round_no = 0
    while True:
        round_no += 1
        key_labels = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("key_label"))
        proposed = edges.join(key_labels, "key").groupBy("node").agg(F.min("key_label").alias("proposed"))
        propagated = labels.join(proposed, "node", "left").select(
            "node",
            F.col("label").alias("previous"),
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("label"),
        )
        # The label's own label: one row per node on the looked-up side, so a
        # component holding a large share of all nodes is split by adaptive execution.
        hops = propagated.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        updated = (
            propagated.join(hops, "label", "left")
            .withColumn("label", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))))
            .select("node", "label", (F.col("label") < F.col("previous")).alias("changed"))
        )
        updated = materialize(updated, f"{scratch}/labels-{round_no}")
        if updated.filter(F.col("changed")).limit(1).count() == 0:
            return updated.select("node", "label")
        labels = updated.select("node", "label")
