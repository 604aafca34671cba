"""Duplicate member groups against a brute-force union-find; the risk model on held-out loans."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from lendwise.plans import duplicates, risk
from lendwise.schema import SCHEMAS
from lendwise.sources.tables import Tables


def _fold(s):
    return None if s is None else s.rstrip(" ").lower()


def _union_find_groups(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for rec, keys in records.items():
        parent.setdefault(rec, rec)
        for k in keys:
            if k in owner:
                a, b = find(rec), find(owner[k])
                if a != b:
                    parent[a] = b
            else:
                owner[k] = rec
    groups = {}
    for rec in records:
        groups.setdefault(find(rec), []).append(rec)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            gid = min(m[1] for m in members)
            for m in members:
                out[m] = (gid, len(members))
    return out


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_groups_match_union_find(spark, request, folder):
    path = request.getfixturevalue(folder)
    t = Tables(spark, path)
    records = {}
    for source, df in (("members", t.members), ("member_exit", t.member_exit)):
        for r in df.select("member_id", "user_name", "email", "telephone").collect():
            keys = records.setdefault((source, r.member_id), set())
            if r.user_name is not None:
                keys.add(("u", _fold(r.user_name)))
            if r.email is not None:
                keys.add(("e", _fold(r.email)))
            if r.telephone is not None:
                keys.add(("t", r.telephone))
    expected = _union_find_groups(records)
    got = duplicates.duplicate_member_groups(t.members, t.member_exit, tempfile.mkdtemp(prefix="groups-")).collect()
    assert {(r.source, r.member_id): (r.group_id, r.group_size) for r in got} == expected
    assert len(got) == len(expected)


def test_groups_chain_transitively(spark):
    """Made-up records: a-b share a user name, b-c an email, c-d a phone."""
    ts = [
        (5, "A", "X", None, "sam", b"\x00", None, "one@x.y", None, 1),
        (9, "B", "X", None, "SAM ", b"\x00", None, "two@x.y", None, 1),
        (3, "C", "X", None, "kim", b"\x00", None, "Two@X.Y", "700", 1),
        (7, "D", "X", None, "lee", b"\x00", None, None, None, 1),
    ]
    members = spark.createDataFrame(ts, SCHEMAS["members"])
    exits = spark.createDataFrame([(8, "E", "X", None, "zed", b"\x00", None, "700", 1, None)], SCHEMAS["member_exit"])
    rows = {(r.source, r.member_id): (r.group_id, r.group_size) for r in duplicates.duplicate_member_groups(members, exits, tempfile.mkdtemp()).collect()}
    assert rows == {("members", 5): (3, 4), ("members", 9): (3, 4), ("members", 3): (3, 4), ("member_exit", 8): (3, 4)}


def _log_loss(rows, p_of):
    eps = 1e-12
    return -sum(r.late * math.log(max(p_of(r), eps)) + (1 - r.late) * math.log(max(1 - p_of(r), eps)) for r in rows) / len(rows)


def test_risk_model_beats_constant_rate_on_held_out_loans(spark, small):
    t = Tables(spark, small)
    features = risk.loan_features(t.loans, t.members, t.catalogue_item).filter(F.col("late").isNotNull())
    train_set = features.filter(F.xxhash64("loan_id") % 5 != 0)
    held_out = features.filter(F.xxhash64("loan_id") % 5 == 0)
    model = risk.train(train_set)
    base_rate = train_set.agg(F.avg("late")).first()[0]
    scored = risk.score(model, held_out).join(held_out.select("loan_id", "late"), "loan_id").collect()
    assert len(scored) > 1000
    model_loss = _log_loss(scored, lambda r: r.late_probability)
    constant_loss = _log_loss(scored, lambda r: base_rate)
    assert model_loss <= constant_loss + 1e-4


def test_risk_model_learns_what_lateness_follows(spark):
    """Made-up loans: those booked for a week come back late nine times in ten, others one in ten."""
    week, rare = F.col("loan_id") % 2 == 0, F.floor(F.col("loan_id") / 2) % 10 == 0
    loans = spark.range(2000).select(
        F.col("id").alias("loan_id"), F.lit(1).cast("long").alias("member_id"), F.lit(1).cast("long").alias("item_id")
    )
    features = loans.select(
        "*",
        (week != rare).cast("double").alias("late"),
        F.when(week, 7.0).otherwise(28.0).alias("booked_days"),
        *[F.lit(0.0).alias(c) for c in risk.NUMERIC_FEATURES if c != "booked_days"],
        F.lit("1").alias("item_type_key"),
    )
    model = risk.train(features.filter("loan_id < 1500"))
    held_out = features.filter("loan_id >= 1500")
    scored = risk.score(model, held_out).join(held_out.select("loan_id", "late"), "loan_id").collect()
    assert _log_loss(scored, lambda r: r.late_probability) < 0.6 * _log_loss(scored, lambda r: 0.5)


def test_risk_scores_every_open_loan(spark, tiny):
    out = risk.run_late_return_risk(spark, tiny)
    open_loans = Tables(spark, tiny).loans.filter(F.col("loan_end").isNull()).select("loan_id").distinct().count()
    rows = out.collect()
    assert len(rows) == open_loans
    assert all(0.0 <= r.late_probability <= 1.0 for r in rows)


def test_components_of_long_chain_and_random_graphs(spark, tmp_path):
    import random

    from lendwise.operators.components import connected_labels

    rng = random.Random(7)
    # A 60-node path with shuffled node numbers, plus random sparse graphs and isolated nodes.
    path_nodes = rng.sample(range(1000, 2000), 60)
    edges = [(n, f"p{i}") for i, n in enumerate(path_nodes)] + [(n, f"p{i + 1}") for i, n in enumerate(path_nodes[:-1])]
    for n in range(300):
        for _ in range(rng.randint(0, 2)):
            edges.append((n, f"r{rng.randint(0, 250)}"))
    edges.append((5000, "alone"))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for node, key in edges:
        find(node)
        if key in owner:
            a, b = find(node), find(owner[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[key] = node
    groups = {}
    for node, _ in edges:
        groups.setdefault(find(node), set()).add(node)
    expected = {n: min(g) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges + edges[:5], "node bigint, key string")
    got = {r.node: r.label for r in connected_labels(df, str(tmp_path / "cc")).collect()}
    assert got == expected


def test_risk_scores_are_the_models_and_need_no_model_in_the_tasks(spark, tiny):
    """Also for an item type that training never saw."""
    from pyspark.ml.functions import vector_to_array

    t = Tables(spark, tiny)
    features = risk.loan_features(t.loans, t.members, t.catalogue_item)
    model = risk.train(features.filter("item_type_key != '1'"))
    scores = risk.score(model, features)
    assert "UDF" not in scores._jdf.queryExecution().executedPlan().toString()
    by_model = model.transform(features).select("loan_id", vector_to_array("probability")[1].alias("expected"))
    rows = scores.join(by_model, "loan_id").collect()
    assert len(rows) == features.count()
    assert all(abs(r.late_probability - r.expected) < 1e-9 for r in rows)
