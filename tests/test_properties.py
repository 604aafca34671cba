"""Properties of the building blocks on generated tables: dense ids do not depend on
partitioning, the table checksum sees the multiset of rows and nothing else, and a
change-feed merge equals applying the latest change per key by hand."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lendwise.functions.hashing import table_checksum
from lendwise.operators.ids import assign_ids
from lendwise.operators.merge import merge_changes

PROPERTY_SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow]
)

values = st.tuples(st.sampled_from([None, "x", "y", "x "]), st.one_of(st.none(), st.integers(-3, 3)))


@PROPERTY_SETTINGS
@given(
    order=st.lists(st.integers(-10**6, 10**6), min_size=0, max_size=60, unique=True),
    input_parts=st.integers(1, 5),
    shuffle_parts=st.integers(1, 6),
    start=st.integers(0, 1000),
)
def test_ids_are_dense_in_order_for_any_partitioning(spark, order, input_parts, shuffle_parts, start):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_parts))
    try:
        df = spark.createDataFrame([(v, f"r{v}") for v in order], "o bigint, tag string").repartition(input_parts)
        got = {r.o: r.new_id for r in assign_ids(df, "o", "new_id", start, tempfile.mkdtemp(prefix="ids-")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == {v: start + i + 1 for i, v in enumerate(sorted(order))}


@PROPERTY_SETTINGS
@given(rows=st.lists(values, min_size=1, max_size=30), parts=st.integers(1, 4), data=st.data())
def test_checksum_sees_the_multiset_of_rows(spark, rows, parts, data):
    schema = "a string, b int"

    def checksum(rs, n=1):
        return tuple(table_checksum(spark.createDataFrame(rs, schema).repartition(n)).first())

    base = checksum(rows)
    shuffled = data.draw(st.permutations(rows))
    assert checksum(shuffled, parts) == base
    drop = data.draw(st.integers(0, len(rows) - 1))
    assert checksum(rows[:drop] + rows[drop + 1 :]) != base
    assert checksum(rows + [rows[drop]]) != base


@PROPERTY_SETTINGS
@given(
    base=st.dictionaries(st.integers(0, 12), values, max_size=10),
    changes=st.lists(st.tuples(st.integers(0, 15), values), max_size=25),
    replays=st.lists(st.integers(0, 24), max_size=5),
    data=st.data(),
)
def test_merge_applies_the_latest_change_per_key(spark, base, changes, replays, data):
    seqs = data.draw(st.permutations(list(range(1, len(changes) + 1))))
    feed = [(seq, "update", k, a, b) for seq, (k, (a, b)) in zip(seqs, changes)]
    feed += [feed[i] for i in replays if i < len(feed)]
    feed = data.draw(st.permutations(feed))
    stored = [(k, a, b) for k, (a, b) in base.items()]
    stored += stored[:2]  # stored rows may repeat as exact copies

    expected = {k: v for k, v in base.items()}
    for k in {k for _, _, k, _, _ in feed}:
        _, _, _, a, b = max((r for r in feed if r[2] == k), key=lambda r: r[0])
        expected[k] = (a, b)

    base_df = spark.createDataFrame(stored, "k bigint, a string, b int")
    feed_df = spark.createDataFrame(feed, "seq bigint, op string, k bigint, a string, b int")
    got = {r.k: (r.a, r.b) for r in merge_changes(base_df, feed_df, "k", ["a", "b"]).collect()}
    assert got == expected
