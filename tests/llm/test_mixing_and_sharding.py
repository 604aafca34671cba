"""Mix targets against step-by-step resharing, and the laws of mixing and sharding."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lendwise.llm import mixing, sharding
from lendwise.llm.corpus import read_corpus
from tests.llm.rows import odd_texts, prose, table


def reshared(sizes: dict) -> dict:
    """Deal the excess over three times a source's size to the others until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_ = {}, set(sizes)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in over} if over else {s: level * weight[s] for s in open_}
        open_ = open_ - over if over else set()
    return target


@pytest.mark.parametrize("seed", range(3))
def test_targets_equal_step_by_step_resharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: int(10 ** rng.uniform(0, 5)) for s in [None, "", "é", "Z", *map(str, range(12))]}
    found = mixing.source_targets(spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long"))
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(reshared(sizes))


def check_mix(rows, sizes: dict, tolerance: float) -> None:
    expected, taken = reshared(sizes), dict.fromkeys(sizes, 0)
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
        taken[r["source"]] += r["taken"]
    total = sum(sizes.values())
    assert all(abs(taken[s] - expected[s]) <= tolerance * total for s in sizes)


def test_mix_of_odd_rows(spark):
    texts = odd_texts() + [None, ""]
    sources = [None if i % 7 == 0 else f"s{i % 5}" for i in range(len(texts))]
    docs = table(spark, texts, sources).withColumnRenamed("lang", "target")
    rows = mixing.mix_documents(docs).collect()
    sizes = {}
    for t, s in zip(texts, sources):
        sizes[s] = sizes.get(s, 0) + len((t or "").encode().split())
    assert len(rows) == len(texts)
    check_mix(rows, sizes, 1e-4)
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix_documents(docs.repartition(5)).collect()))
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    assert mixing.mix_documents(table(spark, [None, ""])).agg(F.sum("taken")).first()[0] == 0


def test_sources_far_shorter_than_a_large_ones_block_reach_their_target(spark):
    rng = random.Random(5)
    words = {"large": 3000, "larger": 5000, "one": 1, "some": 7, "small": 40}
    texts = [prose(rng, n) for s, n in words.items() for _ in range(20 if s.startswith("large") else 1)]
    sources = [s for s in words for _ in range(20 if s.startswith("large") else 1)]
    rows = mixing.mix_documents(table(spark, texts, sources), slots=64).collect()
    for s in words:
        found = [r for r in rows if r["source"] == s]
        assert sum(r["taken"] for r in found) == pytest.approx(found[0]["target"], rel=0.005)


def test_mixed_corpus_keeps_shares_in_whole_documents(spark):
    rng = random.Random(8)
    docs = table(spark, [prose(rng, 40) for _ in range(900)], [f"s{i % 3}" for i in range(900)])
    mixed = mixing.mixed_corpus(docs)
    assert mixed.columns == docs.columns
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts == {"s0": pytest.approx(562, abs=40), "s1": pytest.approx(225, abs=40), "s2": pytest.approx(112, abs=40)}


def test_mix_over_the_corpus(spark, small):
    docs = read_corpus(spark, small)
    sizes = {}
    for r in docs.select("source", "text").collect():
        sizes[r["source"]] = sizes.get(r["source"], 0) + len((r["text"] or "").encode().split())
    check_mix(mixing.mix_report(spark, small).collect(), sizes, 1e-4)


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 5000])
def test_permutation(spark, n):
    found = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n)).collect()]
    assert sorted(found) == list(range(n))
    assert n < 97 or found != sorted(found)


def test_shards_are_even_and_repeatable(spark, tmp_path):
    texts = odd_texts() * 3
    ids = [None if i % 9 == 0 else i // 2 for i in range(len(texts))]
    docs = table(spark, texts, ids=ids).withColumnRenamed("lang", "row_number")
    rows = [sharding.deal_into_shards(d, ["doc_id", "text"]).collect() for d in (docs, docs.repartition(7))]
    assert sorted(map(repr, rows[0])) == sorted(map(repr, rows[1]))
    slots = {}
    for r in rows[0]:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.deal_into_shards(docs.limit(0), ["doc_id"]).count() == 0
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 4


def test_shard_report_covers_the_corpus(spark, small):
    rows = sharding.shard_report(spark, small)
    assert rows.select("shard", "slot").distinct().count() == read_corpus(spark, small).count() == rows.count()
