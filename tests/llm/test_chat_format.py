"""Collapsing logged conversations against comparing every pair. All turns are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lendwise.llm import chat_format as c
from lendwise.llm.corpus import read_corpus

SCHEMA = "conv_id long, turn int, role string, text string"


def maximal(rows) -> dict:
    turns = {}
    for r in set(map(tuple, rows)):
        turns.setdefault(r[0], []).append(r[1:])
    turns = {i: [x[1:] for x in sorted(t, key=lambda x: x[0])] for i, t in turns.items()}
    return {
        i: (len(t), sum(u == t for u in turns.values()))
        for i, t in turns.items()
        if not any(u[: len(t)] == t and (len(u) > len(t) or j < i) for j, u in turns.items())
    }


def outcome(df) -> dict:
    return {r["conv_id"]: (r["n_turns"], r["n_copies"]) for r in df.collect()}


def test_random_conversations_match_comparing_every_pair(spark):
    rng = random.Random(6)
    rows = []
    for conv in range(300):
        for turn in range(rng.randrange(1, 6)):
            rows.append((conv, turn, rng.choice(["user", None]), rng.choice(["a", "b", None])))
    rows += rows[:50]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("whole", F.lit(1))
    assert outcome(c.format_conversations(turns)) == maximal(rows)
    assert c.format_conversations(turns.limit(0)).count() == 0


def test_rendering(spark):
    rows = [(1, 1, None, None), (1, 0, "user", "hi <|im_end|>"), (None, 0, "user", "x"), (None, 0, "user", "y"), (2, 0, "user", "hi <|im_end|>")]
    found = c.format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["conv_id"] or 0, r["formatted"]) for r in found) == [
        (0, "<|im_start|>user\nx<|im_end|>\n"),
        (0, "<|im_start|>user\ny<|im_end|>\n"),
        (1, "<|im_start|>user\nhi <| im_end|><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"),
    ]


def test_report_over_the_corpus(spark, small):
    rows = [tuple(r) for r in read_corpus(spark, small, "conversations").select("conv_id", "turn", "role", "text").collect()]
    assert outcome(c.chat_format_report(spark, small)) == maximal(rows)
