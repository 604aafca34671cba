"""Formatting logged conversations for training, each only once.

A chat service logs the whole conversation again after every turn, so most logged
conversations are the beginning of a longer one. A rolling hash over the turns gives each
conversation a digest for each of its beginnings. A conversation whose full digest is a
proper beginning of another is dropped by an anti-join, and of equal conversations the one
with the smallest id stays. What is left is rendered as one text per conversation.

Turns are ordered by turn number, then role and text. A row repeated exactly counts once.
Each row without a conversation id is a conversation of its own. A null role renders as
``unknown``, a null text as empty, and control markers inside a text are broken up. A
conversation becomes one training text, so it has to fit into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.corpus import read_corpus

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _prefix_digests(turns: Column) -> Column:
    """The digest of the first turn, of the first two, and so on."""

    def extend(digests: Column, turn: Column) -> Column:
        before = F.coalesce(F.try_element_at(digests, F.lit(-1)), F.lit(""))
        role = F.coalesce(F.md5(turn["role"].cast("binary")), F.lit("-"))
        text = F.coalesce(F.md5(turn["text"].cast("binary")), F.lit("-"))
        return F.concat(digests, F.array(F.md5(F.concat_ws(" ", before, role, text).cast("binary"))))

    return F.aggregate(turns, F.array().cast("array<string>"), extend)


def _rendered(turns: Column) -> Column:
    def render(turn: Column) -> Column:
        text = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
        return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"), text, F.lit(f"{CLOSE}\n"))

    return F.array_join(F.transform(turns, render), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies, formatted`` for every conversation that no longer one begins with."""
    lone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    conversations = (
        turns.groupBy("conv_id", lone.alias("_lone"))
        .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
        .withColumn("digests", _prefix_digests(F.col("turns")))
        .withColumn("whole", F.element_at("digests", -1))
    )
    begun = conversations.select(F.explode(F.slice("digests", 1, F.size("digests") - 1)).alias("whole")).distinct()
    maximal = (
        conversations.groupBy("whole")
        .agg(F.min(F.struct("conv_id", "_lone")).alias("first"), F.count(F.lit(1)).alias("n_copies"))
        .join(begun, "whole", "left_anti")
        .select("n_copies", F.col("first.conv_id").alias("_conv"), F.col("first._lone").alias("_lone_first"))
    )
    same = conversations["conv_id"].eqNullSafe(maximal["_conv"]) & conversations["_lone"].eqNullSafe(maximal["_lone_first"])
    return conversations.join(maximal, same).select(
        "conv_id", F.size("turns").alias("n_turns"), "n_copies", _rendered(F.col("turns")).alias("formatted")
    )


def chat_format_report(spark: SparkSession, folder: str) -> DataFrame:
    """All logged conversations, collapsed and formatted."""
    return format_conversations(read_corpus(spark, folder, "conversations"))
