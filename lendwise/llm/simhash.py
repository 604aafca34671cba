"""Near-duplicate documents by SimHash and a hierarchical index in Gray order.

A document's fingerprint has 64 bits: each is the majority of that bit over the hashes of
all its word shingles, repeats included. Fingerprints that differ in few bits are linked,
and documents of linked fingerprints form a group.

The bits are cut into two blocks more than may differ, so two linked fingerprints agree on
at least two whole blocks. Each choice of two blocks is a mask, and each pattern that
fingerprints show under a mask is an upper node of the index, which Spark spreads over the
cluster. Below it, fingerprints are sorted by their rank in the Gray code, where neighbours
share long patterns, and every ``FAN`` neighbours form a lower node that keeps the bits its
members have in common. Nodes are compared from the top down: as lower nodes have more
common bits, differences add up, and a pair of nodes is dropped with all below it once they
exceed the limit. It is also dropped once all its members are known to be of one group, so
a large group of close copies costs little more than its size.

Equal fingerprints are collapsed first. An upper node with more than ``NODE_SIZE`` different
ones is cut into blocks, and every two blocks are compared by one task. No pair is lost.

Texts without words, null ones included, have the fingerprint 0, which is linked like any
other. Rows without an id get a fingerprint, but no group. Rows with equal ids are in the
groups of both texts, which makes these one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.cells import comparison_cells
from lendwise.llm.corpus import read_corpus
from lendwise.operators.components import connected_labels
from lendwise.sources.workspace import materialize, run_folder

SHINGLE_WORDS = 4
MAX_DIFFERENCES = 4
SEED = 42
FAN = 16
#: Most fingerprints of one upper node that a task compares at once.
NODE_SIZE = 1 << 17
#: So many pairs of nodes are opened at a time, and so many shingles are counted at a time.
PAIRS_AT_ONCE = 1 << 12
SHINGLES_AT_ONCE = 1 << 15


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - width + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for first in range(0, n, SHINGLES_AT_ONCE):
        part = slice(first, first + SHINGLES_AT_ONCE)
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, width: int = SHINGLE_WORDS) -> Column:
    """The 64 bits of a text's fingerprint as a long."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, width) for t in texts], np.uint64).view(np.int64))

    return run(text)


def gray_rank(bits: Column) -> Column:
    """The place of a bit pattern in the Gray code."""
    for shift in (32, 16, 8, 4, 2, 1):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def block_masks(max_differences: int) -> list[int]:
    """Masks of two blocks of bits; fingerprints within the limit agree under one of them."""
    cuts = np.linspace(0, 64, max_differences + 3).round().astype(int).tolist()
    blocks = [(1 << end) - (1 << start) for start, end in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


class GrayIndex:
    """Trees over fingerprints that are sorted by tree and Gray rank; links those of one tree that are close."""

    def __init__(self, trees: np.ndarray, prints: np.ndarray, max_differences: int):
        self.limit = max_differences
        self.group = np.arange(len(prints))
        #: Per level, from the fingerprints up: where each node's children start, and the bits that are set in all and in any of them.
        self.starts: list[np.ndarray] = []
        self.all_set, self.any_set = [prints], [prints]
        while True:
            first = np.flatnonzero(np.concatenate([[True], trees[1:] != trees[:-1]]))
            sizes = np.diff(np.append(first, len(trees)))
            if self.starts and sizes.max() == 1:
                break
            place = np.arange(len(trees)) - np.repeat(first, sizes)
            starts = np.flatnonzero(place % FAN == 0)
            self.all_set.append(np.bitwise_and.reduceat(self.all_set[-1], starts))
            self.any_set.append(np.bitwise_or.reduceat(self.any_set[-1], starts))
            self.starts.append(np.append(starts, len(trees)))
            trees = trees[starts]

    def _link(self, a: np.ndarray, b: np.ndarray) -> None:
        group = self.group
        while len(a):
            a, b = group[a], group[b]
            apart = a != b
            a, b = a[apart], b[apart]
            group[np.maximum(a, b)] = np.minimum(a, b)
            while (group[group] != group).any():
                group[:] = group[group]

    def _spans(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per level the smallest and largest group below each node."""
        spans = [(self.group, self.group)]
        for starts in self.starts:
            low, high = spans[-1]
            spans.append((np.minimum.reduceat(low, starts[:-1]), np.maximum.reduceat(high, starts[:-1])))
        return spans

    def groups(self) -> np.ndarray:
        """For each fingerprint the position of the first one of its group."""
        top = len(self.starts)
        roots = np.arange(len(self.starts[-1]) - 1)
        waiting, spans = [(top, roots, roots)], self._spans()
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS_AT_ONCE:
                waiting.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
                a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
            low, high = spans[level]
            apart = np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])
            a, b = self._children(level, a[apart], b[apart])
            level -= 1
            # Bits that all below one node have and none below the other has.
            alike = (self.all_set[level][a] & ~self.any_set[level][b]) | (self.all_set[level][b] & ~self.any_set[level][a])
            near = np.bitwise_count(alike) <= self.limit
            a, b = a[near], b[near]
            if level:
                # Nodes are compared with themselves first: that links most copies.
                waiting += [(level, a[a != b], b[a != b]), (level, a[a == b], b[a == b])]
            elif (self.group[a] != self.group[b]).any():
                self._link(a, b)
                spans = self._spans()
        return self.group

    def _children(self, level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a child of ``a`` and one of ``b``, each pair once and no fingerprint with itself."""
        starts = self.starts[level - 1]
        wide = starts[b + 1] - starts[b]
        pairs = (starts[a + 1] - starts[a]) * wide
        owner = np.repeat(np.arange(len(a)), pairs)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        left, right = starts[a][owner] + place // wide[owner], starts[b][owner] + place % wide[owner]
        once = (left < right) if level == 1 else (left <= right)
        return left[once], right[once]


def _link_nodes(max_differences: int):
    """Rows ``mask, pattern, cell, rank, first_id`` sorted by node and rank → ``node, key``, ids and the id of their group."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[["mask", "pattern", "cell"]].to_numpy()
        trees = np.cumsum(np.concatenate([[0], (keys[1:] != keys[:-1]).any(axis=1)]))
        shared = np.bincount(trees)[trees] > 1
        trees, ids, rank = trees[shared], rows["first_id"].to_numpy()[shared], rows["rank"].to_numpy()[shared].view(np.uint64)
        if not len(trees):
            return pd.DataFrame({"node": ids, "key": ids})
        first = GrayIndex(trees, rank ^ (rank >> np.uint64(1)), max_differences).groups()
        grouped = np.bincount(first, minlength=len(first))[first] > 1
        return pd.DataFrame({"node": ids[grouped], "key": ids[first[grouped]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # rows of the node that the next batch may go on with
        for batch in batches:
            if batch.empty:
                continue
            rows = batch if held is None else pd.concat([held, batch])
            last = rows[["mask", "pattern", "cell"]]
            is_last = (last == last.iloc[-1]).all(axis=1)
            held = rows[is_last]
            yield links(rows[~is_last])
        if held is not None:
            yield links(held)

    return run


def _members(prints: DataFrame, max_differences: int) -> DataFrame:
    """``mask, pattern, cell, rank, first_id``: every fingerprint in each of its upper nodes; large ones have several cells."""
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in block_masks(max_differences)))
    placed = prints.select("bits", "first_id", F.posexplode(masks).alias("mask", "pattern")).select(
        "mask", F.col("pattern").bitwiseAND(F.col("bits")).alias("pattern"), gray_rank(F.col("bits")).alias("rank"), "first_id"
    )
    return comparison_cells(placed, ["mask", "pattern"], "rank", NODE_SIZE)


def simhash_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_differences: int = MAX_DIFFERENCES) -> DataFrame:
    """Per row of ``docs``: ``doc_id, fingerprint`` (hexadecimal) and ``component_id``, the smallest id that links lead to."""
    scratch = run_folder(docs.sparkSession, "simhash")
    marked = materialize(docs.select("doc_id", fingerprint("text", width).alias("bits")), f"{scratch}/fingerprints")
    known = marked.filter("doc_id IS NOT NULL")
    prints = materialize(known.groupBy("bits").agg(F.min("doc_id").alias("first_id")), f"{scratch}/distinct")
    node = ["mask", "pattern", "cell"]
    members = _members(prints, max_differences).repartition(*node).sortWithinPartitions(*node, "rank")
    links = members.mapInPandas(_link_nodes(max_differences), "node long, key long")
    repeated = known.groupBy("doc_id").agg(F.count_distinct("bits").alias("n")).filter("n > 1").select("doc_id")
    same_id = known.join(repeated, "doc_id", "left_semi").join(prints, "bits").select("first_id", "doc_id")
    same_id = same_id.select(F.explode(F.array("first_id", "doc_id")).alias("node"), F.col("doc_id").alias("key"))
    labels = connected_labels(links.unionByName(same_id), scratch)
    groups = prints.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
    groups = groups.select("bits", F.coalesce("label", "first_id").alias("group_id"))
    return marked.join(groups, "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("group_id")).alias("component_id"),
    )


def simhash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles, and its group at up to four differing bits."""
    return simhash_groups(read_corpus(spark, folder))
