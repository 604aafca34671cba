"""Removing lines that many documents share, reversibly.

A line's key is its text without outer blanks, A to Z lower-cased, as a 128-bit digest.
Only keys of at least ``MIN_CHARS`` characters take part. The index has three tables:

* ``references``: one row per line key and document, the exact record;
* ``shared``: keys held by at least ``min_docs`` documents, with their count and the
  largest document id that holds them, which keeps its lines;
* ``filters``: per shard of the key space, a cuckoo filter of the shared keys.

The filters are compact enough to send to every task, where they drop the lines that no
other document shares before anything is shuffled. What passes is looked up in the exact
table, so a false positive changes nothing. Adding documents inserts keys into the
filters; removing documents deletes them again, and the lines return.

Null and empty texts are one empty line. Rows without an id count as documents but keep
all their lines. Rows with equal ids count as one document each and lose the same lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.corpus import BLANKS, ascii_lower, read_corpus, text_or_empty, text_sha256
from lendwise.sources.workspace import materialize, run_folder

MIN_CHARS = 40
MIN_DOCS = 5
SHARDS = 256
#: Most bytes of filters sent to the tasks. Lines of further shards go to the exact table unfiltered.
FILTER_BYTES = 32 << 20

SLOTS = 4
MAX_MOVES = 500


class CuckooFilter:
    """Set membership in two bytes a key, with deletion and no false negatives."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells  # buckets x SLOTS fingerprints; 0 is free

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(2, int(len(keys) / SLOTS / 0.9).bit_length())
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(made.insert(key) for key in keys):
                return made
            buckets *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.cells) - 1)
        marks = (keys >> np.uint64(48)) | np.uint64(1)
        first = keys & mask
        return marks.astype(np.uint16), first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (marks * np.uint64(0x5BD1E995) & np.uint64(len(self.cells) - 1))

    def insert(self, key: np.uint64) -> bool:
        """False if no free place was found; the filter must then be rebuilt larger."""
        mark, first, second = (x[0] for x in self._places(np.array([key], np.uint64)))
        for bucket in (first, second):
            free = np.flatnonzero(self.cells[bucket] == 0)
            if len(free):
                self.cells[bucket, free[0]] = mark
                return True
        bucket = second
        for move in range(MAX_MOVES):
            slot = move % SLOTS
            mark, self.cells[bucket, slot] = self.cells[bucket, slot], mark
            bucket = self._other(bucket, np.uint64(mark))
            free = np.flatnonzero(self.cells[bucket] == 0)
            if len(free):
                self.cells[bucket, free[0]] = mark
                return True
        return False

    def delete(self, key: np.uint64) -> None:
        """Take out one insertion of ``key``, which must be in the filter."""
        mark, first, second = (x[0] for x in self._places(np.array([key], np.uint64)))
        for bucket in (first, second):
            held = np.flatnonzero(self.cells[bucket] == mark)
            if len(held):
                self.cells[bucket, held[0]] = 0
                return

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.cells[first] == marks[:, None]) | (self.cells[second] == marks[:, None])).any(axis=1)


def line_key(line: Column) -> Column:
    return F.unhex(F.md5(F.encode(_folded(line), "UTF-8")))


def _folded(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def _numbers(keys: pd.Series) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.frombuffer(b"".join(bytes(k) for k in keys), np.uint64)[::2]


@dataclass(frozen=True)
class LineIndex:
    references: DataFrame
    shared: DataFrame
    filters: DataFrame
    min_docs: int


def line_references(docs: DataFrame) -> DataFrame:
    """``doc_id, key``: every long line of every document, once per document."""
    long_lines = F.filter(F.split(text_or_empty(), "\n", -1), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) >= MIN_CHARS)
    return docs.select("doc_id", F.explode(F.array_distinct(F.transform(long_lines, line_key))).alias("key"))


def _shared_lines(references: DataFrame, min_docs: int) -> DataFrame:
    counts = references.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
    return counts.filter(F.col("n_docs") >= min_docs).withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(SHARDS)).cast("int"))


def build_index(docs: DataFrame, scratch: str, min_docs: int = MIN_DOCS) -> LineIndex:
    """The index of ``docs``; its tables are written under ``scratch``."""
    references = materialize(line_references(docs), f"{scratch}/references")
    shared = materialize(_shared_lines(references, min_docs), f"{scratch}/shared")

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        cells = CuckooFilter.of(_numbers(keys["key"])).cells
        return pd.DataFrame({"shard": keys["shard"][:1], "cells": [cells.tobytes()]})

    filters = shared.select("shard", "key").groupBy("shard").applyInPandas(build, "shard int, cells binary")
    return LineIndex(references, shared, materialize(filters, f"{scratch}/filters"), min_docs)


def add_documents(index: LineIndex, docs: DataFrame, scratch: str) -> LineIndex:
    """The index with ``docs`` added."""
    return _updated(index, index.references.unionByName(line_references(docs)), scratch)


def remove_documents(index: LineIndex, ids: DataFrame, scratch: str) -> LineIndex:
    """The index without the documents in ``ids`` (``doc_id``)."""
    return _updated(index, index.references.join(ids.select("doc_id"), "doc_id", "left_anti"), scratch)


def _updated(index: LineIndex, references: DataFrame, scratch: str) -> LineIndex:
    references = materialize(references, f"{scratch}/references")
    shared = materialize(_shared_lines(references, index.min_docs), f"{scratch}/shared")
    changes = (
        shared.join(index.shared, "key", "left_anti").select("shard", "key", F.lit(True).alias("gained"))
    ).unionByName(index.shared.join(shared, "key", "left_anti").select("shard", "key", F.lit(False).alias("gained")))

    def update(old: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        if changed.empty or (len(old) and old["cells"][0] is None):
            return old
        gained, lost = (_numbers(changed["key"][changed["gained"] == x]) for x in (True, False))
        if old.empty:
            held = CuckooFilter.of(gained)
        else:
            held = CuckooFilter(np.frombuffer(old["cells"][0], np.uint16).reshape(-1, SLOTS).copy())
            for key in lost:
                held.delete(key)
            if not all(held.insert(key) for key in gained):
                return pd.DataFrame({"shard": old["shard"], "cells": [None]})  # too full: left to the exact table
        return pd.DataFrame({"shard": changed["shard"][:1], "cells": [held.cells.tobytes()]})

    filters = (
        index.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, "shard int, cells binary")
    )
    return LineIndex(references, shared, materialize(filters, f"{scratch}/filters"), index.min_docs)


def _maybe_shared(index: LineIndex) -> Column:
    """Whether a key may be shared, by the filters that fit into ``FILTER_BYTES``."""
    spark = index.filters.sparkSession
    total, fitting = 0, []
    for row in index.filters.select("shard", F.length("cells").alias("size")).orderBy("shard").collect():
        total += row["size"] or 0
        if row["size"] and total <= FILTER_BYTES:
            fitting.append(row["shard"])
    filters = {r["shard"]: bytes(r["cells"]) for r in index.filters.filter(F.col("shard").isin(fitting)).collect()} if fitting else {}
    unfiltered = {r["shard"] for r in index.filters.select("shard").collect()} - set(fitting)
    sent = spark.sparkContext.broadcast((filters, unfiltered))

    @F.pandas_udf("boolean")
    def probe(keys: pd.Series, shards: pd.Series) -> pd.Series:
        held, whole = sent.value
        numbers = _numbers(keys)
        found = np.isin(shards, list(whole))
        for shard in np.unique(shards):
            if shard in held:
                at = np.flatnonzero(shards == shard)
                found[at] = CuckooFilter(np.frombuffer(held[shard], np.uint16).reshape(-1, SLOTS)).contains(numbers[at])
        return pd.Series(found)

    return probe(F.col("key"), F.pmod(F.xxhash64("key"), F.lit(SHARDS)).cast("int"))


def drop_shared_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs``, which the index must hold, with ``text`` rid of shared lines, plus ``n_lines`` and ``n_dropped``."""
    suspects = index.references.filter(F.col("doc_id").isNotNull()).filter(_maybe_shared(index))
    dropped = (
        suspects.join(index.shared.select("key", "last_doc"), "key")
        .filter(F.col("doc_id") != F.col("last_doc"))
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_set("key").alias("_dropped"))
    )
    lines = F.split(text_or_empty(), "\n", -1)
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return (
        docs.join(dropped, docs["doc_id"] == dropped["_doc"], "left")
        .select(
            *others,
            F.size(lines).cast("long").alias("n_lines"),
            F.when(F.col("_dropped").isNull(), lines)
            .otherwise(F.filter(lines, lambda x: ~F.array_contains(F.col("_dropped"), line_key(x))))
            .alias("_kept"),
        )
        .select(
            *others,
            F.array_join("_kept", "\n").alias("text"),
            "n_lines",
            (F.col("n_lines") - F.size("_kept")).alias("n_dropped"),
        )
    )


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with its shared lines removed from all but one document each."""
    scratch = run_folder(docs.sparkSession, "line-dedup")
    return drop_shared_lines(docs, build_index(docs, scratch))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of what is left."""
    clean = dedup_lines(read_corpus(spark, folder).select("doc_id", "text"))
    return clean.select("doc_id", "n_lines", "n_dropped", text_sha256(F.col("text")).alias("kept_sha256"))
