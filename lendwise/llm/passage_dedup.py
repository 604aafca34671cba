"""Removing passages that stand earlier in the corpus, byte by byte.

A byte goes if a run of ``WINDOW`` bytes covers it that also starts earlier: in a document
with a smaller id, or further ahead in the same one. Runs never cross documents.

To bring equal windows together, each window is filed under its anchor, the piece of
``ANCHOR`` bytes in it with the smallest hash. Neighbouring windows mostly share an anchor,
and together they make up a context. Equal texts have equal anchors and contexts, so:

* a context that occurred before, by its digest, repeats in full;
* the first occurrences of different contexts with one anchor may still share windows. They
  are dealt into shards, and each shard's suffix array finds the repeated ones.

Contexts are collapsed before they are dealt, so a passage copied into many documents
reaches the shards once. An anchor may still have very many different contexts around it;
beyond ``MAX_CONTEXTS`` their windows are counted one by one by digest instead.

Null texts are empty. "Earlier" needs an id: rows without one, or that share theirs with
another row, keep their texts and do not count as earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.corpus import read_corpus, text_or_empty
from lendwise.llm.suffix_arrays import repeated_windows
from lendwise.sources.workspace import materialize, run_folder

WINDOW = 100
ANCHOR = 24
MAX_CONTEXTS = 20_000
SHARD_BYTES = 4_000_000

CONTEXT_TYPE = "anchor array<long>, context array<long>, first array<int>, count array<int>"
CLEANED_TYPE = "n_bytes long, n_removed long, n_spans long, kept binary"

_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(8)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base, and of its inverse, modulo 2^64."""
    bases = np.array([_BASE, pow(_BASE, -1, 2**64)], np.uint64)
    up, down = (np.cumprod(np.append(np.uint64(1), np.full(size, b)), dtype=np.uint64) for b in bases)
    return up, down


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class RollingDigests:
    """Digests of any stretches of one text."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(1 << max(12, len(data).bit_length()))
        self.sums = np.append(np.uint64(0), np.cumsum(_CODES[data] * up[: len(data)], dtype=np.uint64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def contexts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor digest, context digest, first window and number of windows of each context."""
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    digests = RollingDigests(data)
    begins = np.arange(len(data) - ANCHOR + 1)
    pieces = digests.of(begins, begins + ANCHOR)
    bits = np.uint64(len(data).bit_length())
    # The place in the low bits makes the first of equal pieces the smallest.
    ranked = (pieces >> bits << bits) | begins.astype(np.uint64)
    anchors = (_smallest_in_windows(ranked, WINDOW - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(anchors)) + 1)
    count = np.diff(np.append(first, len(anchors)))
    whole = digests.of(first, first + count + WINDOW - 1)
    return pieces[anchors[first]].view(np.int64), whole.view(np.int64), first.astype(np.int32), count.astype(np.int32)


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def _contexts_of(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([contexts(_bytes(t)) for t in texts], columns=["anchor", "context", "first", "count"])


def _shard_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ``shard, doc_id, first, data`` in this order → ``doc_id, start, end`` of repeated windows."""

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = np.array([len(x) for x in rows["data"]])
        data = np.frombuffer(b"".join(rows["data"]), np.uint8)
        begins = np.cumsum(lengths) - lengths
        row = np.repeat(np.arange(len(rows)), lengths - WINDOW + 1)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(lengths - WINDOW + 1) - (lengths - WINDOW + 1), lengths - WINDOW + 1)
        windows = begins[row] + inside
        found = repeated_windows(data, windows, WINDOW)
        at = np.searchsorted(windows, found)
        where, starts = row[at], rows["first"].to_numpy()[row[at]] + inside[at]
        new = np.flatnonzero(np.append(True, (np.diff(where) != 0) | (np.diff(starts) != 1))[: len(at)])
        last = np.append(new[1:], len(at))[: len(new)] - 1
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[where[new]], "start": starts[new], "end": starts[last] + WINDOW})

    held = None
    for batch in batches:
        if batch.empty:
            continue
        rows = batch if held is None else pd.concat([held, batch])
        is_last = rows["shard"] == rows["shard"].iloc[-1]
        held = rows[is_last]
        for _, group in rows[~is_last].groupby("shard", sort=False):
            yield repeats(group)
    if held is not None:
        yield repeats(held)


def _window_digests(pieces: pd.Series) -> pd.Series:
    found = []
    for piece in pieces:
        starts = np.arange(len(piece) - WINDOW + 1)
        found.append(RollingDigests(np.frombuffer(piece, np.uint8)).of(starts, starts + WINDOW).view(np.int64))
    return pd.Series(found)


def repeated_spans(docs: DataFrame, scratch: str) -> DataFrame:
    """``doc_id, start, end``: stretches of bytes to remove; they may overlap. Ids must be unique."""
    at = F.struct("doc_id", "first")
    found = docs.select("doc_id", F.pandas_udf(_contexts_of, CONTEXT_TYPE)("text").alias("c"))
    zipped = F.arrays_zip("c.anchor", "c.context", "c.first", "c.count")
    found = found.select("doc_id", F.explode(zipped).alias("c")).select("doc_id", "c.*")
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    found = materialize(found.join(shared.select("anchor"), "anchor"), f"{scratch}/contexts")

    kinds = found.groupBy("anchor", "context").agg(F.min(at).alias("earliest"), F.first("count").alias("count"))
    kinds = materialize(kinds, f"{scratch}/kinds")
    again = (
        found.join(kinds.select("anchor", "context", "earliest"), ["anchor", "context"])
        .filter(at != F.col("earliest"))
        .select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("count") + WINDOW - 1).alias("end"))
    )

    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    cuts = kinds.join(mixed, "anchor").groupBy("earliest.doc_id").agg(
        F.collect_list(F.struct("anchor", "n", F.col("earliest.first").alias("first"), "count")).alias("cuts")
    )
    encoded = docs.join(cuts, "doc_id").select("doc_id", F.encode("text", "UTF-8").alias("bytes"), "cuts")
    length = F.col("c.count") + WINDOW - 1
    pieces = encoded.select("doc_id", "bytes", F.explode("cuts").alias("c")).select(
        "doc_id", "c.anchor", "c.n", "c.first", F.substring("bytes", F.col("c.first") + 1, length).alias("data")
    )
    pieces = materialize(pieces, f"{scratch}/pieces")
    size = pieces.filter(F.col("n") <= MAX_CONTEXTS).agg(F.sum(F.length("data"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    sharded = (
        pieces.filter(F.col("n") <= MAX_CONTEXTS)
        .select(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"), "doc_id", "first", "data")
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "first")
        .mapInPandas(_shard_repeats, "doc_id long, start int, end int")
    )

    windows = (
        pieces.filter(F.col("n") > MAX_CONTEXTS)
        .select("doc_id", "first", F.posexplode(F.pandas_udf(_window_digests, "array<long>")("data")).alias("at", "window"))
        .select("doc_id", "window", (F.col("first") + F.col("at")).alias("start"))
    )
    place = F.struct("doc_id", "start")
    earliest = windows.groupBy("window").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    counted = windows.join(earliest, "window").filter(place != F.col("earliest")).select("doc_id", "start", (F.col("start") + WINDOW).alias("end"))
    return again.unionByName(sharded).unionByName(counted)


def _without_spans(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for text, begin, end in zip(texts, starts, ends):
        data = _bytes(text)
        if begin is None:
            rows.append((len(data), 0, 0, data.tobytes()))
            continue
        edges = np.zeros(len(data) + 1, np.int64)
        np.add.at(edges, begin, 1)
        np.add.at(edges, end, -1)
        gone = np.cumsum(edges[:-1]) > 0
        begins = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        rows.append((len(data), int(gone.sum()), begins, data[~gone].tobytes()))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def dedup_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: what is left of every text, as bytes."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    unclear = docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    own = texts.filter(F.col("doc_id").isNotNull())
    if not unclear.isEmpty():
        own = own.join(unclear, "doc_id", "left_anti")
    spans = repeated_spans(own, run_folder(docs.sparkSession, "passages"))
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cleaned = texts.join(spans, "doc_id", "left").select("doc_id", F.pandas_udf(_without_spans, CLEANED_TYPE)("text", "spans.start", "spans.end").alias("r"))
    return cleaned.select("doc_id", "r.*")


def passage_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many repeat earlier ones, in how many stretches, and a digest of the rest."""
    cleaned = dedup_passages(read_corpus(spark, folder))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
