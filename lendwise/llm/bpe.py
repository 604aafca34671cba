"""Byte-pair encoding and decoding with a given vocabulary.

A tokenizer file names the text clean-up, the split into words, and the ranked merges. The
clean-up and the split are run by the ``tokenizers`` library, the merges here: a segment
tree over the ranks of adjacent pairs has the lowest rank at its root, and walking down to
the left finds where it stands. A merge changes three leaves, so a word of n symbols takes
n log n steps, however long it is. Many words are merged at once, each step taking one merge
in every word; very long words are merged alone. Words are remembered, up to a fixed number of characters.

The vocabulary is read once by the driver and sent to the tasks. Null texts encode as empty.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lendwise.llm.corpus import read_corpus

VOCABULARY = "word_bpe_49k.json"
REMEMBERED_CHARS = 2_000_000
CHARS_AT_ONCE = 1_000_000
#: Words are merged in blocks of so many characters, unless one is longer.
MERGED_AT_ONCE = 1 << 17
#: Longer words are merged one by one, since few share a step.
LONG_WORD = 1024
NO_MERGE = int(np.iinfo(np.int32).max)


class PairTree:
    """For each of many words, a minimum over the ranks of its adjacent pairs, with its leftmost place."""

    def __init__(self, ranks: np.ndarray):
        rows, self.size = ranks.shape
        self.low = np.full((rows, 2 * self.size), NO_MERGE, np.int32)
        self.low[:, self.size :] = ranks
        width = self.size
        while width > 1:
            width //= 2
            below = self.low[:, 2 * width : 4 * width]
            self.low[:, width : 2 * width] = np.minimum(below[:, ::2], below[:, 1::2])

    def set(self, rows: np.ndarray, places: np.ndarray, ranks: np.ndarray | int) -> None:
        node = places + self.size
        self.low[rows, node] = ranks
        while node[0] > 1:
            node = node >> 1
            self.low[rows, node] = np.minimum(self.low[rows, 2 * node], self.low[rows, 2 * node + 1])

    def leftmost_lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lowest, node = self.low[rows, 1], np.ones(len(rows), np.int64)
        while node[0] < self.size:
            node = 2 * node + (self.low[rows, 2 * node] != lowest)
        return node - self.size, lowest


def in_portions(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Lists of texts with ``CHARS_AT_ONCE`` characters together, or a little more."""
    portion, chars = [], 0
    for text in texts:
        portion.append(text)
        chars += len(text or "")
        if chars >= CHARS_AT_ONCE:
            yield portion
            portion, chars = [], 0
    if portion:
        yield portion


class BpeCodec:
    """Encodes and decodes as the tokenizer file says, without adding special tokens."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        vocabulary, ending = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.strings = [""] * (1 + max((vocabulary | self.special).values()))
        for token, i in (vocabulary | self.special).items():
            self.strings[i] = token
        self.numbers = [str(i) for i in range(len(self.strings))]
        library = Tokenizer.from_str(definition)
        self.clean, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        #: Token of a single character, inside a word and at its end.
        self.inner, self.last = (np.full(512, -1, np.int64) for _ in range(2))
        for code in range(512):
            self.inner[code] = vocabulary.get(chr(code), -1)
            self.last[code] = vocabulary.get(chr(code) + ending, -1)
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs).astype(np.int32)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        #: Token numbers of four bytes each, by text.
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.order[at], NO_MERGE)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The tokens of each word; words of similar length are merged together."""
        lengths = np.array([len(w) for w in words])
        found = [b""] * len(words)
        sizes = np.array([max(2, 1 << (n - 1).bit_length()) for n in lengths.tolist()])
        for size in np.unique(sizes).tolist():
            group = np.flatnonzero(sizes == size)
            if size > LONG_WORD:
                for i in group.tolist():
                    found[i] = self._merge_long(words[i], size)
                continue
            step = max(1, MERGED_AT_ONCE // size)
            for start in range(0, len(group), step):
                chosen = group[start : start + step]
                tokens = self._merge([words[i] for i in chosen], lengths[chosen], size)
                held = tokens >= 0
                ends = (4 * np.cumsum(held.sum(axis=1))).tolist()
                flat = tokens[held].astype(np.int32).tobytes()
                for i, begin, end in zip(chosen.tolist(), [0, *ends], ends):
                    found[i] = flat[begin:end]
        return found

    def _merge(self, words: list[str], lengths: np.ndarray, size: int) -> np.ndarray:
        rows = np.arange(len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        inside = np.arange(size) < lengths[:, None]
        tokens = np.full((len(words), size + 1), -1, np.int64)  # the last column stands for the end
        tokens[:, :size][inside] = self.inner[codes]
        tokens[rows, lengths - 1] = self.last[codes[np.cumsum(lengths) - 1]]
        after = np.tile(np.arange(1, size + 2), (len(words), 1))
        before = np.tile(np.arange(-1, size), (len(words), 1))
        tree = PairTree(self._ranks(tokens[:, :-1], tokens[:, 1:]))
        while True:
            rows = rows[tree.low[rows, 1] < NO_MERGE]
            if not len(rows):
                return tokens[:, :size]
            at, rank = tree.leftmost_lowest(rows)
            gone = after[rows, at]
            following = after[rows, gone]
            tokens[rows, at], tokens[rows, gone] = self.merged[rank], -1
            after[rows, at], before[rows, following] = following, at
            tree.set(rows, gone, NO_MERGE)
            tree.set(rows, at, self._ranks(tokens[rows, at], tokens[rows, following]))
            first = before[rows, at]
            some = first >= 0
            if some.any():
                inner, first = rows[some], first[some]
                tree.set(inner, first, self._ranks(tokens[inner, first], tokens[inner, at[some]]))

    def _merge_long(self, word: str, size: int) -> bytes:
        """As ``_merge`` for a single word, on plain lists."""
        codes = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        n = len(codes)
        symbols = np.append(self.inner[codes[:-1]], self.last[codes[-1]])
        ranks = np.full((1, size), NO_MERGE, np.int32)
        ranks[0, : n - 1] = self._ranks(symbols[:-1], symbols[1:])
        low, tokens = PairTree(ranks).low[0].tolist(), symbols.tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        known: dict[tuple[int, int], int] = {}

        def put(place: int, rank: int) -> None:
            node = place + size
            low[node] = rank
            while node > 1:
                lowest = min(low[node], low[node ^ 1])
                node >>= 1
                if low[node] == lowest:
                    return
                low[node] = lowest

        def update(place: int) -> None:
            following = after[place]
            if following == n:
                return put(place, NO_MERGE)
            pair = tokens[place], tokens[following]
            if pair not in known:
                known[pair] = int(self._ranks(np.array(pair[:1]), np.array(pair[1:]))[0])
            put(place, known[pair])

        while low[1] < NO_MERGE:
            rank, node = low[1], 1
            while node < size:
                node = 2 * node + (low[2 * node] != rank)
            at = node - size
            gone = after[at]
            tokens[at], tokens[gone] = int(self.merged[rank]), -1
            after[at] = after[gone]
            if after[at] < n:
                before[after[at]] = at
            put(gone, NO_MERGE)
            update(at)
            if before[at] >= 0:
                update(before[at])
        merged = np.array(tokens, np.int32)
        return merged[merged >= 0].tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Remember the tokens of texts without blanks."""
        words: dict[str, int] = {}
        parts = []
        # Texts without rarer blanks are cleaned in one call; cleaning neither adds nor removes a blank between them.
        listed = [c for c in chunks if c.split() == [c]]
        cleaned = self.clean(" ".join(listed)).split(" ") if listed else []
        rest = chunks.difference(listed)
        listed, cleaned = [*listed, *rest], [*cleaned, *map(self.clean, rest)]
        for chunk, clean in zip(listed, cleaned, strict=True):
            split = [clean] if clean.isascii() and clean.isalpha() else [w for w, _ in self.split(clean)]
            parts.append((chunk, [words.setdefault(w, len(words)) for w in split]))
        merged = self.merge_words(list(words))
        for chunk, places in parts:
            self.known[chunk] = merged[places[0]] if len(places) == 1 else b"".join([merged[p] for p in places])
        self.known_chars += sum(map(len, chunks))

    def _encode_plain(self, texts: list[str]) -> list[list[int]]:
        """Blanks and line ends always separate words, so each text between them is encoded once."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if self.known_chars > REMEMBERED_CHARS:
            self.known.clear()
            self.known_chars = 0
        self._learn(set().union(*split).difference(self.known))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32).tolist() for chunks in split]

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        parts = [self.at_special.split(t or "") if self.at_special else [t or ""] for t in texts]
        plain = iter(self._encode_plain([p for row in parts for p in row[::2]]))
        return [
            next(plain) if len(row) == 1 else [i for k, p in enumerate(row) for i in ([self.special[p]] if k % 2 else next(plain))]
            for row in parts
        ]

    def encode_each(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """As ``encode``, a few texts at a time."""
        for some in in_portions(texts):
            yield from self.encode(some)

    def decode(self, ids: list[int]) -> str:
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(1)
def _codec(definition: str) -> BpeCodec:
    return BpeCodec(definition)


def read_definition(path: str | None = None) -> str:
    """A tokenizer file's text, by default ``VOCABULARY`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def decode(spark: SparkSession, ids: str | Column, definition: str) -> Column:
    """The text that token ids stand for; null for null."""
    sent = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("string")
    def run(rows: pd.Series) -> pd.Series:
        codec = _codec(sent.value)
        return pd.Series([None if x is None else codec.decode(x.tolist()) for x in rows], dtype=object)

    return run(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the tokens of its text, and their number ``n_tokens``; both replace columns of these names."""
    sent = docs.sparkSession.sparkContext.broadcast(read_definition(path))
    kept = docs.drop("ids", "n_tokens")
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(sent.value)
        for batch in batches:
            done = 0
            # Texts leave the batch a few at a time, so that not all their tokens are held at once.
            for texts in in_portions(text.as_py() for text in batch["text"]):
                ids = codec.encode(texts)
                coded = [pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64())]
                yield pa.record_batch([*batch.slice(done, len(texts)).columns, *coded], schema.names)
                done += len(texts)

    return kept.mapInArrow(run, schema)


def bpe_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per document: its number of tokens, and digests of the token ids and of the text they decode to."""
    sent = spark.sparkContext.broadcast(read_definition(path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def summarize(texts: pd.Series) -> pd.DataFrame:
        codec = _codec(sent.value)
        rows = []
        for ids in codec.encode_each(texts):
            written = " ".join(map(codec.numbers.__getitem__, ids)), codec.decode(ids)
            rows.append((len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in written)))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return read_corpus(spark, folder).select("doc_id", summarize("text").alias("r")).select("doc_id", "r.*")
