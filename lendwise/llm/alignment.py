"""Aligning the tokens that two tokenizers make of the same texts.

The first tokenizer is a byte-level vocabulary of the ``tokenizers`` library, the second a
``sentencepiece`` model. Every token covers a range of the text's UTF-8 bytes. Tokens of both
whose ranges overlap are linked, and where tokens of both end, the text is cut into groups.

The documents of a batch are merged in lockstep: one NumPy vector holds a pointer into each
document's first tokens and another one into its second tokens. Each step emits a link per
document, and a cut where both tokens end, and moves on the pointer whose token ends first.
Finished documents leave the vectors. A long document enters as several rows, which start
where both tokenizers always begin a new token: at a single blank or line end between other
characters. The text between two such places is encoded once and remembered.

Links are scored by how many documents of the corpus hold the same pair of tokens linked.
The most frequent pairs, a fixed number, are looked up in a broadcast table, so pairs that
most documents hold are never shuffled; the others are joined.

The first tokenizer reads a blank and the text, as the second one puts a blank before it.
Null and empty texts have no tokens, nor have texts that either tokenizer doesn't give back
exactly, such as those with U+2581, which stands for a blank in the second one's tokens.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendwise.llm.corpus import read_corpus
from lendwise.sources.workspace import materialize, run_folder

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Both tokenizers begin a new token here.
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n]\S)")
CHARS_AT_ONCE = 2_000_000
REMEMBERED_CHARS = 4_000_000
#: A document enters the merge in rows of so many parts.
ROW_PARTS = 256
#: Bits for a token's number in a pair of tokens.
TOKEN_BITS = 20
#: So many of the most frequent pairs are looked up in a broadcast table.
FREQUENT_PAIRS = 1 << 18
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as its own character, and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class TwoTokenizers:
    """The tokens of text parts in both vocabularies, remembered in flat arrays."""

    def __init__(self, definition: str, model: bytes):
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        byte = byte_of_character()
        size = self.first.get_vocab_size()
        tokens = (self.first.id_to_token(i) or "" for i in range(size))
        bytes_a = [bytes(byte[c] for c in t) if byte.keys() >= set(t) else t.encode() for t in tokens]
        numbers = range(self.second.get_piece_size())
        bytes_b = [
            bytes([int(self.second.id_to_piece(i)[3:5], 16)])
            if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in numbers
        ]
        self.bytes = bytes_a, bytes_b
        self.lengths = tuple(np.array(list(map(len, b))) for b in self.bytes)
        #: How a token is written, inside its group and at its end.
        self.written = tuple(np.array([f"{i}{sign}" for i in range(len(b)) for sign in signs], object) for b, signs in zip(self.bytes, (",|", ",;")))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.exact = np.zeros(0, bool)
        self.tokens = [np.zeros(0, np.int64)] * 2
        self.ends = [np.zeros(1, np.int64)] * 2

    def learn(self, parts: list[str]) -> None:
        """Texts that begin with a blank or a line end. Without a blank, the second tokenizer adds one as a token."""
        encoded = (
            [e.ids for e in self.first.encode_batch(parts, add_special_tokens=False)],
            [ids if p[0] == " " else ids[1:] for p, ids in zip(parts, self.second.encode([p.removeprefix(" ") for p in parts], num_threads=1))],
        )
        exact = np.ones(len(parts), bool)
        for side, rows in enumerate(encoded):
            written = self.bytes[side]
            exact &= [b"".join([written[i] for i in ids]) == p.encode() for p, ids in zip(parts, rows)]
            flat = np.fromiter((i for ids in rows for i in ids), np.int64)
            ends = np.cumsum(list(map(len, rows))) + self.ends[side][-1]
            self.tokens[side] = np.concatenate([self.tokens[side], flat])
            self.ends[side] = np.concatenate([self.ends[side], ends])
        self.exact = np.concatenate([self.exact, exact])
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.chars += sum(map(len, parts))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Parts per document, and for either side the tokens of all documents and where each part's tokens end."""
        if self.chars > REMEMBERED_CHARS:
            self.forget()
        parts = [BOUNDARY.split(" " + t) if t else [] for t in texts]
        new = set().union(*parts).difference(self.known)
        if new:
            self.learn(list(new))
        numbers = [np.array([self.known[p] for p in row], np.int64) for row in parts]
        numbers = [row if self.exact[row].all() else row[:0] for row in numbers]
        chosen = np.concatenate(numbers)
        tokens, ends = [], []
        for side in range(2):
            start, stop = self.ends[side][chosen], self.ends[side][chosen + 1]
            ends.append(np.concatenate([[0], np.cumsum(stop - start)]))
            tokens.append(self.tokens[side][np.arange(ends[-1][-1]) + np.repeat(start - ends[-1][:-1], stop - start)])
        return np.array(list(map(len, numbers))), tokens, ends


def merge_in_lockstep(ends: list[np.ndarray], starts: list[np.ndarray], stop: np.ndarray) -> tuple[list, list]:
    """Links and cuts, each as places in the first and the second tokens.

    ``ends`` are the byte offsets at which tokens end, ``starts`` each row's first tokens, and
    ``stop`` the end of its first tokens.
    """
    a, b = starts
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        end_a, end_b = ends[0][a], ends[1][b]
        both = end_a == end_b
        cuts.append((a[both], b[both]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return [np.concatenate(x) for x in zip(*links)], [np.concatenate(x) for x in zip(*cuts)]


def align_texts(coder: TwoTokenizers, texts: list[str | None]) -> dict[str, object]:
    """The columns of ``ALIGNED`` but the id, for each text."""
    n_parts, tokens, part_ends = coder.encode(texts)
    document = np.concatenate([[0], np.cumsum(n_parts)])
    bounds = [e[document] for e in part_ends]
    n_a, n_b = (np.diff(b) for b in bounds)
    last = [np.zeros(len(t), bool) for t in tokens]
    pairs = times = np.zeros(0, np.int64)
    if len(tokens[0]):
        place = np.arange(document[-1]) - np.repeat(document[:-1], n_parts)
        row = np.flatnonzero(place % ROW_PARTS == 0)
        starts = [e[row] for e in part_ends]
        stop = np.append(starts[0][1:], len(tokens[0]))
        ends = [np.cumsum(coder.lengths[side][tokens[side]]) for side in range(2)]
        links, cuts = merge_in_lockstep(ends, starts, stop)
        for side in range(2):
            last[side][cuts[side]] = True
        owner = np.repeat(np.arange(len(texts)), n_a)[links[0]]
        pair = tokens[0][links[0]] << TOKEN_BITS | tokens[1][links[1]]
        pairs, times = np.unique(owner << 2 * TOKEN_BITS | pair, return_counts=True)
    held = np.searchsorted(pairs, np.arange(len(texts) + 1) << 2 * TOKEN_BITS)
    pairs = pairs & ((1 << 2 * TOKEN_BITS) - 1)
    n_groups = np.diff(np.concatenate([[0], np.cumsum(last[0])])[bounds[0]])
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_groups,
        "n_links": n_a + n_b - n_groups,
        "groups": _written(coder, tokens, last, bounds),
        "pairs": [pairs[i:j] for i, j in zip(held, held[1:])],
        "times": [times[i:j].astype(np.int32) for i, j in zip(held, held[1:])],
    }


def _written(coder: TwoTokenizers, tokens: list, last: list, bounds: list) -> list[str]:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    ends = [np.concatenate([[0], np.flatnonzero(x) + 1]) for x in last]
    group = [np.cumsum(x) - x for x in last]
    line = np.empty(sum(map(len, tokens)), object)
    # In a group, first tokens stand after all second ones of earlier groups, second tokens after its own first ones.
    for side, before in ((0, ends[1][group[0]]), (1, ends[0][group[1] + 1] if len(tokens[1]) else 0)):
        line[np.arange(len(tokens[side])) + before] = coder.written[side][2 * tokens[side] + last[side]]
    at = bounds[0] + bounds[1]
    return ["".join(line[i:j].tolist())[:-1] for i, j in zip(at, at[1:])]


@lru_cache(1)
def _coder(definition: str, model: bytes) -> TwoTokenizers:
    return TwoTokenizers(definition, model)


def align_documents(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """Per row of ``docs``: its id, numbers of tokens, groups and links, the groups of token numbers
    as text, and every pair of linked tokens once with how often it is linked.

    The paths of the two tokenizers default to ``FIRST`` and ``SECOND`` in the folder that TOKENIZER_DIR names.
    """
    with open(first or os.path.join(os.environ["TOKENIZER_DIR"], FIRST), encoding="utf-8") as file:
        definition = file.read()
    with open(second or os.path.join(os.environ["TOKENIZER_DIR"], SECOND), "rb") as file:
        model = file.read()
    sent = docs.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder = _coder(*sent.value)
        for batch in batches:
            portion = batch["text"].str.len().fillna(0).cumsum() // CHARS_AT_ONCE
            for _, rows in batch.groupby(portion, sort=False):
                columns = align_texts(coder, rows["text"].tolist())
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), **columns})

    return docs.select("doc_id", "text").mapInPandas(run, ALIGNED)


def score_links(aligned: DataFrame, scratch: str) -> DataFrame:
    """``row, n_best, count_sum`` for rows ``row, pairs, times`` with links.

    A link's count is the number of rows that hold its pair. ``n_best`` are the links whose
    count is the highest of their first token, ``count_sum`` adds up the counts of all links.
    """
    first = F.shiftright("pair", TOKEN_BITS).alias("first")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, f"{scratch}/counts")
    highest = counts.groupBy(first).agg(F.max("n").alias("highest"))  # at most one row per token of the vocabulary
    counts = counts.withColumn("first", first).join(F.broadcast(highest), "first")
    counts = materialize(counts.select("pair", "n", (F.col("n") == F.col("highest")).cast("int").alias("best")), f"{scratch}/best")
    frequent = materialize(counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS), f"{scratch}/frequent")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    totals = F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    common = links.join(F.broadcast(frequent), "pair").groupBy("row").agg(*totals)
    rare = links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(counts, "pair").groupBy("row").agg(*totals)
    return common.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's numbers of tokens, groups and links, a digest of its groups, and how common its links are."""
    scratch = run_folder(spark, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = align_documents(read_corpus(spark, folder)).select(F.monotonically_increasing_id().alias("row"), "*", digest)
    aligned = materialize(aligned.drop("groups"), f"{scratch}/aligned")
    scores = score_links(aligned, scratch)
    return aligned.join(scores, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"),
        "groups_sha256",
    )
