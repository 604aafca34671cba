"""Grouping spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other. A
word's form is its most frequent near word, if that is frequent enough to be what was meant,
and forms lead on to a root.

Near words are found with a bit-sliced index: for each position and letter, a bitset over
the vocabulary says which words have that letter there. A word is looked up letter by letter
against all words at once. One set holds the words that agree so far, one those with a
replaced letter, and one those with an inserted letter, whose bits are read one position
further on. Deletions are insertions seen from the other word.

The vocabulary is cut into cells first. One edit leaves the first or the last half of a word
as it is, so near words share a half, and words are dealt into cells by their halves. Cells
hold words of at most three lengths. A half that very many words share is cut into blocks,
and every two blocks meet in a cell, so all near words are found in bounded memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.cells import comparison_cells
from lendwise.llm.corpus import ascii_lower
from lendwise.sources.workspace import materialize, run_folder

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form stands at least so many times as often as its variant.
FORM_RATIO = 2
#: About so many words share a cell, and at most ``MAX_CELL``.
CELL = 4096
MAX_CELL = 8192
WORDS_AT_ONCE = 1024


class LetterIndex:
    """Bitsets over a list of words, one for each position and letter found in them."""

    def __init__(self, words: list[str]):
        self.lengths = np.array(list(map(len, words)))
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        owner = np.repeat(np.arange(len(words)), self.lengths)
        place = np.arange(len(self.codes)) - self.starts[owner]
        self.slots, slot = np.unique(place << 32 | self.codes, return_inverse=True)
        #: The last row stands for letters that no word has at a place.
        self.holders = np.zeros((len(self.slots) + 1, (len(words) + 63) // 64), np.uint64)
        np.bitwise_or.at(self.holders, (slot, owner >> 6), self._bit(owner))

    @staticmethod
    def _bit(numbers: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (numbers & 63).astype(np.uint64)

    def _having(self, place: int, letters: np.ndarray) -> np.ndarray:
        wanted = place << 32 | letters
        at = np.minimum(np.searchsorted(self.slots, wanted), len(self.slots) - 1)
        return self.holders[np.where(self.slots[at] == wanted, at, -1)]

    def _of_length(self, length: int) -> np.ndarray:
        found = np.zeros(self.holders.shape[1], np.uint64)
        numbers = np.flatnonzero(self.lengths == length)
        np.bitwise_or.at(found, numbers >> 6, self._bit(numbers))
        return found

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """Both numbers of every two near words; a pair of equal length comes in both orders, any other from the shorter word."""
        found = [(np.zeros(0, np.int64),) * 2]
        for length in np.unique(self.lengths).tolist():
            same, longer = self._of_length(length), self._of_length(length + 1)
            numbers = np.flatnonzero(self.lengths == length)
            for first in range(0, len(numbers), WORDS_AT_ONCE):
                chosen = numbers[first : first + WORDS_AT_ONCE]
                exact = np.full((len(chosen), len(same)), ~np.uint64(0))
                replaced, inserted = np.zeros_like(exact), np.zeros_like(exact)
                for place in range(length):
                    letters = self.codes[self.starts[chosen] + place]
                    here = self._having(place, letters)
                    inserted = (inserted | exact) & self._having(place + 1, letters)
                    replaced = (replaced & here) | (exact & ~here)
                    exact &= here
                hits = (replaced & same) | ((inserted | exact) & longer)
                row, column = np.nonzero(hits)
                held = hits[row, column]
                at, bit = np.nonzero(np.unpackbits(held.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                found.append((chosen[row[at]], column[at] * 64 + bit))
        a, b = (np.concatenate(x) for x in zip(*found))
        return a, b


def _near_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("word")
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    index = LetterIndex(words.tolist())
    a, b = index.near()
    back = index.lengths[a] < index.lengths[b]
    a, b = np.concatenate([a, b[back]]), np.concatenate([b, a[back]])
    return pd.DataFrame({"word": words[a], "near": words[b], "near_n": n[b]})


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of letters in every text, A to Z lower-cased."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", runs.alias("run")).select("doc_id", ascii_lower(F.col("run")).alias("word"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for rows ``word, n``; a pair may come several times."""
    length = F.length("word")
    halves = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2))).cast("array<int>")
    placed = words.filter(length > 0).select("word", "n", F.explode(halves).alias("half"))
    piece = F.explode(F.array(F.expr("left(word, half)"), F.concat(F.lit(" "), F.expr("right(word, half)"))))
    sizes = placed.groupBy("half").agg(F.ceil(2 * F.count(F.lit(1)) / CELL).alias("spread"))
    placed = placed.join(sizes, "half").select("word", "n", "half", "spread", piece.alias("piece"))
    placed = placed.select("word", "n", "half", F.pmod(F.xxhash64("piece"), F.col("spread")).alias("part"))
    cells = comparison_cells(placed, ["half", "part"], "word", MAX_CELL)
    return cells.groupBy("half", "part", "cell").applyInPandas(_near_in_cell, "word string, near string, near_n long")


def spelling_variants(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Per frequent word of ``runs``, which has one row per ``word`` in a text: ``word, form, root, n, n_near, form_n``.

    ``n`` counts the word, ``n_near`` its near words. ``form`` is the most frequent near word,
    of equals the first in code-point order, and null unless it stands ``FORM_RATIO`` times as
    often. ``root`` is where forms lead to in the end, or the word itself. Null words don't count.
    """
    scratch = run_folder(runs.sparkSession, "spelling")
    words = runs.filter(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(words.filter(F.col("n") >= min_count), f"{scratch}/words")
    # A word has no more near words than letters and places allow, so the set stays small.
    nearest = near_words(words).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("near"))
    nearest = nearest.select("word", F.size("near").cast("long").alias("n_near"), F.array_min("near").alias("best"))
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    found = materialize(found, f"{scratch}/forms")
    roots = follow_forms(found.filter("form IS NOT NULL").select("word", F.col("form").alias("root")), scratch)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow_forms(roots: DataFrame, scratch: str) -> DataFrame:
    """Each round doubles the steps that ``root`` is away from ``word``, until every chain has ended."""
    step = 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = materialize(moved, f"{scratch}/roots-{step}")
        roots, step = moved.select("word", "root"), step + 1
        if moved.filter("moved").isEmpty():
            return roots
