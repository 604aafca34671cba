"""Spelling variants against comparing every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lendwise.llm import cells, spelling
from lendwise.llm.corpus import read_corpus
from tests.llm.rows import odd_texts, table


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    inserted = {a + c + b for a, b in cuts for c in letters}
    replaced = {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (inserted | replaced | {a + b[1:] for a, b in cuts if b}) - {word}


def plain_variants(runs: list[str], min_letters: int = 5, min_count: int = 3) -> set[tuple]:
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= min_letters and n >= min_count}
    letters = "".join(set("".join(counts)))
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    form = {}
    for word, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[word]:
            form[word] = best
    rows = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return rows


def plain_runs(texts: list) -> list[str]:
    runs = [r for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    return ["".join(c.lower() if c.isascii() else c for c in r) for r in runs]


def outcome(rows) -> set[tuple]:
    rows = [tuple(r) for r in rows.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_odd_texts(spark):
    rng = random.Random(4)
    long = "".join(rng.choice("abé") for _ in range(3000))
    texts = odd_texts() + [f"{long} {long}x{long} x{long} {long[:-1]}" * 3, "ÉCOLE École école ×÷×÷× " * 9]
    docs = table(spark, texts).withColumnRenamed("lang", "word").withColumnRenamed("source", "n")
    assert outcome(spelling.spelling_variants(spelling.letter_runs(docs))) == plain_variants(plain_runs(texts))
    assert spelling.spelling_variants(spelling.letter_runs(docs.limit(0))).count() == 0


@pytest.mark.parametrize("cell", [spelling.MAX_CELL, 100])
def test_chains_of_variants(spark, monkeypatch, cell):
    """Made-up words over few letters, so that chains are long and, with small cells, halves must be cut."""
    monkeypatch.setattr(spelling, "CELL", cell // 2)
    monkeypatch.setattr(spelling, "MAX_CELL", cell)
    rng = random.Random(8)
    words = ["".join(rng.choice("abcÿ") for _ in range(rng.randrange(4, 8))) for _ in range(3000)]
    runs = [w for w in words for _ in range(int(3 * 1.4 ** rng.randrange(14)))]
    rows = spark.createDataFrame([(w,) for w in runs] + [(None,), ("",)], "word string")
    assert outcome(spelling.spelling_variants(rows)) == plain_variants(runs)


def test_every_two_rows_of_a_group_meet_in_a_cell(spark):
    rows = spark.createDataFrame([(k, i) for k, n in ((1, 90), (2, 10)) for i in range(n)], "key int, member int")
    held = {}
    for r in cells.comparison_cells(rows, ["key"], "member", 20).collect():
        held.setdefault((r["key"], r["cell"]), []).append(r["member"])
    met = {(k, a, b) for (k, _), members in held.items() for a in members for b in members}
    assert met == {(k, a, b) for k, n in ((1, 90), (2, 10)) for a in range(n) for b in range(n)}
    assert max(map(len, held.values())) < 40


def test_words_of_the_corpus(spark, tiny):
    docs = read_corpus(spark, tiny)
    texts = [r["text"] for r in docs.collect()]
    assert outcome(spelling.spelling_variants(spelling.letter_runs(docs))) == plain_variants(plain_runs(texts))
