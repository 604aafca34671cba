"""Passage removal and suffix arrays against looking up every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from lendwise.llm import passage_dedup as p
from lendwise.llm.corpus import read_corpus
from lendwise.llm.suffix_arrays import repeated_windows, suffix_array
from tests.llm.rows import odd_texts, prose, table


def recount(docs: dict) -> dict:
    seen, found = set(), {}
    for i, text in sorted(docs.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            window = hashlib.md5(data[s : s + 100]).digest()
            if window in seen:
                gone[s : s + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        found[i] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    return found


def outcome(cleaned) -> dict:
    return {r[0]: (r[1], r[2], r[3], hashlib.sha256(r[4]).hexdigest()) for r in map(tuple, cleaned.collect())}


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(0)
    for _ in range(300):
        data = rng.integers(0, rng.integers(1, 6), rng.integers(3, 80)).astype(np.uint8)
        text = data.tobytes()
        assert suffix_array(data, 200).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        starts = np.arange(len(text) - 2)
        assert repeated_windows(data, starts, 3).tolist() == [i for i in starts if text.find(text[i : i + 3]) < i]


@pytest.mark.parametrize("max_contexts", [p.MAX_CONTEXTS, 2])
def test_odd_rows_match_a_recount(spark, monkeypatch, max_contexts):
    monkeypatch.setattr(p, "MAX_CONTEXTS", max_contexts)
    rng = random.Random(3)
    passage = prose(rng, 60)
    texts = odd_texts() + [f"{prose(rng, 9)} {passage[k:]} {prose(rng, 9)} {passage[: 300 - k]}" for k in range(40)]
    docs = table(spark, texts).withColumnRenamed("lang", "spans")
    assert outcome(p.dedup_passages(docs)) == recount(dict(enumerate(texts)))
    assert p.dedup_passages(docs.limit(0)).count() == 0


def test_rows_without_an_id_of_their_own_keep_their_texts(spark):
    docs = table(spark, [prose(random.Random(1), 50)] * 6, ids=[None, None, 3, 3, 4, 5])
    kept = sorted((r["doc_id"] or 0, r["n_removed"] == 0, len(r["kept"]) == 0) for r in p.dedup_passages(docs).collect())
    assert kept == [(0, True, False)] * 2 + [(3, True, False)] * 2 + [(4, True, False), (5, False, True)]


def test_report_over_the_corpus(spark, small):
    texts = {r["doc_id"]: r["text"] for r in read_corpus(spark, small).collect()}
    rows = {r["doc_id"]: tuple(r)[1:] for r in p.passage_dedup_report(spark, small).collect()}
    assert rows == recount(texts)
