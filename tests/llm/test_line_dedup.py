"""Line dedup against a plain recount, and its index through additions and removals."""

from __future__ import annotations

import numpy as np

from lendwise.llm import line_dedup as d
from lendwise.llm.corpus import BLANKS, read_corpus
from lendwise.sources.workspace import run_folder
from tests.llm.rows import odd_texts, sha256, table


def fold(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def recount(docs: dict, min_docs: int = 5) -> dict:
    holders = {}
    for i, text in docs.items():
        for key in {fold(x) for x in (text or "").split("\n")}:
            if len(key) >= 40:
                holders.setdefault(key, set()).add(i)
    found = {}
    for i, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(fold(x), ())) < min_docs or max(holders[fold(x)]) == i]
        found[i] = (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    return found


def outcome(clean) -> dict:
    return {r["doc_id"]: (r["n_lines"], r["n_dropped"], sha256(r["text"])) for r in clean.collect()}


def test_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(1)
    keys, others = rng.integers(0, 2**63, (2, 3000), dtype=np.uint64) * np.uint64(3)
    held = d.CuckooFilter.of(keys)
    assert held.contains(keys).all() and held.contains(others).mean() < 0.01
    for key in keys[:1500]:
        held.delete(key)
    assert held.contains(keys[1500:]).all() and held.contains(keys[:1500]).mean() < 0.01


def test_odd_rows_match_a_recount(spark):
    texts = odd_texts()
    docs = table(spark, texts).withColumnRenamed("lang", "n_lines")
    assert outcome(d.dedup_lines(docs)) == recount(dict(enumerate(texts)))
    assert d.dedup_lines(docs.limit(0)).count() == 0


def test_rows_without_id_keep_their_lines(spark):
    line = "A sentence that is long enough to count as a shared line."
    docs = table(spark, [line] * 6, ids=[None, None, 1, 2, 3, 4])
    left = sorted((r["doc_id"] or 0, r["text"]) for r in d.dedup_lines(docs).collect())
    assert left == [(0, line), (0, line), (1, ""), (2, ""), (3, ""), (4, line)]


def test_removing_documents_brings_their_lines_back(spark):
    texts = dict(enumerate(odd_texts()))
    docs = table(spark, list(texts.values()))
    index = d.build_index(docs.filter("doc_id < 18"), run_folder(spark, "first"))
    index = d.add_documents(index, docs.filter("doc_id >= 18"), run_folder(spark, "added"))
    assert outcome(d.drop_shared_lines(docs, index)) == recount(texts)
    gone = docs.filter("doc_id between 14 and 20").select("doc_id")
    index = d.remove_documents(index, gone, run_folder(spark, "removed"))
    left = {i: t for i, t in texts.items() if not 14 <= i <= 20}
    assert recount(left) != {i: x for i, x in recount(texts).items() if i in left}
    assert outcome(d.drop_shared_lines(docs.join(gone, "doc_id", "left_anti"), index)) == recount(left)


def test_filters_beyond_the_bound_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(d, "FILTER_BYTES", 0)
    texts = odd_texts()
    assert outcome(d.dedup_lines(table(spark, texts))) == recount(dict(enumerate(texts)))


def test_report_over_the_corpus(spark, small):
    texts = {r["doc_id"]: r["text"] for r in read_corpus(spark, small).collect()}
    rows = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in d.line_dedup_report(spark, small).collect()}
    assert rows == recount(texts)
