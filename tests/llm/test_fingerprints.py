"""Fingerprints' likeness against comparing the paragraphs themselves."""

from __future__ import annotations

import pytest

from lendwise.llm import fingerprints as f
from lendwise.llm.corpus import read_corpus
from tests.llm.rows import odd_texts, sha256, table


def likeness(a: str, b: str) -> float:
    a, b = set(a.split("\n")), set(b.split("\n"))
    return len(a & b) / len(a | b)


def check(rows, docs: list) -> None:
    docs = sorted(((i, t or "") for i, t in docs), reverse=True)
    following = {i: docs[(k + 1) % len(docs)][1] for k, (i, _) in enumerate(docs)}
    texts, prints = dict(docs), {}
    assert len(rows) == len(docs)
    for r in rows:
        text, after = texts[r["doc_id"]], following[r["doc_id"]]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), sha256(edited))
        assert r["near_edited"] == pytest.approx(likeness(text, edited))
        assert r["near_next"] == pytest.approx(likeness(text, after))
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert prints.setdefault(edited, r["edited_fingerprint"]) == r["edited_fingerprint"]


def test_odd_rows(spark, tmp_path):
    texts = odd_texts() + ["\n".join(map(str, range(k, 700 + k))) for k in (0, 300, 900)]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    check(f.fingerprint_report(spark, str(tmp_path)).collect(), list(enumerate(texts)))


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = table(spark, ["a", "b", "c", "d"], ids=[None, 5, 5, 9])
    found = sorted((r["text"], r["next_text"]) for r in f.with_next_text(docs).collect())
    assert found == [("a", "d"), ("b", "c"), ("c", "a"), ("d", "b")]
    assert f.with_next_text(docs.limit(0)).count() == 0


def test_report_over_the_corpus(spark, small):
    docs = [(r["doc_id"], r["text"]) for r in read_corpus(spark, small).collect()]
    check(f.fingerprint_report(spark, small).collect(), docs)
