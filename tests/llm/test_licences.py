"""Licence names against a plain search, and notices found by their rare words."""

from __future__ import annotations

import re

from lendwise.llm import licences as lic
from lendwise.llm.corpus import read_corpus
from tests.llm.rows import odd_texts, table

NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Made-up sentences around real licence names and notices.
TEXTS = [
    "MIT License, mit-license! The mit\nLICENSE and the submit license",
    "GNU General Public License. General public general public license",
    "apache license " * 40,
    "éMIT license; MIT licenseé; ümit license",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction, including',
    "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.",
    "license mit license mit",
]


def recount(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    starts = []
    for phrase, label in NAMES.items():
        parts = phrase.split()
        starts += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    places = [i for i, _ in starts]
    return len(words), len(starts), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in starts}))


def outcome(rows) -> dict:
    return {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in rows}


def test_names_and_notices_in_small_rows(spark, tmp_path):
    texts = TEXTS + odd_texts() + ["license " * 20_000 + "mit license"]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = lic.licence_report(spark, str(tmp_path)).collect()
    assert outcome(rows) == {i: recount(t) for i, t in enumerate(texts)}
    labels = {r["doc_id"]: r["labels"] for r in rows}
    assert (labels[4], labels[5], labels[7]) == ("mit", "apache,cc-by-nc", "")
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_empty_table(spark):
    assert lic.scan_licences(table(spark, ["x"]).limit(0)).count() == 0


def test_report_over_the_corpus(spark, small):
    texts = {r["doc_id"]: r["text"] for r in read_corpus(spark, small).collect()}
    rows = lic.licence_report(spark, small).collect()
    assert outcome(rows) == {i: recount(t) for i, t in texts.items()}
    assert all(set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""} for r in rows)
