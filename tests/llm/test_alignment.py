"""Token alignment against the two libraries and a plain comparison of byte ranges."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendwise.llm import alignment as a
from lendwise.llm.corpus import read_corpus
from tests.llm.rows import odd_texts, sha256, table

#: Special tokens as plain text, mixed blanks, U+2581, a null character, and long runs without a blank.
ODD = ["<|endoftext|> hi <s></s><unk> <0x41>", " \n\nx\n y\t z　q \x1c r\x85s ", "a▁b", "nul\x00l", "日本語" * 300, "x\ny" * 900, " ", "\n"]


@pytest.fixture(scope="module")
def plain():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, a.FIRST))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, a.SECOND))
    byte = a.byte_of_character()

    def ranges(parts: list[bytes]) -> list[tuple[int, int]]:
        ends = list(accumulate(map(len, parts)))
        return list(zip([0, *ends], ends))

    def align(text: str | None) -> tuple[tuple, list]:
        ids_a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = second.encode(text) if text else []
        bytes_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in ids_a]
        pieces = [second.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            return (0, 0, 0, 0, ""), []
        spans_a, spans_b = ranges(bytes_a), ranges(bytes_b)
        links, low = [], 0
        for i, (start, end) in zip(ids_a, spans_a):
            while spans_b[low][1] <= start:
                low += 1
            at = low
            while at < len(spans_b) and spans_b[at][0] < end:
                links.append((i, ids_b[at]))
                at += 1
        common = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups, i, j = [], 0, 0
        for end in common:
            one, other = [], []
            while i < len(ids_a) and spans_a[i][1] <= end:
                one.append(str(ids_a[i]))
                i += 1
            while j < len(ids_b) and spans_b[j][1] <= end:
                other.append(str(ids_b[j]))
                j += 1
            groups.append(f"{','.join(one)}|{','.join(other)}")
        return (len(ids_a), len(ids_b), len(groups), len(links), ";".join(groups)), links

    return align


def scores(links: list[list]) -> list[tuple[int, int]]:
    held = Counter(pair for row in links for pair in set(row))
    highest = defaultdict(int)
    for (first, _), n in held.items():
        highest[first] = max(highest[first], n)
    return [(sum(held[p] == highest[p[0]] for p in row), sum(held[p] for p in row)) for row in links]


def test_odd_texts(spark, plain, monkeypatch):
    monkeypatch.setattr(a, "ROW_PARTS", 7)
    texts = odd_texts() + ODD
    docs = table(spark, texts).withColumnRenamed("lang", "pairs")
    rows = {r["doc_id"]: r for r in a.align_documents(docs).collect()}
    for i, text in enumerate(texts):
        expected, links = plain(text)
        row = rows[i]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"], row["groups"]) == expected
        assert dict(zip(row["pairs"], row["times"])) == Counter(x << a.TOKEN_BITS | y for x, y in links)
    assert a.align_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("frequent", [a.FREQUENT_PAIRS, 50])
def test_report_over_the_corpus(spark, tiny, plain, monkeypatch, frequent):
    monkeypatch.setattr(a, "FREQUENT_PAIRS", frequent)
    texts = {r["doc_id"]: r["text"] for r in read_corpus(spark, tiny).collect()}
    aligned = [plain(t) for t in texts.values()]
    expected = {
        i: (*counts, *score, groups and sha256(groups))
        for i, ((*counts, groups), _), score in zip(texts, aligned, scores([links for _, links in aligned]))
    }
    assert {r[0]: tuple(r)[1:] for r in a.alignment_report(spark, tiny).collect()} == expected
