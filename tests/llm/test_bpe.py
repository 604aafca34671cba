"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendwise.llm import bpe
from lendwise.llm.corpus import read_corpus
from tests.llm.rows import odd_texts, sha256, table

ODD = ["<|endoftext|> hi<|startoftext|><|endoftext|>", "ＡＢc 1234 İstanbul DON'T 'Ll é ́x", "\x85a\x1cb　c\x00​", "a" * 999 + "b" * 99]


def test_codec_equals_the_library():
    definition = bpe.read_definition()
    codec, library = bpe.BpeCodec(definition), Tokenizer.from_str(definition)
    rng = random.Random(1)
    texts = odd_texts() + ODD + ["".join(rng.choice("aeéñ'sT t.1\n日 ") for _ in range(40)) for _ in range(500)]
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_words_of_a_hundred_thousand_characters():
    definition = bpe.read_definition()
    codec, library = bpe.BpeCodec(definition), Tokenizer.from_str(definition)
    rng = random.Random(3)
    texts = ["".join(rng.choices("etaoinshrdlu", k=100_000)), "ab" * 50_000, "a" * 1025, "é日" + "the" * 700]
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_encoding_keeps_other_columns(spark):
    docs = table(spark, odd_texts()).withColumn("extra", F.lit(1))
    coded = bpe.encode_documents(docs)
    assert coded.columns == [*docs.columns, "ids", "n_tokens"]
    assert all(r["n_tokens"] == len(r["ids"]) for r in coded.collect())
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def test_report_over_the_corpus(spark, small):
    library = Tokenizer.from_str(bpe.read_definition())
    texts = {r["doc_id"]: r["text"] for r in read_corpus(spark, small).collect()}
    for r in bpe.bpe_report(spark, small).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), sha256(" ".join(map(str, ids))))
        assert r["decoded_sha256"] == sha256(library.decode(ids, skip_special_tokens=False))
