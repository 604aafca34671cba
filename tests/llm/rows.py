"""Small document tables for the tests. All text is made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark: SparkSession, texts: list, sources: list | None = None, ids: list | None = None) -> DataFrame:
    ids = list(range(len(texts))) if ids is None else ids
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, len(t or "")) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def prose(rng: random.Random, words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def odd_texts(seed: int = 1) -> list[str | None]:
    """Null, empty and blank texts, a very long one, copies, near copies and repeated lines."""
    rng = random.Random(seed)
    shared = "This sentence stands in a great many of the documents here."
    base = prose(rng, 120)
    texts: list[str | None] = [None, "", " \t\r\n", "one", "two words", prose(rng, 30_000), "a" * 5000]
    texts += [base, base, base.upper(), base + " more", base.replace("w1 ", "x "), base.replace(" ", "  \n", 3)]
    texts += [f"{prose(rng, 30)}\n{shared if i % 2 else '  ' + shared.upper() + ' '}\n{prose(rng, 5)}" for i in range(9)]
    texts += [f"{shared}\n{shared}\n", "same line again\n" * 30, "ä ö ü ß 日本語   x y 😀 " * 8, "| a | b | c " * 20]
    texts += [prose(rng, 60) for _ in range(10)]
    return texts
