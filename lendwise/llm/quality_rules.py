"""Quality rules as a short-circuit cascade.

Each rule looks at one document and rejects it or not. A document is rejected by the
first rule that fails it, and later rules are not evaluated, so the order decides the
cost but never the verdict. The order is estimated on a random sample: every rule is
timed on its own and ranked by documents rejected per second.

Null and empty texts have no words and fail the length rule. Repeated rows get equal
verdicts. Other columns of the table pass through untouched.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.corpus import BLANKS, read_corpus

SYMBOLS = "#*$%&|<>"
WINDOW = 8


class TextMeasures:
    """Figures of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """The lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(BLANKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside any run of eight words that the text holds twice or more."""
        n = self.n_words
        if n <= WINDOW:
            return 0
        codes: dict[bytes, int] = {}
        ranks = np.fromiter((codes.setdefault(w, len(codes)) for w in self.words), np.int64, n)
        if len(codes) == n:
            return 0
        for width in (1, 2, 4):  # ranks of runs of 2, 4 and 8 words
            pairs = ranks[:-width] * n + ranks[width:]
            _, ranks, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[ranks] > 1)
        edges = np.zeros(n + 1, np.int64)
        edges[starts] += 1
        edges[starts + WINDOW] -= 1
        return int(np.count_nonzero(np.cumsum(edges)))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMeasures], bool]


BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 20),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda m: 10 * m.n_symbols > 3 * m.n_words),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > 6 * len(m.lines)),
    Rule("odd_word_length", lambda m: not 1.5 * m.n_words <= m.word_chars <= 40 * m.n_words),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, fraction: float = 0.01) -> list[Rule]:
    """``rules`` by documents rejected per second, measured on a random ``fraction`` of ``docs``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(rule.rejects(TextMeasures(text)) for text in batch["text"])
                yield pd.DataFrame({"rule": [i], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    trials = docs.select("text").sample(fraction, seed=7).mapInPandas(measure, "rule int, rejected long, seconds double")
    found = {r["rule"]: r["gain"] for r in trials.groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -(found.get(i) or 0.0))]


def cascade(rules: list[Rule] | tuple[Rule, ...], text: str | Column = "text", measures: tuple[str, ...] = ()) -> Column:
    """A struct of ``rejected_by`` (the first failing rule, null if none) and the named measures."""
    schema = ", ".join(["rejected_by string", *(f"{m} long" for m in measures)])

    @F.pandas_udf(schema)
    def evaluate(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            seen = TextMeasures(text)
            verdict = next((rule.name for rule in rules if rule.rejects(seen)), None)
            rows.append((verdict, *(getattr(seen, m) for m in measures)))
        return pd.DataFrame(rows, columns=["rejected_by", *measures])

    return evaluate(text)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    columns = [docs[c] for c in docs.columns]
    return docs.filter(cascade(order_rules(docs))["rejected_by"].isNull()).select(*columns)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's figures, whether a base rule rejects it, and the verdict of all rules."""
    docs = read_corpus(spark, folder)
    judged = docs.select("doc_id", cascade(order_rules(docs), measures=MEASURES).alias("q")).select("doc_id", "q.*")
    return judged.select(
        "doc_id",
        *MEASURES,
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
        "rejected_by",
    )
