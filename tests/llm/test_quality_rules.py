"""Quality figures against a plain recount, and the cascade's verdict in any order."""

from __future__ import annotations

import itertools
import random
import re

from lendwise.llm import quality_rules as q
from lendwise.llm.corpus import read_corpus
from tests.llm.rows import odd_texts, prose, table


def recount(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_figures_match_a_recount():
    rng = random.Random(3)
    texts = odd_texts() + [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(200)]
    for text in texts:
        seen = q.TextMeasures(text)
        assert tuple(getattr(seen, m) for m in q.MEASURES) == recount(text)


def test_verdict_does_not_depend_on_the_order(spark):
    docs = table(spark, odd_texts())
    verdicts = set()
    for rules in itertools.islice(itertools.permutations(q.RULES), 0, 120, 40):
        kept = docs.filter(q.cascade(rules)["rejected_by"].isNull()).select("doc_id")
        verdicts.add(frozenset(r[0] for r in kept.collect()))
    assert len(verdicts) == 1


def test_rules_are_ordered_by_rejections_per_second(spark):
    useless = q.Rule("never", lambda m: False)
    useful = q.Rule("short", lambda m: m.n_words < 20)
    docs = table(spark, ["too short"] * 50)
    assert q.order_rules(docs, (useless, useful), fraction=1.0) == [useful, useless]
    assert q.order_rules(docs.limit(0), (useless, useful)) == [useless, useful]


def test_clean_documents_stay_and_junk_goes(spark):
    rng = random.Random(5)
    docs = table(spark, [prose(rng, 50), prose(rng, 400), "the " * 90, "x | " * 40 + prose(rng, 30)]).withColumnRenamed("lang", "q")
    kept = q.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 1}


def test_report_over_the_corpus(spark, small):
    texts = {r["doc_id"]: r["text"] for r in read_corpus(spark, small).collect()}
    rows = q.quality_report(spark, small).collect()
    assert len(rows) == len(texts)
    good = {r["doc_id"] for r in read_corpus(spark, small, "labels").filter("quality = 1").collect()}
    for r in rows:
        assert tuple(r[m] for m in q.MEASURES) == recount(texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert r["kept"] or r["base_failed"] or r["doc_id"] not in good, r
        assert not (r["kept"] and r["base_failed"])
