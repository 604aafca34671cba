"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random
import re

from lendwise.llm import near_duplicates as n
from lendwise.llm.corpus import read_corpus
from tests.llm.rows import odd_texts, prose, table


def brute(docs: dict, width: int, percent: int) -> dict:
    sets = {}
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        k = min(width, len(words))
        sets[i] = {tuple(words[j : j + k]) for j in range(len(words) - k + 1)} if words else set()
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in docs}


def outcome(groups) -> dict:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in groups.collect()}


def near_copies(rng: random.Random, copies: int) -> list[str]:
    """Copies of one text with a few words changed in each."""
    base = prose(rng, 150).split()
    texts = []
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = f"v{rng.randrange(999)}"
        texts.append(" ".join(words))
    return texts


def test_odd_rows_match_comparing_every_pair(spark):
    texts = odd_texts()
    assert outcome(n.near_duplicate_groups(table(spark, texts))) == brute(dict(enumerate(texts)), 5, 80)
    assert n.near_duplicate_groups(table(spark, texts).limit(0)).count() == 0


def test_trees_find_what_comparing_every_pair_finds(spark, monkeypatch):
    monkeypatch.setattr(n, "MAX_DOCS", 40)  # small nodes, so that the corpus is split and copies need anchors
    rng = random.Random(2)
    texts = near_copies(rng, 300) + [t for _ in range(60) for t in near_copies(rng, 3)] + [prose(rng, 80) for _ in range(200)]
    rng.shuffle(texts)
    assert outcome(n.near_duplicate_groups(table(spark, texts))) == brute(dict(enumerate(texts)), 5, 80)


def test_pairs_among_texts_of_one_template_are_found(spark, monkeypatch):
    monkeypatch.setattr(n, "MAX_DOCS", 20)  # no tree splits so many texts of one template into nodes this small
    rng = random.Random(6)
    template, texts = prose(rng, 150), []
    for i in range(300):
        own = prose(rng, 50)
        texts.append(f"{template} {own}")
        if i % 3 == 0:
            texts.append(f"{template} {own.rsplit(' ', 12)[0]} {prose(rng, 12)}")
    rng.shuffle(texts)
    expected = brute(dict(enumerate(texts)), 5, 80)
    assert len({group for _, group in expected.values()}) == 300
    assert outcome(n.near_duplicate_groups(table(spark, texts))) == expected


def stored_tables(monkeypatch) -> dict:
    """Fills with the name of each stored table, its rows and its plan."""
    tables, store = {}, n.materialize

    def note(df, path):
        plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        stored = store(df, path)
        tables[path.rsplit("/", 1)[-1]] = (stored, plan)
        return stored

    monkeypatch.setattr(n, "materialize", note)
    return tables


def test_only_copies_are_shuffled_with_their_sketches(spark, monkeypatch):
    monkeypatch.setattr(n, "MAX_DOCS", 20)  # large nodes, so that documents walk on
    tables = stored_tables(monkeypatch)
    rng = random.Random(8)
    texts = near_copies(rng, 60) + [prose(rng, 80) for _ in range(60)]
    texts += texts[50:70]
    assert outcome(n.near_duplicate_groups(table(spark, texts))) == brute(dict(enumerate(texts)), 5, 80)
    stored, plan = tables["nodes-3"]
    assert stored.count()
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan)
    assert exchanges
    assert not [keys for columns, keys in exchanges if "tokens" in columns and "node" in keys]
    copies = {i for i, text in enumerate(texts) if text in texts[:i]}
    assert {r["doc_id"] for r in tables["doubtful"][0].collect()} == copies


def test_long_texts_with_a_few_words_in_common_are_no_candidates(spark, monkeypatch):
    tables = stored_tables(monkeypatch)
    rng = random.Random(9)
    monkeypatch.setattr(n, "SAMPLE_DOCS", 0)  # no shingle is known to be common, so all come in the order of their hashes
    common = min((prose(rng, 5) for _ in range(99)), key=lambda words: n.shingles(words, 5)[0])
    texts = [f"{prose(rng, 200)} {common} {prose(rng, 200)}" for _ in range(40)]
    assert outcome(n.near_duplicate_groups(table(spark, texts))) == brute(dict(enumerate(texts)), 5, 80)
    assert tables["shared"][0].count()
    assert not tables["found"][0].count()


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(4)
    copy, other = prose(rng, 100), prose(rng, 100)
    docs = table(spark, [copy, copy, copy + " end", other, None, ""], ids=[7, 3, 5, 9, 1, 2])
    kept = n.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 9, 1, 2}


def test_one_of_repeated_rows_stays(spark):
    text = prose(random.Random(7), 50)
    docs = table(spark, [text, text, "another text", "no id", "no id"], ids=[4, 4, 5, None, None])
    assert sorted(str(r["doc_id"]) for r in n.keep_one_of_each_group(docs).collect()) == ["4", "5", "None", "None"]


def test_report_over_the_corpus(spark, small):
    texts = {r["doc_id"]: r["text"] for r in read_corpus(spark, small).collect()}
    rows = n.near_duplicate_report(spark, small).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute(texts, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)
