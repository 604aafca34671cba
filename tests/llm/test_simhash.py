"""SimHash fingerprints and groups against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from lendwise.llm import simhash as s
from lendwise.llm.corpus import read_corpus
from tests.llm.rows import odd_texts, prose, table


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict, limit: int = 4) -> dict:
    """Compares every two different fingerprints."""
    first = {}
    for i in sorted(prints):
        first.setdefault(prints[i], i)
    values = np.array(list(first), np.uint64)
    left, group = set(range(len(values))), {}
    while left:
        reached, found = [left.pop()], []
        while reached:
            found += reached
            near = {int(x) for at in reached for x in np.flatnonzero(np.bitwise_count(values ^ values[at]) <= limit)} & left
            left -= near
            reached = list(near)
        for at in found:
            group[int(values[at])] = min(first[int(values[x])] for x in found)
    return {i: (f"{p:016x}", group[p]) for i, p in prints.items()}


def outcome(rows) -> dict:
    return {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows.collect()}


def test_odd_rows(spark):
    texts = odd_texts()
    expected = plain_groups({i: plain_fingerprint(t) for i, t in enumerate(texts)})
    docs = table(spark, texts).withColumnRenamed("lang", "bits")
    assert outcome(s.simhash_groups(docs)) == expected
    assert s.simhash_groups(docs.limit(0)).count() == 0


def test_rows_without_an_id_and_with_equal_ids(spark):
    rng = random.Random(3)
    one, other = prose(rng, 50), prose(rng, 50)
    rows = s.simhash_groups(table(spark, [one, other, other, one, one], ids=[5, 5, 7, None, 9])).collect()
    assert {(r["doc_id"], r["component_id"]) for r in rows} == {(5, 5), (7, 5), (None, None), (9, 5)}


def scattered_prints(count: int) -> dict[int, int]:
    """Random fingerprints, chains of near ones, and a dense ball of thousands around one."""
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(count // 4)]
    while len(prints) < count // 2:
        near = rng.choice(prints)
        for _ in range(rng.randrange(3, 7)):
            near ^= 1 << rng.randrange(64)
        prints.append(near)
    centre, loose = rng.getrandbits(64), rng.sample(range(64), 20)
    while len(prints) < count:
        prints.append(centre ^ sum(1 << b for b in rng.sample(loose, rng.randrange(6))))
    rng.shuffle(prints)
    return dict(enumerate(prints))


def test_groups_of_many_fingerprints_equal_comparing_every_pair(spark, monkeypatch):
    prints = scattered_prints(6000)
    rows = [(i, str(p - (p >> 63 << 64))) for i, p in prints.items()]
    monkeypatch.setattr(s, "fingerprint", lambda text, width: F.col(text).cast("long"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = plain_groups(prints)
    assert outcome(s.simhash_groups(docs)) == expected
    monkeypatch.setattr(s, "NODE_SIZE", 500)  # nodes that must be cut into blocks
    assert outcome(s.simhash_groups(docs)) == expected


def test_report_over_the_corpus(spark, small):
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in read_corpus(spark, small).collect()}
    assert outcome(s.simhash_report(spark, small)) == plain_groups(prints)
