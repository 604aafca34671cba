"""Near-duplicate documents by a chosen-path similarity join.

A document's set holds its distinct word shingles (A to Z lower-cased). Documents with
equal sets are collapsed first. The others walk down several independent trees: at each
node all documents are split by one of their minwise tokens, chosen by the node, so that
similar documents tend to stay together. A node small enough is compared exhaustively on
the full sets. Every tree has minwise tokens of its own, so what one misses, another may find.

Groups of close copies do not fall apart on the way down. A node that is still too large
at the last level is cut into blocks that each also hold the node's anchors, a random
sample of a block's size, so most of its members are linked through the anchors; the work
stays in proportion to the node. Nodes emit each member's group, never pairs.

The trees link most similar documents, not all. An exact join finds the rest: in any order
of all shingles, two similar sets share one among the first of each. The order puts rare
shingles first, so few other documents share them, also where most of a text is a template.
Similar sets of like size share several of these, so most texts that only have a few words
in common are no candidates. Only documents that the trees left in different groups are compared
there, so a large group of copies costs no more than its size. The groups are those of
comparing every pair.

Each set also has a parity bitmap: one bit per few shingles, turned over by each shingle that
falls on it. Where two bitmaps differ, so do the sets, which bounds their similarity from
above. Pairs that cannot be similar enough are dropped before any text moves.

Texts without words have an empty set and are linked with nothing, as are rows without an
id. Rows with equal ids are taken as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.corpus import read_corpus
from lendwise.operators.components import connected_labels
from lendwise.sources.workspace import materialize, run_folder

SHINGLE_WORDS = 5
MIN_PERCENT = 80
TREES = 8
#: Minwise tokens of each tree.
TOKENS = 8
FIRST_LEVEL = 2
LAST_LEVEL = 6
#: A node's limits: it is compared by one task at a time.
MAX_DOCS = 2000
MAX_CHARS = 16_000_000
#: Shingles are counted in this many documents, or in ``SAMPLE_SHARE`` of them if that is more.
SAMPLE_DOCS = 20_000
SAMPLE_SHARE = 0.02
#: So many of the most frequent shingles are known to be common.
MAX_COMMON = 1 << 20
#: So many candidates are compared with one document at a time.
CANDIDATES = 64
#: So many of their first shingles two candidates must share, or fewer where their sizes ask for less.
SHARED_FIRSTS = 3
#: Words of 64 bits in the filter that keeps rows from being shuffled in vain; it never has more rows.
FILTER_WORDS = 1 << 20

_ODD = np.random.default_rng(11).integers(1, 2**63, TREES * TOKENS, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of all runs of ``width`` words, or of the whole text if shorter."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    n = len(words)
    if not n:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
    width = min(width, n)
    mixed = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ codes[i : n - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def minwise_tokens(hashes: np.ndarray) -> np.ndarray:
    return (np.array([(hashes * odd).min() for odd in _ODD]) >> np.uint64(20)).astype(np.uint32).view(np.int32)


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Words of 64 bits, a power of two of them: bit h is on if an odd number of hashes fall on it."""
    words = 1 << max(0, (len(hashes) // 32).bit_length())
    odd = np.bincount((hashes >> np.uint64(8)).astype(np.int64) & (64 * words - 1), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def least_difference(a: str, b: str) -> Column:
    """At least so many shingles are in only one of two sets, by their bitmaps.

    The longer bitmap is folded to the length of the shorter one, which keeps the parities.
    """
    words = f"least(size({a}), size({b}))"

    def folded(x: str) -> str:
        return f"aggregate(sequence(i, size({x}) - 1, {words}), 0L, (s, j) -> s ^ {x}[j])"

    return F.expr(f"aggregate(sequence(0, {words} - 1), 0, (n, i) -> n + bit_count({folded(a)} ^ {folded(b)}))")


def similar_groups(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set the position of the first set that a chain of similar sets leads to."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    common = held[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((n, n), np.float32)
    step = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        at = slice(*np.searchsorted(column, (start, start + step)))
        holds = np.zeros((n, step), np.float32)
        holds[owner[at], column[at] - start] = 1
        overlap += holds @ holds.T
    linked = (100 + min_percent) * overlap >= min_percent * (sizes[:, None] + sizes[None, :])
    first = np.full(n, -1)
    for i in range(n):
        if first[i] < 0:
            first[i], reached = i, np.array([i])
            while len(reached):
                reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
                first[reached] = i
    return first


def _compare_nodes(width: int, min_percent: int):
    """Rows ``node, doc_id, text`` sorted by node → ``node, key``: members of a group have a key in common."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        nodes, ids, texts = (rows[c].to_numpy() for c in ("node", "doc_id", "text"))
        cuts = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1), len(rows)]
        found = []
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                order = np.argsort(ids[start:end], kind="stable") + start
                first = similar_groups([shingles(texts[i], width) for i in order], min_percent)
                grouped = np.bincount(first, minlength=len(first))[first] > 1
                found.append(np.stack([ids[order][grouped], ids[order][first[grouped]]]))
        members = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pd.DataFrame({"node": members[0].astype(np.int64), "key": members[1].astype(np.int64)})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # rows of the node that the next batch may go on with
        for batch in batches:
            if batch.empty:
                continue
            rows = batch if held is None else pd.concat([held, batch])
            is_last = rows["node"] == rows["node"].iloc[-1]
            held = rows[is_last]
            yield links(rows[~is_last])
        if held is not None:
            yield links(held)

    return compare


def _common_shingles(docs: DataFrame, width: int, scratch: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of a sample, sorted, and in how many documents each stands."""
    share = max(SAMPLE_SHARE, SAMPLE_DOCS / max(docs.count(), 1))
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).select("text")

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame({"shingle": shingles(text, width).view(np.int64)})

    counts = sample.mapInPandas(held, "shingle long").groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    counts = materialize(counts, f"{scratch}/common")
    least, known = 2, 0
    for n, found in sorted(counts.groupBy("n").count().collect(), reverse=True):
        known += found
        if known > MAX_COMMON:
            least = n + 1
            break
    common = counts.filter(F.col("n") >= least).toArrow()
    keys, held_by = common["shingle"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(keys)
    return keys[order], held_by[order]


def rarest(hashes: np.ndarray, common: tuple[np.ndarray, np.ndarray], min_percent: int) -> np.ndarray:
    """The first shingles of a set, rare ones first: any similar set has one of them among its own first."""
    keys, held_by = common
    frequency = np.zeros(len(hashes), np.int64)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        frequency = np.where(keys[at] == hashes, held_by[at], 0)
    return hashes[np.lexsort((hashes, frequency))][: len(hashes) * (100 - min_percent) // 100 + 1]


def _sketches(docs: DataFrame, width: int, min_percent: int, scratch: str) -> DataFrame:
    """``doc_id, n_chars, n_shingles, set_key, tokens, rare, parity`` per row; an empty set has no key."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, width, scratch))

    @F.pandas_udf("n_shingles long, set_key binary, tokens array<int>, rare array<long>, parity array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingles(text, width)
            if len(hashes):
                rare = rarest(hashes, common.value, min_percent).view(np.int64)
                rows.append((len(hashes), xxhash.xxh128_digest(hashes), minwise_tokens(hashes), rare, parity_bitmap(hashes)))
            else:
                rows.append((0, None, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "tokens", "rare", "parity"])

    return docs.select("doc_id", F.length("text").alias("n_chars"), sketch("text").alias("s")).select("doc_id", "n_chars", "s.*")


def _node(tree: Column, level: int) -> Column:
    """The node that a document reaches: each node picks the tree's token that splits it."""

    def step(node: Column, _: Column) -> Column:
        return F.xxhash64(node, F.element_at("tokens", (tree * TOKENS + F.pmod(node, F.lit(TOKENS)) + 1).cast("int")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(level)), F.xxhash64(tree), step)


def _with_guess(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` with a flag ``_listed``, on if their ``key`` is in ``listed`` and seldom otherwise.

    Each listed key turns on one bit of a table of fixed size, which is sent to every task.
    """

    def word(x: Column) -> Column:
        return F.pmod(x, F.lit(FILTER_WORDS)).cast("int")

    bit = F.shiftrightunsigned(F.xxhash64(key), 58).cast("int")
    marks = listed.groupBy(word(F.xxhash64(key)).alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    found = rows.join(F.broadcast(marks), word(F.xxhash64(key)) == F.col("_word"), "left")
    return found.select(*rows.columns, F.coalesce(F.call_function("getbit", "_bits", bit) == 1, F.lit(False)).alias("_listed"))


def _probably_listed(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``listed``; a join that follows drops the rest."""
    return _with_guess(rows, key, listed).filter("_listed").drop("_listed")


def _left_join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined with ``few``; rows that surely have no match are not shuffled."""
    guessed = _with_guess(rows, key, few)
    joined = guessed.filter("_listed").join(few, key, "left")
    return guessed.filter("NOT _listed").unionByName(joined, allowMissingColumns=True).drop("_listed")


def _one_per_set(known: DataFrame, classes: DataFrame, scratch: str) -> DataFrame:
    """The rows of ``known`` whose ids stand for their sets, one per id. Only copies and repeated ids are shuffled."""
    firsts = classes.select(F.col("first_id").alias("doc_id"), F.lit(True).alias("is_first")).distinct()
    rows = known.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).join(firsts, "doc_id", "left")
    doubtful = materialize(rows.filter("n > 1 OR is_first IS NULL").select("doc_id"), f"{scratch}/doubtful")
    guessed = _with_guess(known, "doc_id", doubtful)
    checked = guessed.filter("_listed").join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return guessed.filter("NOT _listed").unionByName(checked).drop("_listed")


def _load() -> Column:
    return F.greatest(F.count(F.lit(1)) / MAX_DOCS, F.sum("n_chars") / MAX_CHARS)


def _members(sets: DataFrame, scratch: str) -> DataFrame:
    """``node, doc_id``: the members of all nodes that the trees lead to."""
    load = _load()
    walkers = sets.withColumn("tree", F.explode(F.array(*map(F.lit, range(TREES)))))
    compared = []
    for level in range(FIRST_LEVEL, LAST_LEVEL + 1):
        placed = walkers.select("tree", "doc_id", "n_chars", "tokens", _node(F.col("tree"), level).alias("node"))
        nodes = (
            placed.groupBy("node")
            .agg(load.alias("load"), F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("members"))
            .filter("n > 1")
        )
        nodes = materialize(nodes, f"{scratch}/nodes-{level}")
        # Trees often gather the same documents: one node stands for all with equal members.
        small = nodes.filter("load <= 1").groupBy("members", "n").agg(F.min("node").alias("node"))
        compared.append(placed.join(small, "node").select("node", "doc_id"))
        large = nodes.filter("load > 1").select("node", F.ceil(2 * F.col("load")).alias("blocks"))
        if large.isEmpty():
            break
        # Few nodes are large, so they are sent to the documents and no tokens are shuffled.
        walkers = placed.join(F.broadcast(large), "node")
    else:
        block = F.pmod(F.xxhash64("node", "doc_id"), F.col("blocks"))
        is_anchor = F.pmod(F.xxhash64("doc_id", "node"), F.col("blocks")) == 0
        blocks = F.when(is_anchor, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(block))
        compared.append(
            walkers.select("node", "doc_id", F.explode(blocks).alias("block")).select(
                F.xxhash64("node", "block").alias("node"), "doc_id"
            )
        )
    members = compared[0]
    for more in compared[1:]:
        members = members.unionByName(more)
    return members


def _candidates(sets: DataFrame, labels: DataFrame, min_percent: int, scratch: str) -> DataFrame:
    """``node, doc_id``: nodes that hold every similar pair with different labels."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_linked"))
    linked = labels.join(sizes, "label").select(F.col("node").alias("doc_id"), "label", "n_linked")
    firsts = _left_join_few(sets.select("doc_id", "n_shingles", "rare"), linked, "doc_id").select(
        "doc_id",
        F.col("n_shingles").cast("int").alias("size"),
        F.coalesce("label", "doc_id").alias("label"),
        F.coalesce("n_linked", F.lit(1)).alias("n_linked"),
        F.posexplode("rare").alias("place", "shingle"),
    )
    # Of two documents with different labels, one is outside the shingle's largest group.
    firsts = materialize(firsts, f"{scratch}/firsts")
    largest = F.max(F.struct("n_linked", "label"))["label"].alias("largest")
    mixed = firsts.groupBy("shingle").agg(largest, (F.min("label") != F.max("label")).alias("mixed")).filter("mixed")
    mixed = materialize(mixed.select("shingle", "largest"), f"{scratch}/mixed")
    shared = _probably_listed(firsts, "shingle", mixed).join(mixed, "shingle").select(
        "shingle", "doc_id", "label", (F.col("label") != F.col("largest")).alias("outside"), "size", (F.col("size") - F.col("place")).alias("left")
    )
    shared = materialize(shared, f"{scratch}/shared")
    a, b = shared.filter("outside").alias("a"), shared.alias("b")
    once = ~F.col("b.outside") | (F.col("a.doc_id") < F.col("b.doc_id"))
    # Similar sets share ``needed`` shingles or more, so from the first common one on both must have as many left.
    # Of those with almost as many left they share several, unless the list of a set's first shingles ends before.
    needed = f"({min_percent}L * (a.size + b.size) + {99 + min_percent}) div {100 + min_percent}"
    unlisted = ", ".join(f"{x}.size - {x}.size * {100 - min_percent}L div 100 - 1" for x in "ab")
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label")) & once).select(
        F.least("a.doc_id", "b.doc_id").alias("low"),
        F.greatest("a.doc_id", "b.doc_id").alias("high"),
        F.col("a.doc_id").alias("hub"),
        F.expr(f"least(a.left, b.left) - {needed}").alias("spare"),
        F.expr(f"least({SHARED_FIRSTS}, {needed} - greatest({unlisted}))").alias("least_shared"),
        F.expr(f"least(a.size, b.size) >= {needed}").alias("sizes_fit"),
    )
    pairs = (
        met.filter(f"sizes_fit AND spare > -{SHARED_FIRSTS}")
        .groupBy("low", "high", "least_shared")
        .agg(F.min("hub").alias("hub"), F.count(F.lit(1)).alias("shared"), F.max("spare").alias("spare"))
        .filter("spare >= 0 AND shared >= least_shared")
        .select("hub", F.when(F.col("hub") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other"))
    )
    pairs = materialize(pairs, f"{scratch}/found")
    # Texts move only for pairs that may be similar enough by their bitmaps.
    bitmaps = sets.select("doc_id", "n_shingles", "parity")
    hubs, others = (bitmaps.select(F.col("doc_id").alias(c), F.col("n_shingles").alias(f"{c}_size"), F.col("parity").alias(f"{c}_parity")) for c in ("hub", "other"))
    hubs, others = _probably_listed(hubs, "hub", pairs), _probably_listed(others, "other", pairs)
    most = (100 - min_percent) * (F.col("hub_size") + F.col("other_size"))
    pairs = pairs.join(hubs, "hub").join(others, "other").filter((100 + min_percent) * least_difference("hub_parity", "other_parity") <= most)
    pairs = materialize(pairs.select("hub", "other"), f"{scratch}/pairs")
    blocks = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / CANDIDATES).alias("blocks"))
    node = F.xxhash64("hub", F.pmod(F.xxhash64("other"), F.col("blocks")))
    return pairs.join(blocks, "hub").select(node.alias("node"), F.explode(F.array("hub", "other")).alias("doc_id")).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id``, the smallest id that links lead to."""
    scratch = run_folder(docs.sparkSession, "near-duplicates")
    sketches = materialize(_sketches(docs.select("doc_id", "text"), width, min_percent, scratch), f"{scratch}/sketches")
    known = sketches.filter(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
    classes = materialize(known.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), f"{scratch}/classes")
    sets = _one_per_set(known, classes, scratch)

    def links(members: DataFrame, name: str) -> DataFrame:
        members = materialize(members, f"{scratch}/{name}")
        texts = _probably_listed(docs.select("doc_id", "text"), "doc_id", members)
        texts = texts.join(members, "doc_id").select("node", "doc_id", "text")
        return texts.repartition("node").sortWithinPartitions("node").mapInPandas(_compare_nodes(width, min_percent), "node long, key long")

    labels = connected_labels(links(_members(sets, scratch), "tree-members"), f"{scratch}/trees")
    missed = links(_candidates(sets, labels, min_percent, scratch), "candidates")
    labels = connected_labels(labels.select("node", F.col("label").alias("key")).unionByName(missed), scratch)
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "first_id", "doc_id")).alias("component_id"))
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that a similar document with a smaller id, or an equal row, stands for.

    Of rows with equal ids the first by its columns stays.
    """
    dropped = near_duplicate_groups(docs).filter(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy("doc_id").count().filter("doc_id IS NOT NULL AND count > 1").select("doc_id")
    by_columns = Window.partitionBy("doc_id").orderBy(*docs.columns)
    first = kept.join(repeated, "doc_id", "left_semi").withColumn("_row", F.row_number().over(by_columns)).filter("_row = 1")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(first.select(*docs.columns))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group at a similarity of 0.85 on three-word shingles, and whether it is the one kept."""
    groups = near_duplicate_groups(read_corpus(spark, folder), width=3, min_percent=85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
