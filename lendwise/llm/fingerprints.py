"""Document fingerprints that tell how much of a text has changed.

A fingerprint is an invertible Bloom lookup table over the distinct paragraphs (lines) of a
text. Each paragraph's 64-bit digest is added to three cells, which hold a count, the XOR of
their digests and the XOR of check values. Subtracting two fingerprints cancels what both
texts share. Cells left with a single digest are read off and removed from their other
cells, which frees more, until all differing digests are known. If cells remain that cannot
be read, the two texts are compared again with a table four times as large.

The likeness of two texts is their number of common paragraphs over that of all their
paragraphs. The order of paragraphs and exact repeats within a text do not count. A null
text is an empty one, which has one empty paragraph. Everything is computed inside one row,
so repeated or null ids need no care there.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.corpus import read_corpus, text_or_empty, text_sha256
from lendwise.sources.workspace import materialize, run_folder

HASHES = 3
#: Cells for each of the three hash functions in a fingerprint; retries take four times as many.
WIDTH = 16
GROWTH = 4
PEELING_ROUNDS = 40


def paragraphs(text: Column) -> Column:
    return F.array_distinct(F.transform(F.split(text, "\n", -1), lambda x: F.xxhash64(x)))


def _check(digest: Column) -> Column:
    return F.xxhash64(F.lit(77), digest)


def _hits(digest: Column, cell: Column, width: int) -> Column:
    """Whether a digest belongs into a cell; each hash function has ``width`` cells of its own."""
    part = F.xxhash64(F.floor(cell / width), digest)
    return F.pmod(part, F.lit(width)) == F.pmod(cell, F.lit(width))


def _cell(count: Column, digest: Column, check: Column) -> Column:
    return F.struct(count.cast("int").alias("count"), digest.cast("long").alias("digest"), check.cast("long").alias("check"))


def sketch(digests: Column, width: int = WIDTH) -> Column:
    """The cells of a set of digests."""

    def add(cell: Column, d: Column) -> Column:
        return _cell(cell["count"] + 1, cell["digest"].bitwiseXOR(d), cell["check"].bitwiseXOR(_check(d)))

    def fill(i: Column) -> Column:
        return F.aggregate(F.filter(digests, lambda d: _hits(d, i, width)), _cell(F.lit(0), F.lit(0), F.lit(0)), add)

    return F.transform(F.sequence(F.lit(0), F.lit(HASHES * width - 1)), fill)


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(
        a, b, lambda x, y: _cell(x["count"] - y["count"], x["digest"].bitwiseXOR(y["digest"]), x["check"].bitwiseXOR(y["check"]))
    )


def peel(cells: Column, width: int = WIDTH) -> Column:
    """The number of digests in a difference of sketches, or null if some cannot be read."""

    def readable(c: Column) -> Column:
        return (F.abs(c["count"]) == 1) & (_check(c["digest"]) == c["check"])

    def remove(cell: Column, single: Column) -> Column:
        return _cell(
            cell["count"] - single["count"], cell["digest"].bitwiseXOR(single["digest"]), cell["check"].bitwiseXOR(single["check"])
        )

    def one_round(state: Column, _: Column) -> Column:
        return F.transform(F.array(F.array_distinct(F.filter(state["cells"], readable))), lambda singles: F.when(
            F.size(singles) == 0, state
        ).otherwise(
            F.struct(
                F.transform(
                    state["cells"], lambda c, i: F.aggregate(F.filter(singles, lambda s: _hits(s["digest"], i, width)), c, remove)
                ).alias("cells"),
                (state["found"] + F.size(singles)).alias("found"),
            )
        ))[0]

    def outcome(state: Column) -> Column:
        clear = F.forall(state["cells"], lambda c: (c["count"] == 0) & (c["digest"] == 0) & (c["check"] == 0))
        return F.when(clear, state["found"])

    start = F.struct(cells.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)), start, one_round, outcome)


def as_string(cells: Column) -> Column:
    """Cells as text: count and digest in hexadecimal, nothing for an empty cell."""
    return F.array_join(
        F.transform(cells, lambda c: F.when(c["count"] == 0, "").otherwise(F.concat(F.hex(c["count"]), F.lit(":"), F.hex(c["digest"])))), ","
    )


def compare_versions(rows: DataFrame, pairs: dict[str, tuple[str, str]], scratch: str) -> DataFrame:
    """``rows`` with a likeness for each pair of digest columns.

    ``pairs`` maps the new column to two columns of digests. Pairs whose sketches cannot be
    read are tried again, larger, on their rows alone.
    """
    done, width = [], WIDTH
    found = {name: F.lit(None).cast("int") for name in pairs}
    while True:
        tried = {
            name: F.coalesce(found[name], peel(subtract(sketch(F.col(a), width), sketch(F.col(b), width)), width)).alias(f"_{name}")
            for name, (a, b) in pairs.items()
        }
        others = [c for c in rows.columns if c not in {f"_{name}" for name in pairs}]
        rows = materialize(rows.select(*others, *tried.values()), f"{scratch}/width-{width}")
        unread = reduce(Column.__or__, (F.col(f"_{name}").isNull() for name in pairs))
        done.append(rows.filter(~unread))
        rows = rows.filter(unread)
        if rows.isEmpty():
            break
        found, width = {name: F.col(f"_{name}") for name in pairs}, width * GROWTH
    known = reduce(DataFrame.unionByName, done)
    sizes = {name: F.size(a) + F.size(b) for name, (a, b) in pairs.items()}
    return known.withColumns({name: (sizes[name] - F.col(f"_{name}")) / (sizes[name] + F.col(f"_{name}")) for name in pairs})


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each document with the one of the next smaller id; the last gets the first.

    Ids are cut into ranges of similar size. Each range also receives the first document of
    the range after it, so texts are moved only once.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    n_ranges = math.ceil(math.sqrt(docs.count())) or 1
    shares = [i / n_ranges for i in range(1, n_ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 20 * n_ranges)).first()[0] if shares else None
    cuts = np.unique(np.array(cuts or [0], np.int64))
    bounds, steps = F.lit(cuts), [1 << b for b in range(len(cuts).bit_length() - 1, -1, -1)]

    def advance(at: Column, step: Column) -> Column:
        return F.when((at + step <= len(cuts)) & (F.try_element_at(bounds, at + step) < F.col("doc_id")), at + step).otherwise(at)

    position = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), advance)
    ranged = docs.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(position))
    tops = ranged.groupBy("range").agg(F.max("doc_id").alias("top"))
    down = Window.orderBy(F.col("range").desc())  # one row per range
    tops = tops.select(
        F.col("range").alias("_range"), "top", F.coalesce(F.lag("range").over(down), F.min("range").over(Window.partitionBy())).alias("goes_to")
    )
    firsts = (
        ranged.join(F.broadcast(tops), (F.col("range") == F.col("_range")) & F.col("doc_id").eqNullSafe(F.col("top")))
        .groupBy("goes_to", "doc_id")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "text", F.col("goes_to").alias("range"), F.lit(True).alias("is_guest"))
    )
    order = Window.partitionBy("range").orderBy("is_guest", F.col("doc_id").desc_nulls_last(), "text")
    together = ranged.withColumn("is_guest", F.lit(False)).unionByName(firsts)
    return together.withColumn("next_text", F.lead("text").over(order)).filter(~F.col("is_guest")).select("doc_id", "text", "next_text")


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and its likeness to an edited version and to the next document.

    The edited version has its last half replaced by the beginning of the next document.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = (
        with_next_text(read_corpus(spark, folder))
        .withColumn("edited", edited)
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            text_sha256(F.col("edited")).alias("edited_sha256"),
            paragraphs(F.col("text")).alias("own"),
            paragraphs(F.col("edited")).alias("changed"),
            paragraphs(F.col("next_text")).alias("next"),
        )
    )
    pairs = {"near_edited": ("own", "changed"), "near_next": ("own", "next")}
    compared = compare_versions(rows, pairs, run_folder(spark, "fingerprints"))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_string(sketch(F.col("own"))).alias("fingerprint"),
        as_string(sketch(F.col("changed"))).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
