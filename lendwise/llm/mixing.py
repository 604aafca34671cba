"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words and cut into blocks of equal
length, shorter ones for a small source. The mix is a sequence of slots. Slot i stands at
the point i * golden ratio mod 1, and the source whose share of [0, 1) holds that point
fills the slot with its next block, beginning again after its last. A source's share is its
target divided by its block length. So any stretch of the mix is close to the target weights.

Sources are weighted 5, 2, 1 in turn, in code point order. Together the targets are as
large as the corpus, but none is above ``MAX_EPOCHS`` times its source; what is over goes to
the others by weight. A source is passed at most that often, so no document is overused.

Null is a source of its own, the last. Null and empty texts have no words and are never
taken. Rows equal in id, text and source are interchangeable. An empty table mixes to an
empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.corpus import read_corpus, word_count
from lendwise.sources.workspace import materialize, run_folder

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
#: The large sources have about this many slots together.
SLOTS = 1 << 20
#: Every source has at least this many; its error is a few of them, whatever the corpus.
MIN_SLOTS = 4096
GOLDEN = 0.6180339887498949
CELLS = 4096
BUCKETS = 1024
SEED = 99


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, weight, target`` from rows of ``source, size``."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    weighted = sources.select("source", "source_size", weight.alias("weight")).withColumn("cap", MAX_EPOCHS * F.col("source_size"))
    # By rising cap per weight, a source is capped if what the ones before leave, dealt by
    # weight to it and all after it, would pass its cap.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    capped = weighted.withColumn("level", level).withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    target = F.when(F.col("capped"), F.col("cap")).otherwise(shared * F.col("weight")).cast("double")
    return capped.select("source", "source_size", "weight", target.alias("target"))


def schedule(streams: DataFrame) -> DataFrame:
    """``slot, source``: which source fills each slot of the mix, from rows of ``source, slots``."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    slots = round(streams.agg(F.sum("slots")).first()[0] or 0)
    upper = F.sum("slots").over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.sum("slots").over(Window.partitionBy())
    shares = streams.filter("slots > 0").select("source", upper.alias("upper")).withColumn("lower", F.coalesce(F.lag("upper").over(order), F.lit(0.0)))
    cells = F.sequence(F.floor(F.col("lower") * CELLS), F.floor(F.col("upper") * CELLS))
    shares = shares.withColumn("cell", F.explode(cells))
    points = streams.sparkSession.range(slots).select(F.col("id").alias("slot"), ((F.col("id") * GOLDEN) % 1).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    # The last share ends at 1 but for rounding.
    inside = (F.col("point") >= F.col("lower")) & ((F.col("point") < F.col("upper")) | (F.col("upper") > 1 - 1e-9))
    return points.join(shares, "cell").filter(inside).select("slot", "source")


def mix_documents(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Per row: ``doc_id, source, size, source_size, target, taken``, and ``text_hash`` to tell rows with equal ids apart.

    ``taken`` counts the words that the mix takes from the document, repeats included.
    """
    scratch = run_folder(docs.sparkSession, "mix")
    sizes = materialize(
        docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("text_hash"))
        .withColumn("place", F.xxhash64(F.lit(SEED), "doc_id", "text_hash"))
        .withColumn("bucket", F.pmod("place", F.lit(BUCKETS))),
        f"{scratch}/sizes",
    )
    targets = materialize(source_targets(sizes), f"{scratch}/targets")
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    # Where each document begins in its source's stream: sums per bucket, then inside buckets.
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("bucket_start")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "text_hash", "size")
    streamed = (
        sizes.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .join(buckets, same_source & (F.col("bucket") == F.col("_bucket")))
        .withColumn("start", F.col("bucket_start") + F.col("end") - F.col("size"))
        .drop("_source", "_bucket", "bucket", "bucket_start", "end")
    )

    total = F.sum("source_size").over(Window.partitionBy())
    even = F.round(F.col("source_size") * slots / total)
    n_blocks = F.when(F.col("target") > 0, F.greatest(even, F.ceil(MIN_SLOTS * F.col("source_size") / F.col("target")))).otherwise(1)
    streams = materialize(targets.withColumn("n_blocks", n_blocks.cast("long")), f"{scratch}/streams")
    turns = F.when(F.col("target") > 0, F.col("target") * F.col("n_blocks") / F.col("source_size")).otherwise(0.0)
    scheduled = schedule(streams.select("source", turns.alias("slots")))
    streams = streams.select(F.col("source").alias("_source"), "source_size", "target", "n_blocks")
    filled = (
        scheduled
        .withColumn("turn", F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1)
        .join(streams, same_source)
        .filter(F.col("turn") < MAX_EPOCHS * F.col("n_blocks"))
        .groupBy(F.col("source").alias("_filled"), F.pmod("turn", "n_blocks").alias("_block"))
        .agg(F.count(F.lit(1)).alias("times"))
    )

    # A word belongs to the block that its middle falls into, also where blocks are shorter than words.
    def first_word(block):
        return F.call_function("div", 2 * block.cast("decimal(20,0)") * F.col("source_size") + F.col("n_blocks") - 1, 2 * F.col("n_blocks"))

    def block_of(word):
        return F.call_function("div", (2 * word + 1).cast("decimal(20,0)") * F.col("n_blocks"), 2 * F.col("source_size"))

    placed = streamed.join(streams, same_source).drop("_source")
    pieces = placed.filter("size > 0").withColumn(
        "block", F.explode(F.sequence(block_of(F.col("start")), block_of(F.col("start") + F.col("size") - 1)))
    )
    overlap = F.least(F.col("start") + F.col("size"), first_word(F.col("block") + 1)) - F.greatest("start", first_word(F.col("block")))
    keys = ["doc_id", "source", "size", "text_hash", "source_size", "target", "start"]
    taken = (
        pieces.select(*keys, "block", overlap.alias("words"))
        .join(filled, F.col("source").eqNullSafe(F.col("_filled")) & (F.col("block") == F.col("_block")), "left")
        .groupBy(*keys)
        .agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken"))
    )
    wordless = placed.filter("size = 0").select(*keys, F.lit(0).cast("long").alias("taken"))
    return taken.unionByName(wordless).drop("start")


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them, with all their columns: each row as often as its words are taken.

    A document taken one and a half times appears once or twice, decided by a hash of its
    id, so that the sources keep their shares in whole documents.
    """
    mix = mix_documents(docs).filter("taken > 0")
    chance = F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "text_hash"), F.lit(1 << 30)) / (1 << 30)
    repeats = mix.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_hash").alias("_hash")).agg(
        F.min(F.floor(F.col("taken") / F.col("size") + chance)).cast("int").alias("_times")
    )
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source")) & (F.xxhash64(docs["text"]) == F.col("_hash"))
    return docs.join(repeats.filter("_times > 0"), same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*[docs[c] for c in docs.columns])


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, its source's size and target, and how many of its words the mix takes."""
    docs = read_corpus(spark, folder).select("doc_id", "source", "text")
    return mix_documents(docs).select("doc_id", "size", "source_size", "target", "taken", "source")
