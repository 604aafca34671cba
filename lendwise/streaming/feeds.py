"""Reading change feeds as streams and keeping what each batch brought.

A feed is read with Structured Streaming's file source (a folder of Parquet files,
or a glob), optionally a limited number of files per micro-batch. Each micro-batch
is handed to ``foreachBatch``, which reduces it to the winning change per key and
writes that to the change log under its own batch folder. Rewriting a batch after
a restart replaces that folder, so a replayed batch is never counted twice; the
streaming checkpoint records which files were consumed.

The log is applied by merge-on-read: stored rows plus logged changes, highest ``seq``
per key. Late and out-of-order changes need no watermark; a lower ``seq`` arriving later
simply loses. Batches are folded as they grow in number, so that a batch reads few folders
however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lendwise.operators.dealing import deal, tasks_for
from lendwise.operators.merge import latest_changes, merge_changes
from lendwise.schema import SCHEMAS


def feed_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of a change feed."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def read_if_any(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet rows at ``path``; none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], schema)


class FoldedBatches:
    """What each batch of a stream wrote, with earlier batches folded together.

    The batches before batch b are kept in one folder per binary digit of b: before batch
    13 these are 0 to 7, 8 to 11, and 12 alone. So batch b reads at most log2(b) + 1 folders,
    and a row is rewritten as often at most. Only batches that were finished before are folded, always from
    folders that stay as they are, so a batch that is run again folds them again, with the
    same result. ``fold`` reduces the rows of several batches to what later ones need.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.fold = fold

    @staticmethod
    def spans(batch_id: int) -> list[tuple[int, int]]:
        """First batch and end of each folder that holds the batches before ``batch_id``."""
        sizes = [1 << bit for bit in reversed(range(batch_id.bit_length())) if batch_id >> bit & 1]
        return [(sum(sizes[:i]), sum(sizes[: i + 1])) for i in range(len(sizes))]

    def _folder(self, first: int, end: int) -> str:
        return batch_folder(self.root, first) if end == first + 1 else f"{self.root}-folded/{first:012d}-{end:012d}"

    def _read(self, spans: list[tuple[int, int]]) -> DataFrame:
        frames = [read_if_any(self.spark, self._folder(*span), self.schema) for span in spans]
        return reduce(DataFrame.unionByName, frames or [self.spark.createDataFrame([], self.schema)])

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows, and fold the batches before it; return what was written."""
        rows.select(*self.schema.names).write.mode("overwrite").parquet(batch_folder(self.root, batch_id))
        first, end = self.spans(batch_id)[-1] if batch_id else (0, 0)
        if end - first > 1:
            parts = [span for span in self.spans(batch_id - 1) if span[0] >= first] + [(batch_id - 1, batch_id)]
            self.fold(self._read(parts)).select(*self.schema.names).write.mode("overwrite").parquet(self._folder(first, end))
        return self.batch(batch_id)

    def batch(self, batch_id: int) -> DataFrame:
        return self._read([(batch_id, batch_id + 1)])

    def before(self, batch_id: int) -> DataFrame:
        """The rows of all batches before ``batch_id``, which must have been written."""
        return self._read(self.spans(batch_id))

    def all(self) -> DataFrame:
        with_batch = T.StructType([*self.schema, T.StructField("batch", T.LongType())])
        return read_if_any(self.spark, self.root, with_batch).drop("batch")


class ChangeLog:
    """Winning changes per key of the feed ``table``, and whether any change inserted the key."""

    def __init__(self, spark: SparkSession, root: str, table: str, key: str, values: list[str]):
        self.key = key
        self.values = values
        fields = {f.name: f for f in SCHEMAS[table]}
        columns = [fields[c] for c in (key, "seq", "op", *values)]
        schema = T.StructType([*columns, T.StructField("inserted", T.BooleanType())])
        self.batches = FoldedBatches(spark, root, schema, self.winners)

    def winners(self, changes: DataFrame) -> DataFrame:
        """The latest of several logged changes per key."""
        latest = F.max(F.struct("seq", "op", *self.values)).alias("w")
        dealt = deal(changes.select(self.key, "seq", "op", *self.values, "inserted"), self.key, tasks_for(changes))
        return dealt.groupBy(self.key).agg(latest, F.max("inserted").alias("inserted")).select(self.key, "w.*", "inserted")

    def append(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's winning change per key; return what was written."""
        return self.batches.write(self.winners(batch.withColumn("inserted", F.col("op") == "insert")), batch_id)

    def entries(self, up_to_batch: int | None = None) -> DataFrame:
        """Logged changes of all batches, or of those up to one that is being handled."""
        if up_to_batch is None:
            return self.batches.all()
        return self.batches.before(up_to_batch).unionByName(self.batches.batch(up_to_batch))

    def merged(self, base: DataFrame, before_batch: int | None = None) -> DataFrame:
        """Stored rows with every logged change applied (one row per key)."""
        changes = self.entries() if before_batch is None else self.batches.before(before_batch)
        return merge_changes(base, changes, self.key, self.values)

    def touched(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Logged changes of the keys in a batch, from before it and up to it.

        The keys' lowest and highest values go to the scans, which skip what lies outside.
        """
        new = self.batches.batch(batch_id)
        earlier = self._of_batch(self.batches.before(batch_id), new)
        return earlier, earlier.unionByName(new)

    def states(self, base: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The merged rows of the keys in a batch, before and after it."""
        stored = self._of_batch(base, self.batches.batch(batch_id))
        tasks = tasks_for(self.batches.before(batch_id), self.batches.batch(batch_id))
        before, after = (merge_changes(stored, changes, self.key, self.values, tasks) for changes in self.touched(batch_id))
        return before, after

    def _of_batch(self, rows: DataFrame, new: DataFrame) -> DataFrame:
        low, high = new.agg(F.min(self.key), F.max(self.key)).first()
        near, tasks = rows.filter(F.col(self.key).between(F.lit(low), F.lit(high))), tasks_for(rows)
        return deal(near, self.key, tasks).join(new.select(self.key), self.key, "left_semi")


class RunningSums:
    """Sums per key that follow a stream, each micro-batch adding only its difference.

    The first batch stores the whole sums and its difference, later ones their difference
    alone. A replayed batch replaces its own folder, so nothing is added twice. ``root``
    must name the parameters that the amounts depend on: under new ones, or after a batch
    that was not stored here, the sums start again from the whole.

    With ``by_day``, amounts also have a ``day`` and are stored per key and day. A batch can
    then count only some days, and other days later, without starting again.
    """

    def __init__(
        self, spark: SparkSession, root: str, key: str, amount_type: T.DataType, key_type: T.DataType = T.LongType(), by_day: bool = False
    ):
        self.spark = spark
        self.root = root
        self.key = key
        self.amount_type = amount_type
        self.grouping = [key, "day"] if by_day else [key]
        schema = T.StructType().add(key, key_type)
        schema = schema.add("day", T.DateType()) if by_day else schema
        self.batches = FoldedBatches(spark, root, schema.add("amount", amount_type).add("since", T.LongType()), self._fold)

    def _total(self, amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(self.amount_type).alias("amount")

    def _fold(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.grouping, "since").agg(self._total(F.col("amount")))

    def update(
        self,
        batch_id: int,
        whole: Callable[[], DataFrame],
        gained: DataFrame,
        lost: DataFrame,
        counted: Column | None = None,
        tasks: int = 1,
    ) -> DataFrame:
        """Add ``gained`` and take off ``lost``; return ``key, amount`` of the keys in either.

        All frames hold ``key, amount``, and ``day`` if sums are kept by day. ``whole`` gives
        the sums before this batch, and is only called where they are not stored. ``counted``
        says which days the returned amounts include. ``tasks`` is how many the rows of ``whole``
        are worth.
        """
        before = self.batches.batch(batch_id - 1).first() if batch_id else None
        change = gained.unionByName(lost.withColumn("amount", -F.col("amount")))
        added = change if before else deal(change.unionByName(whole()), self.grouping, tasks)
        since = before["since"] if before else batch_id
        sums = added.groupBy(*self.grouping).agg(self._total(F.col("amount")))
        new = self.batches.write(sums.withColumn("since", F.lit(since).cast("long")), batch_id)
        stored = self.batches.before(batch_id).filter(F.col("since") == since).unionByName(new)
        amount = F.col("amount") if counted is None else F.when(counted, F.col("amount"))
        # Summed up first, so that one row per key and task is shuffled, not one per day.
        totals = stored.groupBy(self.key).agg(self._total(amount))
        return totals.join(change.select(self.key).distinct(), self.key, "left_semi")
