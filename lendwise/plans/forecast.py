"""Forecasting the loans of each item type for the coming weeks.

Two methods compete per item type: the mean of the eight weeks before the forecast, and that
mean shaped like the same weeks a year earlier. The one that did better over the eight weeks
before is taken, and the shaped one if both did equally well. Loans are counted per type and week first, so all that follows works on a few
hundred numbers per type, however many loans there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.clock import as_of_date
from lendwise.operators.dedup import distinct_loans
from lendwise.sources.tables import Tables

WEEKS = 8
YEAR = 52


def _mean(first: Column, last: Column) -> Column:
    """Mean weekly loans from week ``first`` to week ``last``."""
    none = F.lit(0).cast("long")
    total = F.aggregate(F.sequence(first, last), none, lambda s, week: s + F.coalesce(F.try_element_at("weekly", week), none))
    return total / (last - first + 1)


def forecast_loans(loans, items, item_types, as_of="2026-11-20") -> DataFrame:
    """Loans expected in each of the eight weeks after ``as_of``, and for the eight weeks up to it
    the loans that started and what the same forecast, made before them, had expected.

    Week 0 is the first after ``as_of``. A forecast made at a week uses earlier weeks only.
    """
    day = as_of_date(as_of)
    started = distinct_loans(loans.filter(F.col("loan_start") <= F.lit(day)).select("loan_id", "item_id", "loan_start"))
    named = started.join(items.select("item_id", "type_id"), "item_id").join(item_types, "type_id")
    week = F.floor((F.datediff("loan_start", F.lit(day)) - 1) / 7).cast("int")
    weekly = named.groupBy("item_type", week.alias("week")).agg(F.count(F.lit(1)).alias("n"))
    series = weekly.groupBy("item_type").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("weekly"))

    made = F.explode(F.array(*[F.lit(-WEEKS * back) for back in (0, 1, 2)]))
    target = F.explode(F.sequence(F.col("made"), F.col("made") + WEEKS - 1))
    grid = series.withColumn("made", made).withColumn("week", target)
    level = _mean(F.col("made") - WEEKS, F.col("made") - 1)
    level_last_year = _mean(F.col("made") - YEAR - WEEKS, F.col("made") - YEAR - 1)
    # Three weeks together, so that one odd week last year does not stand out again.
    same_weeks = _mean(F.col("week") - YEAR - 1, F.col("week") - YEAR + 1)
    expected = grid.select(
        "item_type",
        "made",
        "week",
        F.coalesce(F.try_element_at("weekly", F.col("week")), F.lit(0)).alias("actual"),
        level.alias("plain"),
        F.when(level_last_year > 0, level * same_weeks / level_last_year).otherwise(level).alias("seasonal"),
    )
    proven = expected.groupBy("item_type", (F.col("made") + WEEKS).alias("made")).agg(
        (F.sum(F.abs(F.col("seasonal") - F.col("actual"))) <= F.sum(F.abs(F.col("plain") - F.col("actual")))).alias("is_seasonal")
    )
    return expected.join(proven, ["item_type", "made"]).filter(F.col("made") >= -WEEKS).select(
        F.date_add(F.lit(day), F.col("week") * 7 + 1).alias("week_start"),
        "item_type",
        F.when(F.col("week") < 0, F.col("actual")).cast("long").alias("actual"),
        F.when(F.col("is_seasonal"), F.col("seasonal")).otherwise(F.col("plain")).alias("forecast"),
    )


def run_forecast_loans(spark: SparkSession, folder: str, as_of="2026-11-20") -> DataFrame:
    t = Tables(spark, folder)
    return forecast_loans(t.loans, t.catalogue_item, t.item_type, as_of)
