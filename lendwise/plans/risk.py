"""Late-return risk: a logistic regression trained on returned loans, scoring every
open loan with its probability of coming back after its due date.

Features are built with DataFrame expressions and joins (loan length booked, whether
the loan was due before it started, start month and weekday, item type, publication
year, the borrower's age at the start); the model is Spark ML's distributed
logistic regression, whose gradient passes are tree aggregations over the
partitions. The feature table is written once, so training passes and scoring read
a stable copy. Scoring applies the fitted weights with built-in expressions, so no model
object has to be sent to the tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.dealing import deal, tasks_for
from lendwise.operators.dedup import distinct_loans
from lendwise.sources.tables import Tables
from lendwise.sources.workspace import materialize, run_folder

NUMERIC_FEATURES = ["booked_days", "due_before_start", "start_month", "start_weekday", "published_year", "borrower_age"]


def loan_features(loans: DataFrame, members: DataFrame, items: DataFrame) -> DataFrame:
    """One row per loan: id columns, ``late`` (null while open) and the features."""
    base = distinct_loans(loans).join(items.select("item_id", "type_id", "published_year"), "item_id", "left").join(
        members.select("member_id", "date_of_birth"), "member_id", "left"
    )
    booked = F.datediff("loan_due", "loan_start")
    return base.select(
        "loan_id",
        "member_id",
        "item_id",
        F.when(F.col("loan_end").isNotNull(), (F.col("loan_end") > F.col("loan_due")).cast("double")).alias("late"),
        booked.cast("double").alias("booked_days"),
        (booked < 0).cast("double").alias("due_before_start"),
        F.month("loan_start").cast("double").alias("start_month"),
        F.dayofweek("loan_start").cast("double").alias("start_weekday"),
        F.coalesce(F.col("published_year"), F.lit(0)).cast("double").alias("published_year"),
        F.coalesce(F.floor(F.months_between("loan_start", "date_of_birth") / 12), F.lit(0)).cast("double").alias("borrower_age"),
        F.coalesce(F.col("type_id"), F.lit(0)).cast("string").alias("item_type_key"),
    )


def risk_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="item_type_key", outputCol="item_type_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["item_type_index"], outputCols=["item_type_vector"], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_FEATURES + ["item_type_vector"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="late", maxIter=50, regParam=0.001, standardization=True),
        ]
    )


def train(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on returned loans."""
    returned = features.filter(F.col("late").isNotNull())
    return risk_pipeline().fit(deal(returned, "loan_id", tasks_for(returned)))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of a late return for each row of ``features``."""
    indexer, *_, regression = model.stages
    weights = [float(w) for w in regression.coefficients.toArray()]
    numeric, by_type = weights[: len(NUMERIC_FEATURES)], weights[len(NUMERIC_FEATURES) :]
    # The weight after those of the known item types is for all others.
    known = F.create_map(*[F.lit(x) for pair in zip(indexer.labels, by_type) for x in pair])
    terms = [F.col(name) * F.lit(weight) for name, weight in zip(NUMERIC_FEATURES, numeric)]
    terms.append(F.coalesce(known[F.col("item_type_key")], F.lit(by_type[len(indexer.labels)])))
    margin = reduce(lambda a, b: a + b, terms, F.lit(float(regression.intercept)))
    return features.select("loan_id", "member_id", "item_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("late_probability"))


def late_return_risk(loans: DataFrame, members: DataFrame, items: DataFrame, scratch: str) -> DataFrame:
    """Train on returned loans and score every open loan."""
    features = materialize(loan_features(loans, members, items), f"{scratch}/features")
    model = train(features)
    return score(model, features.filter(F.col("late").isNull()))


def run_late_return_risk(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    out = out or run_folder(spark, "late_return_risk")
    return materialize(late_return_risk(t.loans, t.members, t.catalogue_item, out), f"{out}/scores")
