"""The risk that a coming hearing is adjourned, learned from the outcomes of earlier ones."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import hour_of
from gavel.operators.hearings import schedule_snapshot

DEFAULT_AS_OF = dt.date(2026, 10, 1)

# What a hearing is judged by. Each value of each trait has a weight of its own.
TRAITS = ["judge_id", "court_id", "case_type_id", "hour"]
HASHED_VALUES = 1 << 16
# A value must be seen in about this many hearings before its own record outweighs the general share.
CAUTION = 25.0


def hearings_with_outcome(log: DataFrame, cases: DataFrame) -> DataFrame:
    """One row per current hearing (case_id, scheduled_date): its traits and whether it was adjourned, which is NULL
    while its outcome is open. Of several bookings, the earliest gives the traits."""
    outcome = F.col("outcome")
    booking = F.struct(hour_of("start_time").cast("int").alias("hour"), "court_id", "judge_id")
    known = outcome.isNotNull() & (outcome != "Scheduled")
    hearings = schedule_snapshot(log).groupBy("case_id", "scheduled_date").agg(
        F.min(booking).alias("booking"),
        F.when(F.bool_or(known), F.coalesce(F.bool_or(outcome == "Adjourned"), F.lit(False))).alias("adjourned"))
    return (hearings.join(cases.select("case_id", "case_type_id"), "case_id", "left")
            .select("case_id", "scheduled_date", "booking.*", "case_type_id", "adjourned"))


def adjournment_risk(log: DataFrame, cases: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """case_id, scheduled_date and risk (between 0 and 1) of every hearing from `as_of` on.

    A logistic regression learns from all earlier hearings with a known outcome. They are counted by their traits
    first, so the model is fitted on a table that grows with the combinations of traits and not with the history. One
    made-up hearing of each outcome, without traits, keeps the risk off 0 and 1 where all outcomes were alike or none
    is known.
    """
    spark = log.sparkSession
    hearings = hearings_with_outcome(log, cases)
    traits = [F.col(name).cast("string").alias(name) for name in TRAITS]
    past = (hearings.where((F.col("scheduled_date") < F.lit(as_of)) & F.col("adjourned").isNotNull())
            .groupBy(*traits, F.col("adjourned").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("weight")))
    neutral = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0)], "label double, weight double")
    past = past.unionByName(neutral, allowMissingColumns=True).persist()
    try:
        hasher = FeatureHasher(inputCols=TRAITS, outputCol="features", numFeatures=HASHED_VALUES)
        total = past.agg(F.sum("weight")).first()[0]
        model = LogisticRegression(weightCol="weight", regParam=CAUTION / total, standardization=False).fit(hasher.transform(past))
    finally:
        past.unpersist()
    coming = hearings.where(F.col("scheduled_date") >= F.lit(as_of)).select("case_id", "scheduled_date", *traits)
    return model.transform(hasher.transform(coming)).select(
        "case_id", "scheduled_date", vector_to_array("probability")[1].alias("risk"))
