"""Predict at admission time whether a stay will end on the same day."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, lit, weekday

from demandcast.models.training import repartition_deterministically
from demandcast.operators.extracts import ZERO_DAY_STAY
from demandcast.session import materialise

# All are known at admission time. Feature hashing avoids special-casing null and unseen values.
FEATURES = ("specialty", "admission_method", "time_of_day", "weekend")
HASHED_FEATURES = 2**12


def _zero_day_label() -> Column:
    return (col("stay_class") == ZERO_DAY_STAY).cast("int")


def _describe(admissions: DataFrame) -> DataFrame:
    return admissions.withColumns(
        {
            "time_of_day": (hour("admit_ts") - 11.5) / 12,
            "weekend": (weekday("admit_ts") >= 5).cast("double"),
            "zero_day": _zero_day_label(),
        }
    )


def _encode(features_df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(features_df)


def aggregate_training_cells(admissions: DataFrame) -> DataFrame:
    """Count admissions by label and feature combination.

    Training iterates over these weighted rows, so the raw admissions are scanned only once.
    """
    cells = (
        _describe(admissions)
        .groupBy(*FEATURES, "zero_day")
        .agg(count("*").alias("weight"))
    )
    return materialise(cells, "cells")


def base_rate(cells: DataFrame) -> Column:
    """Return the proportion of same-day stays in the training data as a scalar subquery."""
    return cells.agg(F.sum(col("zero_day") * col("weight")) / F.sum("weight")).scalar()


def train_stay_classifier(cells: DataFrame) -> LogisticRegressionModel:
    """Fit a regularised logistic regression that shrinks rare specialties towards the average.

    One example with null features is added per class, so both classes are always present.
    """
    pseudo_examples = cells.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int").alias("zero_day"), lit(1).alias("weight")
    )
    examples = cells.unionByName(pseudo_examples, allowMissingColumns=True)
    n_admissions = examples.agg(F.sum("weight")).first()[0]
    regression = LogisticRegression(
        labelCol="zero_day",
        weightCol="weight",
        regParam=1 / n_admissions,
        standardization=False,
        tol=1e-4,
    )
    return regression.fit(
        _encode(
            repartition_deterministically(examples, [*FEATURES, "zero_day", "weight"])
        )
    )


def score_admissions(
    model: LogisticRegressionModel, admissions: DataFrame
) -> DataFrame:
    """Add the true ``zero_day`` label and predicted ``probability``, rounded to four decimals."""
    scored = model.transform(_encode(_describe(admissions)))
    probability = F.round(vector_to_array("probability")[1], 4)
    return scored.select(
        *admissions.columns, "zero_day", probability.alias("probability")
    )
