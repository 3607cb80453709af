"""Logistic regression trained with MLlib, saved as a weights table and applied as an expression."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, struct, zeroifnull
from pyspark.sql.types import DoubleType

from countinghouse.functions.frames import create_literal_df, union_by_name
from countinghouse.schema import TEXT, columns
from countinghouse.sources.store import Commit, Snapshot, StoredTable

MODEL = StoredTable(
    "model", columns(feature=TEXT, mean=DoubleType(), weight=DoubleType())
)
INTERCEPT = "intercept"
# Task completion order affects the low-order bits of a fit; rounding makes reruns reproducible.
DECIMAL_PLACES = 5


def feature_struct(features: Mapping[str, Column]) -> Column:
    """Build the ``features`` struct, casting numbers and booleans to double and keeping nulls."""
    fields = [value.cast("double").alias(name) for name, value in features.items()]
    return struct(*fields).alias("features")


def train(commit: Commit, train_df: DataFrame, reg_param: float) -> None:
    """Fit a model predicting the boolean ``label`` from ``features`` and save it as ``model``."""
    names = train_df.schema["features"].dataType.names
    raw_means = train_df.select("features.*").groupBy().avg().first()
    means = [round(raw_mean or 0.0, DECIMAL_PLACES) for raw_mean in raw_means]
    centered_df = train_df.select(
        "label", array(*map(_center_feature, names, means)).alias("values")
    )
    # Add one mean-valued example per class so the fit is defined even if a class is missing.
    synthetic_df = create_literal_df(
        commit.spark, label=[False, True], values=[[0.0] * len(names)] * 2
    )
    augmented_df = union_by_name([centered_df, synthetic_df]).hint("rebalance")
    vector_df = augmented_df.select(
        col("label").cast("double"), array_to_vector("values").alias("vector")
    )
    model = LogisticRegression(featuresCol="vector", regParam=reg_param, tol=1e-4).fit(
        vector_df
    )
    weights = [
        round(float(weight), DECIMAL_PLACES)
        for weight in (model.intercept, *model.coefficients)
    ]
    model_df = create_literal_df(
        commit.spark, feature=[INTERCEPT, *names], mean=[0.0, *means], weight=weights
    )
    commit.replace(MODEL, model_df)


def with_scores(store: Snapshot, df: DataFrame) -> DataFrame:
    """Add ``score``, the positive-class probability predicted by the model saved in ``store``."""
    log_odds = lit(0.0)
    for feature, mean, weight in sorted(store.read(MODEL.name).collect()):
        log_odds += (
            weight if feature == INTERCEPT else _center_feature(feature, mean) * weight
        )
    return df.withColumn("score", 1 / (1 + exp(-log_odds)))


def _center_feature(feature: str, mean: float) -> Column:
    """Subtract the training mean from a feature. Nulls are imputed with the mean."""
    return zeroifnull(col(f"features.{feature}") - mean)
