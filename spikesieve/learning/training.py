"""Helpers for training classifiers on readings with a chronological train/test split.

Features are coarsely binned, so billions of readings aggregate to a few thousand weighted samples.
Every reading contributes to the fit, but the estimator only iterates over the weighted samples.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, lit, width_bucket

from spikesieve.session import cached

# Fixed partitioning of the training data makes the model independent of the input partitioning.
_TRAINING_PARTITIONS = 4


def bin_index(value: Column, low: float, high: float, step: float) -> Column:
    """Return a value's zero-based bin index, or -1 for null. The outer bins are open-ended."""
    num_buckets = round((high - low) / step) - 1
    bucket = width_bucket(value, lit(low + step), lit(high), num_buckets)
    return coalesce(bucket.cast("int"), lit(-1))


def find_test_start_date(readings: DataFrame, test_days: int) -> date:
    """Return the earliest of the last ``test_days`` dates that have readings."""
    dates_df = readings.select(col("measured_at").cast("date")).distinct()
    return min(
        sorted(day for (day,) in dates_df.collect())[-test_days:], default=date.max
    )


def _with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(*feature_cols).cast("array<double>"))
    )


def train(
    estimator: ProbabilisticClassifier,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    num_classes: int,
    path: str,
) -> ProbabilisticClassificationModel:
    """Fit a model on binned features and a zero-based ``label``, then save and reload it.

    One sample with near-zero weight is added per class, so the model covers every class and
    predicts uniform probabilities when the training set is empty.
    """
    weighted_df = train_df.groupBy(*feature_cols, "label").agg(
        count("*").cast("double").alias("weight")
    )
    prior_cols = {**dict.fromkeys(feature_cols, lit(-1)), "weight": lit(1e-6)}
    prior_df = (
        train_df.sparkSession.range(num_classes, numPartitions=1)
        .toDF("label")
        .withColumns(prior_cols)
    )
    sorted_df = (
        weighted_df.unionByName(prior_df)
        .repartition(_TRAINING_PARTITIONS, *feature_cols)
        .sortWithinPartitions(*weighted_df.columns)
    )
    with cached(_with_feature_vector(sorted_df, feature_cols)) as features_df:
        model = estimator.fit(features_df, {estimator.weightCol: "weight"})
    model.write().overwrite().save(path)
    return model.load(path)


def with_probabilities(
    df: DataFrame, feature_cols: Sequence[str], model: ProbabilisticClassificationModel
) -> DataFrame:
    """Add a ``chances`` column with the predicted probability of each class."""
    scored_df = model.transform(_with_feature_vector(df, feature_cols))
    return scored_df.select(
        *df.columns, vector_to_array("probability").alias("chances")
    )
