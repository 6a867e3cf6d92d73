"""Classifier that predicts engineer-assigned labels from sensor signals alone."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count_if,
    element_at,
    greatest,
    lag,
    lead,
    lit,
    try_divide,
)

from spikesieve.learning.training import (
    bin_index,
    find_test_start_date,
    train,
    with_probabilities,
)
from spikesieve.operators.scoring import chunk_readings
from spikesieve.rules import LABELS
from spikesieve.scratch import materialize
from spikesieve.sources.tables import replace_table


def _build_features(window: WindowSpec) -> dict[str, Column]:
    """Build features from a reading and its neighbours, excluding verdicts, codes and labels."""

    def neighbour_max(col_name: str) -> Column:
        return greatest(lag(col_name).over(window), lead(col_name).over(window))

    return {
        "disconnected_bin": col("disconnected").cast("int"),
        "voltage_bin": bin_index(col("voltage"), 3.0, 9.0, 0.25),
        "neighbour_voltage_bin": bin_index(neighbour_max("voltage"), 5.5, 8.5, 0.5),
        "current_bin": bin_index(col("current_amps"), 1.25, 3.0, 0.25),
        "temperature_bin": bin_index(col("temperature"), 45.0, 80.0, 5.0),
        "duration_bin": bin_index(col("test_duration_ms"), 200.0, 500.0, 50.0),
    }


def label_latest_readings(
    readings: DataFrame, target: str, test_days: int = 2
) -> DataFrame:
    """Train on earlier dates and predict labels for readings on the latest ``test_days`` dates.

    Writes ``model``, ``predictions`` and ``report`` (precision and recall) under ``target``.
    """
    chunks = chunk_readings(readings, 1, 1)
    features = _build_features(chunks.window)
    features_df = chunks.own_rows(chunks.rows.withColumns(features))
    features_df = materialize(
        features_df.select("log_id", "measured_at", "anomaly_type", *features),
        "features",
    )
    is_test = col("measured_at").cast("date") >= find_test_start_date(
        features_df, test_days
    )

    labels = lit(list(LABELS))
    train_df = features_df.filter(
        ~is_test & col("anomaly_type").isin(*LABELS)
    ).withColumn("label", array_position(labels, col("anomaly_type")) - 1)
    estimator = DecisionTreeClassifier(maxDepth=6, impurity="entropy", seed=0)
    model = train(estimator, train_df, list(features), len(LABELS), f"{target}/model")

    confidence = array_max("chances")
    predicted = element_at(labels, array_position("chances", confidence).cast("int"))
    predictions = with_probabilities(
        features_df.filter(is_test), list(features), model
    ).select(
        "log_id",
        "anomaly_type",
        predicted.alias("predicted_type"),
        confidence.alias("confidence"),
    )
    predictions = replace_table(predictions, f"{target}/predictions")
    replace_table(score_labels(predictions), f"{target}/report")
    return predictions


def score_labels(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per label, over readings that have a ground-truth label."""
    labelled = col("labelled")
    predicted = col("predicted")
    true_positives = col("hits")
    is_ground_truth = col("source") == "anomaly_type"
    return (
        predictions.filter(col("anomaly_type").isNotNull())
        .withColumn("agree", col("anomaly_type") == col("predicted_type"))
        .unpivot("agree", ["anomaly_type", "predicted_type"], "source", "label")
        .groupBy("label")
        .agg(
            count_if(is_ground_truth).alias("labelled"),
            count_if(~is_ground_truth).alias("predicted"),
            count_if(is_ground_truth & col("agree")).alias("hits"),
        )
        .withColumns(
            {
                "precision_rate": try_divide(true_positives, predicted),
                "recall_rate": try_divide(true_positives, labelled),
                "f1": true_positives * 2 / (labelled + predicted),
            }
        )
    )
