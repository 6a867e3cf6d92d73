"""Early-warning model that predicts hardware failures while voltage is still within its limit."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_if,
    isnotnull,
    lead,
    lit,
    try_divide,
    when,
)

from spikesieve.functions.columns import holds, total
from spikesieve.learning.training import (
    bin_index,
    find_test_start_date,
    train,
    with_probabilities,
)
from spikesieve.operators.chunks import with_running_sums
from spikesieve.operators.scoring import chunk_readings
from spikesieve.rules import DEFAULT_RULES, TRUE_FAIL, FlagRules
from spikesieve.schemas import READING_KEYS, SERIES_KEYS
from spikesieve.scratch import materialize, materialize_if_large
from spikesieve.sources.tables import replace_table

# Lookback window for stress events, and the thresholds above which a reading counts as one.
LOOKBACK_ROWS = 100
STRESS_THRESHOLDS = {"test_duration_ms": 250, "current_amps": 1.4}


def _build_features(window: WindowSpec) -> dict[str, Column]:
    """Build features for current stress and rows since the last stress event, with no lookahead.

    Some failures develop gradually over the preceding readings. Others are sudden, but mostly occur
    on a channel that was recently under stress.
    """
    row_number = col("place")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    features = {
        "duration_bin": bin_index(col("test_duration_ms"), 200.0, 360.0, 20.0),
        "current_bin": bin_index(col("current_amps"), 1.25, 1.55, 0.05),
        "temperature_bin": bin_index(col("temperature"), 48.0, 60.0, 2.0),
    }
    for name, threshold in STRESS_THRESHOLDS.items():
        row_gap = row_number - F.max(when(col(name) > threshold, row_number)).over(
            running_window
        )
        rows_since_stress = coalesce(row_gap, lit(LOOKBACK_ROWS))
        features[f"calm_{name}_bin"] = bin_index(
            rows_since_stress, 0, LOOKBACK_ROWS, LOOKBACK_ROWS / 5
        )
    return features


def warn_of_failures(
    readings: DataFrame,
    target: str,
    rules: FlagRules = DEFAULT_RULES,
    horizon: int = 20,
    test_days: int = 2,
) -> DataFrame:
    """Predict failure risk over the next ``horizon`` rows for test readings within the limit.

    To prevent label leakage, training excludes labels from the test dates, even as outcomes of
    earlier readings. Writes ``model``, ``predictions`` and ``report`` (ROC AUC) under ``target``.
    """
    failed_on = when(col("anomaly_type") == TRUE_FAIL, col("measured_at").cast("date"))
    chunks = chunk_readings(
        readings.withColumn("failed_on", failed_on), LOOKBACK_ROWS, horizon
    )
    features = _build_features(chunks.window)
    failure_dates = (
        lead("failed_on", n).over(chunks.window) for n in range(1, horizon + 1)
    )
    numbered_df = chunks.rows.withColumns(
        {
            "place": F.row_number().over(chunks.window),
            "fails_on": array_min(array(*failure_dates)),
        }
    )
    features_df = (
        chunks.own_rows(numbered_df.withColumns(features))
        .filter(col("voltage") <= rules.voltage_limit)
        .select(*READING_KEYS, "fails_on", *features)
    )
    features_df = materialize(features_df, "features")
    test_start_date = find_test_start_date(readings, test_days)
    is_test = col("measured_at").cast("date") >= test_start_date

    label = holds(col("fails_on") < test_start_date).cast("int")
    train_df = features_df.filter(~is_test).withColumn("label", label)
    estimator = LogisticRegression(tol=1e-4)
    model = train(estimator, train_df, list(features), 2, f"{target}/model")

    predictions = with_probabilities(
        features_df.filter(is_test), list(features), model
    ).select(
        "log_id",
        *SERIES_KEYS,
        isnotnull("fails_on").alias("fails_soon"),
        col("chances")[1].alias("risk"),
    )
    predictions = replace_table(predictions, f"{target}/predictions")
    replace_table(score_warnings(predictions), f"{target}/report")
    return predictions


def score_warnings(predictions: DataFrame) -> DataFrame:
    """Compute the exact area under the ROC curve, which is null unless both classes are present."""
    counts_df = predictions.groupBy(lit("failure").alias("warning"), "risk").agg(
        count_if("fails_soon").alias("failing"),
        count_if(~col("fails_soon")).alias("sound"),
    )
    negatives = col("sound")
    ranked_df = with_running_sums(
        materialize_if_large(counts_df, "risks"),
        ["warning"],
        ["risk"],
        so_far=negatives,
    )
    u_statistic = F.sum(col("failing") * (col("so_far") - negatives / 2))
    num_pairs = F.sum("failing").cast("double") * F.sum(negatives)
    return ranked_df.agg(
        total("failing").alias("failing"),
        total(negatives).alias("sound"),
        try_divide(u_statistic, num_pairs).alias("area_under_roc"),
    )
