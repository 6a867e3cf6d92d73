"""Tests for ML models: holdout accuracy, no data leakage, and agreement with NumPy."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from spikesieve.learning.early_warning import warn_of_failures
from spikesieve.learning.healthy_models import (
    fit_temperature_regressions,
    find_multivariate_outliers,
)
from spikesieve.learning.labelling import label_latest_readings
from spikesieve.learning.operating_modes import cluster_facts
from spikesieve.queries import models
from spikesieve.queries.inputs import get_stored_facts, get_clean_readings
from spikesieve.rules import LABELS
from spikesieve.schemas import FACT_MEASURES
from tests.builders import make_fact, make_facts_df, make_log, make_readings_df
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def large_floor_dir(floor_dir) -> str:
    """Return the path of a dataset with enough failures in its last two days to evaluate a model."""
    return str(Path(floor_dir).with_name("sf0.1"))


def get_holdout_start_date(rows_by_channel: dict):
    return sorted(
        {row["measured_at"].date() for rows in rows_by_channel.values() for row in rows}
    )[-2]


def test_classifier_accuracy_on_holdout_days(spark, large_floor_dir, tmp_path):
    predictions_df = label_latest_readings(
        get_clean_readings(spark, large_floor_dir), str(tmp_path)
    )
    labelled_pdf = predictions_df.toArrow().to_pandas().dropna(subset="anomaly_type")
    report = {
        row.label: row for row in spark.read.parquet(f"{tmp_path}/report").collect()
    }

    for label in LABELS:
        y_true = labelled_pdf.anomaly_type == label
        y_pred = labelled_pdf.predicted_type == label
        assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.85
        assert report[label].precision_rate == pytest.approx(y_true[y_pred].mean())
        assert report[label].recall_rate == pytest.approx(y_pred[y_true].mean())


def test_early_warning_auc_on_holdout_days(spark, large_floor_dir, tmp_path):
    predictions_df = warn_of_failures(
        get_clean_readings(spark, large_floor_dir), str(tmp_path)
    )
    scored_pdf = predictions_df.toArrow().to_pandas()

    n_positive = scored_pdf.fails_soon.sum()
    n_negative = (~scored_pdf.fails_soon).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.fails_soon].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert n_positive >= 500
    assert auc >= 0.75
    assert spark.read.parquet(
        f"{tmp_path}/report"
    ).first().area_under_roc == pytest.approx(auc)


def test_operating_modes_converge_and_explain_most_variance(spark, floor_dir, tmp_path):
    facts_df = get_stored_facts(spark, floor_dir)
    modes_pdf = (
        cluster_facts(facts_df, f"{tmp_path}/centres")
        .toArrow()
        .to_pandas()
        .set_index("metric_pk")
    )

    feature_cols = list(FACT_MEASURES)
    features = (
        facts_df.toArrow()
        .to_pandas()
        .set_index("metric_pk")[feature_cols]
        .dropna()
        .astype(float)
    )
    assert sorted(modes_pdf.index) == sorted(features.index)
    scaled_features = ((features - features.mean()) / features.std()).loc[
        modes_pdf.index
    ]
    centroids = pd.read_parquet(tmp_path / "centres").sort_values("mode_id")[
        feature_cols
    ]
    scaled_centroids = ((centroids - features.mean()) / features.std()).to_numpy()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - scaled_centroids) ** 2
    ).sum(axis=2)

    assert len(scaled_centroids) == 4
    assert list(squared_distances.argmin(axis=1)) == list(modes_pdf.mode_id)
    np.testing.assert_allclose(
        squared_distances.min(axis=1), modes_pdf.squared_distance
    )
    inertia = modes_pdf.squared_distance.sum()
    residuals = scaled_features - scaled_features.groupby(modes_pdf.mode_id).transform(
        "mean"
    )
    assert (residuals**2).to_numpy().sum() >= 0.99 * inertia
    assert inertia <= 0.5 * (scaled_features**2).to_numpy().sum()


@pytest.mark.parametrize("levels", [[], [5.0], [4.9, 5.1]])
def test_fewer_distinct_points_than_clusters(spark, tmp_path, levels):
    rows = [
        make_fact(n, avg_voltage=level) for n, level in enumerate([*levels * 3, None])
    ]
    modes_df = cluster_facts(make_facts_df(spark, rows), f"{tmp_path}/centres")
    expected = [(mode, 0.0) for mode in range(len(levels))] * 3
    assert_same_rows(modes_df.select("mode_id", "squared_distance"), expected)


def test_models_handle_collinear_features(spark):
    rows = [
        make_log(
            n, voltage=5 + n % 3 / 10, current_amps=1 + n / 100, temperature=40 + n / 10
        )
        for n in range(40)
    ]
    readings_df = make_readings_df(
        spark, [*rows, make_log(temperature=60.0, anomaly_type=None)]
    )

    assert find_multivariate_outliers(readings_df).isEmpty()
    regression = fit_temperature_regressions(readings_df).first()
    assert (regression.training_readings, regression.hot_readings) == (40, 1)
    assert (regression.intercept, regression.slope, regression.rmse) == pytest.approx(
        (30, 10, 0), abs=1e-6
    )
