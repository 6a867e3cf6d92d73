"""Queries that train and apply models on the measurements."""

from pyspark.sql import DataFrame, SparkSession

from spikesieve.learning import (
    early_warning,
    healthy_models,
    labelling,
    limits,
    operating_modes,
)
from spikesieve.queries.inputs import get_stored_facts, get_clean_readings
from spikesieve.scratch import create_scratch_folder


def learned_reading_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on engineer-labelled signals and predict labels for the last two days."""
    target_dir = create_scratch_folder(spark, "classifier")
    return labelling.label_latest_readings(
        get_clean_readings(spark, data_dir), target_dir
    )


def learned_failure_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict failures while voltage is within limits; score the latest days."""
    target_dir = create_scratch_folder(spark, "warning")
    return early_warning.warn_of_failures(
        get_clean_readings(spark, data_dir), target_dir
    )


def learned_voltage_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a fixed voltage threshold per machine to best match the labelled failures."""
    return limits.tune_voltage_limits(get_clean_readings(spark, data_dir))


def learned_operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the minute facts into four operating modes."""
    target_dir = create_scratch_folder(spark, "centres")
    return operating_modes.cluster_facts(get_stored_facts(spark, data_dir), target_dir)


def learned_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress temperature on current for each machine and count high-temperature outliers."""
    return healthy_models.fit_temperature_regressions(
        get_clean_readings(spark, data_dir)
    )


def multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings within the voltage limit that are joint outliers across the three measures."""
    return healthy_models.find_multivariate_outliers(
        get_clean_readings(spark, data_dir)
    )
