"""Queries on units, lots and stations."""

import logging

from pyspark.sql import DataFrame, SparkSession

from spikesieve.analysis import line_stops, production, sketches
from spikesieve.queries.inputs import (
    get_stored_facts,
    get_flagged_readings,
    get_clean_readings,
)
from spikesieve.scratch import materialize

logger = logging.getLogger(__name__)


def unit_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a verdict for each tested unit, without counting noise as a failure."""
    return production.compute_unit_verdicts(get_flagged_readings(spark, data_dir))


def lot_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lot's yield, both as reported by the tester and adjusted for noise."""
    return production.compute_yield_by_lot(get_flagged_readings(spark, data_dir))


def lot_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly lift per lot to distinguish lot defects from machine faults."""
    return production.compute_lot_anomaly_lift(get_stored_facts(spark, data_dir))


def error_code_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's error codes and report how many occurrences were noise."""
    return production.rank_error_codes(get_flagged_readings(spark, data_dir))


def process_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute process capability against the upper voltage limit per lot and station."""
    return production.compute_upper_capability(get_flagged_readings(spark, data_dir))


def approx_distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct units tested per machine, per day and overall."""
    return sketches.estimate_distinct_units(get_clean_readings(spark, data_dir))


def line_stop_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate machine stops under the fixed limit and the flag rules, and log their costs."""
    stops = materialize(
        line_stops.replay_stops(get_flagged_readings(spark, data_dir)), "stops"
    )
    for summary in line_stops.compute_stop_costs(stops).collect():
        logger.info("%s: %d stops, %d of them false, at a cost of %.0f", *summary)
    return stops
