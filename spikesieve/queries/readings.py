"""Reading-level queries: cleaning, scoring, flagging and flag evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesieve.analysis import evaluation, feed_quality, rollups, sketches
from spikesieve.operators.scoring import score_readings
from spikesieve.queries.inputs import get_flagged_readings, logs_of, get_clean_readings
from spikesieve.schemas import FLAGS, MEASURES, READING_KEYS


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed logs into typed readings, replacing sensor disconnect values with nulls."""
    id_columns = (
        "machine_id",
        "test_station",
        "channel_id",
        "lot_id",
        "wafer_id_unit_id",
    )
    readings = get_clean_readings(spark, data_dir)
    return readings.select(
        "log_id", "measured_at", *id_columns, *MEASURES, "test_duration_ms"
    )


def rolling_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's rolling mean, standard deviation, z-score and adjacent voltages."""
    return score_readings(get_clean_readings(spark, data_dir)).select(
        *READING_KEYS,
        "voltage",
        "rolling_avg",
        "rolling_std",
        F.round("z_score", 6).alias("z_score"),
        "prev_volt",
        "next_volt",
    )


def reading_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's single-point noise, true anomaly and suspected false negative flags."""
    return get_flagged_readings(spark, data_dir).select(
        *READING_KEYS, "voltage", *FLAGS
    )


def static_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alarms from the fixed voltage limit with the flags for each machine."""
    return evaluation.compare_with_fixed_limit(get_flagged_readings(spark, data_dir))


def unflagged_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unflagged readings above the voltage limit, with the reason each was not flagged."""
    return evaluation.find_unflagged_high_voltages(get_clean_readings(spark, data_dir))


def noise_filter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much unfiltered noise would bias each minute's mean voltage."""
    return evaluation.measure_noise_impact(get_flagged_readings(spark, data_dir))


def flag_label_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fixed limit, the tester's verdict and the flags against the engineers' labels."""
    return evaluation.score_detectors(get_flagged_readings(spark, data_dir))


def rule_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare false positives and negatives across three window sizes and three sigma limits."""
    return evaluation.sweep_rules(get_clean_readings(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 readings per machine and flag class for engineers to audit."""
    return evaluation.draw_audit_sample(get_clean_readings(spark, data_dir))


def repeat_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicates from tester retries affect each machine's flag counts."""
    return feed_quality.measure_duplicate_impact(logs_of(spark, data_dir))


def ten_to_one_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series 10:1, preserving peaks and flag counts."""
    return rollups.downsample_series(get_clean_readings(spark, data_dir))


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each machine's measures."""
    return sketches.estimate_quantiles(get_clean_readings(spark, data_dir))
