"""Statistical process control queries over each channel's full voltage history."""

from pyspark.sql import DataFrame, SparkSession

from spikesieve.analysis import baselines, change_points, control_charts, drift
from spikesieve.queries.inputs import get_stored_facts, get_clean_readings


def control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a control chart of minute voltages per channel, with limit and run violations."""
    return control_charts.compute_control_charts(get_stored_facts(spark, data_dir))


def trimmed_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's baseline control limits by three-sigma clipping until convergence."""
    return baselines.compute_sigma_clipped_limits(get_clean_readings(spark, data_dir))


def ewma_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track slow voltage drift with an exponentially weighted moving average, excluding noise."""
    return drift.smooth_voltages(get_clean_readings(spark, data_dir))


def cusum_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect small sustained voltage shifts with a resetting cumulative sum (CUSUM)."""
    return drift.detect_cusum_alarms(get_clean_readings(spark, data_dir))


def voltage_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each channel's voltage history into stable segments at its change points."""
    return change_points.segment_by_change_points(get_stored_facts(spark, data_dir))
