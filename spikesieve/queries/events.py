"""Queries that analyse the events around flagged readings."""

from pyspark.sql import DataFrame, SparkSession

from spikesieve.analysis import events, evidence, incidents
from spikesieve.queries.inputs import (
    get_stored_facts,
    get_flagged_readings,
    get_clean_readings,
)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline of sustained high-voltage episodes, including those the flag rule misses."""
    return events.find_high_voltage_episodes(get_clean_readings(spark, data_dir))


def disconnect_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensor disconnects with their duration and recovery timestamp."""
    return events.find_sensor_outages(get_clean_readings(spark, data_dir))


def frozen_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods when a voltage sensor was stuck and no rule could detect a fault."""
    return events.find_stuck_sensor_runs(get_clean_readings(spark, data_dir))


def auto_recovery_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List over-voltage and disconnect events, flagging those that recovered without a stoppage."""
    return events.classify_fault_recoveries(get_clean_readings(spark, data_dir))


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten readings before and after each true anomaly."""
    return events.get_anomaly_context(get_clean_readings(spark, data_dir))


def suspect_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time from each suspect reading to a subsequent true anomaly."""
    return events.compute_warning_lead_times(get_clean_readings(spark, data_dir))


def repeat_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels with recurring suspect readings."""
    return evidence.find_recurring_suspects(get_clean_readings(spark, data_dir))


def cross_channel_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish machine-wide interference from single-sensor spikes."""
    return evidence.count_simultaneous_noise(get_flagged_readings(spark, data_dir))


def corroborated_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether current, temperature and test time corroborate each high-voltage reading."""
    return evidence.corroborate_high_voltages(get_clean_readings(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerts related by machine or lot into incidents."""
    return incidents.group_alerts(get_stored_facts(spark, data_dir))
