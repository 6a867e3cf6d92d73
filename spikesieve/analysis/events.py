"""Per-channel event timelines: high-voltage episodes, outages, recoveries and anomaly context."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from spikesieve.functions.columns import all_of, any_of, holds
from spikesieve.functions.flags import above_limit
from spikesieve.functions.times import elapsed
from spikesieve.operators.chunks import SeriesChunks
from spikesieve.operators.repeats import aggregate_duplicates
from spikesieve.operators.runs import at_run_end, find_runs
from spikesieve.operators.scoring import (
    chunk_readings,
    flag_readings_with_position,
    with_flags,
)
from spikesieve.rules import PASS, DEFAULT_RULES, FlagRules
from spikesieve.schemas import LOG_FIELDS, MEASURES, READING_KEYS, SERIES_KEYS
from spikesieve.scratch import materialize_if_large

_RUN_COLUMNS = ("first_log_id", *SERIES_KEYS, "started_at", "ended_at", "readings")


def find_high_voltage_episodes(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Return runs of two or more high voltages whose peak exceeds the voltage limit.

    The flag rule marks at most the onset of an episode and may miss it; ``flagged_readings``
    shows which episodes it detected.
    """
    chunks = chunk_readings(readings, rules.preceding_rows, 1)
    runs = find_runs(
        chunks,
        with_flags(chunks, rules),
        col("voltage") >= rules.neighbour_limit,
        sums={"flagged_readings": col("is_true_anomaly")},
        maxima={"peak_voltage": col("voltage"), "peak_temperature": col("temperature")},
    )
    episodes = runs.filter(
        (col("readings") >= 2) & (col("peak_voltage") > rules.voltage_limit)
    )
    return episodes.select(
        *_RUN_COLUMNS, "peak_voltage", "peak_temperature", "flagged_readings"
    )


def find_sensor_outages(readings: DataFrame) -> DataFrame:
    """Return runs of disconnected readings, with the timestamp of the first reading after each."""
    chunks = chunk_readings(readings, 1, 1)
    rows = chunks.rows.withColumn("next_at", lead("measured_at").over(chunks.window))
    recovery = {"recovered_at": at_run_end(col("next_at"))}
    runs = find_runs(chunks, rows, col("disconnected"), maxima=recovery)
    return runs.select(*_RUN_COLUMNS, "recovered_at")


def find_stuck_sensor_runs(readings: DataFrame, min_run_length: int = 10) -> DataFrame:
    """Return runs of at least ``min_run_length`` readings that repeat the previous voltage.

    A working sensor jitters. A stuck one passes every rule without measuring anything, so units
    processed during the run were not actually tested. A tester's retries of one measurement match
    on every log field and are deduplicated to one reading.
    """
    first_id = F.min("log_id").alias("log_id")
    measurements = aggregate_duplicates(
        readings, (*LOG_FIELDS, "measured_at"), first_id
    )
    measurements = measurements.select(*READING_KEYS, "voltage", "pass_fail")
    chunks = chunk_readings(materialize_if_large(measurements, "measurements"), 2, 1)
    is_repeat = col("voltage") == lag("voltage").over(chunks.window)
    runs = find_runs(
        chunks,
        chunks.rows.withColumn("repeats", is_repeat),
        col("repeats"),
        sums={"passed_readings": holds(col("pass_fail") == PASS).cast("int")},
        maxima={"frozen_voltage": col("voltage")},
    )
    long_runs = runs.filter(col("readings") >= min_run_length)
    return long_runs.select(*_RUN_COLUMNS, "passed_readings", "frozen_voltage")


def classify_fault_recoveries(
    readings: DataFrame,
    rules: FlagRules = DEFAULT_RULES,
    lookahead_rows: int = 5,
    max_recovery_time: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Return each channel's faults and classify whether it recovered automatically.

    A fault is a run of readings that are disconnected or above the voltage limit. Its ``outcome``
    depends on the next ``lookahead_rows`` readings and is the first that applies:

    - ``relapsed``: one of them is faulty again.
    - ``open``: the series ends before that many readings.
    - ``stopped``: they took longer than ``max_recovery_time``, suggesting manual intervention.
    - ``unsettled``: one of them has a null voltage or a voltage in the suspect band.
    - ``recovered``: the channel resumed normal testing. Only this sets ``auto_recovered``.
    """
    chunks = chunk_readings(readings, 1, lookahead_rows)
    states = chunks.rows.withColumns(
        {
            "faulty": col("disconnected") | holds(above_limit(rules)),
            "healthy": holds(col("voltage") < rules.suspect_voltage),
        }
    )
    lead_offsets = range(1, lookahead_rows + 1)
    lookahead_end = lead("measured_at", lookahead_rows).over(chunks.window)
    outcome = (
        when(
            any_of(lead("faulty", n).over(chunks.window) for n in lead_offsets),
            "relapsed",
        )
        .when(lookahead_end.isNull(), "open")
        .when(lookahead_end > col("measured_at") + max_recovery_time, "stopped")
        .when(
            all_of(lead("healthy", n).over(chunks.window) for n in lead_offsets),
            "recovered",
        )
        .otherwise("unsettled")
    )
    next_at = lead("measured_at").over(chunks.window)
    faults = find_runs(
        chunks,
        states.withColumns({"outcome": outcome, "next_at": next_at}),
        col("faulty"),
        maxima={
            "peak_voltage": col("voltage"),
            "disconnected": col("disconnected"),
            "outcome": at_run_end(col("outcome")),
            "next_at": at_run_end(col("next_at")),
        },
    )
    fault_kind = (
        when(~col("disconnected"), "over_voltage")
        .when(col("peak_voltage") > rules.voltage_limit, "mixed")
        .otherwise("disconnect")
    )
    is_recovered = col("outcome") == "recovered"
    return faults.select(
        *_RUN_COLUMNS,
        fault_kind.alias("fault_kind"),
        "outcome",
        is_recovered.alias("auto_recovered"),
        when(is_recovered, col("next_at")).alias("recovered_at"),
    )


def get_anomaly_context(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES, context_rows: int = 10
) -> DataFrame:
    """Return the readings up to ``context_rows`` rows before and after each true anomaly.

    Nearby anomalies are collected per reading, in the same sorted pass that flags them. Readings
    far from any anomaly are filtered out before the more expensive sliding window.
    """
    chunks = chunk_readings(
        readings, rules.preceding_rows + context_rows, context_rows + 1
    )
    position = col("place")
    is_anomaly = col("is_true_anomaly") == 1
    latest_anomaly = F.max(when(is_anomaly, position)).over(
        chunks.window.rowsBetween(Window.unboundedPreceding, context_rows)
    )
    anomaly = when(is_anomaly, struct("log_id", "place"))
    nearby_anomalies = collect_list(anomaly).over(
        chunks.window.rowsBetween(-context_rows, context_rows)
    )
    context_readings = (
        with_flags(chunks, rules)
        .withColumn("place", row_number().over(chunks.window))
        .withColumn("latest_anomaly", latest_anomaly)
        .filter(position - col("latest_anomaly") <= context_rows)
        .withColumn("around", nearby_anomalies)
    )
    return (
        chunks.own_rows(context_readings)
        .withColumn("anomaly", explode("around"))
        .select(
            col("anomaly.log_id").alias("anomaly_log_id"),
            (position - col("anomaly.place")).alias("rel_position"),
            "log_id",
            "measured_at",
            "wafer_id_unit_id",
            *MEASURES,
            "error_code",
        )
    )


def compute_warning_lead_times(
    readings: DataFrame, rules: FlagRules = DEFAULT_RULES
) -> DataFrame:
    """Match each suspect reading to the next true anomaly in its series and compute the lead time."""
    flagged = (
        flag_readings_with_position(readings, rules)
        .filter((col("is_suspect") == 1) | (col("is_true_anomaly") == 1))
        .select(*READING_KEYS, "is_suspect", (-col("position")).alias("countdown"))
    )
    # In reverse order, the next anomaly is the most recently seen one, so a running max finds it.
    reversed_chunks = SeriesChunks(
        materialize_if_large(flagged, "warnings"), SERIES_KEYS, ["countdown"]
    )
    anomaly = when(col("is_suspect") == 0, struct("countdown", "log_id", "measured_at"))
    matched = reversed_chunks.own_rows(
        reversed_chunks.running_max(reversed_chunks.rows, anomaly=anomaly)
    )
    return matched.filter(col("is_suspect") == 1).select(
        *READING_KEYS,
        col("anomaly.log_id").alias("anomaly_log_id"),
        elapsed(col("measured_at"), col("anomaly.measured_at")).alias("lead_us"),
        (col("countdown") - col("anomaly.countdown")).alias("lead_readings"),
    )
