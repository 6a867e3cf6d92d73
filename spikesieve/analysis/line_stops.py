"""Simulate machine stops under the static limit and flag rule policies."""

from datetime import timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, LongType

from spikesieve.functions.flags import above_limit
from spikesieve.functions.times import MICROSECOND, time_bucket
from spikesieve.operators.chunks import SeriesChunks
from spikesieve.operators.jumps import find_path_ends, trace_path
from spikesieve.operators.recurrence import Recurrence, run_recurrence
from spikesieve.rules import (
    DEFAULT_COSTS,
    DEFAULT_RULES,
    TRUE_FAIL,
    CostModel,
    FlagRules,
)
from spikesieve.schemas import READING_KEYS, build_schema
from spikesieve.scratch import materialize_if_large

STATIC_LIMIT, FLAG_RULES = POLICIES = ("static_limit", "flag_rules")
STOP_LENGTH = timedelta(minutes=5)


def replay_stops(
    flagged: DataFrame,
    length: timedelta = STOP_LENGTH,
    rules: FlagRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each machine's simulated stops per policy, with the reading that started each stop.

    ``static_limit`` triggers on any voltage above the limit; ``flag_rules`` triggers only on true
    anomalies. A trigger during a stop counts towards that stop but does not extend it.
    ``is_false_stop`` is true if the first trigger has a label other than ``true_fail``, and null
    if it is unlabelled.
    """
    if length <= timedelta(0):
        raise ValueError("a stop must have a positive length")
    policies = array(
        when(above_limit(rules), STATIC_LIMIT),
        when(col("is_true_anomaly") == 1, FLAG_RULES),
    )
    triggers = flagged.filter(above_limit(rules)).select(
        explode(array_compact(policies)).alias("policy"),
        *READING_KEYS,
        (col("anomaly_type") != TRUE_FAIL).alias("is_false_stop"),
    )
    partition_keys = ("policy", "machine_id")
    chunks = SeriesChunks(
        materialize_if_large(triggers, "triggers"),
        partition_keys,
        ("measured_at", "log_id"),
    )
    time_us = time_bucket(col("measured_at"), MICROSECOND)
    recurrence = StopRecurrence(length // MICROSECOND)
    assigned_triggers = run_recurrence(
        chunks, chunks.rows, time_us, recurrence, ("channel_id", "is_false_stop")
    )

    trigger = struct("log_id", "channel_id", "measured_at", "is_false_stop")
    return (
        assigned_triggers.groupBy(*partition_keys, "stopped_until")
        .agg(
            F.max(when(col("starts"), trigger)).alias("start"),
            count("*").alias("triggers"),
        )
        .select(
            "policy",
            "start.log_id",
            "machine_id",
            "start.channel_id",
            col("start.measured_at").alias("stopped_at"),
            "triggers",
            "start.is_false_stop",
        )
    )


def compute_stop_costs(stops: DataFrame, costs: CostModel = DEFAULT_COSTS) -> DataFrame:
    """Compute the stop count, false stop count and false stop cost per policy."""
    policies = stops.sparkSession.range(1).select(
        explode(lit(list(POLICIES))).alias("policy")
    )
    false_stops = count_if("is_false_stop")
    return (
        stops.unionByName(policies, allowMissingColumns=True)
        .groupBy("policy")
        .agg(
            count("triggers").alias("stops"),
            false_stops.alias("false_stops"),
            (false_stops * costs.stop_cost).alias("false_stop_cost"),
        )
    )


class _StopSegment(NamedTuple):
    """Candidate start times of a segment's first stop, and the resulting end times of its last.

    A stop carried over from an earlier segment ends within one stop length of this segment's
    start, which bounds the number of candidates.
    """

    times: np.ndarray
    last_ends: np.ndarray


class StopRecurrence(Recurrence):
    """Assign sorted trigger times to fixed-length stops. State is the latest stop's end time."""

    initial_state = 0
    output_schema = build_schema(stopped_until=LongType(), starts=BooleanType())

    def __init__(self, length: int) -> None:
        self.length = length

    def run(
        self, values: np.ndarray, state: int
    ) -> tuple[np.ndarray, list[np.ndarray], int]:
        is_start = np.zeros(len(values), bool)
        is_start[
            trace_path(np.searchsorted(values, state), self._next_starts(values))
        ] = True
        end_times = np.maximum.accumulate(
            np.where(is_start, values + self.length, state)
        )
        return np.arange(len(values)), [end_times, is_start], end_times[-1]

    def summarise(self, values: np.ndarray) -> _StopSegment:
        last_start_indices, _ = find_path_ends(self._next_starts(values))
        return self._openings(values, values[last_start_indices] + self.length)

    def combine(self, first: _StopSegment, second: _StopSegment) -> _StopSegment:
        last_ends = np.append(self.advance(second, first.last_ends), second.last_ends)
        return self._openings(np.append(first.times, second.times), last_ends)

    def advance(self, summary: tuple, state: int | np.ndarray) -> int | np.ndarray:
        times, last_ends = summary
        return np.maximum(state, np.append(last_ends, 0)[np.searchsorted(times, state)])

    def _next_starts(self, times: np.ndarray) -> np.ndarray:
        return np.searchsorted(times, times + self.length)

    def _openings(self, times: np.ndarray, last_ends: np.ndarray) -> _StopSegment:
        candidate_times = times[: np.searchsorted(times, times[0] + self.length) + 1]
        unique_times, indices = np.unique(candidate_times, return_index=True)
        return _StopSegment(unique_times, last_ends[indices])
