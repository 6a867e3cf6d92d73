"""EWMA and CUSUM charts, which detect small sustained shifts that no single reading reveals."""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import BooleanType, DoubleType, LongType

from spikesieve.functions.measures import to_thousandths
from spikesieve.operators.jumps import find_path_ends, trace_path
from spikesieve.operators.recurrence import Recurrence, run_recurrence
from spikesieve.operators.scoring import chunk_readings, with_flags
from spikesieve.rules import NOMINAL_VOLTAGE, DEFAULT_RULES, FlagRules
from spikesieve.schemas import READING_KEYS, build_schema


def smooth_voltages(
    readings: DataFrame,
    rules: FlagRules = DEFAULT_RULES,
    weight: float = 0.1,
    tolerance: float = 0.5,
) -> DataFrame:
    """Compute each channel's exponentially weighted moving average (EWMA), excluding noise.

    A reading is ``drifting`` while the EWMA is more than ``tolerance`` from the nominal voltage.
    """
    smoothed = _run_chart_recurrence(
        readings, rules, col("voltage"), EwmaRecurrence(weight, NOMINAL_VOLTAGE)
    )
    band = NOMINAL_VOLTAGE - tolerance, NOMINAL_VOLTAGE + tolerance
    return smoothed.select(
        *READING_KEYS,
        "smoothed",
        (~F.round("smoothed", 6).between(*band)).alias("drifting"),
    )


def detect_cusum_alarms(
    readings: DataFrame,
    rules: FlagRules = DEFAULT_RULES,
    slack_mv: int = 250,
    limit_mv: int = 10_000,
) -> DataFrame:
    """Return the alarms of a two-sided cumulative sum (CUSUM) chart, excluding noise.

    Deviations from the nominal voltage in excess of ``slack_mv`` are accumulated, and a sum above
    ``limit_mv`` raises an alarm and resets the chart. ``sum_mv`` is null if it overflows 64 bits,
    e.g. after an instrument's overload code of 9.9e37 volts; the alarm is still reported.
    """
    chart = CusumRecurrence(round(NOMINAL_VOLTAGE * 1000), slack_mv, limit_mv)
    voltage = col("voltage")
    excess = F.abs(voltage.try_cast("decimal(24,3)") * 1000 - chart.target) - slack_mv
    return _run_chart_recurrence(
        readings, rules, to_thousandths(voltage), chart, "voltage"
    ).select(
        *READING_KEYS,
        "alarm_no",
        when(col("upwards"), "up").otherwise("down").alias("direction"),
        (col("sum_before") + excess).try_cast("long").alias("sum_mv"),
    )


def _run_chart_recurrence(
    readings: DataFrame,
    rules: FlagRules,
    value: Column,
    chart: Recurrence,
    *passthrough_cols: str,
) -> DataFrame:
    chunks = chunk_readings(readings, rules.preceding_rows, 1)
    non_noise_value = when(col("is_noise") == 0, value)
    return run_recurrence(
        chunks, with_flags(chunks, rules), non_noise_value, chart, passthrough_cols
    )


class EwmaRecurrence(Recurrence):
    """EWMA recurrence. A segment is summarised as a (decay, offset) applied to the prior mean."""

    output_schema = build_schema(smoothed=DoubleType())

    def __init__(self, weight: float, start: float) -> None:
        self.weight = weight
        self.initial_state = start

    def run(
        self, values: np.ndarray, state: float
    ) -> tuple[np.ndarray, list[np.ndarray], float]:
        weighted = pd.Series(np.append(state, values)).ewm(
            alpha=self.weight, adjust=False
        )
        means = weighted.mean().to_numpy()
        return np.arange(len(values)), [means[1:]], means[-1]

    def summarise(self, values: np.ndarray) -> tuple[float, float]:
        decays = (1 - self.weight) ** np.arange(len(values), -1, -1)
        return decays[0], self.weight * np.sum(decays[1:] * values)

    def combine(self, first: tuple, second: tuple) -> tuple[float, float]:
        return first[0] * second[0], self.advance(second, first[1])

    def advance(self, summary: tuple[float, float], state: float) -> float:
        decay, offset = summary
        return decay * state + offset


class _CusumSegment(NamedTuple):
    """Summary of how a segment of values changes the state of a CUSUM chart.

    The incoming state only determines the position of the first alarm; after that reset, the
    segment is independent of it. The alarm fires where it would from a zero state, or earlier where
    a running total reaches a new maximum, which happens at most ``limit`` times per side.

    Attributes:
        records: The running maxima of both sides' totals, at each position where either increases.
        endings: The final state if the first alarm fires at that position. The last row applies if
            it fires at none of them.
        totals: The sum of all increments for each side.
    """

    records: np.ndarray
    endings: np.ndarray
    totals: np.ndarray


class CusumRecurrence(Recurrence):
    """Two-sided CUSUM that resets after each alarm. The state is (high sum, low sum, alarm count)."""

    initial_state = (0, 0, 0)
    output_schema = build_schema(
        alarm_no=LongType(), upwards=BooleanType(), sum_before=LongType()
    )

    def __init__(self, target: int, slack: int, limit: int) -> None:
        self.target = target
        self.slack = slack
        self.limit = limit

    def run(
        self, values: np.ndarray, state: tuple
    ) -> tuple[np.ndarray, list[np.ndarray], tuple]:
        *sums, alarm_count = state
        # Treat the incoming sums as the first increment after a reset.
        totals = np.vstack([np.negative(sums), self._totals(values)])
        resets = trace_path(0, self._next_alarms(totals))
        alarms = resets[1:]
        minima = np.minimum.reduceat(totals, resets)
        is_upward = totals[alarms, 0] - minima[:-1, 0] > self.limit
        sum_before = np.where(is_upward, *(totals[alarms - 1] - minima[:-1]).T)
        outputs = [alarm_count + np.arange(1, len(resets)), is_upward, sum_before]
        return (
            alarms - 2,
            outputs,
            (*(totals[-1] - minima[-1]), alarm_count + len(alarms)),
        )

    def summarise(self, values: np.ndarray) -> _CusumSegment:
        totals = self._totals(values)
        next_alarms = self._next_alarms(totals)
        last_resets, later_alarm_counts = find_path_ends(next_alarms)
        suffix_minima = np.minimum.accumulate(totals[::-1])[::-1]
        end_states = np.column_stack(
            [totals[-1] - suffix_minima[last_resets], later_alarm_counts]
        )
        before_first_alarm = slice(1, next_alarms[0])
        end_states = np.vstack(
            [end_states[before_first_alarm] + (0, 0, 1), end_states[0]]
        )
        return _build_cusum_segment(totals[before_first_alarm], end_states, totals[-1])

    def combine(self, first: _CusumSegment, second: _CusumSegment) -> _CusumSegment:
        *sums, alarm_count = first.endings[-1]
        cutoff = 0 if alarm_count else self._first_alarms(second, np.array([sums]))[0]
        end_states = self._advance_all(second, first.endings)
        return _build_cusum_segment(
            np.vstack([first.records, first.totals + second.records[:cutoff]]),
            np.vstack([end_states[:-1], second.endings[:cutoff], end_states[-1]]),
            first.totals + second.totals,
        )

    def advance(self, summary: tuple, state: tuple) -> tuple:
        return tuple(
            self._advance_all(_CusumSegment(*summary), np.array([state]))[0].tolist()
        )

    def _advance_all(self, segment: _CusumSegment, states: np.ndarray) -> np.ndarray:
        end_states = segment.endings[self._first_alarms(segment, states)]
        no_alarm_sums = np.maximum(end_states[:, :2], segment.totals + states[:, :2])
        sums = np.where(end_states[:, 2:] == 0, no_alarm_sums, end_states[:, :2])
        return np.column_stack([sums, states[:, 2] + end_states[:, 2]])

    def _first_alarms(self, segment: _CusumSegment, states: np.ndarray) -> np.ndarray:
        headroom = self.limit - states
        indices_by_side = (
            np.searchsorted(segment.records[:, n], headroom[:, n], "right")
            for n in (0, 1)
        )
        return np.minimum(*indices_by_side)

    def _totals(self, values: np.ndarray) -> np.ndarray:
        """Return running totals, starting at 0, of the increments to the high and low sums.

        Increments that exceed the limit on their own are equivalent, so they are capped just above it.
        """
        max_offset = self.limit + self.slack + 1
        offsets = np.clip(values - self.target, -max_offset, max_offset).astype(
            np.int64
        )
        increments = np.column_stack([offsets, -offsets]) - self.slack
        return np.vstack([(0, 0), increments.cumsum(axis=0)])

    def _next_alarms(self, totals: np.ndarray) -> np.ndarray:
        """For a reset at each position, find the next alarm, or ``len(totals)`` if there is none."""
        exceedances = np.minimum(
            *(_find_first_exceedance(side, self.limit) for side in totals.T)
        )
        return np.minimum.accumulate(exceedances[::-1])[::-1]


def _build_cusum_segment(
    pre_alarm_totals: np.ndarray, end_states: np.ndarray, totals: np.ndarray
) -> _CusumSegment:
    """Build a segment summary from the pre-alarm positions where a total reaches a new maximum."""
    running_maxima = np.maximum.accumulate(np.maximum(pre_alarm_totals, 0))
    is_new_max = np.diff(running_maxima, axis=0, prepend=0).any(axis=1)
    return _CusumSegment(
        running_maxima[is_new_max], end_states[np.append(is_new_max, True)], totals
    )


def _find_first_exceedance(totals: np.ndarray, limit: int) -> np.ndarray:
    """For each total, find the index of the first later one that exceeds it by more than ``limit``.

    Uses vectorised binary lifting over a sparse table of range maxima: spans of decreasing length
    are skipped as long as their maximum does not exceed the threshold.
    """
    maxima = [np.append(totals, np.iinfo(np.int64).max)]
    while (span := 1 << (len(maxima) - 1)) <= len(totals):
        next_level = maxima[-1].copy()
        np.maximum(next_level[:-span], maxima[-1][span:], out=next_level[:-span])
        maxima.append(next_level)
    positions = np.arange(len(totals))
    thresholds = totals + limit
    for level in reversed(range(len(maxima))):
        positions += (maxima[level][positions] <= thresholds) * (1 << level)
    return positions
