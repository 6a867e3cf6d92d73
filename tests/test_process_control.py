"""Test sequential and iterative control charts against simple reference implementations."""

import random
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from statistics import mean, stdev

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spikesieve import session
from spikesieve.analysis.baselines import compute_sigma_clipped_limits
from spikesieve.analysis.change_points import segment_by_change_points
from spikesieve.analysis.drift import CusumRecurrence, detect_cusum_alarms
from spikesieve.operators.components import connected_components
from spikesieve.queries import process_control
from spikesieve.schemas import READING_KEYS, SERIES_KEYS
from tests.builders import make_fact, make_facts_df, make_readings_df, make_series
from tests.comparison import assert_same_rows, query_grouped_rows

NON_NOISE_FILTER = "voltage IS NOT NULL AND is_noise = 0"


def get_reading_key(row: dict) -> list:
    return [row[name] for name in READING_KEYS]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.integers(-12, 12) | st.integers(-3, 4) | st.integers(-30, 30), min_size=1
    ),
    st.tuples(st.integers(0, 20), st.integers(0, 20), st.just(3)),
    st.integers(1, 20),
)
def test_chunked_cusum_matches_sequential_from_any_state(values, state, chunk_size):
    (upper_sum, lower_sum, alarm_count), expected = state, []
    for index, value in enumerate(values):
        previous_sum = upper_sum if value > 0 else lower_sum
        upper_sum = max(0, upper_sum + value - 1)
        lower_sum = max(0, lower_sum - value - 1)
        if max(upper_sum, lower_sum) > 20:
            upper_sum = 0
            lower_sum = 0
            alarm_count = alarm_count + 1
            expected.append((index, alarm_count, value > 0, previous_sum))

    cusum = CusumRecurrence(target=0, slack=1, limit=20)
    actual = []
    chunks = np.split(
        np.array(values, float), range(chunk_size, len(values), chunk_size)
    )
    summary = reduce(cusum.combine, map(cusum.summarise, chunks))
    assert cusum.advance(summary, state) == (upper_sum, lower_sum, alarm_count)
    for chunk_index, chunk in enumerate(chunks):
        alarm_indices, outputs, state = cusum.run(chunk, state)
        actual += zip(alarm_indices + chunk_index * chunk_size, *outputs)
    assert (actual, state) == (expected, (upper_sum, lower_sum, alarm_count))


def test_cusum_alarm_reports_exact_sum_for_extreme_values(spark):
    rows = make_series([5.35, 1e9, -9e15, 9.9e37, 5.0])
    assert_same_rows(
        detect_cusum_alarms(make_readings_df(spark, rows)).select(
            "alarm_no", "direction", "sum_mv"
        ),
        [
            (1, "up", 999_999_994_850),
            (2, "down", 9_000_000_000_000_004_750),
            (3, "up", None),
        ],
    )


def test_constant_shift_alarms_at_fixed_interval_across_chunks_and_batches(
    spark, either_layout
):
    rows = make_series([5.3495] * 1000)
    readings_df = make_readings_df(spark, rows)
    with session.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        alarms = (
            detect_cusum_alarms(readings_df)
            .select("log_id", "alarm_no", "sum_mv")
            .toArrow()
        )
    assert_same_rows(
        alarms, [(rows[101 * n - 1]["log_id"], n, 10_100) for n in range(1, 10)]
    )


def reference_trimmed_limits(key: tuple, voltages: list[float]) -> tuple:
    if len(voltages) == 1:
        return (*key, 0, 1, 0, voltages[0], None, None, None)
    retained, iterations = voltages, 0
    while True:
        centre, sigma = mean(retained), stdev(retained)
        inliers = [value for value in retained if abs(value - centre) <= 3 * sigma]
        if len(inliers) == len(retained):
            counts = len(retained), len(voltages) - len(retained)
            return (
                *key,
                iterations,
                *counts,
                centre,
                sigma,
                centre - 3 * sigma,
                centre + 3 * sigma,
            )
        retained, iterations = inliers, iterations + 1


@pytest.mark.parametrize("end_values", [1, 2, 1000])
def test_sigma_clipping_is_independent_of_retained_tail_size(spark, end_values):
    rng = random.Random(5)
    channels = {
        "spread": [rng.gauss(5, 0.1) for _ in range(300)] + [6.0, 9.0, 9.5],
        "frozen": [4.999] * 30 + [9.0],
        "overloaded": [4.9, 5.1] * 15 + [9.9e37],
        "single": [5.1],
    }
    expected = [
        reference_trimmed_limits(("M1", name), values)
        for name, values in channels.items()
    ]
    for centre in (0.3, 4.9, 5.0, 5.3, 7.7):
        low = round(centre - 0.3, 1)
        high = round(centre + 0.3, 1)
        channels[f"on the limit {centre}"] = [centre] * 17 + [low, high]
        expected.append(
            ("M1", f"on the limit {centre}", 0, 19, 0, centre, 0.1, low, high)
        )
    rows = [
        row
        for name, values in channels.items()
        for row in make_series(values, channel_id=name)
    ]
    assert_same_rows(
        compute_sigma_clipped_limits(
            make_readings_df(spark, rows), end_values=end_values
        ),
        expected,
    )


def split(rows: list[dict], depth: int) -> list[list[dict]]:
    row_count = len(rows)
    prefix_sums = [0, *accumulate(Fraction(row["avg_voltage"]) for row in rows)]
    best_gain, split_index = Fraction(1, 4), None
    for k in range(5, row_count - 4):
        split_score = prefix_sums[k] ** 2 / k + (
            prefix_sums[-1] - prefix_sums[k]
        ) ** 2 / (row_count - k)
        if (
            gain := round(split_score - prefix_sums[-1] ** 2 / row_count, 6)
        ) > best_gain:
            best_gain, split_index = gain, k
    if depth == 0 or split_index is None:
        return [rows]
    return split(rows[:split_index], depth - 1) + split(rows[split_index:], depth - 1)


def describe_segments(key: tuple, segments: list[list[dict]]) -> list[tuple]:
    summaries = []
    for segment_no, rows in enumerate(segments, 1):
        time_range = rows[0]["window_timestamp"], rows[-1]["window_timestamp"]
        mean_voltage = float(mean(row["avg_voltage"] for row in rows))
        summaries.append((*key, segment_no, *time_range, len(rows), mean_voltage))
    return summaries


def test_change_points_match_reference(spark, data_dir):
    query = """SELECT * FROM fct_machine_metrics WHERE avg_voltage IS NOT NULL
        ORDER BY window_timestamp, metric_pk"""
    channels = query_grouped_rows(query, data_dir, *SERIES_KEYS)
    expected = [
        row
        for key, rows in channels.items()
        for row in describe_segments(key, split(rows, 8))
    ]
    assert len(expected) > len(channels)
    assert_same_rows(process_control.voltage_change_points(spark, data_dir), expected)


@pytest.mark.parametrize("depth", [1, 2])
def test_change_points_break_ties_by_earliest_split_and_respect_max_depth(
    spark, monkeypatch, depth
):
    monkeypatch.setattr("spikesieve.analysis.change_points._BLOCK_ROWS", 4)
    rows = [make_fact(n, avg_voltage=5.0 + n // 5 % 2) for n in range(25)]
    segments_df = segment_by_change_points(make_facts_df(spark, rows), max_depth=depth)
    assert_same_rows(segments_df, describe_segments(("M1", "C1"), split(rows, depth)))


def test_connected_components_of_long_chains_and_star_graph(spark):
    nodes = random.Random(2).sample(range(10_000), 600)
    chains = (nodes[:200], nodes[200:400])
    star_nodes = nodes[400:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(max(star_nodes), node) for node in star_nodes]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")),
        [
            (node, min(component))
            for component in (*chains, star_nodes)
            for node in component
            if node != min(component)
        ],
    )
