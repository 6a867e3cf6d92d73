"""Tests that compare machine stop replay with a sequential scan of the triggers."""

from datetime import timedelta
from functools import reduce

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spikesieve.analysis.line_stops import (
    StopRecurrence,
    replay_stops,
    compute_stop_costs,
)
from spikesieve.operators.scoring import flag_readings
from spikesieve.queries.production import line_stop_replay
from spikesieve.rules import CostModel
from tests.builders import at, make_log, make_readings_df
from tests.comparison import assert_same_rows


def test_trigger_at_stop_end_starts_new_stop(spark):
    labels = {
        0: "noise",
        59.999999: "true_fail",
        60: "true_fail",
        119: "noise",
        120: None,
    }
    rows = [
        make_log(n, voltage=9.0, channel_id=str(n), anomaly_type=label)
        for n, label in labels.items()
    ]
    flagged_df = flag_readings(
        make_readings_df(spark, [*rows, make_log(500, voltage=8.0)])
    )
    stops_df = replay_stops(flagged_df, timedelta(minutes=1))
    assert_same_rows(
        stops_df.select("stopped_at", "triggers", "is_false_stop"),
        [(at(0), 2, True), (at(60), 2, False), (at(120), 1, None)],
    )
    costs_df = compute_stop_costs(stops_df, CostModel(stop_cost=70.0))
    assert_same_rows(
        costs_df, [("static_limit", 3, 1, 70.0), ("flag_rules", 0, 0, 0.0)]
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(10, 90), min_size=1), st.integers(0, 17), st.integers(1, 9))
def test_chunked_recurrence_matches_sequential_scan(times, busy_until, chunk_size):
    recurrence = StopRecurrence(length=7)
    times = np.sort(times)
    chunks = np.split(times, range(chunk_size, len(times), chunk_size))
    summary = reduce(recurrence.combine, map(recurrence.summarise, chunks))
    expected = reduce(
        lambda end, time: end if time < end else time + 7, times, busy_until
    )
    assert recurrence.advance(summary, busy_until) == expected
    assert (
        reduce(lambda state, chunk: recurrence.run(chunk, state)[2], chunks, busy_until)
        == expected
    )
