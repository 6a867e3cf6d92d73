"""Tests for cleaning, scoring and flagging on series small enough to verify by hand."""

from collections import defaultdict
from datetime import datetime
from math import inf, nan, sqrt

import pytest

from spikesieve.operators.cleaning import get_rejected_logs
from spikesieve.operators.scoring import flag_readings, score_readings
from spikesieve.rules import CostModel, FlagRules
from spikesieve.schemas import FLAGS
from tests.builders import make_log, make_logs_df, make_readings_df, make_series

BASELINE_VOLTAGES = [5.0] * 10

# Each case holds the input voltages and the expected flags, keyed by zero-based position.
FLAG_CASES = {
    "lone spike": (BASELINE_VOLTAGES + [9, 5], {10: "is_noise"}),
    "only the onset of a burst": (
        BASELINE_VOLTAGES + [9, 9, 5],
        {10: "is_true_anomaly"},
    ),
    "no next reading": (BASELINE_VOLTAGES + [9], {}),
    "next is disconnected": (BASELINE_VOLTAGES + [9, -99], {}),
    "a null shortens the frame": (BASELINE_VOLTAGES[1:] + [-99, 9, 9], {}),
    "too few readings before": (BASELINE_VOLTAGES[1:] + [9, 5], {}),
    "neighbour exactly at its limit": (
        BASELINE_VOLTAGES + [9, 7],
        {10: "is_true_anomaly"},
    ),
    "voltage exactly at the limit": (BASELINE_VOLTAGES + [8, 5], {}),
    "dip": (BASELINE_VOLTAGES + [1, 5], {}),
    "one high neighbour is enough": ([7.0] * 10 + [9], {10: "is_true_anomaly"}),
    "restless frame": ([4.0, 6.0] * 5 + [9, 5], {}),
}


def flags_by_machine(flagged_df) -> dict:
    result = defaultdict(dict)
    for row in flagged_df.collect():
        result[row.machine_id] |= {
            row.measured_at.second: flag for flag in FLAGS if row[flag]
        }
    return result


def test_spike_rules(spark, either_layout):
    rows = [
        row
        for case, (voltages, _) in FLAG_CASES.items()
        for row in make_series(voltages, machine_id=case)
    ]
    actual = flags_by_machine(flag_readings(make_readings_df(spark, rows)))
    assert actual == {case: flags for case, (_, flags) in FLAG_CASES.items()}


def test_suspect_bounds(spark):
    cases = {
        (6.5, 55.1, 301): 1,
        (8.0, 55.1, 301): 1,
        (6.49, 55.1, 301): 0,
        (8.01, 55.1, 301): 0,
        (7.0, 55.0, 301): 0,
        (7.0, 55.1, 300): 0,
        (7.0, None, 301): 0,
        (-99.0, 60.0, 400): 0,
    }
    rows = [make_log(voltage=v, temperature=t, test_duration_ms=d) for v, t, d in cases]
    flagged_rows = (
        flag_readings(make_readings_df(spark, rows)).orderBy("log_id").collect()
    )
    assert [row.is_suspect for row in flagged_rows] == list(cases.values())


def test_flag_rules_are_configurable(spark):
    rules = FlagRules(
        preceding_rows=4, sigma=1.5, voltage_limit=6.0, neighbour_limit=5.5
    )
    readings_df = make_readings_df(
        spark, make_series([5, 5, 5, 5, 6.2, 5, 5, 5, 5, 6.2, 5.6])
    )
    actual = flags_by_machine(flag_readings(readings_df, rules))
    assert actual == {"M1": {4: "is_noise", 9: "is_true_anomaly"}}


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (FlagRules, {"preceding_rows": 0}),
        (FlagRules, {"sigma": -1}),
        (FlagRules, {"version": "v" * 21}),
        (CostModel, {"stop_rate": 2}),
        (CostModel, {"stop_cost": -1}),
    ],
)
def test_rejects_invalid_parameters(kind, values):
    with pytest.raises(ValueError, match=next(iter(values))):
        kind(**values)


def test_scores_for_degenerate_window_frames(spark):
    readings_df = make_readings_df(
        spark, make_series([None] + [4.999] * 11 + [-99] + [4.999] * 10 + [9])
    )
    rows = score_readings(readings_df).orderBy("log_id").collect()
    stats = [(row.rolling_std, row.z_score) for row in rows]

    assert rows[0].rolling_avg is None
    assert stats[:3] == [(0.001, None), (0.001, 0), (0, 0)]
    assert stats[12] == (0, 0)
    assert (rows[11].next_volt, rows[13].prev_volt) == (None, None)
    assert rows[-1].z_score == pytest.approx(10 / sqrt(11))


def test_timestamp_parsing_is_strict(spark):
    valid = {
        "2026-03-29 02:30:00": datetime(2026, 3, 29, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "1969-12-31 23:59:59.000001": datetime(1969, 12, 31, 23, 59, 59, 1),
    }
    suffixes = [" ", "\n", "Z", "+01:00", ".", ".1234567"]
    invalid = ["2026-03-29 02:30:00" + suffix for suffix in suffixes]
    invalid += ["", "2026-3-29 02:30:00", "2026-03-29 02:30", "2026-02-29 02:30:00"]
    invalid += ["2026-03-29 24:00:00", "2026-03-29 02:30:60", "0000-01-01 00:00:00"]
    rows = [make_log(timestamp_text=text) for text in [*valid, *invalid]]

    readings = make_readings_df(spark, rows).toArrow().to_pylist()
    assert {row["timestamp_text"]: row["measured_at"] for row in readings} == valid
    rejected_df = get_rejected_logs(make_logs_df(spark, rows)).select(
        "timestamp_text", "reason"
    )
    assert dict(rejected_df.collect()) == dict.fromkeys(invalid, "bad_timestamp")


def test_disconnects_and_non_finite_measures_become_null(spark):
    rows = make_series([-99.0, nan, inf, -inf, None, -98.999], test_duration_ms=-99)
    cleaned_rows = make_readings_df(spark, rows).orderBy("log_id").collect()

    assert [row.voltage for row in cleaned_rows] == [None] * 5 + [-98.999]
    assert [row.disconnected for row in cleaned_rows] == [True] + [False] * 5
    assert {row.test_duration_ms for row in cleaned_rows} == {-99}
