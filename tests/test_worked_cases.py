"""Test the boundary conditions of each report against small, hand-computed examples."""

from math import inf, nan, sqrt

from spikesieve.analysis import (
    control_charts,
    evaluation,
    events,
    evidence,
    inspection,
    production,
)
from spikesieve.learning.limits import tune_voltage_limits
from spikesieve.operators.lines import find_resent_files
from spikesieve.operators.scoring import flag_readings
from tests.builders import (
    at,
    make_fact,
    make_facts_df,
    make_log,
    make_logs_df,
    make_readings_df,
    make_series,
    make_suspect_log,
)
from tests.comparison import assert_same_rows

BASELINE_VOLTAGES = [5.0] * 10


def make_spike_frames(seconds: float, then: float = 5.0, **overrides) -> list[dict]:
    """Build a baseline window, a 9 V spike at `seconds` (noise unless `then` is high) and a reading of `then`."""
    return make_series([*BASELINE_VOLTAGES, 9.0, then], seconds - 10, **overrides)


def test_episode_requires_two_high_readings_with_one_above_limit(spark):
    voltages = [
        *BASELINE_VOLTAGES,
        9.0,
        7.0,
        6.999,
        8.0,
        8.0,
        5.0,
        9.0,
        None,
        9.0,
        5.0,
        7.0,
    ]
    rows = [
        *make_series(voltages),
        make_log(90_000, voltage=8.001, temperature=70.0, lot_id="L2"),
    ]
    result_df = events.find_high_voltage_episodes(make_readings_df(spark, rows))
    assert_same_rows(
        result_df.drop("first_log_id", "machine_id", "channel_id"),
        [(at(10), at(11), 2, 9.0, 45.0, 1), (at(20), at(90_000), 2, 8.001, 70.0, 0)],
    )


def test_outage_is_triggered_by_any_sentinel_but_not_by_null(spark):
    cases = [
        {"voltage": -99.0},
        {"temperature": -99.0},
        {"voltage": None},
        {"voltage": -99.1},
    ]
    rows = [
        *(make_log(n, **overrides) for n, overrides in enumerate(cases)),
        make_log(4, current_amps=-99.0),
    ]
    result_df = events.find_sensor_outages(make_readings_df(spark, rows))
    assert_same_rows(
        result_df.select("started_at", "ended_at", "readings", "recovered_at"),
        [(at(0), at(1), 2, at(2)), (at(4), at(4), 1, None)],
    )


def test_stuck_sensor_requires_ten_repeated_values_excluding_retries(spark):
    rows = make_series([4.0] + [5.0] * 11 + [6.0] * 10) + [
        make_log(3),
        make_log(20, voltage=6.0),
    ]
    rows += [make_log(0, channel_id="retried") for _ in range(11)]
    result_df = events.find_stuck_sensor_runs(make_readings_df(spark, rows))
    assert_same_rows(
        result_df.drop("first_log_id"), [("M1", "C1", at(2), at(11), 10, 10, 5.0)]
    )


def test_recovery_is_classified_from_five_readings_after_fault(spark):
    rows = make_series([9.0, *BASELINE_VOLTAGES[:5], 9.0], step=6, channel_id="quick")
    rows += make_series([-99.0, *BASELINE_VOLTAGES[:5]], step=6.001, channel_id="slow")
    rows += make_series([9.0, -99.0, *BASELINE_VOLTAGES[:4], 6.5], channel_id="raised")
    rows += make_series(
        [9.0, *BASELINE_VOLTAGES[:4], 9.0, *BASELINE_VOLTAGES[:4]], channel_id="again"
    )
    result_df = events.classify_fault_recoveries(make_readings_df(spark, rows))
    assert_same_rows(
        result_df.select("channel_id", "fault_kind", "outcome", "recovered_at"),
        [
            ("quick", "over_voltage", "recovered", at(6)),
            ("quick", "over_voltage", "open", None),
            ("slow", "disconnect", "stopped", None),
            ("raised", "mixed", "unsettled", None),
            ("again", "over_voltage", "relapsed", None),
            ("again", "over_voltage", "open", None),
        ],
    )


def test_anomaly_context_extends_ten_rows_or_to_series_end(spark):
    rows = [make_log(-11), *make_spike_frames(0, then=7.0), make_log(2, voltage=None)]
    result_df = events.get_anomaly_context(make_readings_df(spark, rows))
    assert_same_rows(
        result_df.select("anomaly_log_id", "rel_position", "measured_at"),
        [(rows[11]["log_id"], offset, at(offset)) for offset in range(-10, 3)],
    )


def test_lead_time_matches_suspect_to_next_anomaly_without_time_limit(spark):
    rows = [
        make_suspect_log(0),
        *make_spike_frames(90_000, then=7.0),
        make_suspect_log(90_002),
    ]
    tied_rows = [
        make_suspect_log(0, channel_id="tied"),
        *make_series([*BASELINE_VOLTAGES, 9.0, 9.0], step=0, channel_id="tied"),
    ]
    result_df = events.compute_warning_lead_times(
        make_readings_df(spark, rows + tied_rows)
    )
    assert_same_rows(
        result_df.select("anomaly_log_id", "lead_us", "lead_readings"),
        [
            (rows[11]["log_id"], 90_000_000_000, 11),
            (None, None, None),
            (tied_rows[11]["log_id"], 0, 11),
        ],
    )


def test_recurring_suspects_use_inclusive_ten_minute_lookback(spark):
    rows = [
        make_suspect_log(0, wafer_id_unit_id="U0"),
        make_suspect_log(1, wafer_id_unit_id=None),
        make_suspect_log(600),
    ]
    rows += [
        make_suspect_log(601.000001),
        make_suspect_log(600, channel_id="C2"),
        *(make_suspect_log(5000) for _ in range(3)),
    ]
    result_df = evidence.find_recurring_suspects(make_readings_df(spark, rows))
    assert_same_rows(
        result_df.select("measured_at", "recent_suspects", "recent_units"),
        [(at(600), 3, 2), *[(at(5000), 3, 1)] * 3],
    )


def test_simultaneous_noise_uses_inclusive_50_ms_window_and_is_not_transitive(spark):
    spike_times = {"A": 0, "B": 0.05, "C": 0.1, "D": 0.150001}
    rows = [
        row
        for name, seconds in spike_times.items()
        for row in make_spike_frames(seconds, channel_id=name)
    ]
    rows += make_spike_frames(0, machine_id="M2", channel_id="E")
    result_df = evidence.count_simultaneous_noise(
        flag_readings(make_readings_df(spark, rows))
    )
    assert_same_rows(
        result_df.select("channel_id", "other_channels", "machine_wide"),
        [
            ("A", 1, True),
            ("B", 2, True),
            ("C", 1, True),
            ("D", 0, False),
            ("E", 0, False),
        ],
    )


def test_corroboration_requires_all_ratios_above_threshold_and_high_neighbour(spark):
    elevated = {
        "voltage": 9.0,
        "current_amps": 1.8,
        "temperature": 90.0,
        "test_duration_ms": 300,
    }
    rows = [
        *make_series(BASELINE_VOLTAGES),
        make_log(10, **elevated),
        make_log(11, **elevated | {"current_amps": 1.5}),
    ]
    rows += [
        make_log(12, **elevated | {"current_amps": None}),
        make_log(13),
        make_log(14, **elevated),
    ]
    result_df = evidence.corroborate_high_voltages(make_readings_df(spark, rows))
    assert_same_rows(
        result_df.drop("log_id", "machine_id", "channel_id"),
        [
            (1.5, 2.0, 2.0, True, 1),
            *((ratio, 2.0, 2.0, False, 0) for ratio in (1.25, None, 1.5)),
        ],
    )


def test_reports_each_cause_of_unflagged_high_voltage(spark):
    channels = {
        "unknown_neighbour": [*BASELINE_VOLTAGES, 9.0],
        "masked": [*BASELINE_VOLTAGES, 9.0, 5.0, 9.0, 5.0],
        "short_frame": [*BASELINE_VOLTAGES[1:], 9.0, 5.0],
        "restless_frame": [*[4.0, 6.0] * 5, 8.001, 8.0],
    }
    rows = [
        row
        for name, values in channels.items()
        for row in make_series(values, channel_id=name)
    ]
    result_df = evaluation.find_unflagged_high_voltages(
        make_readings_df(spark, rows)
    ).select("channel_id", "cause")
    assert_same_rows(result_df, [(name, name) for name in channels])


def test_control_chart_flags_nine_point_run_and_resets_on_centre_line(spark):
    voltages = [5.1] * 9 + [5.0, None, 5.1, 4.0]
    rows = [
        make_fact(minute, avg_voltage=voltage)
        for minute, voltage in enumerate(voltages)
    ]
    result_df = control_charts.compute_control_charts(
        make_facts_df(spark, [*rows, make_fact(channel_id="C2")])
    )
    lower_limit = 5 - 3 * (1.3 / 11) / 1.128
    expected = [
        (5.0, lower_limit, False, run_length, run_length == 9)
        for run_length in (*range(1, 10), 0, 1)
    ]
    assert_same_rows(
        result_df.select(
            "centre", "lower_limit", "beyond_limits", "side_run", "long_run"
        ),
        [*expected, (5.0, lower_limit, True, 1, False), (5.0, None, False, 0, False)],
    )


def test_verdicts_and_yield_ignore_only_failures_caused_by_noise(spark):
    noisy_rows = make_spike_frames(0, wafer_id_unit_id="noisy")
    noisy_rows[10]["pass_fail"] = "FAIL"
    rows = noisy_rows + make_spike_frames(100, then=7.0, wafer_id_unit_id="faulty")
    rows += [make_suspect_log(200, wafer_id_unit_id="strained", pass_fail="ERROR")]
    rows += [
        make_log(201, wafer_id_unit_id=unit, pass_fail="FAIL")
        for unit in ("failed", None)
    ]
    rows += [make_log(202, wafer_id_unit_id="failed", machine_id="M2", lot_id=None)]
    flagged_df = flag_readings(make_readings_df(spark, rows))
    assert_same_rows(
        production.compute_unit_verdicts(flagged_df).drop("first_at", "last_at"),
        [
            ("noisy", 12, 1, True, "pass"),
            ("faulty", 12, 1, False, "reject"),
            ("strained", 1, 1, False, "review"),
            ("failed", 2, 2, True, "review"),
        ],
    )
    expected_yields = [("L1", 4, 2, 3, 0.5, 0.75), (None, 1, 1, 1, 1.0, 1.0)]
    assert_same_rows(production.compute_yield_by_lot(flagged_df), expected_yields)


def test_anomaly_lift_compares_lot_with_other_lots_on_same_machines(spark):
    anomaly_counts = [
        ("M1", "A", 4),
        ("M2", "A", 4),
        ("M1", None, 2),
        ("M1", "B", 0),
        ("M3", "C", 1),
    ]
    rows = [
        make_fact(machine_id=m, lot_id=lot, is_true_anomaly_triggered=n)
        for m, lot, n in anomaly_counts
    ]
    assert_same_rows(
        production.compute_lot_anomaly_lift(make_facts_df(spark, rows)),
        [
            ("A", 2, 20, 8, 1.0, 8.0, "M1"),
            ("B", 1, 10, 0, 3.0, 0.0, None),
            ("C", 1, 10, 1, 0.0, None, "M3"),
        ],
    )


def test_resent_files_match_on_line_order_and_text_ignoring_line_numbers(spark):
    files = {5: "ab", 2: "ab", 3: "ba", 4: "aB", 6: "abb"}
    lines = [
        (file_id, file_id * i, text)
        for file_id, content in files.items()
        for i, text in enumerate(content, 1)
    ]
    lines = spark.createDataFrame(
        lines + lines[:1], "file_id long, line_no long, line_text string"
    )
    originals = [
        (file_id, len(content), file_id, False)
        for file_id, content in files.items()
        if file_id != 5
    ]
    assert_same_rows(find_resent_files(lines), [(5, 2, 2, True), *originals])


def test_quartiles_are_interpolated_over_raw_finite_values(spark):
    rows = make_series(
        [1.0, 2.0, 2.0, 7.0, nan, inf], machine_id=None, current_amps=None
    )
    rows = [row | {"temperature": None} for row in rows[1:]] + [
        rows[0] | {"temperature": -99.0}
    ]
    assert_same_rows(
        inspection.profile_measures(make_logs_df(spark, rows)),
        [
            ("voltage", 4, 3.0, sqrt(22 / 3), 1.0, 1.75, 2.0, 3.25, 7.0),
            ("current_amps", 0, *[None] * 7),
            ("temperature", 1, -99.0, None, *[-99.0] * 5),
        ],
    )


def test_voltage_limit_tuning_breaks_ties_by_higher_limit(spark):
    labels = {
        9.0: "true_fail",
        8.5: "noise",
        8.0: "normal",
        7.0: "true_fail",
        7.5: None,
        5.0: "x",
    }
    rows = [
        make_log(voltage=voltage, anomaly_type=label)
        for voltage, label in labels.items()
    ]
    result_df = tune_voltage_limits(
        make_readings_df(spark, [*rows, make_log(machine_id="M2")])
    )
    assert_same_rows(result_df, [("M1", 2, 9.0, 1, 1, 2 / 3, 0.5)])
