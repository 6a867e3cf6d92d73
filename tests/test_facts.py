"""Tests for per-minute facts: exact rounding, keys, validation and incremental recomputation."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from spikesieve.functions.measures import exact_mean
from spikesieve.operators.facts import (
    select_valid_facts,
    build_minute_groups,
    find_invalid_groups,
)
from spikesieve.operators.reach import find_affected_minutes
from spikesieve.plans.backfill import backfill
from spikesieve.plans.fact_load import load_facts
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.landing_table import LandingTable
from spikesieve.sources.versions import collect_time_slices
from tests.builders import (
    at,
    make_fact,
    make_log,
    make_logs_df,
    make_readings_df,
    make_series,
)

DAY = 86_400


def test_exact_mean_matches_decimal_rounding(spark):
    rng = random.Random(3)
    groups = [
        [5.001, 5.002],
        [-5.001, -5.002],
        [1.0005],
        [0.0004999999999],
        [1e30, -1e30, 3.0],
    ]
    groups += [
        [1e18, -5e17, -5e17, 4.0004],
        [1e23, 2e23, -3e23, 0.01],
        [1e16, -5e15, -5e15, 2.0],
    ]
    groups += [
        [round(rng.uniform(-9, 9), rng.choice([3, 3, 4, 15])) for _ in range(size)]
        for size in rng.choices([1, 2, 4], k=2000)
    ]
    rows = [
        (group_id, value) for group_id, group in enumerate(groups) for value in group
    ]
    values_df = spark.createDataFrame(rows, "number int, value double")
    actual = dict(
        values_df.groupBy("number").agg(exact_mean(col("value"), 3)).collect()
    )

    for group_id, group in enumerate(groups):
        mean = sum(Decimal(repr(value)) for value in group) / len(group)
        assert actual[group_id] == float(
            mean.quantize(Decimal("0.001"), ROUND_HALF_UP)
        ), group


def test_noise_is_excluded_from_avg_voltage_but_not_max(spark):
    rows = make_series([5.0] * 10) + [
        make_log(60, voltage=9.0, current_amps=2.0, lot_id=None),
        make_log(120),
    ]
    facts_df = select_valid_facts(build_minute_groups(make_readings_df(spark, rows)))
    (noisy_fact,) = facts_df.filter("is_noise_intercepted = 1").collect()

    assert (noisy_fact.avg_voltage, noisy_fact.max_voltage, noisy_fact.avg_current) == (
        None,
        9,
        2,
    )
    assert noisy_fact.total_raw_points == 1
    assert noisy_fact.metric_pk == make_fact(1, lot_id=None)["metric_pk"]


def test_groups_violating_table_constraints_get_rejection_reason(spark):
    cases = [
        (
            [{"test_station": None}, {"test_station": "NA", "voltage": 1e9}],
            "key_collision",
        ),
        ([{"machine_id": "M", "channel_id": "1C1"}, {}], "key_collision"),
        ([{"channel_id": "C" * 21, "voltage": 1e9}], "text_too_long"),
        ([{"channel_id": "😀" * 20}], None),
        ([{"temperature": 999.995}], "overflow"),
        ([{"temperature": -999.994}], None),
        ([{"current_amps": -9.9e37}], "overflow"),
        ([{"voltage": 99999.9995}, {}], "overflow"),
        ([{"voltage": 1.7e308}, {"voltage": 1.7e308}], "overflow"),
    ]
    rows = [
        make_log(n * 60, **fields)
        for n, (overrides, _) in enumerate(cases)
        for fields in overrides
    ]
    groups = build_minute_groups(make_readings_df(spark, rows)).collect()
    actual = {(group.window_timestamp.minute, group.reason) for group in groups}
    assert actual == {(n, reason) for n, (_, reason) in enumerate(cases)}


def test_detects_mean_overflow_caused_by_excluding_noise(spark):
    readings_df = make_readings_df(
        spark, make_series([-100_000.0] * 10 + [9.0, -100_000.0])
    )
    assert [row.reason for row in find_invalid_groups(readings_df).collect()] == [
        "overflow"
    ]


def test_every_row_is_loaded_or_quarantined(spark, tmp_path):
    rows = make_series([5.0] * 3) + [
        make_log(machine_id=None),
        make_log(60, temperature=1372.0),
    ]
    table = FactTable(spark, f"{tmp_path}/facts")
    load_facts(make_logs_df(spark, rows), table, f"{tmp_path}/bad")

    assert [row.total_raw_points for row in table.read().collect()] == [3]
    (bad_row,) = spark.read.parquet(f"{tmp_path}/bad/rows").collect()
    assert bad_row.asDict() == rows[3] | {"reason": "no_machine"}
    (bad_group,) = spark.read.parquet(f"{tmp_path}/bad/groups").collect()
    assert (bad_group.avg_temperature, bad_group.reason) == (1372.0, "overflow")


def test_new_readings_affect_only_nearby_minutes(spark):
    schema = "machine_id string, channel_id string, window_timestamp timestamp_ntz, readings long"
    rows = [
        ("M1", channel, at(n * 60), 5) for n in range(20) for channel in ("C1", "C2")
    ]
    changed_df = spark.createDataFrame([("M1", "C1", at(600), 1)], schema)
    minutes = find_affected_minutes(
        spark.createDataFrame(rows, schema), changed_df, 10
    ).collect()

    assert sorted(row.window_timestamp.minute for row in minutes if row.stale) == [
        9,
        10,
        11,
        12,
    ]
    assert sorted(row.window_timestamp.minute for row in minutes if not row.stale) == [
        7,
        8,
        13,
    ]


def test_recomputation_reads_only_required_time_slices(spark, tmp_path):
    landing = LandingTable(spark, str(tmp_path))
    target_log = make_log(600)
    landing.add_stream_batch(make_logs_df(spark, [make_log(0), make_log(-DAY)]), 0)
    landing.add_stream_batch(
        make_logs_df(spark, [target_log, make_log(1200), make_log(DAY)]), 1
    )

    actual_df = landing.read_slices(
        collect_time_slices(make_readings_df(spark, [target_log]), col("measured_at"))
    )

    assert [row.log_id for row in actual_df.collect()] == [target_log["log_id"]]
    assert all("period=2026-03-28" in path for path in actual_df.inputFiles())


def test_backfill_updates_flags_across_days_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    landing = LandingTable(spark, f"{tmp_path}/landing")
    table = FactTable(spark, f"{tmp_path}/facts")

    def run_backfill(rows):
        backfill(make_logs_df(spark, rows), landing, table, f"{tmp_path}/bad")
        return {
            (row.channel_id, row.window_timestamp.day): row
            for row in table.read().collect()
        }

    def interrupt(*_):
        raise InterruptedError

    before = run_backfill(
        make_series([5.0] * 10)
        + [make_log(DAY, voltage=9.0), make_log(DAY, channel_id="C2")]
    )
    late_rows = [make_log(3 * DAY, voltage=7.5)] * 2
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FactTable, "upsert", interrupt)
        run_backfill(late_rows)
    after = run_backfill(late_rows)

    assert before["C1", 29].is_true_anomaly_triggered == 0
    assert after["C1", 29].is_true_anomaly_triggered == 1
    assert after["C1", 31].total_raw_points == 1
    assert (after["C1", 28], after["C2", 29]) == (before["C1", 28], before["C2", 29])
    assert landing.read().count() == 13
