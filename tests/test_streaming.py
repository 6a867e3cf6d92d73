"""Test that streaming jobs match batch results regardless of batching, arrival order and restarts."""

import json
import random
from datetime import datetime
from math import nan

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spikesieve.operators.facts import select_valid_facts, build_minute_groups
from spikesieve.operators.scoring import flag_readings
from spikesieve.queries.catalogue import get_equivalent_sql
from spikesieve.queries.inputs import (
    prepare_delivery,
    get_stored_facts,
    logs_of,
    get_dashboard_views,
)
from spikesieve.queries.streams import stream_alert_outbox
from spikesieve.schemas import FACT_SCHEMA, FLAGS
from spikesieve.sources import versions
from spikesieve.sources.batch_log import BatchLog
from spikesieve.sources.csv_files import stream_lines
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.files import Location
from spikesieve.sources.tables import LATE_LOGS, read_table, stream_table
from spikesieve.streaming.facts import (
    AlertOutbox,
    FactChangeConsumer,
    FactUpdater,
    KpiUpdater,
)
from spikesieve.streaming.flags import ReadingFlagger
from spikesieve.streaming.landing import CsvLandingJob, ResendFilter
from spikesieve.streaming.monitors import (
    ChannelSessions,
    MinuteSignals,
    SuspectEscalation,
)
from spikesieve.streaming.replay import FACT_ARRIVAL_ORDER, LOG_ARRIVAL_ORDER, replay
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
from tests.comparison import assert_same_rows, run_sql

DAY = 86_400
MESSAGES_SQL = """
    SELECT * FROM (
        SELECT unnest(['alert', 'review']) AS route, metric_pk, window_timestamp, machine_id,
            channel_id,
            unnest([is_true_anomaly_triggered, is_fn_suspect_flagged])::BIGINT AS flagged_readings
        FROM fct_machine_metrics)
    WHERE flagged_readings > 0"""


def run_with_restart(job, stream_df) -> None:
    """Fail a job after it writes its second batch but before Spark commits it, then restart it."""
    original_write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.start(stream_df).awaitTermination()
    job.write_batch = original_write_batch
    job.start(stream_df).awaitTermination()


def stream_out_of_order(df, base_dir):
    """Stream a DataFrame as two micro-batches, ignoring event-time order."""
    df.repartition(2).write.parquet(f"{base_dir}/source")
    return stream_table(df.sparkSession, f"{base_dir}/source", df.schema, batch_bytes=1)


def make_sparse_logs_with_spikes() -> list[dict]:
    """Generate logs for many sparse channels, so that window frames span many minutes."""
    rng = random.Random(11)
    rows = []
    for channel in range(150):
        seconds = 0
        for _ in range(60):
            seconds += rng.choice([0, 5, 40, 70, 300])
            voltage = rng.choice([5.0] * 20 + [9.0, 9.0, 7.0, None])
            received_at = at(seconds + rng.choice([-5, 0, 0, 200, 600]))
            rows.append(
                make_log(
                    seconds,
                    channel_id=str(channel),
                    voltage=voltage,
                    received_at=received_at,
                )
            )
    return rows


def test_incremental_facts_with_late_readings_match_full_rebuild(spark, tmp_path):
    rows = make_sparse_logs_with_spikes()
    random.Random(12).shuffle(rows)
    job = FactUpdater(spark, str(tmp_path))
    for batch_id, batch in enumerate([rows[300:], rows[:300]]):
        job.write_batch(make_logs_df(spark, batch), batch_id)

    assert job.result().select("updated_at").distinct().count() == 2
    expected_df = select_valid_facts(build_minute_groups(make_readings_df(spark, rows)))
    assert_same_rows(job.result().drop("updated_at"), expected_df)


def test_flags_match_batch_result_when_window_frames_span_micro_batches(
    spark, tmp_path
):
    rows = make_sparse_logs_with_spikes()
    job = ReadingFlagger(spark, str(tmp_path))
    streamed_df = replay(
        job, make_logs_df(spark, rows), *LOG_ARRIVAL_ORDER, min_batches=9
    )
    expected_df = flag_readings(make_readings_df(spark, rows))
    assert_same_rows(
        streamed_df.select("log_id", *FLAGS), expected_df.select("log_id", *FLAGS)
    )


def test_deduplicator_resumes_after_failure(spark, odd_dir, tmp_path):
    job = ResendFilter(spark, f"{tmp_path}/job")
    logs_df = logs_of(spark, odd_dir).union(read_table(spark, odd_dir, LATE_LOGS))
    run_with_restart(job, stream_out_of_order(logs_df, tmp_path))
    assert_same_rows(
        job.result(), run_sql(get_equivalent_sql("stream_resend_dedup"), odd_dir)
    )


def test_deduplicates_nan_null_and_signed_zero_rows_across_batches(spark, tmp_path):
    job = ResendFilter(spark, str(tmp_path))
    edge_cases = [
        {"voltage": nan},
        {"timestamp_text": None, "voltage": nan},
        {"machine_id": None},
    ]
    originals = [make_log(**overrides) for overrides in edge_cases] + [
        make_log(timestamp_text="", voltage=0.0)
    ]
    duplicates = [make_log(**overrides) for overrides in edge_cases] + [
        make_log(timestamp_text="", voltage=-0.0)
    ]
    counts = []
    for batch_id, rows in enumerate([originals, [make_log(3600)], duplicates]):
        job.write_batch(job.transform(make_logs_df(spark, rows)), batch_id)
        counts.append(job.result().count())
    assert counts == [4, 5, 5]


def test_kpi_updater_resumes_after_failure(spark, odd_dir, tmp_path):
    job = KpiUpdater(spark, f"{tmp_path}/job", get_dashboard_views(spark, odd_dir))
    assert {row.fact_rows for row in job.result().collect()} == {0}
    run_with_restart(
        job, stream_out_of_order(get_stored_facts(spark, odd_dir), tmp_path)
    )
    assert_same_rows(
        job.result(), run_sql(get_equivalent_sql("dashboard_refresh"), odd_dir)
    )


def test_outbox_resumes_after_failure(spark, odd_dir, tmp_path):
    job = AlertOutbox(spark, f"{tmp_path}/job")
    run_with_restart(
        job, stream_out_of_order(get_stored_facts(spark, odd_dir), tmp_path)
    )
    assert_same_rows(job.result().drop("payload"), run_sql(MESSAGES_SQL, odd_dir))


def test_outbox_payloads_contain_fact_keys(spark, floor_dir):
    messages_df = stream_alert_outbox(spark, floor_dir)
    assert_same_rows(messages_df.drop("payload"), run_sql(MESSAGES_SQL, floor_dir))
    for message in messages_df.collect():
        payload = json.loads(message.payload)
        assert payload["window_timestamp"].startswith(
            message.window_timestamp.isoformat()
        )
        assert all(
            payload[key] == message[key]
            for key in ("metric_pk", "machine_id", "channel_id")
        )


def test_csv_landing_resumes_and_reports_each_batch(spark, odd_dir, tmp_path):
    job = CsvLandingJob(spark, str(tmp_path))
    source_dir = prepare_delivery(spark, odd_dir)
    run_with_restart(job, stream_lines(spark, source_dir, batch_bytes=1))

    expected_loaded = run_sql(get_equivalent_sql("csv_landing_load"), odd_dir)
    expected_rejected = run_sql(
        get_equivalent_sql("csv_rejected_lines"), odd_dir
    ).drop_columns("line_no")
    assert_same_rows(job.result(), expected_loaded)
    assert_same_rows(
        job.quarantine.read().select(expected_rejected.column_names), expected_rejected
    )
    reports_df = job.reports.read()
    totals_df = reports_df.agg(
        F.count("seconds"), F.sum("loaded_rows"), F.sum("rejected_rows")
    )
    file_count = len(Location(spark, source_dir).matching("*/part-*"))
    assert tuple(totals_df.first()) == (
        file_count,
        expected_loaded.num_rows,
        expected_rejected.num_rows,
    )


def test_flagger_waits_for_delayed_readings_and_is_idempotent_on_batch_retry(
    spark, tmp_path, caplog
):
    job = ReadingFlagger(spark, str(tmp_path))

    def process_batch(batch_id, rows):
        job.write_batch(make_logs_df(spark, rows), batch_id)
        emitted_rows = job.result().collect()
        assert len(emitted_rows) == len({row.log_id for row in emitted_rows})
        return {row.log_id: row for row in emitted_rows}

    *baseline, spike, after_spike = make_series([5.0] * 10 + [9.0, 5.0])
    delayed = make_log(10.5, voltage=7.5, received_at=at(610.5))
    too_late = make_log(9.5, received_at=at(611))
    out_of_order = make_log(2.5)
    invalid = make_log(channel_id=None, received_at=at(700))
    second_batch = [
        delayed,
        too_late,
        out_of_order,
        invalid,
        *make_series([5.0] * 2, 700, channel_id="C2"),
    ]

    first_result = process_batch(
        0,
        [
            *baseline,
            spike,
            after_spike,
            *make_series([5.0] * 2, 610.5, 0, channel_id="C2"),
        ],
    )
    assert first_result.keys() == {row["log_id"] for row in baseline}

    job.finish()
    assert job.result().filter("is_noise = 1").first().log_id == spike["log_id"]

    second_result = process_batch(1, second_batch)
    assert process_batch(1, second_batch) == second_result
    assert second_result[spike["log_id"]].is_true_anomaly == 1
    assert after_spike["log_id"] not in second_result
    late_ids = {log_id for log_id, row in second_result.items() if row.is_late}
    assert late_ids == {too_late["log_id"], out_of_order["log_id"]}
    assert [row.reason for row in job.quarantine.read().collect()] == ["no_channel"]
    assert "1 punctual readings came after the horizon" in caplog.text


def test_far_future_arrival_times_do_not_disable_flagging(spark, tmp_path):
    job = ReadingFlagger(spark, str(tmp_path))
    year = 365 * DAY
    future_rows = [
        make_log(year, machine_id=None),
        make_log(year, channel_id=None),
        make_log(year, channel_id="ahead"),
    ]
    future_rows += make_series([5.0] * 2, channel_id="stamped", received_at=at(year))
    for batch_id, rows in enumerate(
        [future_rows, make_series([5.0] * 10 + [9.0, 5.0], 60)]
    ):
        job.write_batch(make_logs_df(spark, rows), batch_id)
    job.finish()
    result_df = job.result().filter("channel_id = 'C1'").select("is_late", "is_noise")
    assert_same_rows(result_df, [(False, 0)] * 11 + [(False, 1)])


def test_late_reading_merges_two_sessions(spark, tmp_path):
    job = ChannelSessions(spark, str(tmp_path))
    for batch_id, seconds in enumerate([[0, 60, 90.000001], [30]]):
        job.write_batch(
            job.transform(make_logs_df(spark, [make_log(n) for n in seconds])), batch_id
        )
    assert_same_rows(
        job.result().select("started_at", "ended_at", "readings"),
        [(at(0), at(60), 3), (at(90.000001), at(90.000001), 1)],
    )


def test_late_suspect_joins_breaches_across_date_boundary(spark, tmp_path):
    job = SuspectEscalation(spark, str(tmp_path))
    before_midnight = 14 * 3600 - 1
    breaches = [
        make_log(before_midnight + lead, voltage=9.0) for lead in (0, 60, 60.000001)
    ]
    for batch_id, rows in enumerate(
        [breaches, [make_log()], [make_suspect_log(before_midnight)]]
    ):
        job.write_batch(job.transform(make_logs_df(spark, rows)), batch_id)
    assert [row.lead_us for row in job.result().collect()] == [60_000_000]


def test_batch_without_commit_marker_is_ignored(spark, tmp_path):
    table = BatchLog(spark, str(tmp_path), FACT_SCHEMA)
    table.write(make_facts_df(spark, [make_fact(0)]), 0)
    make_facts_df(spark, [make_fact(1)]).write.parquet(f"{tmp_path}/batch_id=1")
    assert [row.batch_id for row in table.read().collect()] == [0]


@pytest.mark.parametrize(
    ("kind", "count"),
    [
        (ResendFilter, 4),
        (ReadingFlagger, 4),
        (FactUpdater, 2),
        (MinuteSignals, 2),
        (ChannelSessions, 2),
        (SuspectEscalation, 2),
    ],
)
def test_processes_readings_at_min_and_max_timestamps(spark, tmp_path, kind, count):
    job = kind(spark, str(tmp_path))
    suspect_timestamps = ("0001-01-01 00:00:00", "9999-12-31 23:59:58")
    breach_timestamps = ("0001-01-01 00:00:01", "9999-12-31 23:59:59.999999")
    first_batch = [make_suspect_log(timestamp_text=text) for text in suspect_timestamps]
    second_batch = [
        make_log(voltage=9.0, timestamp_text=text) for text in breach_timestamps
    ]
    for batch_id, rows in enumerate([first_batch, second_batch]):
        job.write_batch(job.transform(make_logs_df(spark, rows)), batch_id)
    job.finish()
    assert job.result().toArrow().num_rows == count


@pytest.mark.parametrize(
    "kind",
    [ResendFilter, FactUpdater, MinuteSignals, ChannelSessions, SuspectEscalation],
)
def test_batch_reads_only_adjacent_date_partitions(spark, tmp_path, monkeypatch, kind):
    job = kind(spark, str(tmp_path))
    original_read_folders = versions.read_folders
    partitions_read = []

    def read_folders_spy(session, schema, folders):
        partitions_read[-1] += [
            folder[-5:]
            for folder in folders
            if not folder.endswith(versions.UNDATED_PARTITION)
        ]
        return original_read_folders(session, schema, folders)

    monkeypatch.setattr(versions, "read_folders", read_folders_spy)
    for day in range(5):
        rows = [
            make_suspect_log(day * DAY),
            *make_series([5.0] * 12 + [9.0], day * DAY + 1),
        ]
        partitions_read.append([])
        job.write_batch(job.transform(make_logs_df(spark, rows)), day)
    assert (
        0
        < len(partitions_read[2])
        == len(partitions_read[3])
        == len(partitions_read[4])
    )


def test_replay_splits_tied_arrival_times_into_bounded_batches(
    spark, odd_dir, tmp_path
):
    rows = [make_fact(minute, updated_at=at(0)) for minute in range(400)]
    make_facts_df(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/facts")
    file_size = next((tmp_path / "facts").glob("part-*")).stat().st_size
    job = KpiUpdater(spark, f"{tmp_path}/job", get_dashboard_views(spark, odd_dir))
    replay(
        job,
        spark.read.parquet(f"{tmp_path}/facts"),
        *FACT_ARRIVAL_ORDER,
        batch_bytes=file_size // 4 + 1,
    )
    cumulative_counts_df = (
        job.figures.read().groupBy("batch_id").agg(F.max("fact_rows"))
    )
    assert sorted(map(tuple, cumulative_counts_df.collect())) == [
        (0, 100),
        (1, 200),
        (2, 300),
        (3, 400),
    ]


def test_change_consumer_retracts_kpis_without_duplicating_messages(
    spark, tmp_path, monkeypatch
):
    table = FactTable(spark, f"{tmp_path}/facts")
    views_df = spark.sql(
        "SELECT 1L AS view_id, 'M1' AS machine_id, string(NULL) AS lot_id"
    )
    job = FactChangeConsumer(table, f"{tmp_path}/job", views_df)
    boundary_facts = [
        make_fact(window_timestamp=ts)
        for ts in (datetime.min, datetime(9999, 12, 31, 23, 59))
    ]
    table.adopt(
        make_facts_df(
            spark, [row | {"is_true_anomaly_triggered": 2} for row in boundary_facts]
        )
    )
    table.upsert(
        make_facts_df(spark, boundary_facts[:1]),
        withdrawn=make_facts_df(spark, boundary_facts[1:]),
    )

    def fail_publish(_):
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.memory, "_publish", fail_publish)
        job.catch_up()
    flags = {"is_true_anomaly_triggered": 1, "is_fn_suspect_flagged": 1}
    table.upsert(make_facts_df(spark, [row | flags for row in boundary_facts]))
    job.catch_up()

    columns = "batch_id", "fact_rows", "anomaly_total", "alerts_sent", "reviews_sent"
    expected = [(0, 2, 4, 2, 0), (1, 1, 0, 2, 0), (2, 2, 2, 2, 2)]
    assert_same_rows(job.figures.read().select(*columns), expected)
    messages_df = job.outbox.result().select("route", "flagged_readings")
    assert_same_rows(messages_df, [("alert", 2), ("review", 1)] * 2)
