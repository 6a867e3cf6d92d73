"""Test that steps processing full log rows bound the rows per task without changing results."""

from collections import Counter
from math import nan
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spikesieve.analysis.feed_quality import measure_duplicate_impact
from spikesieve.operators.chunks import IS_OWNED, SeriesChunks
from spikesieve.operators.repeats import aggregate_duplicates, find_new_logs
from spikesieve.plans import backfill as late_batches
from spikesieve.plans.backfill import backfill
from spikesieve.plans.fact_load import load_facts
from spikesieve.queries.inputs import copy_landing_table, logs_of
from spikesieve.schemas import LOG_FIELDS
from spikesieve.scratch import SMALL_INPUT_SETTING
from spikesieve.session import settings
from spikesieve.sources import landing_table
from spikesieve.sources.fact_table import FactTable
from spikesieve.sources.landing_table import LandingTable
from spikesieve.streaming.job import StreamJob
from spikesieve.streaming.replay import LOG_ARRIVAL_ORDER, replay
from spikesieve.task_sizes import TASK_ROWS_SETTING
from tests.builders import at, make_logs_df, make_series
from tests.comparison import assert_same_rows

# Maps each query to substrings of the output paths of its size-bounded steps.
BOUNDED_WRITES = {
    "stream_reading_flags": ["/waiting"],
    "stream_fact_upsert": ["/waiting", "/_data/logs/"],
    "stream_resend_dedup": ["/waiting"],
    "stream_channel_sessions": ["/waiting"],
    "stream_suspect_escalation": ["/waiting"],
    "stream_minute_signals": ["/waiting"],
    "landing_resend_merge": ["/merged-"],
    "repeat_distortion": ["/distinct-"],
    "landing_archive": ["/_data/logs/", "/_data/archive/"],
    "frozen_sensor_runs": ["/measurements-"],
    "late_rows_backfill": ["/_data/logs/"],
}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def small_tasks(spark, odd_dir):
    """Treat every input as large and target 1/16 of the edge-case dataset's logs per task."""
    rows_per_task = logs_of(spark, odd_dir).count() // 16
    with settings(
        spark, {SMALL_INPUT_SETTING: "0", TASK_ROWS_SETTING: str(rows_per_task)}
    ):
        yield rows_per_task


@pytest.fixture
def largest_task(monkeypatch):
    """Return a function giving the maximum rows one task wrote to any path containing a substring."""
    original_parquet = DataFrameWriter.parquet
    max_rows_by_path = {}

    def parquet_spy(writer, path):
        original_parquet(writer, path)
        rows_by_task = Counter()
        for file in Path(path.removeprefix("file:")).rglob("part-*"):
            rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
        max_rows_by_path[path] = max(rows_by_task.values(), default=0)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda substring: max(
        count for path, count in max_rows_by_path.items() if substring in path
    )


@pytest.fixture
def largest_sorts(spark, tiny_chunks, monkeypatch):
    """Target 100 rows per task and record the maximum owned rows per partition of each series sort."""
    original_init = SeriesChunks.__init__
    max_rows_per_sort = []

    def init_spy(chunks, *args):
        original_init(chunks, *args)
        partition_counts_df = (
            chunks.rows.filter(IS_OWNED).groupBy(spark_partition_id()).count()
        )
        max_rows_per_sort.append(partition_counts_df.agg(F.max("count")).first()[0])

    monkeypatch.setattr(SeriesChunks, "__init__", init_spy)
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        yield max_rows_per_sort


def test_replay_keeps_multi_file_batches_complete_and_ordered(
    spark, tmp_path, largest_task
):
    ids_per_batch = []

    class RecordingJob(StreamJob):
        def write_batch(self, batch_df, batch_id):
            ids_per_batch.append(sorted(row.log_id for row in batch_df.collect()))

        def result(self):
            return ids_per_batch

    rows = make_series([5.0] * 120)
    with settings(spark, {TASK_ROWS_SETTING: "10"}):
        replay(
            RecordingJob(spark, str(tmp_path)),
            make_logs_df(spark, rows),
            *LOG_ARRIVAL_ORDER,
            batch_bytes=1,
        )
    ids = [row["log_id"] for row in rows]
    assert ids_per_batch == [ids[:40], ids[40:80], ids[80:]]
    assert largest_task("/waiting") == 10


def test_aggregate_duplicates_matches_group_by_without_hot_key_skew(spark, monkeypatch):
    edge_case_rows = make_series(
        [0.0, -0.0, nan, -nan, None, None], step=0, lot_id=None
    )
    hot_key_rows = make_series([0.0, -0.0, nan] * 300, start=-1, step=0)
    logs_df = make_logs_df(
        spark, make_series([5.0] * 1000) + edge_case_rows + hot_key_rows
    )
    aggregates = F.min("log_id").alias("log_id"), F.count("*").alias("copies")
    original_repartition = type(logs_df).repartition
    repartitioned_dfs = []

    def repartition_spy(df, *args):
        repartitioned_dfs.append(original_repartition(df, *args))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(type(logs_df), "repartition", repartition_spy)
    with settings(spark, {SMALL_INPUT_SETTING: "0", TASK_ROWS_SETTING: "200"}):
        merged_df = aggregate_duplicates(logs_df, LOG_FIELDS, *aggregates)
    assert_same_rows(merged_df, logs_df.groupBy(*LOG_FIELDS).agg(*aggregates))
    assert (
        repartitioned_dfs[0]
        .groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 200
    )


def test_registered_landing_table_copy_bounds_rows_per_task(
    spark, odd_dir, small_tasks, largest_task
):
    copy_landing_table(spark, odd_dir).register("copied_logs")
    assert_same_rows(spark.table("copied_logs"), logs_of(spark, odd_dir))
    assert largest_task("/_data/logs/") <= 2 * small_tasks


def test_landing_spreads_identical_timestamps_across_tasks(
    spark, tmp_path, largest_task
):
    logs_df = make_logs_df(spark, make_series([5.0] * 400, step=0)).coalesce(1)
    landing = LandingTable(spark, f"{tmp_path}/landing")
    with settings(spark, {SMALL_INPUT_SETTING: "0", TASK_ROWS_SETTING: "50"}):
        landing.add_stream_batch(logs_df, 0)
    assert_same_rows(landing.read(), logs_df)
    assert largest_task("/_data/logs/") == 50


def test_archive_sorts_only_trailing_minutes_for_context(spark, tmp_path, monkeypatch):
    dense_rows = make_series([5.0] * 120, step=10)
    sparse_rows = make_series([5.0] * 3, step=300, channel_id="C2")
    landing = LandingTable(spark, f"{tmp_path}/landing")
    landing.add_stream_batch(make_logs_df(spark, dense_rows + sparse_rows), 0)
    original_in_series_order = landing_table.in_series_order
    sorted_row_counts = []

    def in_series_order_spy(readings_df):
        sorted_row_counts.append(readings_df.count())
        return original_in_series_order(readings_df)

    monkeypatch.setattr(landing_table, "in_series_order", in_series_order_spy)
    landing.archive(at(3600), 10)
    assert_same_rows(
        landing.context(), make_logs_df(spark, dense_rows[-10:] + sparse_rows)
    )
    assert sorted_row_counts == [12 + 3]


def test_flagging_long_series_bounds_rows_per_task_with_and_without_duplicates(
    spark, largest_sorts
):
    spike_series = make_series([5.0] * 600 + [12.0] + [5.0] * 599)
    duplicate_rows = make_series([12.0], start=600)
    counts_df = measure_duplicate_impact(
        make_logs_df(spark, spike_series + duplicate_rows)
    )
    assert_same_rows(counts_df, [("M1", 1201, 0, 1, 0, 1200, 1, 0, 0)])
    assert len(largest_sorts) == 2
    assert max(largest_sorts) <= 250


def test_load_and_backfill_of_long_series_bound_rows_per_task(
    spark, tmp_path, largest_sorts
):
    logs_df = make_logs_df(spark, make_series(([5.0] * 30 + [12.0] + [5.0] * 29) * 20))
    late_df = make_logs_df(spark, make_series([12.0] * 20, start=30.5, step=60))
    landing = LandingTable(spark, f"{tmp_path}/landing")
    table = FactTable(spark, f"{tmp_path}/facts")
    landing.add_stream_batch(logs_df, 0)
    load_facts(logs_df, table, f"{tmp_path}/quarantine")
    backfill(late_df, landing, table, f"{tmp_path}/late_quarantine")

    flags_df = table.read().select("is_noise_intercepted", "is_true_anomaly_triggered")
    assert_same_rows(flags_df, [(0, 1)] * 20)
    assert len(largest_sorts) == 2
    assert max(largest_sorts) <= 250


@pytest.mark.parametrize("stuck", [0, 600])
def test_backfill_join_of_readings_to_minutes_bounds_rows_per_task(
    spark, tmp_path, monkeypatch, stuck
):
    stuck_clock_rows = make_series([5.0] * stuck, step=0, channel_id="C2")
    logs_df = make_logs_df(
        spark,
        make_series(([5.0] * 15 + [12.0] + [5.0] * 4) * 60, step=3) + stuck_clock_rows,
    )
    late_df = make_logs_df(
        spark, make_series([12.0] * 60, start=46, step=60) + stuck_clock_rows[:1]
    )
    landing = LandingTable(spark, f"{tmp_path}/landing")
    table = FactTable(spark, f"{tmp_path}/facts")
    original_flag_readings = late_batches.flag_readings
    max_partition_sizes = []

    def flag_readings_spy(readings_df, rules):
        max_partition_sizes.append(max_partition_rows(readings_df))
        return original_flag_readings(readings_df, rules)

    monkeypatch.setattr(late_batches, "flag_readings", flag_readings_spy)
    file_per_task_conf = {"spark.sql.files.maxPartitionBytes": "1m"}
    small_task_conf = {SMALL_INPUT_SETTING: "0", TASK_ROWS_SETTING: "100"}
    with settings(spark, NO_BROADCAST | file_per_task_conf | small_task_conf):
        landing.add_stream_batch(logs_df, 0)
        backfill(late_df, landing, table, f"{tmp_path}/quarantine")

    facts_df = table.read().select(
        "channel_id", "total_raw_points", "is_true_anomaly_triggered"
    )
    assert_same_rows(facts_df, [("C1", 21, 1)] * 60 + [("C2", stuck, 0)] * bool(stuck))
    assert 0 < max(max_partition_sizes) <= 250


def test_find_new_logs_bounds_rows_per_task_for_large_batch(spark):
    rows = make_series([5.0] * 2400)
    new_rows = rows[::4]
    existing_rows = [row for n, row in enumerate(rows) if n % 4]
    batch_df = make_logs_df(
        spark, new_rows + existing_rows[::9] + new_rows[:50] + new_rows[:1] * 300
    )
    with settings(
        spark, NO_BROADCAST | {SMALL_INPUT_SETTING: "0", TASK_ROWS_SETTING: "200"}
    ):
        new_logs_df = find_new_logs(batch_df, make_logs_df(spark, existing_rows))
        assert_same_rows(new_logs_df, make_logs_df(spark, new_rows))
        assert max_partition_rows(new_logs_df) <= 200


def test_find_new_logs_skips_broadcast_when_ids_exceed_task_limit(spark, capsys):
    rows = make_series([5.0] * 500)
    batch_df = make_logs_df(spark, rows[100:])
    existing_df = make_logs_df(spark, rows[:400])
    for limit, is_broadcast in (("500", True), ("200", False)):
        with settings(spark, {SMALL_INPUT_SETTING: "0", TASK_ROWS_SETTING: limit}):
            find_new_logs(batch_df, existing_df).explain()
        assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast


def test_find_new_logs_excludes_existing_hot_key_when_batch_id_type_is_narrower(spark):
    existing_df = spark.createDataFrame([(1,)] * 300 + [(2,), (None,)], "log_id long")
    batch_rows = [(1, "flood"), (2, "known"), (3, "new"), (None, "unnumbered")]
    with settings(
        spark, NO_BROADCAST | {SMALL_INPUT_SETTING: "0", TASK_ROWS_SETTING: "200"}
    ):
        duplicated_df = spark.createDataFrame(
            batch_rows * 2, "log_id int, lot_id string"
        )
        assert_same_rows(find_new_logs(duplicated_df, existing_df), batch_rows[2:])
