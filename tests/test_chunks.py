"""Tests that splitting series into chunks distributes the work without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lag,
    lead,
    lit,
    pmod,
    to_json,
    when,
    xxhash64,
)

from spikesieve.operators import chunks as chunking
from spikesieve.operators.chunks import (
    CHUNK,
    MIN_CHUNK_SETTING,
    SeriesChunks,
    with_running_sums,
)
from spikesieve.operators.positions import with_position
from spikesieve.scratch import Workspace
from spikesieve.session import settings
from tests.comparison import assert_same_rows

ORDER = ["time", "id"]


def make_skewed_rows(spark, num_rows: int):
    """Build a DataFrame where half the rows share a hot key and two thirds of those share a timestamp."""
    row_id = col("id")
    hashed_id = pmod(xxhash64(row_id), lit(num_rows))
    return spark.range(num_rows).select(
        row_id,
        when(row_id < num_rows / 2, "hot")
        .otherwise((row_id % 50).cast("string"))
        .alias("key"),
        when(row_id < num_rows / 3, num_rows // 2).otherwise(hashed_id).alias("time"),
        when(hashed_id % 7 > 0, hashed_id).alias("value"),
    )


@pytest.mark.parametrize(
    ("before", "after"), [(0, 0), (1, 0), (0, 3), (10, 1), (25, 25)]
)
def test_chunked_frames_match_unchunked_window(spark, tiny_chunks, before, after):
    def with_frame_ids(df, window):
        frame = window.rowsBetween(-before, after)
        return df.withColumn("seen", collect_list("id").over(frame))

    df = make_skewed_rows(spark, 900)
    chunks = SeriesChunks(df, ["key"], ORDER, before, after)

    assert chunks.is_cut
    assert_same_rows(
        chunks.own_rows(with_frame_ids(chunks.rows, chunks.window)).select(
            "id", to_json("seen")
        ),
        with_frame_ids(df, Window.partitionBy("key").orderBy(ORDER)).select(
            "id", to_json("seen")
        ),
    )


def test_running_aggregates_carry_across_chunks(spark, tiny_chunks):
    df = make_skewed_rows(spark, 900)
    chunks = SeriesChunks(df, ["key"], ORDER, before=2, after=2)
    summed_df = chunks.running_sum(chunks.rows, total=col("id"))
    result_df = chunks.own_rows(chunks.running_max(summed_df, peak=col("value")))

    unchunked_window = Window.partitionBy("key").orderBy(ORDER)
    expected = {
        "total": F.sum("id").over(unchunked_window),
        "peak": F.max("value").over(unchunked_window),
    }
    assert_same_rows(result_df, df.withColumns(expected))


def test_duplicate_timestamps_are_split_evenly_with_little_overlap(spark, tiny_chunks):
    num_rows = 300_000
    df = make_skewed_rows(spark, num_rows)
    with settings(spark, {MIN_CHUNK_SETTING: "2000"}):
        chunks = SeriesChunks(df, ["key"], ORDER, before=10, after=1)

    chunk_sizes = [
        row["count"] for row in chunks.rows.groupBy("key", CHUNK).count().collect()
    ]
    assert max(chunk_sizes) < num_rows / 40
    assert num_rows < sum(chunk_sizes) < num_rows * 1.06

    def with_lag_and_lead(source_df, window):
        offset_columns = {
            "back": lag("id", 10).over(window),
            "ahead": lead("id").over(window),
        }
        return source_df.withColumns(offset_columns)

    assert_same_rows(
        chunks.own_rows(with_lag_and_lead(chunks.rows, chunks.window)),
        with_lag_and_lead(df, Window.partitionBy("key").orderBy(ORDER)),
    )


def test_split_count_is_bounded(spark, tiny_chunks, monkeypatch):
    monkeypatch.setattr(chunking, "MAX_CUTS", 10)
    chunks = SeriesChunks(make_skewed_rows(spark, 5000), ["key"], ORDER)
    num_splits = (
        chunks.rows.filter(col(CHUNK) > 0).select("key", CHUNK).distinct().count()
    )
    assert 0 < num_splits <= 10


def test_query_plan_stays_small_with_tens_of_thousands_of_splits(
    spark, tiny_chunks, monkeypatch
):
    monkeypatch.setattr(chunking, "LARGE_CHUNK_ROWS", 2)
    df = spark.range(140_000).withColumn("key", lit("hot"))
    with settings(spark, {MIN_CHUNK_SETTING: "2"}):
        numbered_df = with_running_sums(df, ["key"], ["id"], position=lit(1))

    assert len(numbered_df._jdf.queryExecution().optimizedPlan().toString()) < 30_000
    assert numbered_df.filter(col("position") == col("id") + 1).count() == 140_000


def test_short_series_are_not_split(spark, tiny_chunks):
    df = spark.range(100).withColumn("key", col("id"))
    assert not SeriesChunks(df, ["key"], ["id"]).is_cut


def test_positions_are_contiguous_across_partitions(spark):
    coalescing_disabled = settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with coalescing_disabled, Workspace(spark, "numbers") as workspace:
        numbered_df = with_position(spark.range(1000), "place", workspace, desc("id"))
        assert len(numbered_df.inputFiles()) > 1
        assert_same_rows(numbered_df, [(n, 999 - n) for n in range(1000)])
