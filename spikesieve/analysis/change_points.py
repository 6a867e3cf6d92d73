"""Change point detection on channel voltages using binary segmentation."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from spikesieve.analysis.control_charts import prepare_chart_points
from spikesieve.functions.columns import integer_divide
from spikesieve.operators.chunks import with_running_sums
from spikesieve.schemas import FACT_ORDER, SERIES_KEYS
from spikesieve.scratch import materialize

# Block size for the range join of points to segments, so a long series does not skew one join key.
_BLOCK_ROWS = 1024


def segment_by_change_points(
    facts: DataFrame, min_facts: int = 5, min_gain: float = 0.25, max_depth: int = 8
) -> DataFrame:
    """Split each channel's per-minute voltages into segments with different means.

    A segment is split at the point that most reduces its sum of squared deviations, provided the
    reduction exceeds ``min_gain`` square volts and both sides have at least ``min_facts`` rows.
    Splitting recurses up to ``max_depth`` levels. With running sums, the gain of a split after any
    point needs only that point and the segment's endpoints, so each pass is one aggregation and no
    segment is collected into a single task.
    """
    running_sums = with_running_sums(
        prepare_chart_points(facts),
        SERIES_KEYS,
        FACT_ORDER,
        position=lit(1),
        total=col("millivolts"),
    )
    point_sums = struct("position", "total").alias("here")
    points = materialize(
        running_sums.select(*SERIES_KEYS, "window_timestamp", point_sums),
        "running-sums",
    )

    zero = lit(0).cast("long")
    origin = struct(zero.alias("position"), zero.alias("total"))
    segments = points.groupBy(*SERIES_KEYS).agg(
        origin.alias("start"), F.max("here").alias("end")
    )
    child_segments = array(
        struct("start", col("cut").alias("end")),
        struct(col("cut").alias("start"), "end"),
    )

    leaf_segments = []
    for depth in range(max_depth + 1):
        gain_threshold = min_gain if depth < max_depth else float("inf")
        observation = Observation()
        splits = _find_best_splits(points, segments, min_facts, gain_threshold)
        splits = materialize(
            splits.observe(observation, count("cut").alias("cuts")), "segments"
        )
        leaf_segments.append(splits.filter(col("cut").isNull()))
        if not observation.get["cuts"]:
            break
        segments = splits.filter(col("cut").isNotNull()).select(
            *SERIES_KEYS, inline(child_segments)
        )

    size, total = _segment_count_and_sum("start", "end")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("start")
    return reduce(DataFrame.unionByName, leaf_segments).select(
        *SERIES_KEYS,
        row_number().over(series_window).alias("segment_no"),
        "started_at",
        "ended_at",
        size.alias("fact_rows"),
        (total / size / 1000).alias("mean_voltage"),
    )


def _segment_count_and_sum(start: str, end: str) -> tuple[Column, Column]:
    """Return the point count and millivolt sum over (start, end] from two running-sum structs."""
    start_sums, end_sums = col(start), col(end)
    return (
        end_sums["position"] - start_sums["position"],
        end_sums["total"] - start_sums["total"],
    )


def _find_best_splits(
    points: DataFrame, segments: DataFrame, min_facts: int, min_gain: float
) -> DataFrame:
    """Return each segment's time range and best split point ``cut`` (null if none qualifies)."""
    size, total = _segment_count_and_sum("start", "end")
    left_size, left_total = _segment_count_and_sum("start", "here")
    right_size = size - left_size

    # Subtract the whole-millivolt part of the mean in integer arithmetic to keep the rest exact.
    remainder = total % size
    integer_mean = integer_divide(total, size)
    imbalance = (left_total - integer_mean * left_size).cast(
        "double"
    ) * size - remainder.cast("double") * left_size
    square_millivolts = try_divide(
        imbalance * imbalance, size.cast("double") * left_size * right_size
    )
    gain = floor(square_millivolts + 0.5) / 1e6
    is_valid_split = (least(left_size, right_size) >= min_facts) & (gain > min_gain)
    candidate = when(
        is_valid_split,
        struct(gain.alias("gain"), right_size.alias("earliness"), "here"),
    )

    def get_block_id(sums_col: str) -> Column:
        return integer_divide(col(sums_col)["position"], _BLOCK_ROWS)

    segment_blocks = segments.withColumn(
        "block", explode(sequence(get_block_id("start"), get_block_id("end")))
    )
    return (
        points.withColumn("block", get_block_id("here"))
        .join(segment_blocks, [*SERIES_KEYS, "block"])
        .filter((left_size > 0) & (right_size >= 0))
        .filter((left_size == 1) | (right_size == 0) | is_valid_split)
        .groupBy(*SERIES_KEYS, "start", "end")
        .agg(
            F.min("window_timestamp").alias("started_at"),
            F.max("window_timestamp").alias("ended_at"),
            F.max(candidate)["here"].alias("cut"),
        )
    )
