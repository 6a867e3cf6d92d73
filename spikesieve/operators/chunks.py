"""Exact window functions over series that are too long for one task.

A test floor has few channels with very long histories, and Spark cannot split a window partition.
``SeriesChunks`` splits each long series into chunks of similar size and windows over those instead:

1. A hash selects a sparse, deterministic sample of rows (*marks*). A chunk boundary (*cut*) is
   placed at every n-th sampled row in series order. Boundaries depend on row counts, not time, so
   bursts, stuck clocks and heavy duplication are split like any other data.
2. Each row is assigned to a chunk by binary search over the boundaries of its series.
3. Samples are actual rows, so the range from the n-th sample before a boundary to the boundary has
   at least n rows. That range is copied into the next chunk as *context*; lookahead works likewise.
4. The sample size gives an estimated row count, which determines the number of tasks.

Rows are shuffled and sorted once, and context adds about 5% to a series that is split. The sample
affects only partitioning; results equal those of a plain window over the whole series.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spikesieve.operators.positions import with_position
from spikesieve.scratch import Workspace, is_small_input
from spikesieve.session import cached
from spikesieve.task_sizes import get_rows_per_task, compute_task_count

MIN_CHUNK_SETTING = "spark.spikesieve.minChunkRows"
DEFAULT_MIN_CHUNK_ROWS = 50_000

# Chunks grow with the data up to this size, and beyond it only to stay within MAX_CUTS.
LARGE_CHUNK_ROWS = 2_000_000
CHUNKS_PER_CORE = 16
# Chunks are hash-partitioned, so the load is balanced only if each task can hold several.
CHUNKS_PER_TASK = 4
# Bounds the size of every broadcast in this module, regardless of input size.
MAX_CUTS = 250_000
# Sampled rows per chunk for each context row, which keeps context to 5% of a chunk.
MARKS_PER_CONTEXT_ROW = 20

# The index of a row's chunk within its series.
CHUNK = "_chunk"
# False for rows copied into a neighbouring chunk as context.
IS_OWNED = "_own"
_SORT_PREFIX = "_sort_prefix"


class SeriesChunks:
    """Ordered series partitioned into chunks of bounded size.

    Args:
        rows: The input. Large input is read more than once, so it must be deterministic.
        keys: Non-null columns that identify a series.
        order: Sort columns of a series. The last must be unique within the series.
        before: Number of preceding rows that each row needs access to.
        after: Number of following rows that each row needs access to.

    Attributes:
        rows: The input plus context rows, with ``CHUNK`` and ``IS_OWNED`` columns.
        window: The window to use on ``rows`` in place of one over the whole series.
        window_keys: Partition columns of that window. Finer windows need no further shuffle.
        is_cut: Whether any series was long enough to be split.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        before: int = 0,
        after: int = 0,
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self.chunk_keys = [*keys, CHUNK]
        self._input = rows
        self._before = before
        self._after = after

        layout = (None, 0, 0) if is_small_input(rows) else self._choose_cuts(rows)
        self._cuts, self._most_cuts, row_count = layout
        self.is_cut = self._cuts is not None
        if self.is_cut:
            chunked = self._place(rows)
            partition_keys = self.chunk_keys
        else:
            chunked = rows.withColumns({CHUNK: lit(0), IS_OWNED: lit(True)})
            partition_keys = self.keys

        repartitioned = _repartition_by_row_count(chunked, partition_keys, row_count)
        # Spark's prefix sort uses the first column's leading bytes, which machine names all share.
        self.rows = repartitioned.withColumn(_SORT_PREFIX, xxhash64(*partition_keys))
        self.window_keys = [_SORT_PREFIX, *partition_keys]
        self.window = Window.partitionBy(*self.window_keys).orderBy(*order)

    def own_rows(self, rows: DataFrame) -> DataFrame:
        """Drop context rows and helper columns. Call this after all windows are computed."""
        return rows.filter(col(IS_OWNED)).drop(CHUNK, IS_OWNED, _SORT_PREFIX)

    def cut_series_only(self, rows: DataFrame) -> DataFrame:
        """Filter to series that span multiple chunks. Requires ``is_cut``."""
        return rows.join(broadcast(self._cuts.select(*self.keys)), self.keys, "semi")

    def running_sum(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Add cumulative sums of non-null expressions from the series start to each owned row.

        ``rows`` must derive from ``self.rows``; the expressions may reference only input columns.
        """
        return self._running(
            rows, exprs, F.sum, lambda local, carry: local + zeroifnull(carry)
        )

    def running_max(self, rows: DataFrame, **exprs: Column) -> DataFrame:
        """Like ``running_sum``, but add the cumulative maximum, ignoring nulls."""
        return self._running(rows, exprs, F.max, greatest)

    def _running(
        self,
        rows: DataFrame,
        exprs: dict[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        within_chunk = rows.withColumns(
            {
                name: aggregate(when(col(IS_OWNED), expr)).over(running_window)
                for name, expr in exprs.items()
            }
        )
        if not self.is_cut:
            return within_chunk

        carry_cols = {name: f"_carried_{name}" for name in exprs}
        prior_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy(CHUNK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # One row per chunk of each split series, so at most 2 * MAX_CUTS rows.
        carry_df = (
            self._place(self.cut_series_only(self._input))
            .filter(col(IS_OWNED))
            .groupBy(*self.chunk_keys)
            .agg(
                *(
                    aggregate(expr).alias(carry_cols[name])
                    for name, expr in exprs.items()
                )
            )
            .withColumns(
                {
                    name: aggregate(name).over(prior_chunks)
                    for name in carry_cols.values()
                }
            )
        )
        return (
            within_chunk.join(broadcast(carry_df), self.chunk_keys, "left")
            .withColumns(
                {name: combine(col(name), col(carry_cols[name])) for name in exprs}
            )
            .select(*within_chunk.columns)
        )

    def _choose_cuts(self, rows: DataFrame) -> tuple[DataFrame | None, int, int]:
        """Return sorted boundaries per long series, their maximum count, and a row estimate."""
        spark = rows.sparkSession
        min_rows = int(spark.conf.get(MIN_CHUNK_SETTING, str(DEFAULT_MIN_CHUNK_ROWS)))
        context_rows = max(self._before + self._after, 2)
        stride = max(min_rows // (MARKS_PER_CONTEXT_ROW * context_rows), 1)
        spacing = max(min_rows // stride, context_rows)

        # Sample at the rate the smallest chunks need, then downsample once the sample count gives
        # an estimate of the input size. This takes a single scan.
        row_hash = xxhash64(*self.keys, self.order[-1])
        candidates = rows.select(*self.keys, *self.order).filter(
            pmod(row_hash, lit(stride)) == 0
        )
        with cached(candidates), Workspace(spark, "marks") as workspace:
            sample_count = candidates.count()
            row_count = sample_count * stride
            if sample_count <= spacing:
                return None, 0, row_count
            sample = candidates
            if (
                downsample_factor := _compute_chunk_size(spark, row_count) // min_rows
            ) > 1:
                sample = candidates.filter(
                    pmod(row_hash, lit(stride * downsample_factor)) == 0
                )
                sample_count = sample.count()
            bounds = self._cuts_among(
                sample, max(spacing, ceil(sample_count / MAX_CUTS)), workspace
            )
            # At most MAX_CUTS. Collect them so that all later passes and retries use the same chunks.
            collected = bounds.toArrow()
        if collected.num_rows == 0:
            return None, 0, row_count
        return (
            spark.createDataFrame(collected, bounds.schema),
            max(map(len, collected["_starts"])),
            row_count,
        )

    def _cuts_among(
        self, sample: DataFrame, spacing: int, workspace: Workspace
    ) -> DataFrame:
        """Place a boundary at every ``spacing``-th sampled row and record its context range.

        Sampled rows are numbered across all series by a range sort. A boundary is kept only if all
        samples it needs, including the one a full chunk earlier, belong to the same series.
        """
        offsets = {
            "_previous": -spacing,
            "_since": -self._before,
            "_starts": 0,
            "_until": self._after - 1,
        }
        offset = col("_offset")
        sort_key = struct(*self.order)
        return (
            with_position(sample, "mark_no", workspace, *self.keys, *self.order)
            .withColumn("_offset", explode(lit(sorted(set(offsets.values())))))
            .withColumn("_cut_no", col("mark_no") - offset)
            .filter(col("_cut_no") % spacing == 0)
            .groupBy(*self.keys, "_cut_no")
            .agg(
                *(
                    F.max(when(offset == n, sort_key)).alias(name)
                    for name, n in offsets.items()
                )
            )
            .dropna(subset=list(offsets))
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(struct(*offsets))).alias("cuts"))
            .select(*self.keys, "cuts._starts", "cuts._since", "cuts._until")
        )

    def _place(self, rows: DataFrame) -> DataFrame:
        """Assign each row to its chunk and copy it to adjacent chunks that need it as context."""
        sort_key = col("_place")
        chunk_id = col("_home")
        joined = rows.join(broadcast(self._cuts), self.keys, "left").withColumns(
            {"_place": struct(*self.order), "_home": lit(0)}
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            step = 1 << bit
            can_advance = get("_starts", chunk_id + (step - 1)) <= sort_key
            joined = joined.withColumn(
                "_home", when(can_advance, chunk_id + step).otherwise(chunk_id)
            )

        def build_assignments(*offsets: int) -> Column:
            return array(
                *(
                    struct((chunk_id + n).alias(CHUNK), lit(n == 0).alias(IS_OWNED))
                    for n in offsets
                )
            )

        # Expose the search result only through a generator to block predicate pushdown. A filter on
        # it could otherwise be pushed through all the steps above, tripling in size at each one.
        assignments = (
            when(sort_key <= get("_until", chunk_id - 1), build_assignments(-1, 0))
            .when(sort_key >= get("_since", chunk_id), build_assignments(0, 1))
            .otherwise(build_assignments(0))
        )
        return joined.select(*rows.columns, inline(assignments))


def _compute_chunk_size(spark: SparkSession, total_rows: int) -> int:
    size_by_cores = total_rows // (
        CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    target_size = min(
        size_by_cores, get_rows_per_task(spark) // CHUNKS_PER_TASK, LARGE_CHUNK_ROWS
    )
    return max(target_size, total_rows // MAX_CUTS)


def _repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition to suit the row count; Spark coalesces window partitions but never splits them."""
    spark = rows.sparkSession
    if (task_count := compute_task_count(spark, row_count)) == 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(task_count, spark.sparkContext.defaultParallelism), *keys
    )


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add cumulative sums of non-null expressions over series of any length."""
    chunks = SeriesChunks(rows, keys, order)
    return chunks.own_rows(chunks.running_sum(chunks.rows, **exprs))
