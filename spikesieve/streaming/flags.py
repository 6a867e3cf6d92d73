"""Streaming job that flags readings as they arrive."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, desc, lead, lit
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from spikesieve.functions.columns import holds
from spikesieve.functions.flags import flag_columns
from spikesieve.functions.times import MICROSECOND, time_bucket
from spikesieve.operators.cleaning import (
    clean_logs,
    is_reading,
    get_rejected_logs,
    with_measured_at,
)
from spikesieve.operators.scoring import chunk_readings, flag_readings, with_frames
from spikesieve.rules import LATE_ARRIVAL_THRESHOLD, DEFAULT_RULES, FlagRules
from spikesieve.schemas import (
    FLAG_INPUTS,
    FLAGS,
    LOG_SCHEMA,
    READING_KEYS,
    extend_schema,
    build_schema,
)
from spikesieve.session import cached, run_concurrently
from spikesieve.sources.batch_log import BatchLog
from spikesieve.sources.files import Location
from spikesieve.sources.tables import conform_to_schema, read_folders, replace_table
from spikesieve.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_READING_KEY_SCHEMA = build_schema(
    log_id=LongType(),
    machine_id=StringType(),
    channel_id=StringType(),
    measured_at=TimestampNTZType(),
)
_FLAGGED_SCHEMA = extend_schema(
    _READING_KEY_SCHEMA, **dict.fromkeys(FLAGS, IntegerType())
)
_BUFFER_SCHEMA = extend_schema(
    _READING_KEY_SCHEMA,
    voltage=DoubleType(),
    temperature=DoubleType(),
    test_duration_ms=LongType(),
    delivered=BooleanType(),
)
_WATERMARK_FILE = "_horizon"


def _to_microseconds(timestamp: Column) -> Column:
    return time_bucket(timestamp, MICROSECOND)


class ReadingFlagger(StreamJob):
    """Flags a log stream ordered by ``received_at``, buffering for out-of-order readings.

    The *watermark* is the arrival time minus ``allowed_lateness``: no future on-time reading can
    have an earlier event time. It uses the second-latest arrival among a batch's on-time readings,
    so a single bad timestamp cannot advance it. A reading is emitted to ``flagged`` once the next
    reading in its series is older than the watermark.

    Readings delayed by more than ``allowed_lateness`` go to ``late`` unchanged, ready for a
    backfill. Rows that are not valid readings go to ``quarantine``.

    Between batches the job buffers pending readings and one window frame per series. The buffer is
    a table rather than a state store, so that a skewed series can be split as in a batch job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: FlagRules = DEFAULT_RULES,
        allowed_lateness: timedelta = LATE_ARRIVAL_THRESHOLD,
    ) -> None:
        super().__init__(spark, folder)
        self._rules = rules
        self._wait = allowed_lateness
        self.flagged = BatchLog(spark, f"{folder}/flagged", _FLAGGED_SCHEMA)
        self.late = BatchLog(spark, f"{folder}/late", LOG_SCHEMA)
        rejected_schema = extend_schema(LOG_SCHEMA, reason=StringType())
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", rejected_schema)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        buffered, prev_watermark = self._held_after(batch_id - 1)
        event_time = col("measured_at")
        late_cutoff = col("received_at") - self._wait
        # The second condition only matters for out-of-order batches: the watermark has already
        # passed the reading, so it can no longer be inserted into its series.
        is_late = (event_time < late_cutoff) | (
            _to_microseconds(event_time) < prev_watermark
        )
        watermark_candidates = (
            clean_logs(batch)
            .filter(~is_late)
            .select(_to_microseconds(late_cutoff).alias("tick"))
        )
        watermark = max(
            [
                prev_watermark,
                *(
                    r.tick
                    for r in watermark_candidates.orderBy(desc("tick")).take(2)[1:]
                ),
            ]
        )

        on_time = clean_logs(batch).filter(~is_late).select(*FLAG_INPUTS)
        readings = buffered.unionByName(on_time.withColumn("delivered", lit(False)))
        observation = Observation()
        out_of_order_count = count_if(event_time >= late_cutoff).alias("overtaken")
        late = (
            with_measured_at(batch)
            .filter(is_reading() & is_late)
            .observe(observation, out_of_order_count)
        )

        with cached(self._settle(readings, watermark)) as flagged:
            to_emit = flagged.filter(col("final") & ~col("delivered"))
            to_buffer = flagged.filter(~col("spent")).withColumn(
                "delivered", col("final")
            )
            run_concurrently(
                self.spark,
                lambda: self.flagged.write(to_emit, batch_id),
                lambda: self.quarantine.write(get_rejected_logs(batch), batch_id),
            )
            self._hold(to_buffer, watermark, batch_id)
        # Write this table last so that its batch IDs mark fully processed batches.
        self.late.write(late, batch_id)
        if count := observation.get["overtaken"]:
            logger.warning(
                "batch %d: %d punctual readings came after the horizon", batch_id, count
            )

    def finish(self) -> None:
        """Flush pending readings as if the stream had ended.

        They are written under the next batch ID. If the stream resumes, that batch overwrites
        them, and they are emitted again once their flags are final.
        """
        last_batch_id = max(self.late.batch_ids(), default=-1)
        buffered, _ = self._held_after(last_batch_id)
        self.flagged.write(
            flag_readings(buffered, self._rules).filter(~col("delivered")),
            last_batch_id + 1,
        )

    def result(self) -> DataFrame:
        """Return emitted readings with their flags, and late readings with null flags."""
        late = clean_logs(self.late.read()).select(
            *READING_KEYS, lit(True).alias("is_late")
        )
        on_time = self.flagged.read().withColumn("is_late", lit(False))
        return on_time.select(*late.columns, *FLAGS).unionByName(
            late, allowMissingColumns=True
        )

    def _settle(self, readings: DataFrame, watermark: int) -> DataFrame:
        """Flag readings and mark which can be emitted or evicted.

        A reading is ``final`` once its flags cannot change, and ``spent`` once no window frame
        needs it.
        """
        preceding_rows = self._rules.preceding_rows
        chunks = chunk_readings(readings, preceding_rows, preceding_rows + 1)

        def is_lead_before_watermark(offset: int) -> Column:
            return holds(lead("fixed", offset).over(chunks.window))

        before_watermark = _to_microseconds(col("measured_at")) < watermark
        windowed = with_frames(chunks, preceding_rows).withColumn(
            "fixed", before_watermark
        )
        marked = windowed.withColumns(
            {
                "final": is_lead_before_watermark(1),
                "spent": is_lead_before_watermark(preceding_rows + 1),
            }
        )
        flagged = chunks.own_rows(marked).withColumns(flag_columns(self._rules))
        return flagged.select(*readings.columns, *FLAGS, "final", "spent")

    def _slot(self, batch_id: int) -> Location:
        """Return one of two alternating state folders, so a retried batch keeps its input state."""
        return Location(self.spark, f"{self.folder}/held/{batch_id % 2}")

    def _hold(self, readings: DataFrame, watermark: int, batch_id: int) -> None:
        state_folder = self._slot(batch_id)
        replace_table(conform_to_schema(readings, _BUFFER_SCHEMA), state_folder.path)
        state_folder.write_text(_WATERMARK_FILE, str(watermark))

    def _held_after(self, batch_id: int) -> tuple[DataFrame, int]:
        if batch_id < 0:
            return read_folders(self.spark, _BUFFER_SCHEMA, []), 0
        state_folder = self._slot(batch_id)
        watermark = int(state_folder.read_text(_WATERMARK_FILE))
        return read_folders(self.spark, _BUFFER_SCHEMA, [state_folder.path]), watermark
