"""Streaming ingestion and deduplication of raw logs."""

import logging
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, substring_index, when, xxhash64
from pyspark.sql.types import DoubleType, LongType, StringType

from spikesieve.functions.times import parse_time
from spikesieve.operators.lines import (
    select_valid_lines,
    parse_lines,
    select_rejected_lines,
)
from spikesieve.operators.repeats import aggregate_duplicates
from spikesieve.plans.landing import LoadReport
from spikesieve.schemas import (
    LANDED_LINE_SCHEMA,
    LOG_FIELD_SCHEMA,
    LOG_FIELDS,
    SERIES_KEYS,
    build_schema,
)
from spikesieve.session import cached, run_concurrently
from spikesieve.sources.batch_log import BATCH_ID, BatchLog
from spikesieve.sources.versions import DataSet, LoadTransaction, collect_time_slices
from spikesieve.streaming.job import StatefulStreamJob, StreamJob

logger = logging.getLogger(__name__)

_REJECTED_LINE_SCHEMA = build_schema(
    file_id=LongType(),
    file_path=StringType(),
    line_text=StringType(),
    reason=StringType(),
)
_REPORT_SCHEMA = build_schema(
    loaded_rows=LongType(), rejected_rows=LongType(), seconds=DoubleType()
)


def _measured_at() -> Column:
    return parse_time(col("timestamp_text"))


_MEASUREMENTS = DataSet("measurements", LOG_FIELD_SCHEMA, _measured_at)


class CsvLandingJob(StreamJob):
    """Ingests a stream of CSV lines (``sources.csv_files.stream_lines``) without cleaning them.

    Writes valid rows to ``landing``, malformed lines to ``quarantine``, and the row counts and
    duration of each batch to ``reports``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.landing = BatchLog(spark, f"{folder}/landing", LANDED_LINE_SCHEMA)
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", _REJECTED_LINE_SCHEMA)
        self.reports = BatchLog(spark, f"{folder}/reports", _REPORT_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.perf_counter()
        with cached(parse_lines(batch_df)) as parsed_df:
            loaded_count, rejected_count = run_concurrently(
                self.spark,
                lambda: self.landing.write(select_valid_lines(parsed_df), batch_id),
                lambda: self.quarantine.write(
                    select_rejected_lines(parsed_df), batch_id
                ),
            )
        report = LoadReport(
            loaded_count, rejected_count, time.perf_counter() - start_time
        )
        metrics = {name: lit(value) for name, value in vars(report).items()}
        self.reports.write(
            self.spark.range(1, numPartitions=1).withColumns(metrics), batch_id
        )
        logger.info("batch %d: %s", batch_id, report)

    def result(self) -> DataFrame:
        return self.landing.read().drop(BATCH_ID)


class ResendFilter(StatefulStreamJob):
    """Appends each measurement in a log stream once, no matter how late its duplicates arrive.

    The output table doubles as the deduplication state. Duplicates share a timestamp, so a batch
    is compared only with stored rows from the same time slices and channels.
    """

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*LOG_FIELDS)

    def take_in(self, batch_df: DataFrame, batch_id: int, txn: LoadTransaction) -> None:
        stored_df = txn.read_slices(
            _MEASUREMENTS, collect_time_slices(batch_df, _measured_at())
        )
        slots_df = batch_df.select(_slot()).distinct()
        stored_df = (
            stored_df.select(*LOG_FIELDS, _slot())
            .join(slots_df, "slot", "semi")
            .drop("slot")
        )
        combined_df = stored_df.withColumn("known", lit(True)).unionByName(
            batch_df.withColumn("known", lit(False))
        )
        # Unlike a join, an aggregation collapses heavily duplicated rows before the shuffle.
        deduped_df = aggregate_duplicates(
            combined_df, LOG_FIELDS, bool_or("known").alias("known")
        )
        txn.append(_MEASUREMENTS, deduped_df.filter(~col("known")))

    def result(self) -> DataFrame:
        return self.memory.current().read(_MEASUREMENTS)


def _slot() -> Column:
    """Return a join key shared by duplicates: a hash of the series and minute.

    Rows without a valid timestamp are hashed on all log fields instead.
    """
    minute_hash = xxhash64(*SERIES_KEYS, substring_index("timestamp_text", ":", 2))
    has_valid_time = _measured_at().isNotNull()
    return (
        when(has_valid_time, minute_hash).otherwise(xxhash64(*LOG_FIELDS)).alias("slot")
    )
