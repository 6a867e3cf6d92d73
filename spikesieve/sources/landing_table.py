"""The landing table, which stores raw logs so that facts can be recomputed.

It starts as plain Parquet files: logs with IDs from the data server, or ingested CSV lines.
The first job that adds or archives rows copies them into versioned date partitions alongside.
From then on the table also tracks reading counts per minute group and per series and day.
A late reading's neighbours may be days away, and these counts locate them without a full scan.
"""

from collections.abc import Callable
from datetime import datetime
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from spikesieve.functions.columns import all_of, holds
from spikesieve.functions.times import parse_time, timestamp_ntz_lit, truncate_time
from spikesieve.operators.cleaning import clean_logs
from spikesieve.operators.facts import with_window_timestamp
from spikesieve.operators.repeats import find_new_logs
from spikesieve.operators.scoring import in_series_order
from spikesieve.schemas import (
    FACT_GRAIN,
    FACT_SCHEMA,
    LANDED_LINE_SCHEMA,
    LOG_SCHEMA,
    SERIES_KEYS,
    SERIES_MINUTE_KEYS,
    extend_schema,
)
from spikesieve.scratch import Workspace
from spikesieve.sources.files import require_source
from spikesieve.sources.tables import conform_to_schema
from spikesieve.sources.versions import (
    DataSet,
    LoadTransaction,
    Version,
    VersionedTable,
)


class ArchiveMismatchError(OSError):
    """The archived files do not match the rows selected for archiving."""


def _row_time() -> Column:
    """Return the event time for readings and the arrival time for all other rows."""
    has_series_keys = all_of(col(name).isNotNull() for name in SERIES_KEYS)
    return coalesce(
        when(has_series_keys, parse_time(col("timestamp_text"))), "received_at"
    )


def _sum_reading_counts(census: DataFrame) -> DataFrame:
    return census.groupBy(*census.drop("readings").columns).agg(
        F.sum("readings").alias("readings")
    )


def _build_counts_dataset(
    name: str, keys: tuple[str, ...], time_col: str | Callable[[], Column]
) -> DataSet:
    schema = extend_schema(
        StructType([FACT_SCHEMA[key] for key in keys]), readings=LongType()
    )
    return DataSet(name, schema, time_col, merge=_sum_reading_counts)


def _null_timestamp() -> Column:
    return lit(None).cast("timestamp_ntz")


_LOGS = DataSet("logs", LOG_SCHEMA, _row_time, gathered=False)
_ARCHIVE = DataSet("archive", LOG_SCHEMA, _row_time, gathered=False)
_CONTEXT = DataSet("context", LOG_SCHEMA, _null_timestamp)
_MINUTE_COUNTS = _build_counts_dataset("minutes", FACT_GRAIN, "window_timestamp")
_DAILY_COUNTS = _build_counts_dataset("days", SERIES_MINUTE_KEYS, _null_timestamp)


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed lines, adding a position-based ``line_id`` to distinguish duplicates."""
    line_id = xxhash64("_metadata.file_name", "_metadata.row_index")
    return (
        spark.read.schema(LANDED_LINE_SCHEMA)
        .parquet(path)
        .withColumn("line_id", line_id)
    )


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read the landing table at ``path``, which must exist."""
    require_source(spark, path)
    return LandingTable(spark, path).read()


class LandingTable(VersionedTable):
    """A versioned table of raw logs. If created from landed lines, all rows have ``line_id``."""

    def read(self) -> DataFrame:
        """Return all rows that are not archived."""
        version = self.current()
        if version.number < 0 and (unversioned_df := self._plain_files()) is not None:
            return unversioned_df
        return _restore_line_id(
            version, self._with_uncopied(version, version.read(_LOGS))
        )

    def read_slices(self, slices: list[int]) -> DataFrame:
        """Return a superset of the rows in the given time slices, including archived rows."""
        version = self.current()
        logs = version.read_slices(_LOGS, slices).union(
            version.read_slices(_ARCHIVE, slices)
        )
        return _restore_line_id(version, self._with_uncopied(version, logs))

    def archived(self) -> DataFrame:
        """Return the archived rows."""
        version = self.current()
        return _restore_line_id(version, version.read(_ARCHIVE))

    def context(self) -> DataFrame:
        """Return the latest archived readings per series, which later window frames still need."""
        version = self.current()
        return _restore_line_id(version, version.read(_CONTEXT))

    def cutoff(self) -> datetime | None:
        """Return the time before which rows are archived, or ``None`` if never archived."""
        cutoff_iso = self.current().notes.get("cutoff")
        return datetime.fromisoformat(cutoff_iso) if cutoff_iso else None

    def day_census(self) -> DataFrame:
        """Return partial ``readings`` counts, keyed by series and start of day."""
        return self.current().read(_DAILY_COUNTS)

    def minute_census(self, slices: list[int]) -> DataFrame:
        """Return partial ``readings`` counts per minute group for the days covering ``slices``."""
        return self.current().read(_MINUTE_COUNTS, _MINUTE_COUNTS.periods_of(slices))

    def add(self, batch: DataFrame) -> None:
        """Append a deduplicated batch, skipping any ``log_id`` already in the table or archive."""
        with self.load() as txn:
            self._copy_plain_files(txn)
            _append_logs(txn, find_new_logs(batch, _read_all_rows(txn)))

    def add_stream_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Append all rows of a micro-batch, unless that batch is already committed."""
        with self.load() as txn:
            self._copy_plain_files(txn)
            if batch_id > txn.notes.get("batch", -1):
                _append_logs(txn, batch)
                txn.notes["batch"] = batch_id

    def archive(self, cutoff: datetime, context_rows: int) -> None:
        """Atomically archive the rows before ``cutoff``, which must be a whole minute.

        The latest ``context_rows`` archived readings per series stay available through ``context``.

        Raises:
            ArchiveMismatchError: If checksum verification fails. No rows are removed.
        """
        if cutoff.second or cutoff.microsecond or cutoff.tzinfo:
            raise ValueError("the cutoff must be a whole minute of plant time")
        is_before_cutoff = holds(_row_time() < timestamp_ntz_lit(cutoff))
        with self.load() as txn, Workspace(self.spark, "context") as workspace:
            self._copy_plain_files(txn)
            partitions = [
                day for day in txn.periods(_LOGS) if day <= _LOGS.period_at(cutoff)
            ]
            logs = txn.read(_LOGS, partitions)
            archived = txn.append(_ARCHIVE, logs.filter(is_before_cutoff))
            if _checksum(archived) != _checksum(logs.filter(is_before_cutoff)):
                raise ArchiveMismatchError(
                    f"the archive of {self.path} differs from its source"
                )
            txn.replace(_LOGS, logs.filter(~is_before_cutoff), partitions)

            candidates = archived.union(txn.read(_CONTEXT)).withColumn(
                "raw", struct("*")
            )
            candidates = _filter_latest_minutes(
                clean_logs(_restore_line_id(txn, candidates)), context_rows, workspace
            )
            candidates, order_cols = in_series_order(candidates)
            recency_rank = row_number().over(
                Window.partitionBy(*SERIES_KEYS).orderBy(*map(desc, order_cols))
            )
            latest = candidates.withColumn("age", recency_rank).filter(
                col("age") <= context_rows
            )
            txn.replace(_CONTEXT, latest.select("raw.*"), txn.periods(_CONTEXT))
            txn.notes["cutoff"] = max(cutoff.isoformat(), txn.notes.get("cutoff", ""))

    def _plain_files(self) -> DataFrame | None:
        if not (
            self.folder.is_file() or self.folder.matching("[^_.]*") or "*" in self.path
        ):
            return None
        df = self.spark.read.parquet(self.path)
        return (
            df if "log_id" in df.columns else read_landed_lines(self.spark, self.path)
        )

    def _uncopied(self, version: Version) -> tuple[DataFrame | None, dict]:
        """Return rows found only in the unversioned files, and metadata marking them as copied."""
        if (unversioned_df := self._plain_files()) is None:
            return None, {}
        file_names = sorted(
            path.rpartition("/")[2] for path in unversioned_df.inputFiles()
        )
        fingerprint = sha256(str(file_names).encode()).hexdigest()
        if fingerprint == version.notes.get("copied"):
            return None, {}
        logs = _lines_to_logs(unversioned_df)
        if version.periods(_LOGS) or version.periods(_ARCHIVE):
            logs = find_new_logs(logs, _read_all_rows(version))
        return logs, {
            "copied": fingerprint,
            "lines": "line_id" in unversioned_df.columns,
        }

    def _with_uncopied(self, version: Version, logs: DataFrame) -> DataFrame:
        uncopied_logs, _ = self._uncopied(version)
        return logs if uncopied_logs is None else logs.unionByName(uncopied_logs)

    def _copy_plain_files(self, txn: LoadTransaction) -> None:
        uncopied_logs, metadata = self._uncopied(txn)
        if uncopied_logs is not None:
            _append_logs(txn, uncopied_logs)
            txn.notes.update(metadata)


def _restore_line_id(version: Version, logs: DataFrame) -> DataFrame:
    return (
        logs.withColumnRenamed("log_id", "line_id")
        if version.notes.get("lines")
        else logs
    )


def _lines_to_logs(rows: DataFrame) -> DataFrame:
    """Convert landed lines to logs, with ``line_id`` as ``log_id`` and a null ``received_at``."""
    if "received_at" not in rows.columns:
        rows = rows.withColumn("received_at", lit(None))
    return conform_to_schema(rows.withColumnRenamed("line_id", "log_id"), LOG_SCHEMA)


def _read_all_rows(version: Version) -> DataFrame:
    return version.read(_LOGS).union(version.read(_ARCHIVE))


def _append_logs(txn: LoadTransaction, logs: DataFrame) -> None:
    readings = with_window_timestamp(clean_logs(txn.append(_LOGS, logs)))
    minute_counts = readings.groupBy(*FACT_GRAIN).agg(count("*").alias("readings"))
    day = truncate_time("day", col("window_timestamp")).alias("window_timestamp")
    txn.append(
        _DAILY_COUNTS,
        _sum_reading_counts(
            txn.append(_MINUTE_COUNTS, minute_counts).select(
                *SERIES_KEYS, day, "readings"
            )
        ),
    )


def _filter_latest_minutes(
    readings: DataFrame, num_readings: int, workspace: Workspace
) -> DataFrame:
    """Keep the minutes with each series' latest ``num_readings`` readings, to reduce sorting."""
    readings = with_window_timestamp(readings)
    newest_first = Window.partitionBy(*SERIES_KEYS).orderBy(desc("window_timestamp"))
    later_count = F.sum("count").over(newest_first) - col("count")
    minute_counts = (
        readings.groupBy(*SERIES_MINUTE_KEYS).count().withColumn("later", later_count)
    )
    # Materialize the keys so Spark knows they are small enough to join without shuffling readings.
    latest_minutes = workspace.table(
        minute_counts.filter(col("later") < num_readings).select(*SERIES_MINUTE_KEYS),
        "minutes",
    )
    return readings.join(latest_minutes, list(SERIES_MINUTE_KEYS), "semi")


def _checksum(logs: DataFrame) -> tuple:
    row_hash = xxhash64(*LOG_SCHEMA.names).cast("decimal(20,0)")
    return tuple(logs.agg(count("*"), F.sum(row_hash)).first())
