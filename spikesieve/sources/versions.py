"""Versioned Parquet datasets with atomic commits and snapshot isolation.

A load writes new folders under ``_data``, one per affected daily or hourly partition, and then
commits a manifest under ``_versions`` that lists the active folders. Nothing is overwritten, so
readers see all of a load or none of it, open snapshots stay readable, and files from an
interrupted load never appear in a manifest.
"""

import json
from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    substring,
    translate,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import LongType, StructType

from spikesieve.functions.times import time_bucket
from spikesieve.schemas import extend_schema
from spikesieve.scratch import is_small_input
from spikesieve.sources.claims import ConcurrentLoadError, sole_writer
from spikesieve.sources.files import Location, WorkFolder
from spikesieve.sources.tables import conform_to_schema, read_folders
from spikesieve.task_sizes import compute_task_count

# Rows are looked up by numbered time slice. Rows without a timestamp get a dedicated slice.
SLICE_DURATION = timedelta(minutes=10)
NO_SLICE = -1
UNDATED_PARTITION = "undated"
# Once a partition has this many folders in a size tier, they are compacted into one in the next.
FOLDERS_PER_CLASS = 8

_LAST_SLICE = (datetime.max - datetime.min) // SLICE_DURATION
_TIME = "_time"
_SLICE = "slice_no"
_PERIOD = "period"
_MANIFEST = "manifest.json"
_NAMED_TABLES_SETTING = "spark.spikesieve.namedTables"


def slice_of(time: Column) -> Column:
    """Return a timestamp's slice number, or ``NO_SLICE`` if null or outside years 1 to 9999."""
    slice_no = time_bucket(time, SLICE_DURATION)
    return when(year(time).between(1, 9999), slice_no).otherwise(NO_SLICE)


def collect_time_slices(rows: DataFrame, *time_cols: Column) -> list[int]:
    """Collect the distinct slices of timestamp columns. The date range bounds the result size."""
    slices_df = rows.select(explode(array(*map(slice_of, time_cols))))
    return [slice_no for (slice_no,) in slices_df.distinct().collect()]


@dataclass(frozen=True)
class DataSet:
    """A dataset partitioned by *period*: a date, or a date and an hour.

    Attributes:
        time: The name of the timestamp column, or a function that returns the column.
        order: Sort columns, chosen so that Parquet statistics allow most data to be skipped.
        gathered: Whether to rebalance rows into few files per partition before writing.
            Otherwise rows are shuffled only if there are too many for one task to sort.
        optional: Columns that a write may omit. They are read as null.
        merge: A function that combines rows during compaction.
    """

    name: str
    schema: StructType
    time: str | Callable[[], Column]
    hourly: bool = False
    order: tuple[str, ...] = (_SLICE,)
    gathered: bool = True
    optional: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def time_column(self) -> Column:
        """Return the timestamp column."""
        return col(self.time) if isinstance(self.time, str) else self.time()

    def period_column(self) -> Column:
        """Return the expression for a row's partition value."""
        time_prefix = substring(
            col(_TIME).cast("string"), 1, len(self.period_at(datetime.min))
        )
        return when(
            col(_SLICE) != NO_SLICE, translate(time_prefix, " ", "T")
        ).otherwise(UNDATED_PARTITION)

    def period_at(self, time: datetime) -> str:
        """Return the partition value for a timestamp. The values sort chronologically."""
        return (
            time.isoformat(timespec="hours") if self.hourly else time.date().isoformat()
        )

    def periods_of(self, slices: Iterable[int]) -> set[str]:
        """Return the partitions that contain the given slices."""
        start_times = (
            None if n == NO_SLICE else datetime.min + n * SLICE_DURATION for n in slices
        )
        return {
            self.period_at(start) if start else UNDATED_PARTITION
            for start in start_times
        }


class Version:
    """A snapshot of all datasets, with the writer's commit metadata in ``notes``."""

    def __init__(
        self, spark: SparkSession, path: str, number: int, manifest: str = "{}"
    ) -> None:
        self.spark = spark
        self.path = path
        self.number = number
        parsed_manifest = json.loads(manifest)
        self.notes: dict = parsed_manifest.get("notes", {})
        # Maps dataset and partition to entries of [folder name, size tier, version added].
        self._folders: dict[str, dict[str, list]] = parsed_manifest.get("folders", {})

    def periods(self, data: DataSet) -> list[str]:
        """List the non-empty partitions."""
        return sorted(self._folders.get(data.name, ()))

    def read(
        self, data: DataSet, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        return self._scan(data, self._entries(data, partitions)).drop(_SLICE)

    def read_slices(self, data: DataSet, slices: Collection[int]) -> DataFrame:
        """Read the given slices, scanning only the partitions that contain them."""
        rows = self._scan(data, self._entries(data, data.periods_of(slices)))
        return rows.filter(
            f"{_SLICE} IN ({', '.join(map(str, slices)) or 'NULL'})"
        ).drop(_SLICE)

    def read_written(self, data: DataSet) -> DataFrame:
        """Read the folders added in this version."""
        new_entries = (
            (partition, entry)
            for partition, entry in self._entries(data)
            if entry[2] == self.number
        )
        return self._scan(data, new_entries).drop(_SLICE)

    def folders(self) -> set[str]:
        """Return the folders under ``_data`` that this version references."""
        return {
            f"{entry[0]}/{_PERIOD}={partition}"
            for partitions in self._folders.values()
            for partition, entries in partitions.items()
            for entry in entries
        }

    def manifest(self) -> str:
        """Serialize this version's manifest to JSON."""
        return json.dumps(
            {"version": self.number, "notes": self.notes, "folders": self._folders}
        )

    def _entries(
        self, data: DataSet, partitions: Collection[str] | None = None
    ) -> Iterator[tuple]:
        entries_by_partition = self._folders.get(data.name, {})
        for partition in (
            entries_by_partition if partitions is None else sorted(partitions)
        ):
            yield from (
                (partition, entry) for entry in entries_by_partition.get(partition, ())
            )

    def _scan(self, data: DataSet, entries: Iterable[tuple]) -> DataFrame:
        paths = [
            f"{self.path}/_data/{entry[0]}/{_PERIOD}={partition}"
            for partition, entry in entries
        ]
        return read_folders(
            self.spark, extend_schema(data.schema, **{_SLICE: LongType()}), paths
        )


class LoadTransaction(Version):
    """A transaction that builds the next version and can read its own uncommitted writes."""

    def __init__(self, base: Version) -> None:
        super().__init__(base.spark, base.path, base.number + 1, base.manifest())
        self.removers: dict[str, Callable[[], None]] = {}

    def append(self, data: DataSet, rows: DataFrame) -> DataFrame:
        """Append rows and return them as written.

        Size-tiered compaction keeps both the folder count per partition and the write
        amplification logarithmic in the number of loads.
        """
        written_df = self._write(data, rows)
        entries_by_partition, size_tier = self._folders[data.name], 0
        while entries_to_compact := [
            (partition, entry)
            for partition, entries in entries_by_partition.items()
            if sum(entry[1] == size_tier for entry in entries) >= FOLDERS_PER_CLASS
            for entry in entries
            if entry[1] == size_tier
        ]:
            for partition, entry in entries_to_compact:
                entries_by_partition[partition].remove(entry)
            size_tier += 1
            self._write(
                data,
                data.merge(self._scan(data, entries_to_compact).drop(_SLICE)),
                size_tier,
            )
        return written_df

    def replace(
        self, data: DataSet, rows: DataFrame, partitions: Iterable[str]
    ) -> None:
        """Replace the contents of the given partitions with ``rows``."""
        for partition in partitions:
            self._folders.get(data.name, {}).pop(partition, None)
        self._write(data, rows)

    def _write(self, data: DataSet, rows: DataFrame, size_tier: int = 0) -> DataFrame:
        omitted_cols = set(data.optional) - set(rows.columns)
        rows = conform_to_schema(
            rows, StructType([f for f in data.schema if f.name not in omitted_cols])
        )
        rows = rows.withColumn(_TIME, data.time_column()).withColumn(
            _SLICE, slice_of(col(_TIME))
        )
        rows = rows.withColumn(_PERIOD, data.period_column()).drop(_TIME)
        if data.gathered:
            rows = rows.hint("rebalance", _PERIOD)
        elif (
            not is_small_input(rows)
            and (num_tasks := compute_task_count(self.spark, rows.count())) > 1
        ):
            # Range partitioning limits each task to a few periods; the hash splits skewed slices.
            num_tasks = max(num_tasks, self.spark.sparkContext.defaultParallelism)
            rows = rows.repartitionByRange(num_tasks, _SLICE, xxhash64(*rows.columns))
        folder = WorkFolder(self.spark, f"{self.path}/_data/{data.name}", "load")
        writer = rows.sortWithinPartitions(_PERIOD, *data.order).write.partitionBy(
            _PERIOD
        )
        writer.mode("append").parquet(folder.path)

        entry = [f"{data.name}/{folder.name}", size_tier, self.number]
        entries_by_partition = self._folders.setdefault(data.name, {})
        new_entries = []
        for name in folder.matching(f"{_PERIOD}=*"):
            partition = name.partition("=")[2]
            entries_by_partition.setdefault(partition, []).append(entry)
            new_entries.append((partition, entry))
            self.removers[f"{entry[0]}/{name}"] = partial(folder.remove, name)
        return self._scan(data, new_entries).drop(_SLICE)


class VersionedFolder:
    """A folder of versioned datasets that allows one writer at a time.

    Args:
        history: The number of versions for which superseded folders are retained. Only folders
            written by this instance are deleted. If ``None``, every version stays readable.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self.path = self.folder.path
        self._history = history
        self._removers: dict[str, Callable[[], None]] = {}
        self._superseded: deque[list[Callable[[], None]]] = deque()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._is_published(0)

    def version(self, number: int) -> Version:
        """Open a committed version. Numbering starts at 0; negative versions are empty."""
        if number < 0:
            return Version(self.spark, self.path, -1)
        return Version(
            self.spark, self.path, number, self.folder.read_text(_manifest_path(number))
        )

    def current(self) -> Version:
        """Open the latest version, using exponential search to avoid listing all versions."""
        latest, step = -1, 1
        while self._is_published(latest + step):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            latest += step * self._is_published(latest + step)
        return self.version(latest)

    def version_stream(self) -> DataFrame:
        """Return a stream that emits each ``version`` number as it is committed."""
        return self.spark.readStream.schema("version long").json(
            f"{self.path}/{_manifest_path('*')}"
        )

    def unused_folders(self) -> list[str]:
        """List the data folders referenced only by earlier versions or uncommitted loads."""
        all_folders = {
            name.removeprefix("_data/")
            for name in self.folder.matching("_data/*/*/*=*")
        }
        return [
            f"{self.path}/_data/{name}"
            for name in sorted(all_folders - self.current().folders())
        ]

    @contextmanager
    def load(self) -> Iterator[LoadTransaction]:
        """Yield a transaction, and commit it if the block succeeds and has made changes.

        Raises:
            ConcurrentLoadError: If another load is in progress.
        """
        if self.folder.is_file():
            raise ValueError(
                f"{self.path} is a single file, and nothing can be added to it"
            )
        with sole_writer(self.spark, f"{self.path}/_writers"):
            txn = LoadTransaction(self.current())
            initial_manifest = txn.manifest()
            yield txn
            if txn.manifest() != initial_manifest:
                self._publish(txn)

    def _publish(self, txn: LoadTransaction) -> None:
        """Commit a transaction as the next version.

        Only one writer can commit each version, even if a stalled writer has lost its lock.
        """
        staging_folder = WorkFolder(self.spark, f"{self.path}/_writers", "draft")
        staging_folder.write_text(_MANIFEST, txn.manifest())
        self.folder.make("_versions")
        if not self._is_published(txn.number):
            self.folder.move(
                f"_writers/{staging_folder.name}", f"_versions/{txn.number}"
            )
        if self.version(txn.number).manifest() != txn.manifest():
            raise ConcurrentLoadError(
                f"another load has changed {self.path} in the meantime"
            )
        if self._history is not None:
            self._removers |= txn.removers
            superseded_folders = self._removers.keys() - txn.folders()
            self._superseded.append(
                [self._removers.pop(name) for name in superseded_folders]
            )
            if len(self._superseded) > self._history:
                for remove in self._superseded.popleft():
                    remove()

    def _is_published(self, number: int) -> bool:
        return self.folder.exists(_manifest_path(number))


class VersionedTable(VersionedFolder, ABC):
    """A versioned folder exposed as a single table that Spark SQL can query by name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the rows of the latest committed version."""

    def register(self, name: str) -> None:
        """Register the table as a temp view that is refreshed on every commit in this session."""
        self.read().createOrReplaceTempView(name)
        self.spark.conf.set(
            _NAMED_TABLES_SETTING, json.dumps(self._named_paths() | {name: self.path})
        )

    def _publish(self, txn: LoadTransaction) -> None:
        super()._publish(txn)
        for name, path in self._named_paths().items():
            if path == self.path:
                self.read().createOrReplaceTempView(name)

    def _named_paths(self) -> dict[str, str]:
        return json.loads(self.spark.conf.get(_NAMED_TABLES_SETTING, "{}"))


def _manifest_path(number: int | str) -> str:
    return f"_versions/{number}/{_MANIFEST}"
