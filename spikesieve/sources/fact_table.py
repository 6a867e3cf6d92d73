"""The minute fact table: versioned Parquet partitioned by date or hour.

Each partition is sorted by machine and time, so that Parquet statistics allow data skipping by
machine. A load writes each fact once, together with its previous values, so the data files also
serve as the change log.
"""

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    localtimestamp,
    struct,
)
from pyspark.sql.types import BooleanType

from spikesieve.functions.times import MICROSECOND, timestamp_ntz_lit
from spikesieve.operators.merge import RECOMPUTED_COLUMNS, merge_facts
from spikesieve.schemas import FACT_SCHEMA, extend_schema
from spikesieve.sources.files import MissingSourceError, require_source
from spikesieve.sources.tables import conform_to_schema
from spikesieve.sources.versions import (
    NO_SLICE,
    DataSet,
    Version,
    VersionedTable,
    slice_of,
)

_FACTS_DATASET = DataSet(
    "facts",
    extend_schema(FACT_SCHEMA, touched=BooleanType(), old=FACT_SCHEMA),
    "window_timestamp",
    order=("machine_id", "window_timestamp"),
    optional=("old",),
)
_DELETED_DATASET = DataSet("withdrawn", FACT_SCHEMA, "window_timestamp")


class InvalidKeysError(ValueError):
    """Incoming facts have a null key, a null window timestamp or duplicate keys."""


class FactTable(VersionedTable):
    """A versioned fact table stored at a given path."""

    def create_if_absent(self, hourly: bool = False) -> None:
        """Create an empty table if none exists. ``hourly`` partitions suit frequent small loads."""
        if not self.exists():
            self._require_layout()
            with self.load() as load:
                load.notes["hourly"] = (
                    hourly if load.number == 0 else _get_facts_dataset(load).hourly
                )

    def read(self) -> DataFrame:
        """Return a snapshot of the latest committed version, unaffected by later loads."""
        return self._open().read(_FACTS_DATASET).select(*FACT_SCHEMA.names)

    def read_slices(self, slices: Collection[int]) -> DataFrame:
        """Return the facts of some slices of time; none if the table does not exist."""
        version = self.current()
        return version.read_slices(_get_facts_dataset(version), slices).select(
            *FACT_SCHEMA.names
        )

    def lookup(self, machine_id: str, start: datetime, end: datetime) -> DataFrame:
        """Return a machine's facts in ``[start, end)``, pruning partitions outside that range."""
        version = self._open()
        first_period, last_period = map(
            _get_facts_dataset(version).period_at, (start, end - MICROSECOND)
        )
        facts = version.read(
            _FACTS_DATASET,
            [
                p
                for p in version.periods(_FACTS_DATASET)
                if first_period <= p <= last_period
            ],
        )
        minute = col("window_timestamp")
        in_range = (minute >= timestamp_ntz_lit(start)) & (
            minute < timestamp_ntz_lit(end)
        )
        matching_facts = facts.filter((col("machine_id") == machine_id) & in_range)
        return matching_facts.select(*FACT_SCHEMA.names)

    def changes(self, version_number: int) -> DataFrame:
        """Return a version's change feed: the ``old`` and ``new`` fact for each key it wrote.

        ``old`` is null for inserts, and ``new`` is null for deletes.
        """
        version = self.version(version_number)
        fact_struct = struct(*FACT_SCHEMA.names)
        upserts = (
            version.read_written(_FACTS_DATASET)
            .filter("touched")
            .select("old", fact_struct.alias("new"))
        )
        deletes = version.read_written(_DELETED_DATASET).select(
            fact_struct.alias("old")
        )
        return upserts.unionByName(deletes, allowMissingColumns=True)

    def adopt(self, facts: DataFrame) -> None:
        """Seed an empty table with a copy of the given facts, preserving their ``updated_at``."""
        self._require_layout()
        with self.load() as load:
            if load.periods(_FACTS_DATASET):
                raise ValueError(f"{self.path} holds facts already")
            load.append(_get_facts_dataset(load), _mark_inserted(facts))

    def upsert(
        self,
        facts: DataFrame,
        update_columns: Collection[str] = RECOMPUTED_COLUMNS,
        withdrawn: DataFrame | None = None,
        unique: bool = False,
    ) -> None:
        """Merge facts into the table by key, rewriting only the affected partitions.

        Args:
            facts: The facts to insert or update. ``updated_at`` is set to the current time.
                They are evaluated twice, so materialize them first if expensive to compute.
            update_columns: The columns to overwrite when a key already exists.
            withdrawn: The keys and window timestamps of facts to delete.
            unique: Whether the caller guarantees unique keys. Skips the duplicate check,
                avoiding a full shuffle.

        Raises:
            InvalidKeysError, ConcurrentLoadError: Before anything is written.
        """
        affected_slices, has_deletes = _validate_keys_and_get_slices(
            facts, withdrawn, unique
        )
        self._require_layout()
        incoming_facts = conform_to_schema(
            facts.withColumn("updated_at", localtimestamp()), FACT_SCHEMA
        )
        with self.load() as load:
            dataset = _get_facts_dataset(load)
            periods = dataset.periods_of(affected_slices).intersection(
                load.periods(dataset)
            )
            existing_facts = load.read(dataset, periods).select(*FACT_SCHEMA.names)
            if periods and has_deletes:
                deleted_facts = existing_facts.join(withdrawn, "metric_pk", "semi")
                load.replace(
                    _DELETED_DATASET, deleted_facts, load.periods(_DELETED_DATASET)
                )
                existing_facts = existing_facts.join(withdrawn, "metric_pk", "anti")
            if periods:
                load.replace(
                    dataset,
                    merge_facts(
                        existing_facts, incoming_facts, {*update_columns, "updated_at"}
                    ),
                    periods,
                )
            else:
                load.append(dataset, _mark_inserted(incoming_facts))

    def _open(self) -> Version:
        version = self.current()
        if version.number < 0:
            raise MissingSourceError(f"no fact table at {self.path}")
        return version

    def _require_layout(self) -> None:
        """Raise if the folder contains unrelated data, which the new facts would shadow."""
        if unexpected_entries := self.folder.matching("[^_.]*"):
            raise ValueError(
                f"{self.path} holds {unexpected_entries[0]} and is no fact table"
            )


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``FactTable``, or any other Parquet table that has the fact columns."""
    require_source(spark, path)
    table = FactTable(spark, path)
    return (
        table.read()
        if table.exists()
        else conform_to_schema(spark.read.parquet(path), FACT_SCHEMA)
    )


def _get_facts_dataset(version: Version) -> DataSet:
    return replace(_FACTS_DATASET, hourly=version.notes.get("hourly", False))


def _mark_inserted(facts: DataFrame) -> DataFrame:
    return facts.withColumn("touched", lit(True))


def _validate_keys_and_get_slices(
    facts: DataFrame, withdrawn: DataFrame | None, unique: bool
) -> tuple[list[int], bool]:
    """Validate a load's keys and return the affected time slices and whether it has deletes."""
    columns = "metric_pk", slice_of(col("window_timestamp")).alias("slice")
    keys = facts.select(*columns, lit(False).alias("leaves"))
    if withdrawn is not None:
        keys = keys.union(withdrawn.select(*columns, lit(True)).distinct())
    is_invalid = col("metric_pk").isNull() | (col("slice") == NO_SLICE)
    if not unique:
        min_exprs = (F.min(name).alias(name) for name in ("slice", "leaves"))
        keys = keys.groupBy("metric_pk").agg(count("*").alias("uses"), *min_exprs)
        is_invalid |= col("uses") > 1
    totals = keys.agg(count_if(is_invalid), collect_set("slice"), count_if("leaves"))
    invalid_count, slices, delete_count = totals.first()
    if invalid_count:
        raise InvalidKeysError(
            f"{invalid_count} keys are null, repeated or without a minute"
        )
    return slices, delete_count > 0
