"""Append-only streaming sink that writes plain Parquet readable by external tools."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import LongType, StructType

from spikesieve.schemas import extend_schema
from spikesieve.sources.files import Location
from spikesieve.sources.tables import conform_to_schema, read_folders

BATCH_ID = "batch_id"
_COMPLETE_MARKER = "_COMPLETE"


class BatchLog:
    """A Parquet table partitioned by batch ID.

    A batch is committed once its completion marker exists. Writes are idempotent: retrying a
    batch after a restart overwrites its partition, so rows are neither lost nor duplicated.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema

    def write(self, df: DataFrame, batch_id: int) -> int:
        """Write and commit a batch, and return its row count."""
        partition_dir = f"{BATCH_ID}={batch_id}"
        observation = Observation()
        df = conform_to_schema(df, self._schema).observe(
            observation, count("*").alias("rows")
        )
        df.write.mode("overwrite").parquet(f"{self._folder.path}/{partition_dir}")
        self._folder.write_text(f"{partition_dir}/{_COMPLETE_MARKER}")
        return observation.get["rows"]

    def batch_ids(self) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        markers = self._folder.matching(f"{BATCH_ID}=*/{_COMPLETE_MARKER}")
        return sorted(
            int(marker.partition("/")[0].partition("=")[2]) for marker in markers
        )

    def read(self, batch_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed batches) with a ``batch_id`` column."""
        root = self._folder.path
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        folders = [f"{root}/{BATCH_ID}={batch_id}" for batch_id in selected_ids]
        schema = extend_schema(self._schema, **{BATCH_ID: LongType()})
        return read_folders(
            self._spark, schema, folders, **({"basePath": root} if folders else {})
        )
