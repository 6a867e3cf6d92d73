"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

They are written tables, so they outlive any executor.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spikesieve.session import settings
from spikesieve.sources.files import WorkFolder
from spikesieve.sources.tables import read_folders

SMALL_INPUT_SETTING = "spark.spikesieve.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 16 * 1024 * 1024

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _create_work_folder(spark: SparkSession, label: str) -> WorkFolder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spikesieve-"))
        root = sc.getCheckpointDir()
    return WorkFolder(spark, root, label)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is shared by all executors and deleted on application exit."""
    folder = _create_work_folder(spark, label)
    folder.remove_on_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Like ``create_scratch_folder``, but delete the folder when the ``with`` block exits.

    This keeps long-running streams from filling the disk.
    """
    folder = _create_work_folder(spark, label)
    try:
        yield folder.path
    finally:
        folder.remove()


class Workspace:
    """Named scratch tables, deleted on application exit or at the end of a ``with`` block."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = _create_work_folder(spark, label)
        self._folder.remove_on_exit()

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame to a new scratch table and read it back to truncate its lineage."""
        path = f"{self._folder.path}/{name}"
        with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path)
        return read_folders(df.sparkSession, df.schema, [path])

    def drop(self, name: str) -> None:
        """Delete a scratch table."""
        self._folder.remove(name)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table kept until application exit, and read it back."""
    return Workspace(df.sparkSession, label).table(df, "rows")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source tables. Unknown sizes count as very large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether the input is small enough for a single task, without triggering a job."""
    threshold = df.sparkSession.conf.get(
        SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
    )
    return estimate_input_bytes(df) < int(threshold)


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame for reuse, unless its input is small and recomputing is cheaper."""
    return df if is_small_input(df) else materialize(df, label)
