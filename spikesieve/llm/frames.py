"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)

from spikesieve.scratch import is_small_input


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def whole_text(text: Column | str) -> Column:
    """Sanitise text for Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1) that is deterministic across retries and runs."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(1 << 53)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since Spark reads it in a single task."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions) if is_small_input(df) else df


class WorkerSingleton:
    """An object built once per Python worker from broadcast data and reused across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Any], data: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's instance, building it on first access."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(state["data"])
        return state["built"]
