"""Assign global row numbers without moving all rows to a single partition."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from spikesieve.scratch import Workspace

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_position(
    df: DataFrame, name: str, workspace: Workspace, *order: Column | str
) -> DataFrame:
    """Add a zero-based row number. Materializes sorted rows and collects a count per partition."""
    ordered = df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    ordered = workspace.table(ordered, name)
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    counts = dict(ordered.groupBy(partition_id).count().collect())
    offsets = np.cumsum([0, *(counts.get(i, 0) for i in range(max(counts, default=0)))])
    return ordered.withColumn(
        name, lit(offsets)[partition_id] + col(name) % (1 << _ROW_BITS)
    )
