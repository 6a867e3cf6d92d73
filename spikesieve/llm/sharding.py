"""Shuffle all rows uniformly at random and split them into equal-sized shards.

Under a uniform permutation, the row counts sent from each input block to each output partition
form a matrix with a multivariate hypergeometric distribution. That matrix is sampled first; each
block then randomly assigns its rows to partitions, and each partition shuffles the rows it receives
(Gustedt, "Efficient sampling of random permutations", 2008).

Each shard is split into enough partitions to keep them about the size of a block, so no task
handles a whole shard of a large corpus. Only the marginal totals of the matrix are collected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    xxhash64,
)

from spikesieve.llm.frames import unique_column_name
from spikesieve.scratch import materialize

# A block is at most 2 ** _BLOCK_BITS consecutive rows of one input partition.
_BLOCK_BITS = 20


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive, zero-based position within its shard.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores column
    values, so nulls, long texts and duplicates are treated like any other row. Rows are first
    materialized with their input positions, so results are consistent across task retries, and
    across runs with the same seed and input partitions.
    """
    if shards < 1 or seed < 0:
        raise ValueError("shards must be positive and the seed not negative")
    rows = rows.drop("shard", "slot")
    row_id_col = unique_column_name(rows, "place")
    partition_col = unique_column_name(rows, "stretch")
    indexed_df = materialize(
        rows.withColumn(row_id_col, monotonically_increasing_id()), "blocks"
    )
    block_counts = sorted(
        indexed_df.groupBy(shiftright(row_id_col, _BLOCK_BITS)).count().collect()
    )
    block_ids, block_sizes = np.array(block_counts, np.int64).reshape(-1, 2).T

    partitions_per_shard = max(1, math.ceil(len(block_ids) / shards))
    partition_sizes = _split_evenly(
        _split_evenly(block_sizes.sum(), shards), partitions_per_shard
    )
    slot_offsets = (partition_sizes.cumsum(axis=1) - partition_sizes).ravel()

    @arrow_udf("int")
    def assign_partitions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_block, assignments = None, None
        for row_ids in batches:
            row_block_ids, positions = np.divmod(row_ids.to_numpy(), 1 << _BLOCK_BITS)
            partition_ids = np.empty(len(row_block_ids), np.int32)
            for block_index in np.searchsorted(
                block_ids, np.unique(row_block_ids)
            ).tolist():
                if block_index != cached_block:
                    allocation = sample_block_allocation(
                        block_index, block_sizes, partition_sizes.ravel(), seed
                    )
                    sorted_assignments = np.repeat(
                        np.arange(len(allocation)), allocation
                    )
                    cached_block = block_index
                    assignments = _make_rng(
                        seed, block_index, block_index + 1
                    ).permutation(sorted_assignments)
                in_block = row_block_ids == block_ids[block_index]
                partition_ids[in_block] = assignments[positions[in_block]]
            yield pa.array(partition_ids)

    shuffle_window = Window.partitionBy(partition_col).orderBy(
        xxhash64(lit(seed), row_id_col), row_id_col
    )
    output_columns = {
        "shard": floor(col(partition_col) / partitions_per_shard).cast("int"),
        "slot": lit(slot_offsets)[col(partition_col)]
        + row_number().over(shuffle_window)
        - 1,
    }
    assigned_df = indexed_df.withColumn(partition_col, assign_partitions(row_id_col))
    assigned_df = assigned_df.repartitionById(len(slot_offsets), partition_col)
    return assigned_df.withColumns(output_columns).drop(row_id_col, partition_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one directory per shard to a new path. Files read in name order are sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_block_allocation(
    block_index: int, block_sizes: np.ndarray, capacities: np.ndarray, seed: int
) -> np.ndarray:
    """Return how many rows one block sends to each output partition, given their ``capacities``.

    The capacities are split recursively between halves of the block range until one block remains.
    Each split has its own seed, so all tasks sample rows of the same matrix without storing it.
    """
    low, high = 0, len(block_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = sample_multivariate_hypergeometric(
            _make_rng(seed, low, high), capacities, int(block_sizes[low:middle].sum())
        )
        low, high, capacities = (
            (low, middle, left_counts)
            if block_index < middle
            else (middle, high, capacities - left_counts)
        )
    return capacities


def sample_multivariate_hypergeometric(
    rng: np.random.Generator, population_counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample without replacement from a population of any size, and return counts per category.

    NumPy's sampler is limited to a billion items. This one selects each item with equal probability
    and corrects any excess or shortfall the same way. No item is favoured, so the sample is uniform.
    """
    sample_counts = np.zeros_like(population_counts)
    while shortfall := sample_size - int(sample_counts.sum()):
        pool = population_counts - sample_counts if shortfall > 0 else sample_counts
        sample_counts += np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sample_counts


def _make_rng(seed: int, low: int, high: int) -> np.random.Generator:
    return np.random.default_rng([seed, low, high])


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    """Split each total, along a new last axis, into parts that differ by at most one."""
    return (np.asarray(totals)[..., None] + np.arange(num_parts)[::-1]) // num_parts
