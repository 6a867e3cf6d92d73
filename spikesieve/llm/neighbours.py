"""Approximate nearest neighbour search by Euclidean distance over learned partitions.

Each vector is stored in the partition that a router ranks highest. A query probes its top-ranked
partitions and is compared exactly with every vector in them. The number of probes needed depends on
the data, so it is calibrated against brute-force search when the index is built.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    explode_outer,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from spikesieve.llm.frames import uniform_hash
from spikesieve.llm.routing import Router, fit_router
from spikesieve.scratch import materialize

# Approximate size limits for the query block and the partition cell that one task compares.
BLOCK_QUERIES = 8192
CELL_ROWS = 16384

_VECTOR_BATCH_SIZE = 256
_RESULT_SCHEMA = "query_id long, vec_id long, score double, partition int"


@dataclass(frozen=True)
class PartitionIndex:
    """A partitioned vector index.

    Attributes:
        rows: A materialized table of ``vec_id``, ``vector`` and ``partition``.
        sizes: The number of rows in each partition.
        probes: The number of partitions searched per query.
        recall: The recall measured on the calibration queries with this number of probes.
    """

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    sample_size: int = 16384,
    calibration_size: int = 256,
    seed: int = 0,
) -> PartitionIndex:
    """Index every valid row of a table with ``vec_id`` and ``embedding``, ignoring other columns.

    Rows are dropped if the ID or vector is null, or if the vector is zero, has a null or non-finite
    component, or does not have the most common dimension. Rows that share an ID are deduplicated,
    keeping the lexicographically smallest vector. The index may be empty.

    Args:
        k, target_recall: Queries probe enough partitions to reach this recall@k.
        sample_size: Maximum number of vectors collected to fit the router. One partition is created
            for every 64 of them.
        calibration_size: Maximum number of rows whose true neighbours are found by brute force.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors).groupBy(F.size("vector").alias("length")).count()
    )
    dimension, row_count = dimension_counts.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    valid_vectors = _deduplicate_vectors(vectors, dimension)

    sample = _to_matrix(
        _sample(valid_vectors, row_count, sample_size, seed).toArrow()["vector"],
        dimension,
    )
    sample = np.unique(sample, axis=0) if len(sample) else np.zeros((1, dimension))
    router = fit_router(sample, max(1, len(sample) // 64), seed)
    rows = materialize(
        valid_vectors.withColumn("partition", _select_probe_partitions(router, 1)[0]),
        "vectors",
    )
    counts = dict(rows.groupBy("partition").count().collect())
    sizes = np.array(
        [counts.get(partition, 0) for partition in range(router.partitions)]
    )

    exhaustive_index = PartitionIndex(rows, router, sizes, router.partitions, 1.0)
    calibration_queries = _sample(
        rows.drop("partition"), int(sizes.sum()), calibration_size, seed + 1
    )
    return _calibrate_probes(
        exhaustive_index, materialize(calibration_queries, "trial"), k, target_recall
    )


def find_nearest_neighbours(
    index: PartitionIndex, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for the k nearest found.

    ``queries`` has the same schema and validation as the indexed table. A query never matches the
    row with its own ID, and gets fewer than k rows only if the index has no more. The score is the
    double-precision distance between the original vectors, and ties go to the smaller ID.
    """
    valid_queries = _deduplicate_vectors(queries, len(index.router.centre))
    return _search(index, materialize(valid_queries, "queries"), k).drop("partition")


def measure_recall(index: PartitionIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the index's recall@k on ``queries``, measured against brute-force search."""
    ground_truth = find_nearest_neighbours(
        replace(index, probes=index.router.partitions), queries, k
    )
    retrieved = find_nearest_neighbours(index, queries, k).withColumn("hit", lit(True))
    joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    num_hits, num_expected = joined.agg(F.count("hit"), F.count("*")).first()
    return num_hits / num_expected if num_expected else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_valid)
    return valid_vectors.select(col("vec_id").cast("long"), vector.alias("vector"))


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(F.size("vector") == dimension)
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample(rows: DataFrame, row_count: int, size: int, seed: int) -> DataFrame:
    """Sample at most ``size`` rows. Prefiltering stops every task from emitting that many."""
    sample_hash = uniform_hash(seed, "vec_id")
    return (
        rows.filter(sample_hash * row_count < 2 * size).orderBy(sample_hash).limit(size)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    values = pa.chunked_array(vectors).combine_chunks().flatten()
    return (
        values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    )


def _select_probe_partitions(
    router: Router, probes: int, sizes: np.ndarray | None = None, rows: int = 0
) -> Column:
    """Return the top ``probes`` partitions for ``vector``, or more to cover ``rows`` rows."""

    @arrow_udf("array<int>")
    def route_vectors(vectors: pa.Array) -> pa.Array:
        probe_partitions = []
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            batch = _to_matrix(
                vectors[start : start + _VECTOR_BATCH_SIZE], len(router.centre)
            )
            for ranked in router.ranking(batch):
                min_probes = (
                    0
                    if sizes is None
                    else np.searchsorted(sizes[ranked].cumsum(), rows) + 1
                )
                probe_partitions.append(ranked[: max(probes, min_probes)].copy())
        return pa.array(probe_partitions, pa.list_(pa.int32()))

    return route_vectors("vector")


def _calibrate_probes(
    index: PartitionIndex, calibration_queries: DataFrame, k: int, target: float
) -> PartitionIndex:
    """Reduce an exhaustive index's probes while meeting ``target`` recall on the given queries."""
    ground_truth = (
        _search(index, calibration_queries, k).select("query_id", "partition").toArrow()
    )
    if not len(ground_truth):
        return index
    queries = calibration_queries.toArrow().sort_by("vec_id")
    ranking = index.router.ranking(
        _to_matrix(queries["vector"], len(index.router.centre))
    )
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    required_probes = (
        np.argsort(ranking, axis=1)[query_indices, ground_truth["partition"].to_numpy()]
        + 1
    )
    probes = int(np.quantile(required_probes, target, method="higher"))
    return replace(
        index, probes=probes, recall=float(np.mean(required_probes <= probes))
    )


def _search(index: PartitionIndex, queries: DataFrame, k: int) -> DataFrame:
    # Salt skewed partitions, such as those with many duplicates of one vector, into more cells.
    cell_rows = min(CELL_ROWS, 2 * index.sizes.mean() + 1)
    num_cells = lit(np.ceil(index.sizes / cell_rows).astype(np.int64))[col("partition")]
    num_blocks = lit(max(1, math.ceil(queries.count() / BLOCK_QUERIES)))
    salt = xxhash64("vec_id")

    def explode_range(count: Column) -> Column:
        return explode(sequence(lit(0), count.cast("long") - 1))

    salted_vectors = index.rows.withColumn("cell", pmod(salt, num_cells)).withColumn(
        "block", explode_range(num_blocks)
    )
    probe_partitions = _select_probe_partitions(
        index.router, index.probes, index.sizes, k + 1
    )
    routed_queries = queries.withColumn(
        "partition", explode_outer(probe_partitions)
    ).filter(num_cells > 0)
    routed_queries = routed_queries.withColumn(
        "cell", explode_range(num_cells)
    ).withColumn("block", pmod(salt, num_blocks))

    tile_keys = ("partition", "cell", "block")
    dimension = len(index.router.centre)
    tiles = routed_queries.groupBy(*tile_keys).cogroup(
        salted_vectors.groupBy(*tile_keys)
    )
    candidates = tiles.applyInArrow(
        lambda block, cell: _rerank(block, cell, dimension, k), _RESULT_SCHEMA
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "partition"
    )
    return ranked.filter(col("rank") <= k)


def _rerank(block: pa.Table, cell: pa.Table, dimension: int, k: int) -> pa.Table:
    """Find the exact k nearest neighbours within a cell for each query in a block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(block) and len(cell):
        query_ids = block["vec_id"].to_numpy()
        queries = _to_matrix(block["vector"], dimension)
        ids = cell["vec_id"].to_numpy()
        points = _to_matrix(cell["vector"], dimension)
        for start in range(0, len(block), _VECTOR_BATCH_SIZE):
            batch = slice(start, start + _VECTOR_BATCH_SIZE)
            results.append(_exact_knn(query_ids[batch], queries[batch], ids, points, k))
    columns = dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )
    partition = cell["partition"][0].as_py() if len(cell) else 0
    return pa.table(
        columns | {"partition": np.full(len(columns["score"]), partition, np.int32)}
    )


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select candidates by matrix product, allowing for rounding, then rank by exact distance."""
    squared_norms = (queries * queries).sum(axis=1)[:, None] + (points * points).sum(
        axis=1
    )
    approx_sq_distances = squared_norms - 2 * queries @ points.T
    tolerance = 1e-12 * squared_norms
    kth = min(k, len(ids) - 1)
    cutoffs = np.partition(approx_sq_distances + tolerance, kth, axis=1)[:, kth, None]
    rows, columns = np.nonzero(
        ~(approx_sq_distances - tolerance > cutoffs) & (query_ids[:, None] != ids)
    )

    scores = np.empty(len(rows))
    for start in range(0, len(rows), CELL_ROWS):
        batch = slice(start, start + CELL_ROWS)
        scores[batch] = np.linalg.norm(
            queries[rows[batch]] - points[columns[batch]], axis=1
        )
    order = np.lexsort((ids[columns], scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]
