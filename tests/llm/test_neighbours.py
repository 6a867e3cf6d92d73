"""Tests for nearest-neighbour search over learned partitions, checked against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from spikesieve.llm import neighbours
from spikesieve.llm.neighbours import (
    build_index,
    measure_recall,
    find_nearest_neighbours,
)
from spikesieve.llm.queries import embedding_neighbours
from spikesieve.llm.routing import partition_graph, neighbour_graph
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 3, (40, 12))
    return (
        centres[rng.integers(40, size=count)] + rng.normal(size=(count, 12))
    ).astype("f4")


def check_and_compute_recall(results, ids, vectors) -> float:
    """Assert that ranks and scores are correct, and return recall@10 against brute force."""
    hits = []
    for query_id, group in results.sort_values("rank").groupby("query_id"):
        distances = dict(
            zip(ids, np.linalg.norm(vectors - vectors[ids.index(query_id)], axis=1))
        )
        del distances[query_id]
        assert group["rank"].tolist() == list(range(1, 11))
        assert group["score"].is_monotonic_increasing
        assert group["score"].tolist() == pytest.approx(
            [distances[n] for n in group["vec_id"]], 1e-12
        )
        true_neighbours = sorted(distances, key=lambda n: (distances[n], n))[:10]
        hits += group["vec_id"].isin(true_neighbours).tolist()
    return float(np.mean(hits))


def test_partitions_are_balanced_and_colocate_neighbours():
    vectors = make_clustered_vectors(1400)
    graph = neighbour_graph(vectors)
    partition_ids = partition_graph(vectors, graph, 7)
    assert np.bincount(partition_ids).tolist() == [200] * 7
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85


def test_few_probes_meet_recall_target_on_skewed_data(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    vectors = make_clustered_vectors(4500)
    vectors[3000:] = vectors[0]
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = build_index(df, sample_size=2000)
    assert index.sizes.sum() == 4500
    assert index.probes <= index.router.partitions / 4

    queries_df = df.where("vec_id % 20 = 0")
    results = find_nearest_neighbours(index, queries_df).toPandas()
    assert len(results) == 225 * 10
    recall = check_and_compute_recall(results, list(range(4500)), vectors.astype(float))
    assert recall >= 0.9
    assert measure_recall(index, queries_df) == pytest.approx(recall)


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (4, [1.0, 0.0]),
        (2, [3e38, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (3, [9.0, 9.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    rows = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "vector", "partition", "rank", "score"
    )
    results = sorted(
        map(tuple, find_nearest_neighbours(build_index(rows), rows).collect())
    )
    assert len(results) == 5 * 4
    assert results[:3] == [(0, 1, 4, 0.0), (0, 2, 3, 1.0), (0, 3, 5, 1.0)]
    assert find_nearest_neighbours(build_index(rows.limit(0)), rows).collect() == []


def test_query_meets_recall_target(spark, floor_dir):
    table = pq.read_table(f"{floor_dir}/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    results = embedding_neighbours(spark, floor_dir).toPandas()
    assert set(results["query_id"]) == {n for n in ids if n % 100 == 0}
    assert check_and_compute_recall(results, ids, vectors) >= 0.9
