"""Tests for uniform shuffling into shards of exact size."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from spikesieve.llm import sharding
from spikesieve.llm.queries import SHARDS, shuffled_shards
from spikesieve.llm.sharding import (
    sample_multivariate_hypergeometric,
    sample_block_allocation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df, with_conflicting_columns


def assert_balanced_shards(rows, num_shards):
    expected_positions = [(n % num_shards, n // num_shards) for n in range(len(rows))]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_positions)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([4, 0, 3, 2])
    trials = 6000
    sample_counts = Counter(
        tuple(sample_multivariate_hypergeometric(rng, population, 4).tolist())
        for _ in range(trials)
    )
    assert len(sample_counts) == 11
    for sample, observed in sample_counts.items():
        expected = (
            trials * math.prod(map(math.comb, population, sample)) / math.comb(9, 4)
        )
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_separately_sampled_allocations_match_marginals_at_trillion_row_scale():
    block_sizes = np.array([10**12, 1, 5 * 10**11, 7, 3 * 10**9])
    capacities = np.array([block_sizes.sum() - 10**11, 0, 10**11 - 3, 3])
    matrix = np.array(
        [
            sample_block_allocation(block, block_sizes, capacities, seed=5)
            for block in range(len(block_sizes))
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == block_sizes).all() and (
        matrix.sum(axis=0) == capacities
    ).all()


def test_shuffle_is_uniform_and_write_preserves_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "_BLOCK_BITS", 9)
    df = spark.range(6001, numPartitions=3)
    shuffled_df = shuffle_into_shards(df, 4, seed=1)
    results = sorted(shuffled_df.collect(), key=lambda row: (row.shard, row.slot))
    shuffled_ids = [row.id for row in results]
    assert_balanced_shards(results, 4)
    assert sorted(shuffled_ids) == list(range(6001))

    bin_counts, *_ = np.histogram2d(shuffled_ids, range(6001), bins=10)
    assert 45 < ((bin_counts - 60) ** 2 / 60).sum() < 130
    assert np.mean(np.diff(shuffled_ids) > 0) == pytest.approx(0.5, abs=0.02)
    assert sorted(shuffle_into_shards(df, 4, seed=1).collect()) == sorted(results)
    assert sorted(shuffle_into_shards(df, 4, seed=2).collect()) != sorted(results)

    write_shards(shuffled_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    assert len(files) > 4
    assert [
        n for file in files for n in pq.ParquetFile(file).read()["id"].to_pylist()
    ] == shuffled_ids


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same"]
    df = with_conflicting_columns(
        make_texts_df(spark, texts, [None] * len(texts)), "shard", "slot", "_place"
    )
    results = shuffle_into_shards(df, 12).collect()
    assert_balanced_shards(results, 12)
    assert Counter((r.text, r["_place"]) for r in results) == Counter(
        (t, "extra") for t in texts
    )
    assert shuffle_into_shards(df.limit(0), 3).collect() == []
    with pytest.raises(ValueError):
        shuffle_into_shards(df, 0)


def test_query_preserves_every_document_text(spark, floor_dir, documents):
    results = sorted(shuffled_shards(spark, floor_dir).collect())
    assert_balanced_shards(results, SHARDS)
    payloads = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in documents]
    assert [row[:4] for row in results] == [
        (n, len(b) + 16, crc32(b), "rows") for n, b in payloads
    ]
