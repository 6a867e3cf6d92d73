"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from spikesieve.llm import jaccard_join
from spikesieve.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from spikesieve.llm.queries import near_duplicate_classes
from spikesieve.llm.shingles import (
    SimilarityConfig,
    find_band_matches,
    select_blocking_keys,
    compute_jaccard,
    prune_candidate_pairs,
    compute_minhash_signatures,
)
from spikesieve.session import settings
from tests.llm.corpus import (
    generate_text,
    make_texts_df,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = (text or "").lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def brute_force_similar_pairs(texts) -> dict[tuple[int, int], float]:
    shingle_sets = list(map(shingles, texts))
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    scores = {
        (a, b): n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def reference_clusters(texts, ids) -> list[tuple]:
    edges = brute_force_similar_pairs(texts)
    clusters = [{n} for n in range(len(texts))]
    for a, b in edges:
        for member in (merged := clusters[a] | clusters[b]):
            clusters[member] = merged
    degrees = Counter(node for pair in edges for node in pair)
    return [
        (ids[n], ids[min(cluster)], degrees[n]) for n, cluster in enumerate(clusters)
    ]


@pytest.fixture(scope="module")
def tangled():
    """Build a corpus with similarity chains, shared boilerplate and pairs at the threshold.

    About a third of the documents are near-duplicates of a single text.
    """
    rng, texts = random.Random(0), []
    for i in range(90):
        edited = words(110, 1)
        for position in rng.sample(range(110), rng.randint(0, 3)):
            edited[position] = f"edit{i}"
        texts.append(" ".join(edited))
    texts += [" ".join(words(400, 2)[start : start + 60]) for start in range(0, 200, 4)]
    texts += [
        f"{generate_text(50, 3)} {generate_text(rng.randint(2, 30), seed)}"
        for seed in range(10, 90)
    ]
    texts += [" ".join(words(60, 4)[:length]) for length in (54, 44, 43)]
    texts += [generate_text(40, seed) for seed in range(100, 130)] + texts[85:105]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(jaccard_join, "MIN_PART_ROWS", 5)
    monkeypatch.setattr(jaccard_join, "MAX_PART_ROWS", 9)


@pytest.fixture
def sent(monkeypatch):
    """Record the number of rows that each join passes to the tile comparison step."""
    original_compare = jaccard_join._compare
    row_counts = []

    def compare_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_compare", compare_spy)
    return row_counts


def test_clusters_and_link_counts_are_exact_across_tiles(spark, tangled, small_tiles):
    actual = sorted(
        map(tuple, cluster_near_duplicates(make_texts_df(spark, tangled)).collect())
    )
    assert actual == reference_clusters(tangled, range(len(tangled)))


def test_deduplication_keeps_lowest_id_per_cluster(spark, tangled, small_tiles):
    actual = drop_near_duplicates(make_texts_df(spark, tangled)).collect()
    cluster_ids = {
        min_id for _, min_id, _ in reference_clusters(tangled, range(len(tangled)))
    }
    assert sorted(row.doc_id for row in actual) == sorted(cluster_ids)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, sent
):
    texts = [f"{generate_text(60, 1)} visitor{i}" for i in range(3000)]
    actual = (
        cluster_near_duplicates(make_texts_df(spark, texts))
        .select("class_id", "links")
        .collect()
    )
    assert Counter(map(tuple, actual)) == {(0, 2999): 3000}
    assert sent == [0]


def test_texts_that_share_only_boilerplate_are_not_compared(spark, sent):
    articles = [
        " ".join(f"a{i}w{position}" for position in range(40)) for i in range(3000)
    ]
    texts = [f"{generate_text(90, 1)} {article}" for article in articles]
    texts += [f"{text} reposted" for text in texts[:300]]
    actual = sorted(
        map(tuple, cluster_near_duplicates(make_texts_df(spark, texts)).collect())
    )
    assert actual == [(n, n % 3000, int(n % 3000 < 300)) for n in range(3300)]
    assert 600 <= sum(sent) < 660


@pytest.mark.parametrize("boilerplate", [0, 30, 60, 79, 80])
@pytest.mark.parametrize("apart", [(10, 10), (20, 0), (3, 17)])
def test_texts_at_threshold_share_a_blocking_key(boilerplate, apart):
    for hashes in np.random.default_rng(0).integers(1, 2**64, (500, 100), np.uint64):
        shared, *unique = np.split(
            hashes[boilerplate:], [80 - boilerplate, -apart[1] or 100]
        )
        left_keys, right_keys = (
            select_blocking_keys(np.union1d(shared, u), 80 + len(u), SimilarityConfig())
            for u in unique
        )
        assert len(np.intersect1d(left_keys, right_keys))


def test_long_text_needs_few_blocking_keys_unless_tolerance_is_zero():
    hashes = np.arange(1, 5001, dtype=np.uint64)
    assert len(select_blocking_keys(hashes, 10_000, SimilarityConfig())) == 16
    assert (
        len(select_blocking_keys(hashes, 10_000, SimilarityConfig(tolerance=0))) == 2001
    )


def test_tiles_of_a_skewed_group_are_distributed_across_tasks(
    spark, small_tiles, monkeypatch
):
    def emit_partition_id(tile, *_):
        return pa.table(
            {"a": [TaskContext.get().partitionId()], "b": [99], "jaccard": [0.0]}
        )

    monkeypatch.setattr(jaccard_join, "_list_pairs", emit_partition_id)
    skewed_df = make_texts_df(
        spark, [f"{generate_text(2000, 1)} visitor{i}" for i in range(60)]
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_input_conf):
        tiles_per_task = Counter(
            row.doc_id for row in find_similar_pairs(skewed_df).collect()
        )
    assert max(tiles_per_task.values()) < 0.6 * tiles_per_task.total()


def test_each_similar_pair_of_distinct_texts_is_returned_once(
    spark, tangled, small_tiles
):
    first_ids = {tangled.index(text) for text in tangled}
    expected = [
        (*pair, score)
        for pair, score in brute_force_similar_pairs(tangled).items()
        if set(pair) <= first_ids
    ]
    actual = find_similar_pairs(make_texts_df(spark, tangled)).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
    assert any(score == 0.8 for *_, score in expected)


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = generate_text(150_000, 1)
    short_text = generate_text(30, 2)
    expected = [
        (1, None),
        (4, "Two words"),
        (6, "two"),
        (7, long_text),
        (9, short_text),
        (9, generate_text(30, 3)),
    ]
    expected += [(None, generate_text(30, 4))]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, " two\twords "),
        (8, long_text + " more"),
        (None, short_text),
    ]
    ids, texts = zip(*duplicates, *expected, (9, short_text))
    df = with_conflicting_columns(
        make_texts_df(spark, texts, ids), "key", "_key", "_turn", "node", "links"
    )
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        row + ("extra",) * 5 for row in expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_texts_df(spark, [])).collect() == []


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    pairs = np.arange(2000).reshape(-1, 2)

    def make_signatures(num_shared):
        hashes = rng.integers(0, 2**64, (len(pairs), 100), np.uint64)
        num_unique = (100 - num_shared) // 2
        hash_sets = [
            side for row in hashes for side in (row[num_unique:], row[:-num_unique])
        ]
        return compute_minhash_signatures(hash_sets, config.values)

    similar = make_signatures(80)
    dissimilar = make_signatures(40)
    matches = (similar[::2] == similar[1::2]).sum(axis=1)
    assert matches.mean() == pytest.approx(0.8 * config.values, abs=0.6)
    assert matches.var() == pytest.approx(0.16 * config.values, rel=0.2)
    assert find_band_matches(similar[::2], similar[1::2], config.bands).diagonal().all()
    assert len(prune_candidate_pairs(pairs, similar, config.hurdles())) == len(pairs)
    assert len(prune_candidate_pairs(pairs, dissimilar, config.hurdles())) == 0
    assert len(
        prune_candidate_pairs(pairs, dissimilar, config.hurdles()[:2])
    ) < 0.1 * len(pairs)


def test_pruning_thresholds_are_where_posterior_crosses_tolerance():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)
    for num_compared, min_matches in config.hurdles():
        densities = [
            grid**m * (1 - grid) ** (num_compared - m)
            for m in (min_matches - 1, min_matches)
        ]
        prob_below, prob_at = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert prob_below < config.tolerance <= prob_at


def test_verification_counts_a_repeated_shingle_once():
    texts = pa.array(["a b " * 50, "unused", "A B a b a", "b a b a c"])
    assert compute_jaccard(np.array([[0, 2], [0, 3]]), texts, 5).tolist() == [0.5, 0]


def test_query_assigns_every_document_to_a_cluster(spark, floor_dir, documents):
    texts, ids = ([doc[name] for doc in documents] for name in ("text", "doc_id"))
    actual = sorted(map(tuple, near_duplicate_classes(spark, floor_dir).collect()))
    assert actual == reference_clusters(texts, ids)
