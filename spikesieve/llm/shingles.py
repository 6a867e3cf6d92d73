"""Word shingling, MinHash signatures, and pairwise comparison of two bounded groups of texts.

Pairs are pruned as in BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search", 2012).
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from spikesieve.llm.hashing import mix64
from spikesieve.llm.texts import as_list, iter_block_slices, iter_blocks

# MinHash values are truncated to 16 bits, so distinct values collide with probability 1/65,536.
VALUE_TYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 2048
_PAIR_BATCH_SIZE = 1 << 16
_PIVOT_BLOCKING_KEY = np.uint64(0)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 100,000 for pairs exactly at the
    threshold, and far lower for more similar pairs. No pair below the threshold is ever reported.

    Attributes:
        words: The number of words per shingle. Text is lowercased and split on whitespace.
        threshold: The minimum Jaccard similarity of two shingle sets.
        bands, band_size: Texts are candidates if all MinHash values in any one LSH band match.
        step: The number of MinHash values compared between posterior checks.
        tolerance: A candidate is pruned once its probability of reaching the threshold is lower.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.words, self.bands, self.band_size, self.step) < 1:
            raise ValueError("words, bands, band_size and step must be positive")
        if not (0 < self.threshold <= 1 and 0 <= self.tolerance < 1):
            raise ValueError("threshold must lie in (0, 1] and tolerance in [0, 1)")

    @property
    def values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    def hurdles(self) -> list[tuple[int, int]]:
        """Return the pruning thresholds as (values compared, minimum matches required) pairs."""
        check_positions = [*range(self.step, self.values, self.step), self.values]
        return [
            (num_compared, self._fewest_matches(num_compared))
            for num_compared in check_positions
        ]

    def _fewest_matches(self, num_compared: int) -> int:
        """Return the minimum number of matches in ``num_compared`` values to avoid pruning.

        Under a uniform prior, m matches in n values give the posterior Beta(m + 1, n - m + 1).
        Its mass above t is P(X <= m) for X ~ Binomial(n + 1, t).
        """
        t, trials = self.threshold, num_compared + 1
        pmf = (
            math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
            for m in range(num_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than ``shingle_size`` words, even an empty one, produces a single shingle.
    """
    token_lists = pc.utf8_split_whitespace(
        pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    )
    tokens = token_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, as_list(tokens.dictionary)), np.uint64
    )
    lengths = token_lists.value_lengths().to_numpy().astype(np.int64)

    # Zero-pad each text so that shingles do not cross into the next one.
    pad_offsets = shingle_size * np.arange(len(texts))
    padded = np.zeros(len(tokens) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(tokens)) + np.repeat(pad_offsets, lengths)] = vocab_hashes[
        tokens.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])

    starts = np.cumsum(lengths) - lengths + pad_offsets
    ends = starts + np.maximum(lengths - shingle_size + 1, 1)
    return [_sorted_unique(hashes[start:end]) for start, end in zip(starts, ends)]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], num_hashes: int
) -> np.ndarray:
    """Return one row of MinHash values for each shingle set."""
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )[:, None]
    min_hashes = np.full(
        (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(min_hashes, shingle_sets):
        odd_hashes = shingles.astype(np.uint32) | 1
        for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (multipliers * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=row,
            )
    return (min_hashes >> 1).astype(VALUE_TYPE)


def find_band_matches(
    left: np.ndarray, right: np.ndarray, num_bands: int
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) signature pairs that share an LSH band."""
    banded = np.concatenate([left, right]).reshape(
        len(left) + len(right), num_bands, -1
    )
    band_keys = (
        (banded * mix64(np.arange(1, banded.shape[2] + 1, dtype=np.uint64)))
        .sum(axis=2)
        .T
    )
    is_candidate = np.zeros((len(left), len(right)), bool)
    for band in np.ascontiguousarray(band_keys):
        is_candidate |= band[: len(left), None] == band[len(left) :]
    return is_candidate


def prune_candidate_pairs(
    pairs: np.ndarray, signatures: np.ndarray, thresholds: list[tuple[int, int]]
) -> np.ndarray:
    """Compare signatures incrementally, and keep the pairs that meet every pruning threshold."""
    retained_batches = [pairs[:0]]
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        candidates = pairs[start : start + _PAIR_BATCH_SIZE]
        matches = 0
        offset = 0
        for num_compared, min_matches in thresholds:
            values = signatures[:, offset:num_compared]
            matches = matches + (
                values[candidates[:, 0]] == values[candidates[:, 1]]
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            offset = num_compared
        retained_batches.append(candidates)
    return np.concatenate(retained_batches)


def compute_jaccard(
    pairs: np.ndarray, texts: pa.Array, shingle_size: int
) -> np.ndarray:
    """Compute exact Jaccard similarity for pairs of row indices, shingling only those texts.

    Intersection sizes come from multiplying the text-by-shared-shingle matrix by its transpose.
    """
    if not len(pairs):
        return np.empty(0)
    is_used = np.bincount(pairs.ravel(), minlength=len(texts)) > 0
    shingle_sets = [
        shingles
        for block in iter_blocks([texts.filter(is_used)])
        for shingles in build_shingle_sets(block, shingle_size)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = (doc_freqs > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    order = np.argsort(columns)
    rows, columns = rows[order], columns[order]

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)
    num_shared = int(np.count_nonzero(doc_freqs > 1))
    for start in range(0, num_shared, _SHINGLE_BATCH_SIZE):
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLE_BATCH_SIZE, num_shared - start)),
            np.float32,
        )
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE]))
        incidence[rows[batch], columns[batch] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)

    left, right = (np.cumsum(is_used) - 1)[pairs].T
    intersection_sizes = overlaps[left, right]
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def compute_pivot_profiles(
    texts: pa.Array, pivots: pa.Array, config: SimilarityConfig
) -> pa.StructArray:
    """Return each text's exact Jaccard similarity to its pivot, and its blocking keys.

    The struct fields are ``likeness`` and ``clues``, respectively. Expects few distinct pivots.
    """
    scores, blocking_keys = [], []
    for block in iter_block_slices(texts):
        encoded_pivots = pivots[block].dictionary_encode()
        pivot_sets = build_shingle_sets(encoded_pivots.dictionary, config.words)
        text_sets = build_shingle_sets(texts[block], config.words)
        for shingles, pivot_index in zip(text_sets, encoded_pivots.indices.to_numpy()):
            pivot = pivot_sets[pivot_index]
            extra_shingles = shingles[
                pivot.take(np.searchsorted(pivot, shingles), mode="clip") != shingles
            ]
            scores.append(
                (len(shingles) - len(extra_shingles))
                / (len(pivot) + len(extra_shingles))
            )
            blocking_keys.append(
                select_blocking_keys(extra_shingles, len(shingles), config).astype(
                    np.int64
                )
            )
    fields = pa.array(scores, pa.float64()), pa.array(
        blocking_keys, pa.list_(pa.int64())
    )
    return pa.StructArray.from_arrays(fields, ["likeness", "clues"])


def select_blocking_keys(
    extra_shingles: np.ndarray, num_shingles: int, config: SimilarityConfig
) -> np.ndarray:
    """Select blocking keys so that near-duplicates with the same pivot share at least one.

    ``extra_shingles`` is the sorted subset of the text's ``num_shingles`` shingles absent from the
    pivot. A near-duplicate can miss only a limited number of them, and hash order is random, so the
    shortest prefix is selected whose probability of being missed entirely is within the tolerance.
    If the pivot's shingles alone could produce a match, one sentinel key represents all of them.
    """
    max_missing = num_shingles - math.ceil(
        num_shingles * config.threshold * (1 - 1e-12)
    )
    if len(extra_shingles) <= max_missing:
        return np.append(extra_shingles, _PIVOT_BLOCKING_KEY)
    positions = np.arange(max_missing)
    miss_probabilities = np.cumprod(
        (max_missing - positions) / (len(extra_shingles) - positions)
    )
    return extra_shingles[
        : np.count_nonzero(miss_probabilities >= config.tolerance) + 1
    ]


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
