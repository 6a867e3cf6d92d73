"""Minimal perfect hashing of distinct 64-bit fingerprints using hash-and-displace.

Fingerprints are hashed into small buckets. Each bucket stores a *pilot*, a hash seed that maps all
its keys to free slots; a single-key bucket stores the bitwise complement of its slot instead
(based on Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress", 2009).
"""

from itertools import count

import numpy as np

from spikesieve.llm.hashing import mix64

PILOT_TYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, each with one pilot, for ``num_keys`` keys."""
    return num_keys // 2 + 1


def compute_buckets(fingerprints: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each fingerprint's bucket, which is the index of its pilot."""
    return (mix64(fingerprints) % np.uint64(bucket_count(num_keys))).astype(np.int64)


def compute_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return a slot below ``num_keys`` for each fingerprint, indexed or not, given its pilot."""
    hashed = mix64(fingerprints ^ mix64(pilots.astype(np.uint64))) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct fingerprints to slots 0 to n - 1 without collisions.

    The largest buckets are placed first, while most slots are free. Equal-sized ones are batched.
    """
    num_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < num_keys:
        raise ValueError("fingerprints must be distinct")
    buckets = compute_buckets(fingerprints, num_keys)
    sorted_fingerprints = fingerprints[np.argsort(buckets)]
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    offsets = np.cumsum(sizes) - sizes
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    is_free = np.ones(num_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        candidate_pilots = count(1)
        while len(pending):
            pilots[pending] = next(candidate_pilots)
            members = sorted_fingerprints[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(members, pilots[pending, None], num_keys)
            can_place = is_free[slots].all(axis=1)
            _, inverse, slot_counts = np.unique(
                slots[can_place], return_inverse=True, return_counts=True
            )
            can_place[np.flatnonzero(can_place)] = (
                (slot_counts[inverse] == 1).reshape(-1, size).all(axis=1)
            )
            is_free[slots[can_place]] = False
            pending = pending[~can_place]
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
