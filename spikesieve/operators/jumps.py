"""Traverse an array of forward pointers using pointer doubling.

``jumps[i]`` is an index greater than ``i``, or ``len(jumps)`` if the path ends at ``i``.
"""

import numpy as np


def trace_path(start: int, jumps: np.ndarray) -> np.ndarray:
    """Return the indices visited from ``start``, including ``start`` unless it is past the end."""
    end = len(jumps)
    path = np.array([start])
    pointers = np.append(jumps, end)
    while path[-1] < end:
        path = np.concatenate([path, pointers[path]])
        pointers = pointers[pointers]
    return path[path < end]


def find_path_ends(jumps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each index, return the last index on its path and the number of hops to reach it."""
    hop_counts = (jumps < len(jumps)).astype(np.int64)
    endpoints = np.where(hop_counts, jumps, np.arange(len(jumps)))
    while hop_counts[endpoints].any():
        hop_counts = hop_counts + hop_counts[endpoints]
        endpoints = endpoints[endpoints]
    return endpoints, hop_counts
