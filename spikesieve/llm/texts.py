"""Utilities for processing Arrow string arrays in size-bounded blocks within a task."""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_MAX_CACHED_WORD_LENGTH = 32


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``block_bytes`` bytes. A text is never split, however long it is."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, block_starts = np.unique(
        (np.cumsum(sizes) - sizes) // block_bytes, return_index=True
    )
    return (slice(*bounds) for bounds in pairwise([*block_starts.tolist(), len(texts)]))


def iter_blocks(
    batches: Iterable[pa.Array], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts of all batches, in order, in blocks of about ``block_bytes`` bytes."""
    return (
        texts[block]
        for texts in batches
        for block in iter_block_slices(texts, block_bytes)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


class WordwiseEncoder:
    """Encodes texts word by word, using a bounded cache of encoded words.

    Args:
        encode_words: Takes distinct words and yields (word, token ids) pairs in any order.
        capacity: The number of words to cache, at about 170 bytes each.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[tuple[str, Sequence[int]]]],
        capacity: int,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray
    ) -> pa.ListArray:
        """Encode the output of ``flatten_bytes``. No token may span an offset in ``boundaries``."""
        is_start = np.zeros(len(data) + 1, bool)
        is_start[boundaries] = is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, buffers)
        words = words.dictionary_encode()
        packed = pa.array(
            self._packed_ids(as_list(words.dictionary)), pa.large_binary()
        )
        ids, id_offsets = flatten_bytes(packed.take(words.indices))
        text_offsets = id_offsets[np.searchsorted(starts, offsets)] // 4
        return pa.ListArray.from_arrays(
            text_offsets.astype(np.int32), ids.view(np.int32)
        )

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        if len(self._known) > self._capacity:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        packed = list(map(self._known.get, words))
        cache_misses = {
            words[index]: index for index, ids in enumerate(packed) if ids is None
        }
        for word, ids in self._encode_words(list(cache_misses)):
            packed[cache_misses[word]] = ids = array("i", ids).tobytes()
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                self._known[word] = ids
        return packed
