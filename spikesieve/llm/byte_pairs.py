"""Encoding blocks of texts with a tokenizer of the ``tokenizers`` library."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from spikesieve.llm.texts import WordwiseEncoder, flatten_bytes

_WORD_BATCH_SIZE = 4096
_REMEMBERED_WORDS = 1_300_000


class BlockTokenizer:
    """Gives the library's own ids, but hands it each word only once where that is safe.

    Args:
        definition: The JSON text of the tokenizer. Truncation and padding are switched off.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, so the library's thread pool would only get in the way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._words = WordwiseEncoder(self._encode_words, _REMEMBERED_WORDS)

    def largest_id(self) -> int:
        """The largest id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the ids of each text, without added special tokens."""
        data, offsets = flatten_bytes(texts)
        return self._words.encode(
            data, offsets, _find_word_boundaries(data) if self._by_word else offsets
        )

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            some = words[start : start + _WORD_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            yield from zip(some, [encoding.ids for encoding in encodings])


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """The standard byte-level pattern never joins a word to the white space after it."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            token.rstrip or token.content.split() != [token.content] for token in added
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find the spaces and line feeds in UTF-8 that certainly follow no white space."""
    blanks = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
    last, second, third = (data[blanks - back] for back in (1, 2, 3))
    # White space beyond ASCII starts with C2 if it takes two bytes, and with E1 to E3 if three.
    may_be_space = (last >= 0x80) & (
        (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3))
    )
    return blanks[(last > ord(" ")) & ~may_be_space]
