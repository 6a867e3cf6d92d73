"""Text fingerprints for estimating compression-based similarity.

Lempel-Ziv parsing splits a text into phrases, each the shortest one not seen before. Similar texts
produce similar dictionaries, whose overlap can be estimated from a bottom-k sketch of the phrase
hashes (Raff and Nicholas, "An Alternative to NCD for Large Sequences,
Lempel-Ziv Jaccard Distance", 2017). No shuffle is required.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrow_udf,
    col,
    sort_array,
    when,
)
from xxhash import xxh32_intdigest

from spikesieve.llm.frames import unique_column_name, whole_text
from spikesieve.llm.texts import as_list, iter_blocks

SIGNATURE_SIZE = 128


def with_fingerprints(
    df: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    size: int = SIGNATURE_SIZE,
) -> DataFrame:
    """Add the ``size`` smallest phrase hashes of each text column as an ascending array.

    A fingerprint depends only on the full text, so identical texts and duplicate rows get identical
    fingerprints. Null and empty texts get an empty fingerprint.

    Args:
        text_cols: Maps output columns to text columns. Defaults to ``{"fingerprint": "text"}``.
    """
    text_cols = text_cols or {"fingerprint": "text"}
    num_cols = len(text_cols)

    @arrow_udf("array<array<int>>")
    def fingerprints_udf(text_lists: pa.Array) -> pa.Array:
        parts = [
            _compute_signatures(block, size)
            for block in iter_blocks([text_lists.flatten()])
        ]
        offsets = num_cols * np.arange(len(text_lists) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(parts))

    temp_col = unique_column_name(df, "fingerprints")
    df = df.withColumn(
        temp_col, fingerprints_udf(array(*map(whole_text, text_cols.values())))
    )
    return df.withColumns(
        {name: col(temp_col)[i] for i, name in enumerate(text_cols)}
    ).drop(temp_col)


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two phrase sets from their fingerprints.

    The result is exact if their union has at most ``size`` phrases, and is 1 for two empty texts.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    intersection = array_intersect(array_intersect(left, right), sample)
    return when(F.size(sample) == 0, 1.0).otherwise(
        F.size(intersection) / F.size(sample)
    )


def extract_lz_phrases(text: str) -> set[str]:
    """Return the Lempel-Ziv dictionary of a text."""
    seen = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def _compute_signatures(texts: pa.Array, size: int) -> pa.Array:
    """Compute a signature for each text in a block, parsing each distinct text only once."""
    encoded = texts.dictionary_encode()
    signatures = [
        _compute_signature(text, size) for text in as_list(encoded.dictionary)
    ]
    return pa.array(signatures, pa.list_(pa.int32())).take(encoded.indices)


def _compute_signature(text: str, size: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, extract_lz_phrases(text))), np.uint32
    )
    hashes = np.sort(hashes >> 1).astype(np.int32)
    return hashes[np.diff(hashes, prepend=-1) != 0][:size]
