"""Naive Bayes language identification using hashed byte trigrams of words."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, lit

from spikesieve.llm.frames import uniform_hash, whole_text
from spikesieve.llm.texts import iter_block_slices, iter_blocks, flatten_bytes

# With 256 KB of weights per language, this bounds the data collected and sent to tasks.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Fraction of a text's trigrams modelled as uniform noise, such as names and quotations.
_NOISE_FRACTION = 0.02
# Each letter appears in three trigrams, so they are strongly correlated and are down-weighted.
_TRIGRAM_WEIGHT = 1 / 3


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratios against uniform noise, per language and trigram bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, text: Column | str) -> Column:
        """Score the full text per language, relative to noise. A text without letters scores 0."""
        weights = np.pad(self.log_ratios * _TRIGRAM_WEIGHT, ((0, 0), (0, 1)))

        @arrow_udf("array<double>")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_blocks(batches):
                buckets, offsets = _trigram_buckets(texts)
                scores = np.zeros((len(texts), len(weights)))
                for lang_id, lang_weights in enumerate(weights):
                    scores[:, lang_id] = np.add.reduceat(
                        lang_weights.take(buckets), offsets[:-1]
                    )
                list_offsets = len(weights) * np.arange(len(texts) + 1, dtype=np.int32)
                yield pa.ListArray.from_arrays(list_offsets, scores.ravel())

        return score(whole_text(text))


def fit_trigram_model(
    df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_per_language: int = 2000,
) -> TrigramModel:
    """Fit a model from trigram counts in a sample of labelled texts, ignoring unlabelled rows.

    Args:
        sample_per_language: Approximate number of rows to sample per language, by text hash.
            The sample is deduplicated.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = df.select(col(label_col).alias("label"), col(text_col).alias("text"))
    label_counts = labelled.dropna(subset="label").groupBy("label").count()
    label_counts = label_counts.orderBy("label").limit(MAX_LANGUAGES + 1).collect()
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")
    languages = tuple(language for language, _ in label_counts)
    bucket_counts = np.zeros((len(languages), _BUCKETS + 1))

    if languages:
        lang_id = (array_position(lit(list(languages)), col("label")) - 1).cast("int")
        sample_fraction = lit(
            [sample_per_language / count for _, count in label_counts]
        )[lang_id]
        sample = labelled.filter(uniform_hash(0, "text") < sample_fraction)
        sample = sample.select(
            lang_id.alias("number"), whole_text("text").alias("text")
        ).distinct()
        cell_counts = sample.mapInArrow(_count_trigrams, "cell long, uses long")
        cell_counts = (
            cell_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        bucket_counts.flat[cell_counts["cell"].to_numpy()] = cell_counts[
            "uses"
        ].to_numpy()

    probs = bucket_counts[:, :-1] / np.maximum(
        bucket_counts[:, :-1].sum(axis=1, keepdims=True), 1
    )
    ratios = (1 - _NOISE_FRACTION) * probs * _BUCKETS + _NOISE_FRACTION
    return TrigramModel(languages, np.log(ratios).astype(np.float32))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_block_slices(batch["text"]):
            buckets, offsets = _trigram_buckets(batch["text"][rows])
            lang_ids = np.repeat(
                batch["number"][rows].to_numpy().astype(np.int64), np.diff(offsets)
            )
            cells, counts = np.unique(
                lang_ids * (_BUCKETS + 1) + buckets, return_counts=True
            )
            yield pa.record_batch({"cell": cells, "uses": counts})


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and the offset of each text.

    Non-letter ASCII bytes are word boundaries and map to the extra bucket ``_BUCKETS``.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = flatten_bytes(pc.binary_join_element_wise("", lowered, "", " "))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    letters = np.pad(data * is_letter, 1).astype(np.uint32)
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    # Fibonacci hashing: the multiplier is 2 ** 32 divided by the golden ratio.
    buckets = trigrams * np.uint32(0x9E3779B9) >> (32 - _BUCKET_BITS)
    return np.where(is_letter, buckets, _BUCKETS).astype(np.intp), offsets
