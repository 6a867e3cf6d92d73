"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source, and each source's sampling rate is its target divided by its size. A
document is emitted ``floor(rate)`` times, plus once more with probability equal to the fractional
part. Per-source statistics stay in a DataFrame, so there can be any number of sources.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from spikesieve.functions.columns import total
from spikesieve.llm.frames import unique_column_name, uniform_hash
from spikesieve.operators.positions import with_position
from spikesieve.scratch import Workspace


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for mixing sources.

    Attributes:
        weights: A mapping of source name to weight, where unlisted sources get 0; or a sequence of
            weights assigned round-robin to the sources in code point order, nulls last.
        volume: The size of the mix as a multiple of the corpus size.
        max_epochs: Caps each source at this multiple of its size. Any shortfall is redistributed
            among the other sources by weight.
        seed: Seed for sampling the documents that get an extra copy.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    volume: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = (*weights, self.volume, self.max_epochs)
        if not weights or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "a recipe needs weights, and finite numbers that are not negative"
            )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    Null is treated as its own source, and a null text has size 0. A source of size 0 yields no
    copies. The extra copy is sampled by hashing ``doc_id``, or the text if that is null, so results
    are deterministic. Duplicate rows each count and all get the same number of copies.

    Args:
        docs: A DataFrame with ``doc_id``, ``text`` and ``source``.
        size: A size expression to use instead of the word count, such as a token count.
    """
    size = word_count("text") if size is None else coalesce(size, lit(0)).cast("long")
    source_sizes = docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    targets = _with_targets(_with_weights(source_sizes, config.weights), config)

    quota_col = unique_column_name(docs, "quota")
    quota = col(quota_col)
    quotas = targets.select(struct("source", "source_size", "target").alias(quota_col))
    rate = coalesce(try_divide(quota["target"], quota["source_size"]), lit(0.0))
    sample_hash = uniform_hash(
        config.seed, "doc_id", when(col("doc_id").isNull(), col("text"))
    )
    output_cols = {
        "size": size,
        "source_size": quota["source_size"],
        "target": quota["target"],
        "copies": floor(rate) + (sample_hash < rate - floor(rate)).cast("long"),
    }
    joined = docs.join(quotas, col("source").eqNullSafe(quota["source"]))
    return joined.withColumns(output_cols).drop(quota_col)


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per copy, with a zero-based ``epoch``."""
    sampled = plan_mix(docs, config, size).filter(col("copies") > 0)
    return sampled.withColumn("epoch", explode(sequence(lit(0), col("copies") - 1)))


def _with_weights(source_sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = col("source")
    workspace = Workspace(source_sizes.sparkSession, "sources")
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return workspace.table(source_sizes, "sizes").withColumn(
            "weight", coalesce(*weight_exprs, lit(0.0))
        )
    numbered = with_position(
        source_sizes, "position", workspace, source.asc_nulls_last()
    )
    weight_index = (col("position") % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(value) for value in weights])[weight_index]
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate each ``target`` by weight, redistributing the shortfall from capped sources."""
    weight = col("weight")
    max_size = col("source_size") * float(config.max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= max_size
        corpus_size, capped_size, uncapped_weight = sources.agg(
            total("source_size"),
            total(when(is_capped, col("source_size"))),
            total(when(~is_capped, weight)),
        ).first()
        remaining_budget = config.volume * corpus_size - config.max_epochs * capped_size
        if not uncapped_weight or remaining_budget / uncapped_weight <= size_per_weight:
            return sources.withColumn(
                "target", least(weight * size_per_weight, max_size)
            )
        size_per_weight = remaining_budget / uncapped_weight
