"""Exact quantiles and moments for groups of any size.

Spark's ``percentile`` buffers all distinct values of a group in a single task's memory. This module
counts the values first and derives the quantiles from the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, sqrt, try_divide, when

from spikesieve.functions.measures import is_finite
from spikesieve.operators.chunks import with_running_sums
from spikesieve.scratch import materialize


def value_counts(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the frequency (``weight``) of each finite ``value`` per group and ``measure``."""
    values = [col(name).cast("double").alias(name) for name in measures]
    counts = (
        df.unpivot(list(keys), values, "measure", "value")
        .filter(is_finite(col("value")))
        .groupBy(*keys, "measure", "value")
        .agg(count("*").alias("weight"))
    )
    return materialize(counts, "value-counts")


def describe_values(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per group from value counts.

    The mean is computed in a separate pass, which keeps the standard deviation numerically stable
    regardless of the magnitude of the values.
    """
    value, weight = col("value"), col("weight")
    mean = when(F.min(value) < F.max(value), F.sum(weight * value) / F.sum(weight))
    means = counts.groupBy(*keys).agg(mean.otherwise(F.min(value)).alias("mean_value"))
    variance = try_divide(
        F.sum(weight * (value - col("mean_value")) ** 2), F.sum(weight) - 1
    )
    return (
        counts.join(means, list(keys))
        .groupBy(*keys, "mean_value")
        .agg(
            F.sum(weight).alias("value_count"),
            sqrt(variance).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], **quantiles: float
) -> DataFrame:
    """Compute the named quantiles per group and measure from the output of ``value_counts``.

    Quantile q is at zero-based position q * (n - 1), linearly interpolated between adjacent values.
    """
    group = [*keys, "measure"]
    sizes = counts.groupBy(*group).agg(F.sum("weight").alias("size"))
    ranked = with_running_sums(counts, group, ["value"], reached=col("weight")).join(
        sizes, group
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("reached") > position, col("value")))

    def quantile(probability: float) -> Column:
        position = (col("size") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked.groupBy(*group).agg(
        *(quantile(q).alias(name) for name, q in quantiles.items())
    )
