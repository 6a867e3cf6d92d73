"""Baseline control limits, with faulty readings excluded by iterative sigma clipping.

Each iteration recomputes the limits and removes the voltages outside them, until convergence.
Clipping only affects the two tails of a channel's distribution, so it runs on a summary of the
channel: its exact sums and its most extreme distinct voltages. If a stored tail is exhausted, the
summary is rebuilt from the remaining voltages. All comparisons are exact on the decimal
representations of the voltages, so a value exactly on a limit is kept.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace
from decimal import MAX_PREC, Decimal, localcontext
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType

from spikesieve.operators.batches import iter_sorted_groups
from spikesieve.operators.distributions import value_counts
from spikesieve.schemas import SERIES_KEYS, extend_schema
from spikesieve.scratch import materialize

# Number of distinct voltages stored per tail. This bounds memory and does not affect the result.
TAIL_VALUES = 4096

# Enough digits to distinguish any two doubles, from the largest down to the smallest.
_DECIMAL_PRECISION = 700
# Clipping output: the final statistics if it converged, otherwise the remaining value range.
_CLIP_RESULT_COLUMNS = {
    "settled": BooleanType(),
    "rounds": IntegerType(),
    "size": LongType(),
    "kept": LongType(),
    "centre": DoubleType(),
    "sigma": DoubleType(),
    "low": DoubleType(),
    "high": DoubleType(),
}


def compute_sigma_clipped_limits(
    readings: DataFrame, sigmas: float = 3.0, end_values: int = TAIL_VALUES
) -> DataFrame:
    """Compute each channel's sigma-clipped mean voltage, standard deviation and control limits."""
    if sigmas < 1 or end_values < 1:
        raise ValueError("sigmas and end_values must be at least 1")
    counts = value_counts(readings, SERIES_KEYS, ["voltage"]).select(
        *SERIES_KEYS, "value", "weight"
    )
    pass_results = [materialize(_sigma_clip(counts, sigmas, end_values), "trim")]
    while not (unconverged := pass_results[-1].where(~col("settled"))).isEmpty():
        remaining = counts.join(unconverged, list(SERIES_KEYS)).where(
            "value BETWEEN low AND high"
        )
        pass_results.append(
            materialize(
                _sigma_clip(remaining.select(*counts.columns), sigmas, end_values),
                "trim",
            )
        )

    centre = col("centre")
    margin = col("sigma") * sigmas
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("rounds").cast("int").alias("rounds"),
            F.max("kept").alias("kept"),
            (F.max("size") - F.max("kept")).alias("removed"),
            F.max("centre").alias("centre"),
            F.max("sigma").alias("sigma"),
        )
        .withColumns({"lower_limit": centre - margin, "upper_limit": centre + margin})
    )


def _sigma_clip(counts: DataFrame, sigmas: float, end_values: int) -> DataFrame:
    """Merge each channel's per-partition summaries and clip as far as the stored tails allow."""
    schema = extend_schema(counts.select(*SERIES_KEYS).schema, **_CLIP_RESULT_COLUMNS)

    def merge_summaries(partials: Iterator[_Ends]) -> _Ends:
        return reduce(
            lambda acc, partial: acc.joined(partial, end_values),
            partials,
            _Ends.of([], []),
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for channel, channel_batches in iter_sorted_groups(batches, SERIES_KEYS):
            summary = merge_summaries(
                _Ends.of(b["value"].to_numpy(), b["weight"].to_numpy())
                for b in channel_batches
            )
            yield pa.RecordBatch.from_pylist(
                [channel | {"ends": pickle.dumps(vars(summary))}]
            )

    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for channel, channel_batches in iter_sorted_groups(batches, SERIES_KEYS):
            partials = (
                _Ends(**pickle.loads(pickled.as_py()))
                for b in channel_batches
                for pickled in b["ends"]
            )
            stats = _clip_tails(merge_summaries(partials), Fraction(str(sigmas)))
            yield pa.RecordBatch.from_pylist([channel | stats], to_arrow_schema(schema))

    return (
        counts.sortWithinPartitions(*SERIES_KEYS)
        .mapInArrow(
            summarise_partition, "machine_id string, channel_id string, ends binary"
        )
        .repartition(*SERIES_KEYS)
        .sortWithinPartitions(*SERIES_KEYS)
        .mapInArrow(clip_partition, schema)
    )


@dataclass(frozen=True)
class _Ends:
    """Mergeable voltage summary: count, sum, sum of squares, and tail values with their weights."""

    count: int
    total: Fraction
    squares: Fraction
    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> "_Ends":
        """Build a summary that stores all of the given distinct voltages."""
        values = np.asarray(values, float)
        weights = np.asarray(weights, np.int64)
        terms = list(zip(map(Decimal, map(repr, values.tolist())), weights.tolist()))
        with localcontext() as ctx:
            ctx.prec = MAX_PREC
            total = sum(value * weight for value, weight in terms)
            sum_squares = sum(value * value * weight for value, weight in terms)
        return cls(
            int(weights.sum()), Fraction(total), Fraction(sum_squares), values, weights
        )

    def joined(self, other: "_Ends", end_values: int) -> "_Ends":
        """Merge with another summary, keeping ``end_values`` voltages per tail."""
        values = np.append(self.values, other.values)
        weights = np.append(self.weights, other.weights)
        tail_indices = np.delete(np.argsort(values), slice(end_values, -end_values))
        return replace(
            self._plus(other, 1),
            values=values[tail_indices],
            weights=weights[tail_indices],
        )

    def without(self, mask: np.ndarray) -> "_Ends":
        """Return a summary without the stored voltages selected by ``mask``."""
        remaining = self._plus(_Ends.of(self.values[mask], self.weights[mask]), -1)
        return replace(
            remaining, values=self.values[~mask], weights=self.weights[~mask]
        )

    def moments(self) -> tuple[Fraction, Fraction]:
        """Return the mean and sample variance. The variance is 0 for a single voltage."""
        mean = self.total / self.count
        return mean, (self.squares - self.total * mean) / max(self.count - 1, 1)

    def _plus(self, other: "_Ends", sign: int) -> "_Ends":
        additive_fields = ("count", "total", "squares")
        return replace(
            self,
            **{n: getattr(self, n) + sign * getattr(other, n) for n in additive_fields},
        )


def _clip_tails(summary: _Ends, sigmas: Fraction) -> dict:
    """Clip until convergence, or until the limits may exclude voltages that are not stored."""
    size = summary.count
    iterations = 0
    middle = len(summary.values) // 2
    inner_edges = (
        summary.values[middle - 1 : middle + 1] if summary.weights.sum() < size else []
    )
    while True:
        mean, variance = summary.moments()
        low, high = (
            _find_clip_bound(mean, sigmas**2 * variance, side) for side in (-1, 1)
        )
        is_outlier = (summary.values < low) | (summary.values > high)
        if any(not low <= edge <= high for edge in inner_edges):
            low, high = max(low, summary.values[0]), min(high, summary.values[-1])
            return {
                "settled": False,
                "rounds": iterations + 1,
                "size": size,
                "low": low,
                "high": high,
            }
        if not is_outlier.any():
            sigma = float(_root(variance)) if summary.count > 1 else None
            stats = {"kept": summary.count, "centre": float(mean), "sigma": sigma}
            return {"settled": True, "rounds": iterations, "size": size} | stats
        summary = summary.without(is_outlier)
        iterations = iterations + 1


def _find_clip_bound(mean: Fraction, squared_margin: Fraction, side: int) -> float:
    """Find the outermost double on one side whose decimal form is within the margin of the mean."""
    with localcontext() as ctx:
        ctx.prec = _DECIMAL_PRECISION
        limit = float(
            Decimal(mean.numerator) / mean.denominator + side * _root(squared_margin)
        )
    limit = math.nextafter(limit, side * math.inf)
    while (
        math.isinf(limit)
        or max(side * (Fraction(repr(limit)) - mean), 0) ** 2 > squared_margin
    ):
        limit = math.nextafter(limit, -side * math.inf)
    return limit


def _root(square: Fraction) -> Decimal:
    return (Decimal(square.numerator) / square.denominator).sqrt()
