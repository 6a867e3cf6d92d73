"""Validity checks and exact arithmetic for measure columns."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    format_string,
    lit,
    rint,
    signum,
    stddev_samp,
    try_sum,
    when,
)

from spikesieve.functions.columns import any_of, holds, total, integer_divide
from spikesieve.rules import DISCONNECT_VALUE
from spikesieve.schemas import MEASURES

_EXACT_TYPE = "decimal(36,18)"
_EXACT_RANGE = 1e6
_EXACT_INTEGER_LIMIT = 2.0**53
_DECIMAL_RANGE = 1e38


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def clean_measure(value: Column) -> Column:
    """Replace the disconnect sentinel and non-finite values with null."""
    return when(is_finite(value) & (value != DISCONNECT_VALUE), value)


def is_disconnected() -> Column:
    """Check whether any measure in a raw log row equals the sensor disconnect sentinel."""
    return holds(any_of(col(name) == DISCONNECT_VALUE for name in MEASURES))


def sample_stddev(value: Column) -> Column:
    """Compute the sample standard deviation, returning exactly 0 when all values are equal."""
    return when(F.min(value) < F.max(value), stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def _has_three_decimals(value: Column) -> Column:
    return rint(value * 1000) / 1000 == value


def to_thousandths(value: Column) -> Column:
    """Convert a double's decimal value to whole thousandths, rounding half away from zero."""
    return rint(
        when(_has_three_decimals(value), value).otherwise(F.round(value, 3)) * 1000
    )


def rounded_ratio(numerator: Column, count: Column, scale: int) -> Column:
    """Divide a decimal by a count and round half away from zero; return null if the count is 0.

    Decimal division already rounds, and double rounding could put the last digit off by one.
    """
    half_units = integer_divide(F.abs(numerator), lit(Decimal(5).scaleb(-scale - 1)))
    units = integer_divide(half_units + count, count * 2)
    return when(count > 0, signum(numerator) * units / 10**scale)


def decimal_mean(col_name: str) -> Column:
    """Compute the exact mean of a ``decimal(8,3)`` column, rounded to the same type."""
    return rounded_ratio(F.sum(col_name), F.count(col_name), 3).cast("decimal(8,3)")


def exact_mean(value: Column, scale: int) -> Column:
    """Compute the mean of doubles from their decimal values, rounding half away from zero.

    With a floating-point sum, the rounding of ties would depend on row order. Decimal sums are
    exact but several times slower, so values with up to three decimal places (the precision that
    testers send) are summed as integers. Very large values have no fractional part and are summed
    separately so that they can cancel out. No value is skipped: if a sum exceeds 38 digits, or the
    mean is too large for any fact column, this falls back to the unrounded floating-point mean.
    """
    is_fixed_point = _has_three_decimals(value) & (F.abs(value) < _EXACT_RANGE)
    is_large = F.abs(value) >= _EXACT_INTEGER_LIMIT
    fixed_point_sum = total(
        when(is_fixed_point, rint(value * 1000).cast("long"))
    ) * Decimal("0.001")
    exact_sum = (
        fixed_point_sum.cast(_EXACT_TYPE)
        + _decimal_sum(value, ~is_fixed_point & ~is_large, _EXACT_TYPE)
        + _decimal_sum(_format_double(value), is_large, "decimal(38,0)")
    )
    count = F.count(value)
    is_exact = (F.max(F.abs(value)) < _DECIMAL_RANGE) & (
        F.abs(exact_sum) < _EXACT_RANGE * count
    )
    return when(is_exact, rounded_ratio(exact_sum, count, scale)).otherwise(avg(value))


def _format_double(value: Column) -> Column:
    """Format a double with 15 digits if that round-trips. Java 17 prints 2e23 with 17 digits."""
    formatted = format_string("%.14e", value)
    return when(formatted.try_cast("double") == value, formatted).otherwise(
        value.cast("string")
    )


def _decimal_sum(value: Column, condition: Column, decimal_type: str) -> Column:
    """Sum values matching ``condition`` as decimals; return 0 if none match, null on overflow."""
    summed = try_sum(when(condition, value.try_cast(decimal_type))).try_cast(
        _EXACT_TYPE
    )
    return when(bool_or(condition), summed).otherwise(lit(0).cast(_EXACT_TYPE))
