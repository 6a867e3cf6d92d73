"""Small general-purpose column helpers."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, coalesce, explode, lit


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards zero."""
    return call_function("div", dividend, lit(divisor))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into every filter that it pushes past the projection,
    but does not push filters on a generator's output past the generator. Filters on other columns
    are still pushed down to the scan.
    """
    return explode(array(expr))
