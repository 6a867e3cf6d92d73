"""Validate and parse CSV lines against a schema.

Spark's CSV parser silently accepts unclosed quotes, supports only one null marker and parses text
such as ``1d`` as a number. Lines are therefore validated with a regex, and the parser is used only
to split them.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, from_csv, lit, when
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from spikesieve.functions.columns import all_of

# Null markers that testers emit for missing values.
NULL_VALUES = ["", "NA", "N/A", "NaN", "nan", "NULL", "null"]

# Embedded quotes are escaped by doubling. Spark would also treat NUL as an escape for such a quote
# and drop it, so charToEscapeQuoteEscaping is set to a Unicode noncharacter instead.
QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\ufffe"}

# Possessive quantifiers prevent a regex stack overflow on long fields.
_ANY_FIELD = r'(?:(?!")|"[^"]*+(?:""[^"]*+)*+")[^,]*+'
_DECIMAL = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_INTEGER = r"[+-]?+\d++"
_SHORT_INTEGER = r"[+-]?+\d{1,18}+"


def split_line(line: Column, schema: StructType) -> Column:
    """Split a CSV line into a struct of unquoted strings, using the schema's field names."""
    return from_csv(
        line, ", ".join(f"{name} string" for name in schema.names), QUOTE_OPTIONS
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a validated field to ``data_type``, converting null markers to null."""
    return when(~_is_missing(text), text.try_cast(data_type))


def line_reject_reason(line: Column, schema: StructType) -> Column:
    """Return the reason a line fails schema validation, or null if it is valid.

    ``bad_fields`` means an unclosed quote or the wrong number of fields. ``bad_number`` means a
    numeric field contains neither a null marker nor a valid number of the column's type.
    """

    def has_valid_numbers(integer_pattern: str) -> Column:
        patterns = {
            DoubleType(): _number_field_pattern(_DECIMAL),
            LongType(): _number_field_pattern(integer_pattern),
        }
        return _matches_fields(
            line, (patterns.get(field.dataType, _ANY_FIELD) for field in schema)
        )

    # Only the rare lines with an integer over 18 digits are split to check for 64-bit overflow.
    integer_fields = (
        split_line(line, schema)[f.name] for f in schema if f.dataType == LongType()
    )
    integers_in_range = all_of(
        _is_missing(text) | text.try_cast("long").isNotNull() for text in integer_fields
    )
    return (
        when(has_valid_numbers(_SHORT_INTEGER), None)
        .when(~_matches_fields(line, [_ANY_FIELD] * len(schema)), "bad_fields")
        .when(~(has_valid_numbers(_INTEGER) & integers_in_range), "bad_number")
    )


def _is_missing(text: Column) -> Column:
    return text.isNull() | array_contains(lit(NULL_VALUES), text)


def _number_field_pattern(number_pattern: str) -> str:
    value_pattern = "|".join([number_pattern, *map(re.escape, NULL_VALUES)])
    return f'(?:{value_pattern}|"(?:{value_pattern})")'


def _matches_fields(line: Column, field_patterns: Iterable[str]) -> Column:
    return line.rlike(r"\A" + ",".join(field_patterns) + r"\z")
