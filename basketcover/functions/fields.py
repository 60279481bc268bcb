"""Strict parsers for text fields. Values that don't match the expected format become null.

Spark's casts also accept tabs, type suffixes, ``NaN`` and partial dates, so each cast is guarded
by a regex. Leading and trailing spaces are always allowed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
PRICE_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"
)


def _matches_pattern(field: Column, pattern: str) -> Column:
    return field.rlike(rf"\A *+{pattern} *+\z")


def to_integer(field: Column, integer_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``integer_type``, returning null on overflow."""
    return F.when(
        _matches_pattern(field, INTEGER_PATTERN), field.try_cast(integer_type)
    )


def to_price(field: Column) -> Column:
    """Parse digits with an optional sign and fractional part as a double."""
    return F.when(_matches_pattern(field, PRICE_PATTERN), field.try_cast("double"))


def parse_timestamp_ntz(field: Column) -> Column:
    """Parse ``yyyy-MM-dd H:mm[:ss]`` as ``timestamp_ntz``, returning null if it is invalid."""
    return F.when(
        _matches_pattern(field, TIMESTAMP_PATTERN), field.try_cast("timestamp_ntz")
    )


def to_double_array(line: Column) -> Column:
    """Parse comma-separated decimals as doubles. Values that overflow become infinite."""
    is_numeric = _matches_pattern(
        line, rf"{DECIMAL_PATTERN}(?: *+, *+{DECIMAL_PATTERN})*+"
    )
    return F.when(is_numeric, F.split(line, ",").try_cast("array<double>"))


def null_if_empty(field: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(field != "", field)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter it pushes below the projection.
    A generator prevents that, so a line is parsed once no matter how many checks use the result.
    """
    return F.explode(F.array(value))
