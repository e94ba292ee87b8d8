"""Numeric expressions that behave the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.text import build_padded_pattern

_NUMBER_PATTERN = (
    r"[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d+)?|(?i:nan|infinity|inf))"
)


def is_number(text: Column) -> Column:
    """Check whether the trimmed text is a decimal number, NaN or infinity.

    A cast alone is too lenient, as it also accepts Java literals such as `15d` and `0x1p3`.
    """
    return text.rlike(build_padded_pattern(_NUMBER_PATTERN))


def parse_number(text: Column) -> Column:
    """Parse the text as a double, returning null if it fails `is_number`."""
    # Plain decimals can be validated by the cast. For other numbers, strip padding and any sign before NaN,
    # both of which the cast rejects.
    normalized = F.regexp_extract(
        text, build_padded_pattern(rf"(?:[+-](?=[nN]))?({_NUMBER_PATTERN})"), 1
    )
    return (
        F.when(text.rlike(r"^[-.0-9]+\z"), text)
        .otherwise(normalized)
        .try_cast("double")
    )


def round_to_long(number: Column) -> Column:
    """Round half away from zero, returning null for NaN or 64-bit overflow.

    Doubling the fractional part gives the exact rounding direction without the decimal arithmetic of `round`.
    """
    truncated = number.cast("long")
    return F.when(
        (number >= -(2.0**63)) & (number < 2.0**63),
        truncated + ((number - truncated) * 2).cast("long"),
    )


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(number), number)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero or null."""
    return F.try_divide(numerator, denominator) * 100


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def varies(values: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Variance is unreliable for this because merging partial aggregates introduces floating-point error.
    """
    return F.min(values) < F.max(values)
