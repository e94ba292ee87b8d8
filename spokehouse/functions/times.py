"""Date and wall-clock timestamp expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.text import build_padded_pattern

DAY_SECONDS = 86_400

# Supported timestamp formats: year-month-day hour:minute:second[.fraction]
# and month/day/year hour:minute[:second].
_ISO_TIMESTAMP_PATTERN = r"(?!0000)\d\d\d\d-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?:\.\d+)?"
_US_TIMESTAMP_PATTERN = r"(\d\d?)/(\d\d?)/((?!0000)\d\d\d\d) (\d\d?:\d\d?(?::\d\d?)?)"


def parse_time(text: Column) -> Column:
    """Parse the trimmed text as `timestamp_ntz`, returning null for invalid values or unsupported formats.

    The regexes validate the format and the cast rejects out-of-range values. This is faster than
    trying formatters in turn, and preserves timestamps that fall in a daylight-saving gap.
    """
    iso_text = (
        F.when(text.rlike(rf"^{_ISO_TIMESTAMP_PATTERN}\z"), text)
        .when(
            text.rlike(build_padded_pattern(_US_TIMESTAMP_PATTERN)),
            F.regexp_replace(
                text, build_padded_pattern(_US_TIMESTAMP_PATTERN), "$3-$1-$2 $4"
            ),
        )
        .when(
            text.rlike(build_padded_pattern(_ISO_TIMESTAMP_PATTERN)),
            F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 0),
        )
    )
    return iso_text.try_cast("timestamp_ntz")


def detect_time_format(text: Column, parsed: Column) -> Column:
    """Classify the timestamp format as iso, us_seconds, us_minutes, missing or unparsed."""
    is_missing = text.isNull() | text.rlike(build_padded_pattern(""))
    return (
        F.when(parsed.isNull(), F.when(is_missing, "missing").otherwise("unparsed"))
        .when(text.contains("-"), "iso")
        .when(text.like("%:%:%"), "us_seconds")
        .otherwise("us_minutes")
    )


def wall_clock_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01."""
    return (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01'")).cast("long")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the wall-clock duration from `start` to `end`, truncating both to whole seconds first."""
    return wall_clock_seconds(end) - wall_clock_seconds(start)


def seconds_behind_utc(local_time: Column, time_zone: str) -> Column:
    """Return UTC minus local time in seconds. Ambiguous daylight-saving times resolve to their first occurrence."""
    local_seconds = elapsed_seconds(F.expr("TIMESTAMP_NTZ '1970-01-01'"), local_time)
    return (
        F.unix_seconds(
            F.to_utc_timestamp(F.timestamp_seconds(local_seconds), time_zone)
        )
        - local_seconds
    )


def month_start(date: Column | str) -> Column:
    """Truncate the date to the first day of its month, aliased as `month_start`."""
    return F.trunc(date, "month").alias("month_start")


def month_index(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def is_weekend(date: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5
