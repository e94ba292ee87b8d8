"""Whitespace trimming and missing-value handling for raw string columns."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that source exports use for missing values.
NULL_MARKERS = ("\\N", "NULL", "N/A", "NA")


def build_padded_pattern(pattern: str) -> str:
    """Build an anchored regex that matches `pattern` with optional surrounding whitespace."""
    return rf"^\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: Column) -> Column:
    """Trim and lowercase text for comparing headers and station names."""
    return F.lower(strip(text))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def extract_first_group(text: Column, pattern: str) -> Column:
    """Return the first capture group, or null if the pattern does not match."""
    return empty_to_null(F.regexp_extract(text, pattern, 1))


def _build_marker_pattern(markers: Sequence[str]) -> str:
    return "(?i)" + build_padded_pattern("|".join(map(re.escape, markers)))


def _sorts_before_markers(text: Column, markers: Sequence[str]) -> Column:
    """Check whether the first character rules out a missing value. This fast path skips the regex for most values."""
    upper_bound = min("~", *(marker[:1].upper() for marker in markers))
    return (text >= "!") & (text < upper_bound)


def is_null_marker(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Check whether the trimmed text is a null marker (case-insensitive)."""
    return ~_sorts_before_markers(text, markers) & text.rlike(
        _build_marker_pattern(markers)
    )


def missing_to_null(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace empty strings and null markers with null, leaving other values untrimmed."""
    is_missing = text.rlike(rf"^(?:\z|{_build_marker_pattern(markers)})")
    return F.when(_sorts_before_markers(text, markers) | ~is_missing, text)
