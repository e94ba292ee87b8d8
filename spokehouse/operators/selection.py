"""The dashboard's three filters: date range, systems and rider types."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Selection:
    """Filter criteria for the serving table.

    The date range is inclusive and applies only when both bounds are set. An omitted list matches
    all non-null values, and an empty list matches nothing.
    """

    start: datetime.date | None = None
    end: datetime.date | None = None
    systems: Sequence[str] | None = None
    rider_types: Sequence[str] | None = None


DEFAULT_SELECTION = Selection()


def _isin_or_not_null(column_name: str, values: Sequence[str] | None) -> Column:
    return (
        F.isnotnull(column_name)
        if values is None
        else F.col(column_name).isin(list(values))
    )


def select_slice(
    serving: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the serving rows that match `selection`."""
    predicate = _isin_or_not_null("system", selection.systems) & _isin_or_not_null(
        "member_casual", selection.rider_types
    )
    if selection.start and selection.end:
        predicate &= F.col("trip_date").between(selection.start, selection.end)
    return serving.where(predicate)


def filter_domains(serving: DataFrame) -> DataFrame:
    """Return one row of available filter options: the date range and the sorted systems and rider types."""
    return serving.agg(
        F.min("trip_date").alias("min_date"),
        F.max("trip_date").alias("max_date"),
        F.sort_array(F.collect_set("system")).alias("systems"),
        F.sort_array(F.collect_set("member_casual")).alias("rider_types"),
    )
