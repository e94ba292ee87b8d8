"""Clean raw trips. The raw table stores timestamps as strings, so changing a rule does not require a reload."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import EARTH_RADIUS_KM, great_circle_km
from spokehouse.functions.numbers import round_to_long
from spokehouse.functions.text import empty_to_null
from spokehouse.functions.times import elapsed_seconds, parse_time
from spokehouse.schemas import COORDINATES, UNIFORM_COLUMNS, INTEGER_COLUMNS

TRIP_COLUMNS = (
    "system",
    "source_era",
    "source_file",
    "ride_id",
    "rideable_type",
    "bikeid",
    "started_at",
    "ended_at",
    "trip_date",
    "duration_seconds",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lng",
    "end_station_id",
    "end_station_name",
    "end_lat",
    "end_lng",
    "member_casual",
    "birth_year",
    "gender",
    "distance_km_straight_line",
)

BOTH_TIMES_PARSED = "start_time IS NOT NULL AND end_time IS NOT NULL"


def with_parsed_times(raw: DataFrame) -> DataFrame:
    """Add `start_time` and `end_time`, which are null if the string matches no supported format."""
    # Predicate pushdown would inline a plain projection into each downstream filter.
    # A single-row generator is not inlined, so each string is parsed only once.
    times = F.stack(
        F.lit(1), parse_time(F.col("started_at")), parse_time(F.col("ended_at"))
    )
    return raw.select("*", times.alias("start_time", "end_time"))


def filter_parsed_trips(raw: DataFrame) -> DataFrame:
    """Parse both timestamps, drop rows where either fails, and add the start date as `trip_date`."""
    return (
        with_parsed_times(raw)
        .where(BOTH_TIMES_PARSED)
        .withColumns(
            {
                "started_at": F.col("start_time"),
                "ended_at": F.col("end_time"),
                "trip_date": F.to_date("start_time"),
            }
        )
        .drop("start_time", "end_time")
    )


def with_source_era(trips: DataFrame) -> DataFrame:
    """Convert an empty `ride_id` to null and add `source_era`. Only rows in the modern schema have a ride ID."""
    ride_id = F.col("ride_id")
    era = F.when(ride_id != "", "schema_b").otherwise("schema_a")
    return trips.withColumns({"ride_id": empty_to_null(ride_id), "source_era": era})


def with_rounded_integers(trips: DataFrame) -> DataFrame:
    """Round the integer columns, which are loaded as doubles because some files contain values like `1966.0`."""
    return trips.withColumns(
        {name: round_to_long(F.col(name)) for name in INTEGER_COLUMNS}
    )


def with_duration(trips: DataFrame) -> DataFrame:
    """Add `duration_seconds` from the reported duration, falling back to end minus start. Values are not capped."""
    elapsed = elapsed_seconds(F.col("started_at"), F.col("ended_at"))
    return trips.withColumn("duration_seconds", F.coalesce("tripduration", elapsed))


def with_distance(trips: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Add `distance_km_straight_line`, which is 0 for a round trip and null without usable ends."""
    return trips.withColumn(
        "distance_km_straight_line", great_circle_km(*COORDINATES, radius_km)
    )


def unify_trips(raw: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Clean batch or streaming raw trips from both CSV layouts, without a shuffle.

    Only rows with an unparseable timestamp are dropped. Duplicates and implausible values are retained.
    """
    trips = with_duration(
        with_rounded_integers(with_source_era(filter_parsed_trips(raw)))
    )
    return with_distance(trips, radius_km).selectExpr(*TRIP_COLUMNS)


def unparsed_trips(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `unify_trips` drops, with a `reason` of bad_start, bad_end or bad_both."""
    reason = (
        F.when(F.isnotnull("end_time"), "bad_start")
        .when(F.isnotnull("start_time"), "bad_end")
        .otherwise("bad_both")
    )
    rejected = with_parsed_times(raw).where(f"NOT ({BOTH_TIMES_PARSED})")
    return rejected.select(*UNIFORM_COLUMNS, reason.alias("reason"))
