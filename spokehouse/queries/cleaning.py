"""Queries for the cleaned trips and for each cleaning rule's output alongside its input."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import trips
from spokehouse.plans.warehouse import TRIPS_VIEW, publish_trips_view
from spokehouse.queries import inputs
from spokehouse.schemas import COORDINATES, UNIFORM_COLUMNS, INTEGER_COLUMNS

_LINEAGE_COLUMNS = ("source_file", "ride_id")


def trips_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of cleaned trips and return it."""
    publish_trips_view(inputs.raw(spark, data_dir))
    return spark.table(TRIPS_VIEW)


def unparsed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw trips rejected during cleaning, and return them with the rejection reason."""
    warehouse = inputs.create_raw_warehouse(spark, data_dir)
    warehouse.set_aside_unparsed()
    return warehouse.quarantine.read()


def tag_source_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source schema version (`source_era`) of each raw row."""
    return trips.with_source_era(inputs.raw(spark, data_dir)).select(
        *_LINEAGE_COLUMNS, "source_era"
    )


def round_to_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's birth year, gender and reported duration, rounded to integers."""
    return trips.with_rounded_integers(inputs.raw(spark, data_dir)).select(
        *_LINEAGE_COLUMNS, *INTEGER_COLUMNS
    )


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's start and end times as both strings and parsed timestamps."""
    parsed = trips.with_parsed_times(inputs.raw(spark, data_dir))
    return parsed.select(
        *_LINEAGE_COLUMNS, "started_at", "ended_at", "start_time", "end_time"
    )


def drop_unparsed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with an unparseable timestamp and return the rest unchanged."""
    return (
        trips.with_parsed_times(inputs.raw(spark, data_dir))
        .where(trips.BOTH_TIMES_PARSED)
        .select(*UNIFORM_COLUMNS)
    )


def trip_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each trip is attributed to, with its start and end times."""
    return inputs.trips(spark, data_dir).select(
        *_LINEAGE_COLUMNS, "started_at", "ended_at", "trip_date"
    )


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's duration with its start and end times."""
    return inputs.trips(spark, data_dir).select(
        *_LINEAGE_COLUMNS, "started_at", "ended_at", "duration_seconds"
    )


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's straight-line distance with its coordinates."""
    return inputs.trips(spark, data_dir).select(
        *_LINEAGE_COLUMNS, *COORDINATES, "distance_km_straight_line"
    )
