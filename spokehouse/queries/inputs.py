"""Shared input stages for queries, built as lazy plans over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.selection import select_slice
from spokehouse.operators.summary import daily_summary
from spokehouse.operators.trips import unify_trips
from spokehouse.operators.weather import with_weather_flags, with_weather
from spokehouse.plans.warehouse import Warehouse
from spokehouse.scratch import new_scratch_path
from spokehouse.sources.dataset import read_table, table_path
from spokehouse.sources.objects import write_objects
from spokehouse.sources.uniform import UniformStore


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips, with timestamps as unparsed strings."""
    return read_table(spark, data_dir, "raw_trips")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips."""
    return unify_trips(raw(spark, data_dir))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily weather table."""
    return read_table(spark, data_dir, "weather_daily")


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily weather with standardized column names and weather flags."""
    return with_weather_flags(readings(spark, data_dir))


def serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table rows. Spark prunes any measures the caller does not use."""
    return with_weather(daily_summary(trips(spark, data_dir)), weather(spark, data_dir))


def default_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's default selection: all serving rows with a non-null rider type."""
    return select_slice(serving(spark, data_dir))


def create_archive_folder(spark: SparkSession, data_dir: str) -> str:
    """Write each row of `trip_archives` as a file in a new scratch folder and return its path."""
    folder = new_scratch_path(spark, "archives")
    write_objects(read_table(spark, data_dir, "trip_archives"), folder)
    return folder


def create_output_folder(spark: SparkSession, data_dir: str) -> str:
    """Write each row of `uniform_files` as a file in a new uniform store and return its path."""
    folder = new_scratch_path(spark, "outputs")
    UniformStore(spark, folder).create().land(
        read_table(spark, data_dir, "uniform_files")
    )
    return folder


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_raw_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with its raw table seeded from `raw_trips`."""
    warehouse = create_empty_warehouse(spark)
    warehouse.raw.adopt(table_path(data_dir, "raw_trips"))
    return warehouse


def create_serving_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with summary and serving tables materialized from `raw_trips`."""
    warehouse = create_raw_warehouse(spark, data_dir)
    warehouse.summarize(indexed=False)
    warehouse.add_weather(readings(spark, data_dir))
    return warehouse
