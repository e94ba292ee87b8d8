"""Queries that build or update warehouse tables and return their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.numbers import total
from spokehouse.plans.full_run import run_all
from spokehouse.plans.refresh import apply_deliveries
from spokehouse.plans.warehouse import SUMMARY_VIEW, publish_views
from spokehouse.queries import inputs
from spokehouse.schemas import UNIFORM_COLUMNS
from spokehouse.scratch import new_scratch_path
from spokehouse.sources.dataset import read_table
from spokehouse.sources.tables import CachedTable
from spokehouse.sources.uniform import UniformStore


def raw_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uniform files into the raw trip table with strict validation."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.load(UniformStore(spark, inputs.create_output_folder(spark, data_dir)))
    return warehouse.raw.read().select(*UNIFORM_COLUMNS)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uniform files, publish the views, and return the stored daily summary."""
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.build(UniformStore(spark, inputs.create_output_folder(spark, data_dir)))
    return warehouse.summary.read()


def published_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the two views over the raw trips without materializing them, and query the summary view."""
    publish_views(inputs.raw(spark, data_dir))
    return spark.sql(f"SELECT * FROM {SUMMARY_VIEW}")


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary table of counts, means and median duration per date, system and rider type."""
    warehouse = inputs.create_raw_warehouse(spark, data_dir)
    warehouse.summarize(indexed=False)
    return warehouse.summary.read()


def daily_summary_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table by joining the summary table with daily weather."""
    return inputs.create_serving_warehouse(spark, data_dir).serving.read()


def materialize_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the summary and serving tables, and return the row and trip counts of each."""
    warehouse = inputs.create_serving_warehouse(spark, data_dir)
    count_exprs = (
        F.count("*").alias("num_rows"),
        total("num_trips").alias("num_trips"),
    )
    summary_counts = warehouse.summary.read().select(
        F.lit("summary").alias("stored_table"), *count_exprs
    )
    return summary_counts.union(
        warehouse.serving.read().select(F.lit("serving"), *count_exprs)
    )


def serving_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table, cached so that subsequent queries on the result do not rescan it."""
    return CachedTable(inputs.create_serving_warehouse(spark, data_dir).serving).read()


def archives_to_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from the ZIP archives to the serving table."""
    warehouse = inputs.create_empty_warehouse(spark)
    archive_dir = inputs.create_archive_folder(spark, data_dir)
    output_dir = new_scratch_path(spark, "outputs")
    run_all(archive_dir, output_dir, warehouse, inputs.readings(spark, data_dir))
    return warehouse.serving.read()


def merge_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected files into the raw table, replacing their earlier versions."""
    raw_table = inputs.create_raw_warehouse(spark, data_dir).raw
    raw_table.merge(read_table(spark, data_dir, "late_trips"))
    return raw_table.read().select(*UNIFORM_COLUMNS, "delivery_id")


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the summary with late deliveries and return it with each row's previous trip count."""
    warehouse = inputs.create_raw_warehouse(spark, data_dir)
    warehouse.summarize()
    return apply_deliveries(warehouse, read_table(spark, data_dir, "late_trips"))
