"""Queries that run a streaming job over all available input and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse import schemas
from spokehouse.operators.deliveries import file_versions
from spokehouse.plans.warehouse import publish_trips_view
from spokehouse.queries import inputs
from spokehouse.scratch import new_scratch_path
from spokehouse.sources.dataset import stream_table
from spokehouse.sources.tables import StoredTable
from spokehouse.sources.uniform import UniformStore
from spokehouse.streaming import archives, loads, rollups
from spokehouse.streaming.batches import StreamOptions


def _run_once_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(checkpoint=new_scratch_path(spark, "stream"))


def _create_live_tables(spark: SparkSession) -> rollups.LiveTables:
    return rollups.LiveTables(spark, new_scratch_path(spark, "warehouse"))


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as they land, and count the published records per source file."""
    store = UniformStore(spark, new_scratch_path(spark, "outputs")).create()
    ledger = StoredTable(
        spark, new_scratch_path(spark, "ledger"), schemas.ARCHIVE_LEDGER
    )
    archive_stream = stream_table(spark, data_dir, "trip_archives")
    landing_dir = new_scratch_path(spark, "archives")
    archives.ingest_object_stream(
        archive_stream, landing_dir, store, ledger, _run_once_options(spark)
    ).awaitTermination()
    return archives.get_published_files(ledger.read_or_empty())


def stream_uniform_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream uniform files into the raw table, then publish and return the cleaned trips view."""
    record_stream = UniformStore(
        spark, inputs.create_output_folder(spark, data_dir)
    ).read_stream()
    raw_table = inputs.create_empty_warehouse(spark).raw
    loads.load_uniform_files(
        record_stream, raw_table, _run_once_options(spark)
    ).awaitTermination()
    return publish_trips_view(raw_table.read())


def stream_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of late deliveries into the raw table and return each file's current version."""
    raw_table = inputs.create_raw_warehouse(spark, data_dir).raw
    loads.merge_deliveries(
        stream_table(spark, data_dir, "late_trips"), raw_table, _run_once_options(spark)
    ).awaitTermination()
    return file_versions(raw_table.read())


def stream_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the serving table's counts and means from a stream of out-of-order trips."""
    raw_stream = stream_table(spark, data_dir, "raw_trips")
    serving_table = _create_live_tables(spark).serving
    rollups.maintain_serving_table(
        raw_stream,
        inputs.weather(spark, data_dir),
        serving_table,
        _run_once_options(spark),
    ).awaitTermination()
    return serving_table.read_or_empty()


def stream_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rides per day and system, deduplicating across files that may be months apart."""
    raw_stream = stream_table(spark, data_dir, "raw_trips")
    rides_table = _create_live_tables(spark).rides
    rollups.maintain_distinct_rides(
        raw_stream, rides_table, _run_once_options(spark)
    ).awaitTermination()
    return rides_table.read_or_empty()


def stream_ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain trip counts per system over a sliding window of 28 calendar days."""
    raw_stream = stream_table(spark, data_dir, "raw_trips")
    live_tables = _create_live_tables(spark)
    rollups.maintain_ridership_trend(
        raw_stream, live_tables.days, live_tables.trend, _run_once_options(spark)
    ).awaitTermination()
    return live_tables.trend.read_or_empty()
