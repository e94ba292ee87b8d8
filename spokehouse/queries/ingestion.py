"""Queries on the store of ZIP archives and their uniform outputs."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import manifest
from spokehouse.plans import ingest
from spokehouse.queries import inputs
from spokehouse.scratch import Scratch, new_scratch_path
from spokehouse.sources.archives import ArchiveReader
from spokehouse.sources.dataset import read_table
from spokehouse.sources.tasks import repartition_items
from spokehouse.sources.uniform import UniformStore


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest.find_archives(read_table(spark, data_dir, "trip_archives"))


def _read_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uniform_files").selectExpr(
        "file_name AS output_name", "modified_at"
    )


def _open_archives(spark: SparkSession, data_dir: str) -> ArchiveReader:
    return ArchiveReader(
        inputs.create_archive_folder(spark, data_dir),
        repartition_items(_read_archives(spark, data_dir)),
    )


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives with their system, output name and rank by name, without reading their contents."""
    return manifest.archive_manifest(read_table(spark, data_dir, "trip_archives"))


def archive_output_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output name for each archive."""
    return _read_archives(spark, data_dir).select("object_name", "output_name")


def tag_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bike system that each archive's trips are assigned to."""
    return _read_archives(spark, data_dir).select("object_name", "system")


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives that have no output yet and still need processing."""
    return manifest.pending_archives(
        read_table(spark, data_dir, "trip_archives"), _read_outputs(spark, data_dir)
    )


def stale_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives modified after their output was written. A rerun still skips them."""
    return manifest.stale_outputs(
        read_table(spark, data_dir, "trip_archives"), _read_outputs(spark, data_dir)
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CSV in the readable archives, including nested ZIPs, and whether it will be read."""
    members = _open_archives(spark, data_dir).members()
    return members.selectExpr(
        "archive_name AS object_name", "container", "full_name", "member_bytes", "kept"
    )


def archive_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of all `kept` members of the readable archives, regardless of layout."""
    return (
        _open_archives(spark, data_dir)
        .records()
        .withColumnRenamed("archive_name", "object_name")
    )


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archives into an empty store, and read the published outputs back."""
    output_folder = new_scratch_path(spark, "outputs")
    with Scratch(spark):
        ingest.ingest_archives(
            spark, inputs.create_archive_folder(spark, data_dir), output_folder
        )
    return UniformStore(spark, output_folder).read_text()


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion into a store with existing outputs, and report the status of each archive."""
    return ingest.ingest_archives(
        spark,
        inputs.create_archive_folder(spark, data_dir),
        inputs.create_output_folder(spark, data_dir),
    )


def uniform_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw trips as one uniform output per archive, and load them back."""
    store = UniformStore(spark, new_scratch_path(spark, "outputs")).create()
    store.export(inputs.raw(spark, data_dir))
    return store.read()
