"""Queries over archives already extracted into the `zip_entries` and `csv_records` tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.text import missing_to_null
from spokehouse.operators import members, record_checks, records
from spokehouse.schemas import LEGACY, LEGACY_HEADERS, MODERN, UNKNOWN
from spokehouse.scratch import materialize_with_metrics
from spokehouse.sources.dataset import read_table

log = logging.getLogger(__name__)

INSPECTED_FIELDS = (
    "start station name",
    "start_station_name",
    "birth year",
    "tripduration",
)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zip_entries")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_records")


def _members(
    spark: SparkSession, data_dir: str, layout: str | None = None
) -> DataFrame:
    csv_members = members.get_members_with_headers(_entries(spark, data_dir))
    return csv_members.where(F.col("layout") == layout) if layout else csv_members


def drop_junk_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out directories, resource forks and hidden files, and return each remaining entry with its kind."""
    return members.drop_junk(_entries(spark, data_dir)).select(
        "entry_id", "archive_name", "full_name", "kind"
    )


def dedup_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CSV entries, with `kept` set to false for month-folder duplicates of a full-month file."""
    flagged_members = members.csv_members(_entries(spark, data_dir))
    return flagged_members.select(
        "entry_id", "archive_name", "full_name", "file_month", "in_month_folder", "kept"
    )


def detect_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept CSV's layout, and whether its archive is free of unknown headers."""
    flagged_members = members.with_archive_ok(_members(spark, data_dir))
    return flagged_members.select(
        "entry_id", "archive_name", "full_name", "layout", "archive_ok"
    )


def held_back_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archives excluded from `uniform_trips`, with the offending file in each."""
    return members.held_back_archives(_members(spark, data_dir))


def tag_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `source_file` lineage value for each CSV with a known layout."""
    return records.select_file_bindings(_members(spark, data_dir), "entry_id").select(
        "entry_id", "source_file"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between source headers and the two known layouts, with affected file and record counts."""
    return record_checks.header_drift(
        _records(spark, data_dir), _members(spark, data_dir)
    )


def bind_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract `INSPECTED_FIELDS` from every record by header name, regardless of column order."""
    return records.bind_by_header(
        _records(spark, data_dir), _members(spark, data_dir), INSPECTED_FIELDS
    )


def normalize_null_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty cells and null markers with nulls in every record."""
    cells = F.transform("cells", lambda cell: missing_to_null(cell))
    return _records(spark, data_dir).select("record_id", cells.alias("cells"))


def recode_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per distinct legacy user type value and map each value to its rider type."""
    user_types = records.extract_cells_by_header(
        _records(spark, data_dir),
        _members(spark, data_dir, LEGACY),
        [LEGACY_HEADERS["member_casual"]],
    )
    user_type_counts = user_types.groupBy(F.col("cell").alias("usertype")).agg(
        F.count("*").alias("num_records")
    )
    return user_type_counts.withColumn(
        "member_casual", records.recode_rider_type(F.col("usertype"))
    )


def project_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project records from legacy files onto the uniform schema."""
    return records.project_records(
        _records(spark, data_dir), _members(spark, data_dir, LEGACY)
    )


def project_modern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project records from modern files onto the uniform schema."""
    return records.project_records(
        _records(spark, data_dir), _members(spark, data_dir, MODERN)
    )


def uniform_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project both layouts onto the uniform schema. Archives with unknown headers are skipped with a warning."""
    csv_members, metrics = materialize_with_metrics(
        _members(spark, data_dir), unknown=F.count_if(F.col("layout") == UNKNOWN)
    )
    if metrics["unknown"]:
        log.warning(
            "%(unknown)d files with an unknown header hold back the archives in held_back_archives",
            metrics,
        )
    return records.uniform_trips(_records(spark, data_dir), csv_members)


def null_marker_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null markers used in each source field."""
    return record_checks.null_marker_census(
        _records(spark, data_dir), _members(spark, data_dir)
    )


def numeric_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value that would fail strict numeric casting on load, with its source file."""
    return record_checks.numeric_load_check(
        records.uniform_trips(_records(spark, data_dir), _members(spark, data_dir))
    )
