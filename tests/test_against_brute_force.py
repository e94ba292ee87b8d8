"""Compare file-reading queries against an in-memory reference implementation run on the same files."""

from collections import Counter

from spokehouse.queries import (
    cleaning_sql,
    ingestion,
    streams,
    warehouse,
    warehouse_sql,
)
from spokehouse.schemas import RAW_TRIPS, WEATHER_DAILY
from tests import brute_force
from tests.support import assert_same_rows, run_sql, read_table_rows, write_table


def _run_sql_on_trips(trips, sql, data_dir, staging_dir):
    write_table(staging_dir / "raw_trips.parquet", RAW_TRIPS, trips)
    write_table(
        staging_dir / "weather_daily.parquet",
        WEATHER_DAILY,
        read_table_rows(data_dir, "weather_daily"),
    )
    return run_sql(staging_dir, sql)[1]


def test_archive_members(spark, data_dir):
    expected = [
        (archive.name, member.container, member.full_name, member.size, member.kept)
        for archive in brute_force.archives(data_dir)
        for member in archive.members or ()
    ]
    assert_same_rows(ingestion.archive_members(spark, data_dir), expected)


def test_archive_csv_rows(spark, data_dir):
    expected = [
        (archive.name, full_name, row_number, cells)
        for archive in brute_force.archives(data_dir)
        for full_name, records in archive.tables or ()
        for row_number, cells in enumerate(filter(None, records[1:]), start=1)
    ]
    assert_same_rows(ingestion.archive_csv_rows(spark, data_dir), expected)


def test_ingest_archives(spark, data_dir):
    expected = [
        (*trip.values(), archive.output)
        for archive in brute_force.get_published_archives(
            brute_force.archives(data_dir)
        )
        for trip in archive.trips
    ]
    assert_same_rows(ingestion.ingest_archives(spark, data_dir), expected)


def test_ingest_report(spark, data_dir):
    existing_files = [
        row["file_name"] for row in read_table_rows(data_dir, "uniform_files")
    ]
    expected = [
        (
            archive.name,
            archive.output,
            status,
            len(archive.trips) if status == "OK" else None,
            status == "ERROR" or None,
        )
        for archive, status in brute_force.get_ingest_statuses(
            brute_force.archives(data_dir), existing_files
        )
    ]
    report_df = ingestion.ingest_report(spark, data_dir)
    assert_same_rows(report_df.withColumn("message", report_df.message != ""), expected)


def test_stream_archive_ingest(spark, data_dir):
    archives_by_mtime = sorted(
        brute_force.archives(data_dir), key=lambda archive: archive.modified_at
    )
    counts = Counter(
        (trip["source_file"], archive.output, archive.system)
        for archive in brute_force.get_published_archives(archives_by_mtime)
        for trip in archive.trips
    )
    assert_same_rows(
        streams.stream_archive_ingest(spark, data_dir),
        [(*key, n) for key, n in counts.items()],
    )


def test_raw_trips_load(spark, data_dir):
    expected = [tuple(trip.values()) for trip in brute_force.load_trips(data_dir)]
    assert_same_rows(warehouse.raw_trips_load(spark, data_dir), expected)


def test_warehouse_build(spark, data_dir, tmp_path):
    expected = _run_sql_on_trips(
        brute_force.load_trips(data_dir),
        warehouse_sql.DAILY_SUMMARY,
        data_dir,
        tmp_path,
    )
    assert_same_rows(warehouse.warehouse_build(spark, data_dir), expected)


def test_stream_uniform_load(spark, data_dir, tmp_path):
    expected = _run_sql_on_trips(
        brute_force.load_trips(data_dir), cleaning_sql.TRIPS_UNIFIED, data_dir, tmp_path
    )
    assert_same_rows(streams.stream_uniform_load(spark, data_dir), expected)


def test_archives_to_serving_table(spark, data_dir, tmp_path):
    published_archives = brute_force.get_published_archives(
        brute_force.archives(data_dir)
    )
    trips = [
        brute_force.cast_trip(trip)
        for archive in published_archives
        for trip in archive.trips
    ]
    expected = _run_sql_on_trips(
        trips, warehouse_sql.DAILY_SUMMARY_WITH_WEATHER, data_dir, tmp_path
    )
    assert_same_rows(warehouse.archives_to_serving_table(spark, data_dir), expected)
