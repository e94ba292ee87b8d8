"""Tests for stored tables, late deliveries and incremental refresh, including failure recovery and idempotency."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.plans.refresh import apply_deliveries, refresh_summary
from spokehouse.plans.warehouse import Warehouse, WeatherJoinStats
from spokehouse.schemas import DELIVERIES, RAW_TRIPS, WEATHER_DAILY
from spokehouse.sources import tables
from spokehouse.sources.raw_trips import RawTrips
from spokehouse.sources.tables import StoredTable
from tests.support import make_df, collect_rows, stop_at, trip_on, collect_sorted_values

LOADED_TRIPS = [
    trip_on("2021-06-01", source_file="june"),
    trip_on("2021-05-31", source_file="june"),
    trip_on("2021-05-31", source_file="may"),
    trip_on("2021-05-01", source_file="may"),
]


def _make_delivery(delivery_id, day_delivered, source_file, *trip_dates):
    version = {
        "delivery_id": delivery_id,
        "delivered_at": datetime(2022, 1, day_delivered),
    }
    return [
        trip_on(trip_date, source_file=source_file) | version
        for trip_date in trip_dates
    ]


SUPERSEDED_DELIVERY = _make_delivery(9, 1, "june", "2021-06-09")
LATEST_DELIVERIES = _make_delivery(
    2, 2, "june", "2021-06-02", "2021-06-02"
) + _make_delivery(3, 2, "july", "2021-07-01")
REFRESHED_TRIP_COUNTS = {
    "2021-05-01": 1,
    "2021-05-31": 1,
    "2021-06-02": 2,
    "2021-07-01": 1,
}


@pytest.fixture
def warehouse(spark, tmp_path):
    loaded_warehouse = Warehouse(spark, str(tmp_path))
    loaded_warehouse.raw.load(
        make_df(spark, RAW_TRIPS, LOADED_TRIPS).repartitionByRange(
            4, "started_at", "source_file"
        )
    )
    loaded_warehouse.summarize()
    return loaded_warehouse


def _trip_counts_by_date(warehouse):
    return {
        str(row.trip_date): row.num_trips for row in warehouse.summary.read().collect()
    }


def test_table_writes_are_atomic(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), StructType.fromDDL("id long"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    table.append(spark.range(2, 3), "third")
    snapshot_df = table.read()
    with pytest.raises(Exception, match="midway"):
        table.replace(
            spark.range(100).where(F.assert_true(F.col("id") < 99, "midway").isNull())
        )
    assert collect_sorted_values(table.read(), "id") == [0, 1, 2] and table.has("third")

    assert table.replace(spark.range(7, 9), highest=F.max("id")) == {
        "rows": 2,
        "highest": 8,
    }
    assert collect_sorted_values(table.read(), "id") == [7, 8] and not table.has(
        "third"
    )
    assert collect_sorted_values(snapshot_df, "id") == [0, 1, 2]
    assert len(table.superseded()) == 3


def test_duplicate_weather_rows_are_reported_without_failing(spark, warehouse):
    weather_df = make_df(
        spark, WEATHER_DAILY, [{"date": date(2021, 6, 1), "tavg": 70.0}] * 2
    )
    assert warehouse.add_weather(weather_df) == WeatherJoinStats(3, 4, False, 2, 50.0)


@pytest.mark.parametrize(
    "order",
    [
        (SUPERSEDED_DELIVERY, LATEST_DELIVERIES, LATEST_DELIVERIES),
        (LATEST_DELIVERIES, SUPERSEDED_DELIVERY),
    ],
    ids=["repeated", "reversed"],
)
def test_merge_is_idempotent_and_order_independent(spark, warehouse, order):
    for deliveries in order:
        warehouse.raw.merge(make_df(spark, DELIVERIES, deliveries))
    expected = [("july", 3), ("june", 2), ("june", 2), ("may", None), ("may", None)]
    assert (
        sorted(collect_rows(warehouse.raw.read().select("source_file", "delivery_id")))
        == expected
    )

    assert warehouse.raw.compact() == warehouse.raw.stored.read().count() == 5
    assert (
        warehouse.raw.merge(
            make_df(spark, DELIVERIES, SUPERSEDED_DELIVERY + LATEST_DELIVERIES)
        )
        == 0
    )
    refresh_summary(warehouse)
    assert _trip_counts_by_date(warehouse) == REFRESHED_TRIP_COUNTS


@pytest.mark.parametrize("last_written", ["raw", "file_days", "summary"])
def test_interrupted_refresh_completes_on_retry(spark, warehouse, last_written):
    deliveries_df = make_df(spark, DELIVERIES, SUPERSEDED_DELIVERY + LATEST_DELIVERIES)
    target_table = (
        warehouse.raw.stored
        if last_written == "raw"
        else getattr(warehouse, last_written)
    )
    with stop_at(
        StoredTable, "_write", after=True, when=lambda table, *_: table is target_table
    ):
        apply_deliveries(warehouse, deliveries_df)
    apply_deliveries(warehouse, deliveries_df)
    assert _trip_counts_by_date(warehouse) == REFRESHED_TRIP_COUNTS


def test_refresh_removes_summary_rows_from_superseded_deliveries(spark, warehouse):
    for deliveries in (SUPERSEDED_DELIVERY, LATEST_DELIVERIES):
        warehouse.raw.merge(make_df(spark, DELIVERIES, deliveries))
        refresh_summary(warehouse)
    assert _trip_counts_by_date(warehouse) == REFRESHED_TRIP_COUNTS


def _corrupt_files(data_files):
    """Corrupt Parquet files so that any job that reads one fails."""
    for uri in data_files:
        Path(urlparse(uri).path).write_bytes(b"made-up bytes that are no Parquet")


def test_refresh_reads_only_files_with_affected_dates(spark, warehouse):
    unaffected_files_df = (
        warehouse.raw.read()
        .where("started_at > '2021-05-02'")
        .select("_metadata.file_path")
    )
    _corrupt_files(collect_sorted_values(unaffected_files_df, "file_path"))
    apply_deliveries(
        warehouse,
        make_df(spark, DELIVERIES, _make_delivery(1, 1, "extra", "2021-05-01")),
    )
    assert _trip_counts_by_date(warehouse) == {
        "2021-05-01": 2,
        "2021-05-31": 2,
        "2021-06-01": 1,
    }


def test_merge_batch_reads_do_not_grow_with_table_history(spark, tmp_path):
    raw_table = RawTrips(spark, str(tmp_path))
    metadata_read_counts = []
    for batch_id in range(1, 6):
        existing_files = raw_table.stored.read_or_empty().inputFiles()
        batch_df = make_df(
            spark,
            DELIVERIES,
            _make_delivery(batch_id, 7 - batch_id, "june", "2021-06-01"),
        )
        with mock.patch.object(
            tables, "read_bytes", wraps=tables.read_bytes
        ) as read_bytes_spy:
            raw_table.merge_batch(batch_df, str(batch_id))
        metadata_read_counts.append(read_bytes_spy.call_count)
        _corrupt_files(existing_files)
    assert metadata_read_counts[1] == metadata_read_counts[-1]
    assert raw_table.stored.read_writes(raw_table.stored.writes()[-1:]).isEmpty()


def test_truncated_commit_log_falls_back_to_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), StructType.fromDDL("id long"))
    table.replace(spark.range(1))
    table.append(spark.range(1, 2))
    (tmp_path / "_writes.even.json").write_text("[[1, ")
    table.append(spark.range(2, 3))
    assert collect_sorted_values(table.read(), "id") == [0, 2]
