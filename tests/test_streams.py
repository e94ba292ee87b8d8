"""Tests that streaming matches batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
from datetime import datetime

import pytest

from spokehouse import schemas
from spokehouse.operators.deliveries import file_versions
from spokehouse.operators.trips import unify_trips
from spokehouse.queries import inputs, streams_sql
from spokehouse.sources.dataset import TABLE_SCHEMAS, stream_table
from spokehouse.sources.objects import stream_objects
from spokehouse.sources.raw_trips import RawTrips
from spokehouse.sources.tables import StoredTable
from spokehouse.sources.uniform import UniformStore
from spokehouse.streaming import archives, loads, rollups
from spokehouse.streaming.batches import StreamOptions
from tests.support import (
    assert_same_rows,
    modern_csv,
    raw_trip,
    run_sql,
    stop_at,
    read_table_rows,
    uniform_gzip,
    collect_sorted_values,
    write_files,
    write_table,
    zip_bytes,
)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"))


@pytest.fixture
def live(spark, tmp_path):
    return rollups.LiveTables(spark, str(tmp_path / "live"))


@pytest.fixture
def awkward(datasets):
    return datasets["awkward"]


@pytest.fixture
def run_roughly(spark, awkward, tmp_path):
    """Stream a table in random order as three micro-batches, injecting one failure after a write and one before."""

    def run(table_name, start_query):
        rows = read_table_rows(awkward, table_name)
        random.Random(1).shuffle(rows)

        def run_batch(index):
            write_table(
                tmp_path / f"in/{table_name}.parquet/{index}.parquet",
                TABLE_SCHEMAS[table_name],
                rows[index::3],
            )
            start_query(
                stream_table(spark, str(tmp_path / "in"), table_name, files_per_batch=1)
            ).awaitTermination()

        with stop_at(StoredTable, "_write", after=True):
            run_batch(0)
        with stop_at(StoredTable, "_write"):
            run_batch(1)
        run_batch(2)

    return run


def test_serving_table_matches_batch(spark, awkward, run_roughly, live, options):
    weather_df = inputs.weather(spark, awkward)
    run_roughly(
        "raw_trips",
        lambda raw_df: rollups.maintain_serving_table(
            raw_df, weather_df, live.serving, options
        ),
    )
    assert_same_rows(
        live.serving.read(), run_sql(awkward, streams_sql.STREAM_SERVING_TABLE)[1]
    )


def test_ridership_trend_matches_batch(awkward, run_roughly, live, options):
    run_roughly(
        "raw_trips",
        lambda raw_df: rollups.maintain_ridership_trend(
            raw_df, live.days, live.trend, options
        ),
    )
    assert_same_rows(
        live.trend.read(), run_sql(awkward, streams_sql.STREAM_RIDERSHIP_TREND)[1]
    )


def test_distinct_rides_match_batch(awkward, run_roughly, live, options):
    run_roughly(
        "raw_trips",
        lambda raw_df: rollups.maintain_distinct_rides(raw_df, live.rides, options),
    )
    assert_same_rows(
        live.rides.read(), run_sql(awkward, streams_sql.STREAM_DISTINCT_RIDES)[1]
    )


def test_late_deliveries_match_batch(spark, awkward, run_roughly, tmp_path, options):
    raw_table = RawTrips(spark, str(tmp_path / "raw"))
    raw_table.load(inputs.raw(spark, awkward))
    run_roughly(
        "late_trips",
        lambda deliveries_df: loads.merge_deliveries(deliveries_df, raw_table, options),
    )
    assert_same_rows(
        file_versions(raw_table.read()),
        run_sql(awkward, streams_sql.STREAM_LATE_DELIVERIES)[1],
    )


def test_uniform_files_are_loaded_exactly_once_regardless_of_age_or_size(
    spark, tmp_path, options
):
    store = UniformStore(spark, str(tmp_path))
    raw_table = RawTrips(spark, str(tmp_path / "raw"))
    ride_ids = [str(i**5) for i in range(500)]

    def load():
        loads.load_uniform_files(
            store.read_stream(1, bytes_per_task=1000), raw_table, options
        ).awaitTermination()

    write_files(
        tmp_path,
        {
            "uniform/_a.csv.gz": uniform_gzip(
                raw_trip(), raw_trip(), raw_trip(ended_at="never")
            )
        },
    )
    with stop_at(StoredTable, "_write", after=True):
        load()
    large_gzip = uniform_gzip(*(raw_trip(ride_id=ride_id) for ride_id in ride_ids))
    write_files(
        tmp_path,
        {
            "uniform/x y/large.csv.gz": large_gzip,
            "uniform/old.csv.gz": uniform_gzip(raw_trip()),
        },
    )
    os.utime(tmp_path / "uniform/old.csv.gz", (1e9, 1e9))
    load()
    assert raw_table.read().count() == 504
    assert collect_sorted_values(unify_trips(raw_table.read()), "ride_id") == sorted(
        [*ride_ids, "R1", "R1", "R1"]
    )


def test_output_collision_keeps_earliest_archive_regardless_of_arrival_order(
    spark, tmp_path, options, monkeypatch
):
    monkeypatch.setattr(archives, "LEDGER_FOLDERS", 2)
    landing = str(tmp_path / "landing")
    store = UniformStore(spark, str(tmp_path / "outputs")).create()
    ledger = StoredTable(spark, str(tmp_path / "ledger"), schemas.ARCHIVE_LEDGER)

    def write_archive(name, content, modified_year):
        write_files(landing, {name: content})
        os.utime(f"{landing}/{name}", (0, datetime(modified_year, 6, 1).timestamp()))

    def ingest():
        archives.ingest_object_stream(
            stream_objects(spark, landing), landing, store, ledger, options
        ).awaitTermination()

    write_archive("a b/x.csv.zip", zip_bytes(("a.csv", modern_csv("LATER"))), 2022)
    write_archive("broken.zip", b"made-up bytes that are no ZIP", 2022)
    with stop_at(StoredTable, "_write"):
        ingest()
    assert collect_sorted_values(store.read(), "ride_id") == ["LATER"]
    write_archive("a b/x.zip", zip_bytes(("a.csv", modern_csv("EARLY", "EARLY"))), 2020)
    ingest()
    write_archive("a b/x.ZIP", zip_bytes(("a.csv", modern_csv("MIDDLE"))), 2021)
    checkpoint_entries_before = os.listdir(spark.conf.get("spark.checkpoint.dir"))
    ingest()
    assert sorted(os.listdir(spark.conf.get("spark.checkpoint.dir"))) == sorted(
        checkpoint_entries_before
    )

    assert collect_sorted_values(store.read(), "ride_id") == ["EARLY", "EARLY"]
    assert_same_rows(
        archives.get_published_files(ledger.read()),
        [("a b/x.zip::a.csv", "uniform/a b/x.csv.gz", "NYC", 2)],
    )
    assert collect_sorted_values(
        archives.get_failed_archives(ledger.read()), "object_name"
    ) == ["broken.zip"]
