"""End-to-end tests that run the CLI commands in typical usage order."""

from datetime import date, datetime

import pytest

from spokehouse import schemas
from spokehouse.cli import main
from spokehouse.plans.warehouse import Warehouse
from spokehouse.sources.uniform import UniformStore
from spokehouse.streaming.rollups import LiveTables
from tests.support import (
    modern_csv,
    raw_trip,
    collect_rows,
    collect_sorted_values,
    write_files,
    write_table,
    zip_bytes,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to a directory of small test inputs and returns captured stdout."""
    write_files(
        tmp_path / "archives", {"a.zip": zip_bytes(("a.csv", modern_csv("A", "B")))}
    )
    write_table(
        tmp_path / "weather/0.parquet",
        schemas.WEATHER_DAILY,
        [{"date": date(2021, 6, 1), "tavg": 20.0}],
    )
    trips = [raw_trip(), raw_trip(), raw_trip(), raw_trip(ended_at="?")]
    write_table(tmp_path / "trips/0.parquet", schemas.RAW_TRIPS, trips)
    delivery_metadata = {"delivery_id": 1, "delivered_at": datetime(2022, 1, 1)}
    write_table(
        tmp_path / "late/0.parquet",
        schemas.DELIVERIES,
        [trip | delivery_metadata for trip in trips],
    )

    def run_command(command, *extra_args):
        main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command.split()),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_batch_commands(spark, tmp_path, run):
    warehouse = Warehouse(spark, str(tmp_path / "house"))
    assert "double" in run("inspect-weather @weather")
    assert "OK" in run("run @archives @outputs @house @weather")
    assert "SKIP" in run("ingest @archives @outputs")
    run("build @outputs @house")
    assert "previous_trips" in run("merge @house @late")
    run("add-weather @house @weather --celsius")
    assert collect_rows(warehouse.serving.read().select("num_trips", "tavg_f")) == [
        (3, 68.0)
    ]
    assert "65-80F" in run(
        "dashboard @house --systems NYC --start 2021-01-01 --end 2021-12-31"
    )
    assert "1800" in run(
        "sql @house", "SELECT sum(duration_seconds) FROM trips_unified"
    )
    run("quarantine @house")
    assert collect_sorted_values(warehouse.quarantine.read(), "reason") == ["bad_end"]
    run("compact @house")
    run("export @house @exported")
    assert UniformStore(spark, str(tmp_path / "exported")).read().count() == 4


def test_adopted_files_are_not_copied_or_modified(spark, tmp_path, run):
    warehouse = Warehouse(spark, str(tmp_path / "house"))
    original = (tmp_path / "trips/0.parquet").read_bytes()
    run("adopt @trips @house")
    assert collect_sorted_values(warehouse.summary.read(), "num_trips") == [3]
    assert not list((tmp_path / "house/raw_trips").rglob("*.parquet"))
    run("merge @house @late")
    assert collect_sorted_values(warehouse.raw.read(), "delivery_id") == [1] * 4
    assert [path.read_bytes() for path in (tmp_path / "trips").iterdir()] == [original]


def test_streaming_commands(spark, tmp_path, run):
    warehouse = Warehouse(spark, str(tmp_path / "house"))
    live_tables = LiveTables(spark, str(tmp_path / "house"))
    run("watch-archives @archives @outputs @progress/archives")
    run("watch-outputs @outputs @house @progress/outputs")
    assert collect_sorted_values(warehouse.raw.read(), "ride_id") == ["A", "B"]
    run("watch-deliveries @late @house @progress/late")
    run("refresh @house")
    assert collect_sorted_values(warehouse.summary.read(), "num_trips") == [3]
    run("live-serving @trips @weather @house @progress/serving")
    run("live-trend @trips @house @progress/trend")
    run("live-rides @trips @house @progress/rides")
    assert collect_sorted_values(live_tables.serving.read(), "num_trips") == [3]
    assert collect_sorted_values(live_tables.trend.read(), "num_trips") == [3] * 28
    assert collect_sorted_values(live_tables.rides.read(), "num_rides") == [1]


def test_query_command_saves_named_query_result(spark, datasets, tmp_path, run):
    run("query --save @result", datasets["sf0.001"], "kpis")
    assert spark.read.parquet(str(tmp_path / "result")).first().total_trips > 0
