"""Test data quality audits and supply rollups on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from spokehouse.queries import quality, rollups
from spokehouse.sources.dataset import TABLE_SCHEMAS
from tests.support import assert_same_rows, raw_trip, trip_on, write_table


@pytest.fixture
def tables(tmp_path):
    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            write_table(tmp_path / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
        return str(tmp_path)

    return write_tables


def june(day):
    return date(2021, 6, day)


def make_weather_reading(day, **overrides):
    return {
        "date": june(day),
        "tavg": 70.0,
        "tmax": 75.0,
        "tmin": 65.0,
        "prcp": 0.0,
        "snow": 0.0,
    } | overrides


def test_peak_bikes_in_use_counts_trip_on_every_day_it_spans(spark, tables):
    intervals = [
        ("01 23:00:00", "04 00:30:00"),
        ("01 08:00:00", "01 08:10:00"),
        ("01 08:10:00", "01 08:20:00"),
        ("03 09:00:00", "03 09:00:01"),
        ("06 23:00:00", "07 00:00:00"),
        ("09 10:00:00", "09 09:00:00"),
    ]
    trips = [
        raw_trip(started_at=f"2021-06-{start}", ended_at=f"2021-06-{end}")
        for start, end in intervals
    ]
    peaks = [(1, 1, 8), (2, 1, 0), (3, 2, 9), (4, 1, 0), (6, 1, 23)]
    expected = [
        ("NYC", june(day), bikes, datetime(2021, 6, day, hour))
        for day, bikes, hour in peaks
    ]
    assert_same_rows(
        rollups.peak_bikes_in_use(spark, tables(raw_trips=trips)), expected
    )


def test_growth_is_split_into_same_added_dropped_and_unknown_stations(spark, tables):
    station_trip_counts = [
        (2020, "1", "Mill St", 2),
        (2021, "1.10", "MILL ST", 3),
        (2020, "7", "Old Dock", 4),
        (2021, "8", "New Park", 6),
        (2020, None, None, 1),
        (2021, None, None, 8),
    ]
    trips = [
        trip_on(f"{year}-06-01", start_station_id=station_id, start_station_name=name)
        for year, station_id, name, count in station_trip_counts
        for _ in range(count)
    ]
    growth_df = rollups.same_station_growth(spark, tables(raw_trips=trips))
    assert_same_rows(growth_df, [("NYC", june(1), 17, 7, 1, 6, 4, 7, 50.0)])


def test_growth_components_sum_to_year_over_year_change(spark, data_dir):
    component_sum_expr = "same_station_change + added_station_trips - dropped_station_trips + unknown_station_change"
    shared_columns = ["system", "month_start", "num_trips", "prior_year_trips"]
    monthly_df = rollups.monthly_growth(spark, data_dir).where("prior_year_trips > 0")
    assert_same_rows(
        rollups.same_station_growth(spark, data_dir).selectExpr(
            *shared_columns, component_sum_expr
        ),
        monthly_df.selectExpr(*shared_columns, "num_trips - prior_year_trips"),
    )


def test_reconciliation_gap_is_split_into_missing_incomplete_and_surplus_chunks(
    spark, tables
):
    raw_counts = {"202106_1": 3, "202106_9": 1, "202106_11": 2, "202107_1": 1}
    control_counts = {"202106_1": 2, "202106_9": 5, "202106_10": 7, "202107_1": 1}
    input_dir = tables(
        raw_trips=[
            raw_trip(source_file=f"a.zip::{name}.csv")
            for name, count in raw_counts.items()
            for _ in range(count)
        ],
        control_trips=[
            {"system": "NYC", "source_file": name}
            for name, count in control_counts.items()
            for _ in range(count)
        ],
    )
    assert_same_rows(
        quality.explain_reconciliation_gap(spark, input_dir),
        [("NYC", "202106", 6, 14, 7, 4, 3, 7)],
    )


def test_detects_leading_interior_and_trailing_coverage_gaps(spark, tables):
    trips = [
        *(trip_on(june(day)) for day in (1, 2, 5, 6)),
        trip_on(june(3), system="JC"),
    ]
    readings = [
        make_weather_reading(1),
        make_weather_reading(2, tavg=float("nan")),
        make_weather_reading(4),
        make_weather_reading(4, tavg=None),
        make_weather_reading(5),
        make_weather_reading(9),
    ]
    gaps = [("trips", "NYC", 3, 4), ("trips", "JC", 1, 2), ("trips", "JC", 4, 6)]
    gaps += [("temperature", None, 2, 3), ("temperature", None, 6, 6)]
    expected = [
        (kind, system, june(first), june(last), last - first + 1)
        for kind, system, first, last in gaps
    ]
    assert_same_rows(
        quality.coverage_gaps(spark, tables(raw_trips=trips, weather_daily=readings)),
        expected,
    )


def test_classifies_weather_data_quality_issues(spark, tables):
    trips = [trip_on(june(day)) for day in (1, 2, 2, 3, 4, 5, 6)]
    readings = [
        make_weather_reading(1),
        make_weather_reading(3),
        make_weather_reading(3),
        make_weather_reading(4),
        make_weather_reading(4, tavg=999.0),
    ]
    readings += [make_weather_reading(5, tavg=None), make_weather_reading(6, prcp=None)]
    expected = [
        (june(2), "no_reading", 0, 2),
        (june(3), "repeated", 2, 1),
        (june(4), "revised", 2, 1),
        (june(4), "implausible_temperature", 2, 1),
        (june(5), "no_temperature", 1, 1),
        (june(6), "no_precipitation", 1, 1),
    ]
    assert_same_rows(
        quality.weather_faults(spark, tables(raw_trips=trips, weather_daily=readings)),
        expected,
    )


def test_counts_trips_outside_source_file_month(spark, tables):
    days_by_file = {
        "2021.zip::202102_1.csv": [
            "2021-02-28",
            "2021-01-31",
            "2020-11-05",
            "2021-03-01",
        ],
        "a.zip::202106.csv": ["2021-06-01"],
        "a.zip::a.csv": ["2021-06-01"],
    }
    trips = [
        trip_on(day, source_file=name)
        for name, days in days_by_file.items()
        for day in days
    ]
    misfiled_df = quality.misfiled_trips(spark, tables(raw_trips=trips))
    assert_same_rows(misfiled_df, [("2021.zip::202102_1.csv", "202102", 4, 2, 1, 3)])
