"""Test the dashboard queries against hand-computed results for a small serving table."""

import json
import logging
from datetime import date, timedelta

import pytest

from spokehouse.operators.ridership import peak_and_trough_day, rolling_daily_trips
from spokehouse.operators.selection import Selection, select_slice
from spokehouse.plans.dashboard import PANEL_QUERIES, Dashboard
from spokehouse.schemas import SERVING
from spokehouse.sources.tables import CachedTable, StoredTable
from tests.support import make_df, collect_rows

# Date, member trips, casual trips, temperature, rain and snow.
DAYS = [
    (date(2020, 1, 15), 100, 10, 20.0, False, True),
    (date(2020, 1, 16), 120, 30, 40.0, True, False),
    (date(2020, 7, 15), 200, 150, 85.0, False, False),
    (date(2021, 7, 15), 180, 120, 75.0, True, False),
]
ROWS = [
    {
        "trip_date": day,
        "system": "NYC",
        "member_casual": rider_type,
        "num_trips": num_trips,
        "avg_trip_duration_minutes": minutes,
        "avg_distance_km_straight_line": km,
        "tavg_f": tavg_f,
        "is_rainy": is_rainy,
        "is_snowy": is_snowy,
    }
    for day, member_trips, casual_trips, tavg_f, is_rainy, is_snowy in DAYS
    for rider_type, num_trips, minutes, km in (
        ("member", member_trips, 12.0, 1.0),
        ("casual", casual_trips, 20.0, 2.0),
    )
]


def _create_stored_table(spark, table_dir):
    table = StoredTable(spark, str(table_dir), SERVING)
    table.replace(make_df(spark, SERVING, ROWS))
    return table


@pytest.fixture(scope="module")
def serving(spark, tmp_path_factory):
    return _create_stored_table(spark, tmp_path_factory.mktemp("serving"))


@pytest.mark.parametrize(
    ("answer", "column", "expected"),
    [
        ("kpis", "total_trips", [910]),
        ("kpis", "num_days", [4]),
        ("kpis", "avg_daily_trips", [227.5]),
        ("kpis", "avg_duration_min", [13400 / 910]),
        ("kpis", "avg_distance_km", [1220 / 910]),
        ("trend", "num_trips", [110, 150, 350, 300]),
        ("peak_and_trough", "peak_ratio", [350 / 110]),
        ("temperature", "r", [0.98752, 0.99437]),
        ("share", "pct", [100 / 11, 1000 / 11, 20, 80, 40, 60, 300 / 7, 400 / 7]),
        ("share_uplift", "uplift", [33 / 7]),
        ("day_type", "avg_trips", [150, 200, 75, 150, 10, 100]),
        ("snow_drop", "drop_pct", [280 / 3, 50]),
        ("baseline", "expected", [260, 325, 325]),
        ("best_and_worst", "pct_diff", [100 / 13, -100 / 13]),
    ],
)
def test_panel_queries_return_expected_values_in_display_order(
    serving, answer, column, expected
):
    assert [
        row[column] for row in Dashboard(serving).answer(answer).collect()
    ] == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    ("selection", "num_rows"),
    [
        (Selection(date(2020, 1, 16), date(2020, 7, 15)), 4),
        (Selection(start=date(2021, 1, 1)), 8),
        (Selection(rider_types=["casual", "Member"]), 4),
        (Selection(systems=[]), 0),
    ],
)
def test_selection_filters_rows(serving, selection, num_rows):
    assert select_slice(serving.read(), selection).count() == num_rows


def test_empty_selection_logs_warning_and_returns_no_metrics(serving, caplog):
    with caplog.at_level(logging.WARNING):
        dashboard = Dashboard(serving, Selection(systems=["JC"]))
    assert dashboard.is_empty and "No data" in caplog.text
    assert dashboard.figures().isEmpty()


def test_export_writes_every_panel(serving, tmp_path):
    Dashboard(serving).export(str(tmp_path))
    exported = {
        name: [
            json.loads(line)
            for part in (tmp_path / name).glob("*.json")
            for line in part.read_text().splitlines()
        ]
        for name in PANEL_QUERIES
    }
    assert all(exported.values())
    assert (
        len(exported["temperature_points"]) == 8
        and exported["trend"][0]["rolling_28d"] is None
    )


def test_dashboard_keeps_snapshot_and_cache_refreshes_after_rebuild(spark, tmp_path):
    table = _create_stored_table(spark, tmp_path)
    cache = CachedTable(table)
    before = Dashboard(cache)
    assert cache.read().is_cached
    table.replace(make_df(spark, SERVING, ROWS[:2]))
    after = Dashboard(cache)
    assert [
        dashboard.answer("kpis").first().total_trips for dashboard in (before, after)
    ] == [910, 110]
    cache.release()


def test_rolling_average_uses_row_based_window(spark):
    rows = [
        {"trip_date": date(2020, 12, 1) + timedelta(3 * n), "num_trips": n}
        for n in range(1, 31)
    ]
    trend = [
        row.rolling_28d
        for row in rolling_daily_trips(make_df(spark, SERVING, rows))
        .orderBy("trip_date")
        .collect()
    ]
    assert trend[:7] == [None] * 6 + [4.0]
    assert trend[27:] == [14.5, 15.5, 16.5]


def test_peak_and_trough_break_ties_by_earliest_date(spark):
    rows = [
        {"trip_date": date(2020, 1, day), "num_trips": count}
        for day, count in ((4, 9), (3, 1), (2, 9), (1, 1))
    ]
    assert collect_rows(peak_and_trough_day(make_df(spark, SERVING, rows))) == [
        (date(2020, 1, 2), 9, date(2020, 1, 1), 1, 9)
    ]
