"""Tests for the error bounds of approximate aggregates, including groups that exceed a sketch's capacity."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from spokehouse.operators.audits import median_rank_errors
from spokehouse.operators.sketches import active_fleet, estimate_active_fleet
from spokehouse.operators.summary import daily_summary
from spokehouse.queries import inputs
from spokehouse.schemas import SUMMARY_KEY


@pytest.fixture(params=["sf0.01", "awkward", "empty", "large groups"])
def trips(request, spark, datasets):
    if request.param in datasets:
        return inputs.trips(spark, datasets[request.param])
    return spark.range(150_000, numPartitions=12).selectExpr(
        "add_months(DATE '2020-01-01', int(id % 2)) AS trip_date",
        "'NYC' AS system",
        "IF(id % 7 = 0, NULL, 'member') AS member_casual",
        "pmod(xxhash64(id), 1000000) - 1000 AS duration_seconds",
        "string(id % 110001) AS bikeid",
        "string(id % 60001) AS start_station_id",
        "string(id % 50001 + 40000) AS end_station_id",
        "'classic_bike' AS rideable_type",
        "1.0D AS distance_km_straight_line",
    )


def _sorted_durations(trips_df, *group_cols):
    grouped_df = trips_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("duration_seconds"))
    )
    return {tuple(row[:-1]): row[-1] for row in grouped_df.collect()}


def _rank_error(sorted_values, value, quantile):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = math.ceil(quantile * len(sorted_values))
    assert min_rank <= max_rank, f"{value} was not observed"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_duration_quantiles_are_within_rank_error_bound(trips):
    groups = _sorted_durations(trips, F.year("trip_date"), "system", "member_casual")
    for row in estimate_active_fleet(trips).collect():
        durations = groups.pop(tuple(row[:3]))
        assert row.num_trips == len(durations)
        for quantile, value in {
            0.5: row.p50_seconds,
            0.9: row.p90_seconds,
            0.99: row.p99_seconds,
        }.items():
            assert _rank_error(durations, value, quantile) <= 1 + len(durations) / 1000
    assert not groups


def test_daily_median_rank_errors_match_audit_and_are_within_bound(trips):
    groups = _sorted_durations(trips, *SUMMARY_KEY)
    for row in median_rank_errors(trips, daily_summary(trips)).collect():
        minutes = [seconds / 60 for seconds in groups.pop(tuple(row[:3]))]
        assert row.num_trips == len(minutes)
        assert (
            row.ranks_off
            == _rank_error(minutes, row.median_trip_duration_minutes, 0.5)
            <= len(minutes) / 100
        )
    assert not groups


def test_active_fleet_distinct_counts_are_within_tolerance(trips):
    groups = defaultdict(list)
    usage_df = trips.select(
        "system", "trip_date", "bikeid", "start_station_id", "end_station_id"
    )
    for system, day, *ids in usage_df.collect():
        groups[system, day.replace(day=1)].append(ids)
        groups[system, None].append(ids)
    for row in active_fleet(trips).collect():
        bike_ids, start_station_ids, end_station_ids = zip(
            *groups.pop((row.system, row.month_start))
        )
        exact_counts = (
            len(set(bike_ids) - {None}),
            len(set(start_station_ids + end_station_ids) - {None}),
        )
        assert row.num_trips == len(bike_ids)
        assert (row.active_bikes, row.active_stations) == pytest.approx(
            exact_counts, rel=0.05
        )
    assert not groups
