"""Tests for physical plan properties that affect scalability: scans, shuffles, pushdown and codegen size."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from spokehouse.operators import ordering
from spokehouse.operators.selection import Selection, select_slice
from spokehouse.queries import (
    cleaning,
    dashboard,
    ingestion,
    inputs,
    quality,
    rollups,
    unpacked,
    warehouse,
    weather,
)
from spokehouse.session import using_settings

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes, so they run several times slower.
JIT_LIMIT = 8000


@pytest.fixture
def sample(datasets):
    return datasets["sf0.001"]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def _extract_plan_operators(plan):
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.trips_unified, 0),
        (warehouse.published_views, 1),
        (weather.temperature_points, 1),
        (rollups.station_daily_summary, 1),
        (quality.reconcile_trips, 1),
        (quality.stage_row_counts, 2),
        (rollups.peak_bikes_in_use, 3),
    ],
)
def test_trips_are_scanned_and_parsed_once_inside_the_jvm(
    spark, sample, plan_of, query, shuffles
):
    plan = plan_of(query(spark, sample))
    assert _extract_plan_operators(plan).count("Exchange") == shuffles
    assert (
        plan.count("raw_trips.parquet") == 1 and plan.count("END as timestamp_ntz") == 2
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        " ".join(_extract_plan_operators(plan)),
    )


def test_query_prunes_unused_columns_and_aggregates(spark, sample, plan_of):
    plan = plan_of(dashboard.seasonal_baseline(spark, sample))
    assert (
        "ReadSchema: struct<started_at:string,ended_at:string,member_casual:string,system:string>"
        in plan
    )
    assert "percentile_approx" not in plan


def test_selection_filter_is_pushed_down_to_scan(spark, sample, plan_of):
    plan = plan_of(
        select_slice(inputs.serving(spark, sample), Selection(systems=["JC"]))
    )
    assert re.search(r"PushedFilters: .*EqualTo\(system,JC\)", plan)


def test_records_are_matched_to_source_files_without_shuffle(spark, sample, plan_of):
    assert "Exchange" not in _extract_plan_operators(
        plan_of(unpacked.uniform_trips(spark, sample))
    )


def test_zip_entries_are_scanned_in_one_job(spark, sample, monkeypatch):
    written_dfs, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or write(self, path),
    )
    dfs = [unpacked.uniform_trips(spark, sample), *written_dfs]
    assert sum("zip_entries" in str(df.inputFiles()) for df in dfs) == 1


def test_manifest_does_not_read_file_contents(spark, sample, monkeypatch, plan_of):
    monkeypatch.setattr(ordering, "materialize", lambda df: df)
    assert "file_bytes" not in plan_of(ingestion.archive_manifest(spark, sample))


def test_dashboard_scans_serving_table_once_without_shuffle(spark, sample, plan_of):
    operators = _extract_plan_operators(
        plan_of(dashboard.dashboard_refresh(spark, sample))
    )
    assert operators.count("Scan") == 1 and "Exchange" not in operators


@pytest.mark.parametrize(
    "query",
    [cleaning.trips_unified, unpacked.uniform_trips, ingestion.uniform_csv_sink],
)
def test_generated_methods_stay_below_jit_limit(spark, sample, plan_of, query):
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(query(spark, sample), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JIT_LIMIT
