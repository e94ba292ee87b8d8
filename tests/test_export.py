"""Test that export shuffles only trips not clustered by archive and writes the same rows either way (synthetic data)."""

import random
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from spokehouse.schemas import RAW_TRIPS, UNIFORM_COLUMNS
from spokehouse.session import using_settings
from spokehouse.sources import parts, uniform
from spokehouse.sources.uniform import UniformStore
from tests.support import assert_same_rows, raw_trip, collect_sorted_values, write_table


@pytest.fixture
def store(spark, tmp_path):
    return UniformStore(spark, str(tmp_path / "store")).create()


@pytest.fixture
def table_of(spark, tmp_path):
    def create_raw_table(*trips_per_file):
        for i, trips in enumerate(trips_per_file):
            write_table(tmp_path / f"raw/{i}.parquet", RAW_TRIPS, trips)
        return spark.read.schema(RAW_TRIPS).parquet(str(tmp_path / "raw"))

    return create_raw_table


@pytest.fixture
def plan_with(monkeypatch, capsys):
    """Capture the physical plans of Parquet writes and provide a lookup for the first one with a given operator."""
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: self._df.explain() or write(self, path),
    )
    return lambda node: next(
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if node in plan
    )


def _trips(archive_stems):
    return [
        raw_trip(ride_id=str(i), source_file=f"{stem}.zip::t.csv")
        for i, stem in enumerate(archive_stems)
    ]


def _rows(trips):
    return [tuple(trip.values()) for trip in trips]


@pytest.mark.parametrize(
    "hot", [False, True], ids=["in turn", "with a hot archive in between"]
)
def test_clustered_archives_are_not_shuffled_or_sorted(
    store, table_of, plan_with, tmp_path, hot
):
    trips = _trips("hot" if hot and i % 5 == 0 else i // 25_000 for i in range(50_000))
    store.export(table_of(trips[:30_000], trips[30_000:]))
    plan = plan_with("MapInArrow")
    assert "Exchange" not in plan and "Sort" not in plan
    assert len(list(tmp_path.rglob("part-*.csv.gz"))) <= (6 if hot else 3)
    assert_same_rows(store.read(), _rows(trips))


def test_interleaved_archives_are_consolidated_into_one_part_file_each(
    store, table_of, tmp_path
):
    trips = _trips(i % 20 for i in range(4000))
    store.export(table_of(*[trips] * 6))
    assert len(list(tmp_path.rglob("part-*.csv.gz"))) == 20
    assert_same_rows(store.read(), _rows(trips * 6))


def test_row_count_scans_only_source_file_column(store, table_of, plan_with):
    store.export(table_of(_trips("ab")))
    assert "ReadSchema: struct<source_file:string>" in plan_with("HashAggregate")


@pytest.mark.parametrize(("copies", "shuffled"), [(1, True), (2500, False)])
def test_edge_case_rows_export_identically_with_and_without_shuffle(
    store, table_of, plan_with, copies, shuffled
):
    null_trip = dict.fromkeys(UNIFORM_COLUMNS) | {"source_file": "b"}
    edge_case_trip = raw_trip(
        ride_id=' "a",\n\\',
        start_lat=float("nan"),
        end_lat=1e30,
        source_file="a.csv.zip::x::y",
    )
    preserved_trips = [raw_trip(), null_trip, raw_trip(), edge_case_trip]
    trips = [
        *[raw_trip(source_file=None)] * 5,
        *preserved_trips,
        raw_trip(ride_id="", source_file=""),
    ]
    store.export(table_of([trip for trip in trips for _ in range(copies)]))
    assert ("Exchange" in plan_with("MapInArrow")) == shuffled
    assert_same_rows(
        store.read(),
        _rows([*preserved_trips, raw_trip(ride_id=None, source_file=None)] * copies),
    )
    assert collect_sorted_values(store.outputs(), "output_name") == [
        f"uniform/{stem}.csv.gz" for stem in ("", "a", "b")
    ]


def test_empty_table_leaves_no_output_or_temp_files(spark, store, table_of):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    store.export(table_of([]))
    assert set(checkpoint_dir.iterdir()) == before and store.outputs().count() == 0


def test_unshuffled_export_splits_part_files_and_is_idempotent_on_retry(
    store, table_of, plan_with, tmp_path, monkeypatch
):
    trips = _trips(i % 2 for i in range(45))
    raw_df = table_of(trips)
    map_in_arrow = type(raw_df).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            assert TaskContext.get().attemptNumber() > 0

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(raw_df), "mapInArrow", flaky_map_in_arrow)
    monkeypatch.setattr(uniform, "ROWS_PER_PART", 10)
    monkeypatch.setattr(uniform, "ROWS_PER_STRETCH", 40)
    with using_settings(
        raw_df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        store.export(raw_df)
    assert "Exchange" not in plan_with("MapInArrow")
    assert len(list(tmp_path.rglob("part-*.csv.gz"))) == 6 and not list(
        tmp_path.rglob(".part-*.gz")
    )
    assert_same_rows(store.read(), _rows(trips))


def test_part_files_with_wide_rows_load_without_shuffling_text(
    store, table_of, capsys, monkeypatch
):
    bytes_per_task, rng = 1 << 20, random.Random(5)
    monkeypatch.setattr(uniform, "BYTES_PER_PART", bytes_per_task // 2)
    trips = [raw_trip(ride_id=rng.randbytes(1000).hex()) for _ in range(2000)]
    raw_df = table_of(trips)
    with using_settings(
        raw_df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        store.export(raw_df)
    loaded_df = store.read(bytes_per_task)
    loaded_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(loaded_df, _rows(trips))


@pytest.mark.parametrize(
    "keys", [["a"], ["a", "b", "a", None], [None, "a", None], list("abcdefg")]
)
def test_group_rows_by_key_preserves_rows_with_bounded_buffering(keys):
    rows = [{"key": keys[i % len(keys)], "line": i} for i in range(1000)]
    emitted_rows = []

    def generate_batches():
        for start in range(0, len(rows), 10):
            assert start - len(emitted_rows) < 100
            batch = pa.RecordBatch.from_pylist(rows[start : start + 10])
            yield from (batch[:0], batch)

    for batch in parts.group_rows_by_key(generate_batches(), 100):
        emitted_rows += batch.to_pylist()
    assert sorted(emitted_rows, key=lambda row: row["line"]) == rows
    assert len(list(groupby(row["key"] for row in emitted_rows))) <= 10 * len(set(keys))
