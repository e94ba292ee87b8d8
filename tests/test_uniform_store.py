"""Tests for loading and exporting uniform outputs. The malformed files are synthetic."""

import gzip
import random

import pytest
from pyarrow import fs

from spokehouse.plans.warehouse import Warehouse
from spokehouse.queries import inputs
from spokehouse.schemas import RAW_TRIPS, UNIFORM_COLUMNS
from spokehouse.session import using_settings
from spokehouse.sources import uniform
from spokehouse.sources.gzips import BYTES_PER_TASK
from spokehouse.sources.parts import commit_parts
from spokehouse.sources.uniform import UniformStore
from tests import brute_force
from tests.support import (
    assert_same_rows,
    csv_bytes,
    make_df,
    raw_trip,
    uniform_gzip,
    collect_sorted_values,
    write_files,
)

HEADER = csv_bytes(UNIFORM_COLUMNS)
RECORD = csv_bytes(raw_trip().values())
MALFORMED_FILES = {
    "invalid UTF-8": gzip.compress(HEADER + RECORD.replace(b"Mill", b"Caf\xe9")),
    "bare CR": gzip.compress(HEADER + RECORD.replace(b"Mill", b"Mi\rll")),
    "short record": gzip.compress(csv_bytes(UNIFORM_COLUMNS, ["1"] * 18)),
    "long record": gzip.compress(csv_bytes(UNIFORM_COLUMNS, ["1"] * 20)),
    "word for a number": uniform_gzip(raw_trip(birth_year="unknown")),
    "Java literal": uniform_gzip(raw_trip(tripduration="15d")),
    "cut off": uniform_gzip(*(raw_trip(ride_id=str(i**3)) for i in range(2000)))[:-500],
}


@pytest.mark.parametrize(
    "bytes_per_task", [BYTES_PER_TASK, 1], ids=["whole", "in blocks"]
)
@pytest.mark.parametrize("fault", MALFORMED_FILES)
def test_read_raises_on_malformed_file(spark, tmp_path, fault, bytes_per_task):
    store = UniformStore(
        spark, write_files(tmp_path, {"uniform/a.csv.gz": MALFORMED_FILES[fault]})
    )
    with pytest.raises(Exception, match="(?i)malformed|not a number|truncated|utf-8"):
        store.read(bytes_per_task).collect()


@pytest.mark.parametrize(
    "bytes_per_task", [BYTES_PER_TASK, 1], ids=["whole", "in blocks"]
)
def test_read_skips_blank_lines_and_preserves_quoted_line_breaks(
    spark, tmp_path, bytes_per_task
):
    trailing_cr_trip = raw_trip(source_file="a.zip::a\r")
    files = {
        "uniform/blank.csv.gz": gzip.compress(HEADER + RECORD + b"\r\n" + RECORD),
        "uniform/late header.csv.gz": gzip.compress(b"\r\n\n" + HEADER + RECORD),
        "uniform/cr.csv.gz": uniform_gzip(trailing_cr_trip),
    }
    expected = [
        tuple(trip.values())
        for trip in (raw_trip(), raw_trip(), raw_trip(), trailing_cr_trip)
    ]
    assert_same_rows(
        UniformStore(spark, write_files(tmp_path, files)).read(bytes_per_task), expected
    )


def test_only_committed_outputs_are_listed_and_loaded(spark, tmp_path):
    complete_files = ["_a.csv.gz", ".b/b.csv.gz", "C.CSV.gz"]
    paths = [
        *complete_files,
        "whole.csv.gz/part-0.csv.gz",
        "unfinished.csv.gz/part-0.csv.gz",
        "notes.txt.gz",
    ]
    files = {f"uniform/{path}": uniform_gzip(raw_trip()) for path in paths} | {
        "uniform/whole.csv.gz/_SUCCESS": b""
    }
    store = UniformStore(spark, write_files(tmp_path, files))
    expected = sorted(f"uniform/{name}" for name in [*complete_files, "whole.csv.gz"])
    assert (
        collect_sorted_values(store.outputs(), "output_name")
        == collect_sorted_values(store.read_text(), "output_name")
        == expected
    )


def test_read_raises_on_missing_part_files(spark, tmp_path):
    store = UniformStore(
        spark, write_files(tmp_path, {"uniform/a.csv.gz.commit": b"uniform-parts/gone"})
    )
    with pytest.raises(Exception, match="uniform-parts/gone"):
        store.read()


def test_failed_load_leaves_table_unchanged(spark, tmp_path):
    store = UniformStore(
        spark, write_files(tmp_path, {"uniform/a.csv.gz": uniform_gzip(raw_trip())})
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert [warehouse.load(store), warehouse.load(store)] == [1, 1]
    write_files(tmp_path, {"uniform/b.csv.gz": MALFORMED_FILES["short record"]})
    with pytest.raises(Exception, match="(?i)malformed"):
        warehouse.load(store)
    assert warehouse.raw.read().count() == 1


@pytest.mark.parametrize("bytes_per_task", [1, 3000])
def test_block_reads_match_reference_rows(spark, data_dir, bytes_per_task):
    store = UniformStore(spark, inputs.create_output_folder(spark, data_dir))
    expected = [tuple(trip.values()) for trip in brute_force.load_trips(data_dir)]
    assert_same_rows(store.read(bytes_per_task), expected)


@pytest.fixture(scope="module")
def scrambled_trips():
    """Trips whose first, middle and last fields are fuzzed with characters that commonly break CSV parsing."""
    rng = random.Random(11)

    def fuzz_text():
        return "".join(rng.choices('"",\\\n\r \t#\0a\ufffe\uffff', k=rng.randint(1, 5)))

    return [
        raw_trip(
            ride_id=fuzz_text(),
            end_station_name=fuzz_text(),
            source_file=f"a.zip::{fuzz_text()}",
        )
        for _ in range(3000)
    ]


@pytest.mark.parametrize(
    "bytes_per_task", [BYTES_PER_TASK, 1], ids=["whole", "in blocks"]
)
def test_read_preserves_special_characters(
    spark, tmp_path, scrambled_trips, bytes_per_task
):
    store = UniformStore(
        spark,
        write_files(tmp_path, {"uniform/a.csv.gz": uniform_gzip(*scrambled_trips)}),
    )
    assert_same_rows(
        store.read(bytes_per_task), [tuple(trip.values()) for trip in scrambled_trips]
    )


def test_export_round_trips_special_characters(spark, tmp_path, scrambled_trips):
    store = UniformStore(spark, str(tmp_path)).create()
    store.export(make_df(spark, RAW_TRIPS, scrambled_trips))
    assert_same_rows(store.read(), [tuple(trip.values()) for trip in scrambled_trips])


def test_export_splits_large_output_into_part_files_with_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(uniform, "ROWS_PER_PART", 10)
    trips = [
        raw_trip(ride_id=str(i), source_file=f"{i % 2}.zip::t.csv") for i in range(45)
    ]
    store = UniformStore(spark, str(tmp_path)).create()
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        store.export(make_df(spark, RAW_TRIPS, trips))
    parts = [
        gzip.decompress(path.read_bytes()).splitlines()
        for path in tmp_path.rglob("part-*.csv.gz")
    ]
    assert sorted(len(lines) - 1 for lines in parts) == [2, 3, 10, 10, 10, 10]
    assert {lines[0] for lines in parts} == {HEADER.strip()}
    assert_same_rows(store.read(), [tuple(trip.values()) for trip in trips])


def test_commit_raises_on_missing_part_file(tmp_path):
    with pytest.raises(FileNotFoundError):
        commit_parts(fs.LocalFileSystem(), str(tmp_path), ["part-gone.csv.gz"])


def test_export_overwrites_only_outputs_of_exported_archives(spark, tmp_path):
    store = UniformStore(
        spark,
        write_files(
            tmp_path, {"uniform/a.csv.gz": uniform_gzip(raw_trip(ride_id="a0"))}
        ),
    )
    unaffected_trip, old_trip, new_trip = (
        raw_trip(ride_id=ride_id, source_file=f"{ride_id[0]}.zip::t.csv")
        for ride_id in ("a1", "b1", "b2")
    )
    store.export(make_df(spark, RAW_TRIPS, [unaffected_trip, old_trip]))
    store.export(make_df(spark, RAW_TRIPS, [new_trip, new_trip]))
    assert collect_sorted_values(store.read(), "ride_id") == ["a1", "b2", "b2"]
    assert collect_sorted_values(store.outputs(), "output_name") == [
        "uniform/a.csv.gz",
        "uniform/b.csv.gz",
    ]


def test_unusual_archive_names_cause_no_collisions_or_path_traversal(spark, tmp_path):
    stems = ["a/b", "a//b", "/a/b", "a/./b", "../../up", "", "x", "x.csv.gz/y"]
    store = UniformStore(spark, str(tmp_path / "store")).create()
    store.export(
        make_df(
            spark,
            RAW_TRIPS,
            [raw_trip(source_file=f"{stem}.zip::t.csv") for stem in stems],
        )
    )
    expected = sorted(f"uniform/{stem}.csv.gz" for stem in stems)
    assert (
        collect_sorted_values(store.outputs(), "output_name")
        == collect_sorted_values(store.read_text(), "output_name")
        == expected
    )
    assert [path.name for path in tmp_path.iterdir()] == ["store"]
