"""Test ingestion with reruns, interruptions and large inputs. All archives, including corrupt ones, are synthetic."""

import gzip
import random
import zipfile
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark import TaskContext

from spokehouse.operators.manifest import archive_manifest
from spokehouse.plans.full_run import run_all
from spokehouse.plans.ingest import ingest_archives
from spokehouse.plans.warehouse import StageCounts, Warehouse
from spokehouse.schemas import RAW_TRIPS, UNIFORM_COLUMNS, WEATHER_DAILY
from spokehouse.sources import uniform, zips
from spokehouse.sources.archives import ArchiveReader
from spokehouse.sources.objects import write_objects, list_objects
from spokehouse.sources.uniform import UniformStore
from tests.support import (
    make_df,
    modern_csv,
    raw_trip,
    collect_rows,
    stop_at,
    collect_sorted_values,
    write_files,
    zip_bytes,
)


def _make_archive(*ride_ids):
    return zip_bytes(("a.csv", modern_csv(*ride_ids)))


def _collect_statuses(report):
    return {row.object_name: row.status for row in report.collect()}


def _read_published_ride_ids(spark, store_dir):
    return collect_sorted_values(UniformStore(spark, store_dir).read(), "ride_id")


def _snapshot_files(root):
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def test_rerun_skips_ingested_archives_and_retries_failures(spark, tmp_path):
    store = write_files(
        tmp_path,
        {"a.zip": _make_archive("A"), "b.zip": b"broken", "none.zip": _make_archive()},
    )
    assert _collect_statuses(ingest_archives(spark, store, store)) == {
        "a.zip": "OK",
        "b.zip": "ERROR",
        "none.zip": "OK",
    }
    first_outputs = _snapshot_files(tmp_path / "uniform")
    (header_only_file,) = (
        tmp_path / (tmp_path / "uniform/none.csv.gz.commit").read_text()
    ).glob("part-*")
    assert gzip.decompress(header_only_file.read_bytes()).decode().split() == [
        ",".join(UNIFORM_COLUMNS)
    ]

    write_files(
        tmp_path, {"a.zip": _make_archive("CHANGED"), "b.zip": _make_archive("B")}
    )
    assert _collect_statuses(ingest_archives(spark, store, store)) == {
        "a.zip": "SKIP",
        "b.zip": "OK",
        "none.zip": "SKIP",
    }
    assert _read_published_ride_ids(spark, store) == ["A", "B"]
    assert first_outputs.items() <= _snapshot_files(tmp_path / "uniform").items()


def test_ingestion_job_count_is_bounded(spark, tmp_path):
    store = write_files(
        tmp_path,
        {"a.zip": zip_bytes(("m.zip", _make_archive("A"))), "b.zip": b"broken"},
    )
    spark.sparkContext.setJobGroup(store, "ingest")
    ingest_archives(spark, store, store)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup(store)) <= 15


def test_spark_commits_one_file_per_task_not_per_archive(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    ride_ids = [f"R{i}" for i in range(5 * parallelism)]
    store = write_files(
        tmp_path, {f"{ride_id}.zip": _make_archive(ride_id) for ride_id in ride_ids}
    )
    ingest_archives(spark, store, store)
    (committed_dir,) = (path.parent for path in tmp_path.rglob("_SUCCESS"))
    assert len(list(committed_dir.rglob("part-*"))) <= parallelism
    assert _read_published_ride_ids(spark, store) == sorted(ride_ids)


def test_rows_staged_before_interruption_are_not_published(spark, tmp_path):
    store = write_files(tmp_path, {"a.zip": _make_archive("A", "A")})
    with stop_at(uniform, "for_each_item"):
        ingest_archives(spark, store, store)
    assert _read_published_ride_ids(spark, store) == []
    assert _collect_statuses(ingest_archives(spark, store, store)) == {"a.zip": "OK"}
    assert _read_published_ride_ids(spark, store) == ["A", "A"]


def test_task_retries_do_not_duplicate_rows(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(1))
    map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            assert TaskContext.get().attemptNumber() > 0

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    store = write_files(
        tmp_path,
        {
            "a.zip": _make_archive("A", "A"),
            "b/c.zip": _make_archive("C"),
            "none.zip": _make_archive(),
        },
    )
    assert collect_sorted_values(ingest_archives(spark, store, store), "num_rows") == [
        0,
        1,
        2,
    ]
    assert _read_published_ride_ids(spark, store) == ["A", "A", "C"]
    assert not list(tmp_path.rglob(".part-*.gz"))


def test_ingestion_cleans_up_intermediate_data(spark, tmp_path):
    partially_valid_zip = zip_bytes(
        ("a.csv", modern_csv("B")), ("b.csv", b"Trip Duration\r\n1\r\n")
    )
    store = write_files(
        tmp_path,
        {
            "a.zip": zip_bytes(("m.zip", _make_archive("A"))),
            "b.zip": partially_valid_zip,
        },
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.iterdir())
    report = ingest_archives(spark, store, store)
    assert {path.name for path in set(checkpoint_dir.iterdir()) - before} == {
        Path(report.inputFiles()[0]).parent.name
    }
    assert len(list(tmp_path.glob("uniform-parts/*/key=[0-9a-f]*"))) == 1
    assert _collect_statuses(report) == {"a.zip": "OK", "b.zip": "ERROR"}


def test_supports_object_stores_without_directory_rename(spark, tmp_path, monkeypatch):
    class FakeObjectStore:
        def __getattr__(self, name):
            return getattr(fs.LocalFileSystem(), name)

        def move(self, source, target):
            assert Path(source).is_file()
            fs.LocalFileSystem().move(source, target)

    open_folder = uniform.open_folder
    monkeypatch.setattr(
        uniform, "open_folder", lambda uri: (FakeObjectStore(), open_folder(uri)[1])
    )
    store = write_files(
        tmp_path, {"a.zip": _make_archive("A"), "b.zip": _make_archive("B")}
    )
    with stop_at(uniform.WriteAttempt, "commit"):
        ingest_archives(spark, store, store)
    assert _collect_statuses(ingest_archives(spark, store, store)) == {
        "a.zip": "OK",
        "b.zip": "OK",
    }
    UniformStore(spark, store).export(
        make_df(spark, RAW_TRIPS, [raw_trip(ride_id="EXPORTED")])
    )
    assert _read_published_ride_ids(spark, store) == ["B", "EXPORTED"]


def test_manifest_includes_hidden_files_and_subdirectories(spark, tmp_path):
    store = write_files(
        tmp_path,
        {
            "_b.zip": b"1",
            "x/y z/JC-a.ZIP": b"12",
            "uniform/c.zip": b"",
            "index.html": b"",
        },
    )
    expected = [
        ("_b.zip", "NYC", "uniform/_b.csv.gz", 1, 1),
        ("x/y z/JC-a.ZIP", "JC", "uniform/x/y z/JC-a.csv.gz", 2, 2),
    ]
    assert (
        sorted(collect_rows(archive_manifest(list_objects(spark, store)))) == expected
    )


def test_output_without_commit_marker_is_treated_as_missing(spark, tmp_path):
    store = write_files(
        tmp_path,
        {"a.zip": _make_archive("A"), "uniform/a.csv.gz/part-0.csv.gz": b"cut off"},
    )
    assert _collect_statuses(ingest_archives(spark, store, store)) == {"a.zip": "OK"}
    assert _read_published_ride_ids(spark, store) == ["A"]


def test_multi_block_member_preserves_records_and_order(spark, tmp_path):
    ride_ids = [f'R{i}, "x"\r\n' for i in range(3000)]
    store = write_files(
        tmp_path, {"a.zip": zip_bytes(("m.zip", _make_archive(*ride_ids)))}
    )
    reader = ArchiveReader(
        store,
        spark.createDataFrame([("a.zip",)], "object_name string"),
        bytes_per_task=4096,
    )
    assert reader.blocks().count() > 50
    assert sorted(
        collect_rows(reader.records().selectExpr("record_no", "cells[0]"))
    ) == list(enumerate(ride_ids, start=1))
    assert (
        ingest_archives(spark, store, store, bytes_per_task=4096).first().num_rows
        == 3000
    )
    assert _read_published_ride_ids(spark, store) == sorted(ride_ids)


def test_read_partition_count_is_multiple_of_default_parallelism(spark, tmp_path):
    store = write_files(
        tmp_path,
        {"a.zip": zip_bytes(("a.csv", modern_csv("A")), ("b.csv", modern_csv("B")))},
    )
    archives_df = spark.createDataFrame([("a.zip",)], "object_name string")
    blocks = ArchiveReader(
        store, archives_df, bytes_per_task=len(modern_csv("A")) + 1
    ).blocks()
    assert blocks.rdd.getNumPartitions() % spark.sparkContext.defaultParallelism == 0


def _members(store_dir, archive_name):
    uri = f"file:{store_dir}"
    entries = zips.expand_nested_archives(
        uri, zips.list_archives(uri, [{"archive_name": archive_name}])
    )
    named_entries = (
        entry | {"full_name": entry.get("entry_name")} for entry in entries
    )
    return [
        entry
        for entry in named_entries
        if entry["error"] or entry["full_name"].endswith(".csv")
    ]


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
def test_nested_zip_is_decompressed_once_across_tasks(tmp_path, monkeypatch, method):
    inner_zip = zip_bytes(
        *((f"{i}.csv", modern_csv(random.randbytes(50_000).hex())) for i in range(20))
    )
    outer_zip = zip_bytes(("m.zip", zip_bytes(("d.zip", inner_zip))), method=method)
    write_files(tmp_path, {"y.zip": outer_zip})
    reads = []
    original_readinto = zips._StoredFile.readinto

    def readinto_spy(file, buffer):
        reads.append((Path(file._uri).name, original_readinto(file, buffer)))
        return reads[-1][1]

    monkeypatch.setattr(zips._StoredFile, "readinto", readinto_spy)
    monkeypatch.setattr(zips, "_BUFFER_BYTES", 4096)
    members = _members(tmp_path, "y.zip")
    assert {member["container"] for member in members} == {"m.zip/d.zip/"} and max(
        size for _, size in reads
    ) <= 8192
    assert [
        list(zips.read_members([member], 1000))[-1]["num_rows"] for member in members
    ] == [1] * 20
    assert sum(size for name, size in reads if name == "y.zip") < 1.02 * len(outer_zip)


def test_corrupt_archive_yields_error_or_intact_records_without_raising(tmp_path):
    valid_zip = zip_bytes(
        ("\xe9.csv", modern_csv("A")),
        ("m.zip", _make_archive("A")),
        method=zipfile.ZIP_STORED,
    )
    outcomes = set()
    for offset, bit_mask in product(range(len(valid_zip)), (0x01, 0x0C, 0xFF)):
        corrupt_zip = bytearray(valid_zip)
        corrupt_zip[offset] ^= bit_mask
        write_files(tmp_path, {"a.zip": corrupt_zip})
        for item in zips.read_members(_members(tmp_path, "a.zip"), 1000):
            if item["error"] or "text" in item:
                outcomes.add("error" if item["error"] else item["text"].strip())
    assert {"error", modern_csv("A").split(b"\r\n")[1]} == outcomes


def test_storage_failure_raises_instead_of_recording_archive_error(tmp_path):
    with pytest.raises(zips.StoreUnavailableError):
        list(zips.list_archives(f"file:{tmp_path}", [{"archive_name": "gone.zip"}]))


def test_write_objects_rejects_path_traversal(spark, tmp_path):
    objects = spark.createDataFrame(
        [("../a.zip", b"x")], "object_name string, file_bytes binary"
    )
    with pytest.raises(Exception, match="plain relative path"):
        write_objects(objects, str(tmp_path / "store"))
    assert not (tmp_path / "a.zip").exists()


def test_pipeline_recovers_from_interruptions_and_includes_late_archive(
    spark, tmp_path
):
    store = write_files(tmp_path / "store", {"a.zip": _make_archive("A", "B")})
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    readings = make_df(spark, WEATHER_DAILY, [])
    for stage in ("load", "summarize", "add_weather"):
        with stop_at(Warehouse, stage):
            run_all(store, store, warehouse, readings)
    write_files(store, {"b.zip": _make_archive("C")})
    report = run_all(store, store, warehouse, readings)
    assert Counter(_collect_statuses(report.archives).values()) == {"SKIP": 1, "OK": 1}
    assert report.stages == StageCounts(raw_rows=3, cleaned_rows=3, summary_rows=1)
    assert report.weather.rows_match and report.weather.rows_with_weather == 0
    assert collect_sorted_values(warehouse.serving.read(), "num_trips") == [3]
    assert spark.sql("SELECT count(*) FROM trips_unified").first()[0] == 3
