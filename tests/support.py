"""Helpers for building synthetic test data and comparing results."""

import csv
import gzip
import io
import math
import warnings
import zipfile
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse.schemas import LEGACY_HEADERS, MODERN_HEADERS, UNIFORM_COLUMNS

LEGACY_HEADER = list(LEGACY_HEADERS.values())
MODERN_HEADER = list(MODERN_HEADERS)


def raw_trip(**overrides):
    """Return a default raw trip in the modern format, with the given column overrides."""
    trip = dict.fromkeys(UNIFORM_COLUMNS) | {
        "ride_id": "R1",
        "rideable_type": "classic_bike",
        "started_at": "2021-06-01 08:00:00",
        "ended_at": "2021-06-01 08:10:00",
        "start_station_name": "Mill St",
        "start_station_id": "1",
        "end_station_name": "Pier Rd",
        "end_station_id": "2",
        "start_lat": 40.0,
        "start_lng": -74.0,
        "end_lat": 40.01,
        "end_lng": -74.0,
        "member_casual": "member",
        "system": "NYC",
        "source_file": "a.zip::a.csv",
    }
    return trip | overrides


def trip_on(day, **overrides):
    return raw_trip(
        started_at=f"{day} 08:00:00", ended_at=f"{day} 08:10:00", **overrides
    )


def csv_bytes(*records, line_end="\r\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    return buffer.getvalue().encode()


def modern_csv(*ride_ids):
    return csv_bytes(
        MODERN_HEADER,
        *(
            [raw_trip(ride_id=ride_id)[name] for name in MODERN_HEADER]
            for ride_id in ride_ids
        ),
    )


def uniform_gzip(*trips, line_end="\r\n"):
    records = ([trip[name] for name in UNIFORM_COLUMNS] for trip in trips)
    return gzip.compress(csv_bytes(UNIFORM_COLUMNS, *records, line_end=line_end))


def zip_bytes(*entries, method=zipfile.ZIP_DEFLATED):
    """Build an in-memory ZIP archive from (name, bytes) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(buffer, "w", method) as archive:
        warnings.simplefilter("ignore")
        for name, content in entries:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files(output_dir, files):
    for name, content in files.items():
        path = Path(output_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(output_dir)


def write_table(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_df(spark, schema, rows):
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def collect_sorted_values(df, column):
    """Collect a column's values in sorted order. The column must not contain nulls."""
    return sorted(row[0] for row in df.select(column).collect())


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_key,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of tuples are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(owner, method, after=False, when=lambda *args, **kwargs: True):
    """Inject a failure before (or `after`) a method call matching `when`, and assert that the block raises it."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedJobFailure("stopped by the test")

    with mock.patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
