"""Pre-load data quality checks for source headers and cells that could break a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.numbers import is_number, total
from spokehouse.functions.text import is_null_marker, strip
from spokehouse.operators.records import find_field_positions, join_records_to_files
from spokehouse.schemas import (
    LEGACY,
    LEGACY_HEADERS,
    MODERN_HEADERS,
    NUMERIC_COLUMNS,
    UNKNOWN,
)


def header_drift(records: DataFrame, members: DataFrame) -> DataFrame:
    """Report missing, extra and duplicate header names per layout, with counts of affected files and records."""
    expected_names = F.when(
        F.col("layout") == LEGACY, F.lit(list(LEGACY_HEADERS.values()))
    ).otherwise(F.lit(list(MODERN_HEADERS)))
    names = F.array_compact("header_names")
    names_by_issue = {
        "missing": F.array_except(expected_names, names),
        "extra": F.array_except(names, expected_names),
        "repeated": F.array_distinct(
            F.filter(names, lambda name, i: F.array_position(names, name) <= i)
        ),
    }
    issues = (
        members.where(F.col("layout") != UNKNOWN)
        .withColumns(names_by_issue)
        .unpivot(["entry_id", "layout"], list(names_by_issue), "issue", "names")
        .withColumn("field_name", F.explode("names"))
    )
    record_counts = records.where("size(cells) > 0").groupBy("entry_id").count()
    return (
        issues.join(record_counts, "entry_id", "left")
        .groupBy("layout", "field_name", "issue")
        .agg(F.count("*").alias("num_files"), total("count").alias("num_records"))
    )


def null_marker_census(records: DataFrame, members: DataFrame) -> DataFrame:
    """Count how often each field is absent, empty, populated or set to each null marker, per layout."""
    names = F.array_distinct(F.array_compact("header_names"))
    field_positions = F.map_from_arrays(
        names, find_field_positions(F.col("header_names"), names)
    )
    files = members.where(F.col("layout") != UNKNOWN).select(
        "entry_id", "layout", field_positions.alias("fields")
    )
    cell = F.get("cells", "position")
    category = (
        F.when(F.col("position") >= F.size("cells"), "absent")
        .when(cell.isNull() | (cell == ""), "empty")
        .when(is_null_marker(cell), F.upper(strip(cell)))
        .otherwise("filled")
    )
    return (
        join_records_to_files(records, files)
        .select(
            "entry_id",
            "layout",
            "cells",
            F.explode("fields").alias("field_name", "position"),
        )
        .groupBy("layout", "field_name", category.alias("spelling"))
        .agg(
            F.count("*").alias("num_cells"),
            F.count_distinct("entry_id").alias("num_files"),
        )
    )


def numeric_load_check(uniform_records: DataFrame) -> DataFrame:
    """Return every value in the numeric columns of uniform records that the strict load would reject."""
    values = uniform_records.unpivot(
        ["record_id", "source_file"], list(NUMERIC_COLUMNS), "column_name", "bad_value"
    )
    return values.where(~is_number(F.col("bad_value"))).select(
        "record_id", "column_name", "bad_value", "source_file"
    )
