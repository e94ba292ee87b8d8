"""Filter and classify archive entries by name and header before reading any records.

Each entry has an `archive_name`, a `container` (the path of its enclosing nested ZIPs, each with
a trailing slash) and an `entry_name`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import (
    base_name,
    classify_entry,
    file_month,
    in_month_folder,
    is_junk_entry,
)
from spokehouse.functions.text import fold
from spokehouse.schemas import LEGACY, MODERN, UNKNOWN

# Header names that identify each layout, in order of precedence.
LAYOUT_MARKER_COLUMNS = {MODERN: ["ride_id"], LEGACY: ["tripduration", "starttime"]}


def drop_junk(entries: DataFrame) -> DataFrame:
    """Drop junk entries and add `full_name` and `kind`."""
    name = F.col("entry_name")
    return entries.where(~is_junk_entry(name)).withColumns(
        {"full_name": F.concat("container", name), "kind": classify_entry(name)}
    )


def csv_members(entries: DataFrame) -> DataFrame:
    """Return the CSV entries with `file_month`, `in_month_folder` and `kept`.

    Some archives contain a month twice: as a single file, and split into chunks in a month folder.
    `kept` is false for the chunks if the same ZIP also contains the single file.
    """
    members = (
        drop_junk(entries)
        .where("kind = 'csv'")
        .withColumns(
            {
                "file_month": file_month(base_name(F.col("full_name"))),
                "in_month_folder": in_month_folder(F.col("full_name")),
            }
        )
    )
    join_keys = ["archive_name", "container", "file_month"]
    whole_months = (
        members.where("NOT in_month_folder")
        .select(*join_keys, F.lit(True).alias("has_whole"))
        .distinct()
    )
    return (
        members.join(whole_months, join_keys, "left")
        .withColumn("kept", ~F.col("in_month_folder") | F.isnull("has_whole"))
        .drop("has_whole", "kind")
    )


def with_layout(members: DataFrame) -> DataFrame:
    """Add `header_names` (normalized `header_cells`) and the detected `layout`. Both are null for an empty file."""
    normalized = members.withColumn("header_names", F.transform("header_cells", fold))
    matches = (
        F.when(F.arrays_overlap("header_names", F.lit(markers)), layout)
        for layout, markers in LAYOUT_MARKER_COLUMNS.items()
    )
    return normalized.withColumn(
        "layout", F.coalesce(*matches, F.when(F.isnotnull("header_names"), UNKNOWN))
    )


def get_members_with_headers(entries: DataFrame) -> DataFrame:
    """Return the CSV entries that are flagged `kept` and have a header, with their layout."""
    return with_layout(csv_members(entries).where("kept AND header_cells IS NOT NULL"))


def held_back_archives(members: DataFrame) -> DataFrame:
    """Return archives containing members with an unknown layout, with the count and first path of those members."""
    return (
        members.where(F.col("layout") == UNKNOWN)
        .groupBy("archive_name")
        .agg(
            F.count("*").alias("num_unknown_files"),
            F.min("full_name").alias("first_unknown_file"),
        )
    )


def with_archive_ok(members: DataFrame) -> DataFrame:
    """Add `archive_ok`, which is false for all members of an archive if any of them has an unknown layout."""
    rejected = held_back_archives(members).select(
        "archive_name", F.lit(False).alias("archive_ok")
    )
    return members.join(rejected, "archive_name", "left").fillna(True, ["archive_ok"])
