"""Derive metadata from archive, ZIP member and source file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.text import extract_first_group

OUTPUT_FOLDER = "uniform"
LINEAGE_SEPARATOR = "::"

# Entries without trip data: resource-fork folders, directories and hidden files.
# The regex behaves the same in Java and Python.
JUNK_ENTRY_PATTERN = r"(?:^|/)(?:__MACOSX|(?:\.[^/]*)?(?![\s\S]))"


def is_archive(object_name: Column) -> Column:
    """Check whether the object is a ZIP file outside the output folder."""
    return object_name.rlike(r"(?i)\.zip\z") & ~object_name.startswith(
        f"{OUTPUT_FOLDER}/"
    )


def system_of(archive_name: Column) -> Column:
    """Infer the bike-share system from the archive's base name."""
    return F.when(archive_name.rlike(r"(?i)(?:^|/)JC-[^/]*\z"), "JC").otherwise("NYC")


def output_name_of(archive_name: Column) -> Column:
    """Return the archive's uniform output name. Both `x.zip` and `x.csv.zip` map to `uniform/x.csv.gz`."""
    stem = F.regexp_replace(archive_name, r"(?i)\.zip\z", "")
    extension = F.when(stem.rlike(r"(?i)\.csv\z"), ".gz").otherwise(".csv.gz")
    return F.concat(F.lit(f"{OUTPUT_FOLDER}/"), stem, extension)


def build_source_file_tag(archive_name: Column, member_path: Column) -> Column:
    """Build a trip's lineage tag from its archive name and ZIP member path."""
    return F.concat(archive_name, F.lit(LINEAGE_SEPARATOR), member_path)


def extract_archive_name(source_file: Column) -> Column:
    """Extract the archive name from a lineage tag."""
    return F.substring_index(source_file, LINEAGE_SEPARATOR, 1)


def is_junk_entry(entry_name: Column) -> Column:
    """Check whether a ZIP entry is a directory, a hidden file or part of a resource fork."""
    return entry_name.rlike(JUNK_ENTRY_PATTERN)


def classify_entry(entry_name: Column) -> Column:
    """Classify an entry as csv, zip or other by its file extension (case-insensitive)."""
    return (
        F.when(entry_name.rlike(r"(?i)\.csv\z"), "csv")
        .when(entry_name.rlike(r"(?i)\.zip\z"), "zip")
        .otherwise("other")
    )


def in_month_folder(path: Column) -> Column:
    """Check whether the path contains a month folder such as `6_June` or `10 October`."""
    return path.rlike(r"(?:^|/)\d{1,2}[_ ][A-Za-z]+/")


def base_name(path: Column) -> Column:
    """Return the last path component."""
    return F.substring_index(path, "/", -1)


def extract_source_base_name(source_file: Column) -> Column:
    """Extract the file name after the last slash or lineage separator."""
    return F.regexp_replace(source_file, f"(?s)^.*(?:/|{LINEAGE_SEPARATOR})", "")


def file_month(file_name: Column) -> Column:
    """Extract the month (the first six consecutive digits) from a file name, or null if absent."""
    return extract_first_group(file_name, r"(\d{6})")


def extract_chunk_number(file_name: Column) -> Column:
    """Extract the chunk number of a split monthly file as a string, e.g. `2` from `x_2.csv`."""
    return extract_first_group(file_name, r"(?i)_(\d+)(?:\.csv)?\z")
