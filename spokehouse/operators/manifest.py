"""Identify archives in an object store and determine which are pending ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import is_archive, output_name_of, system_of
from spokehouse.operators.ordering import with_row_number


def find_archives(objects: DataFrame) -> DataFrame:
    """Filter objects to archives by `object_name`, and add `system` and `output_name`."""
    name = F.col("object_name")
    return objects.where(is_archive(name)).withColumns(
        {"system": system_of(name), "output_name": output_name_of(name)}
    )


def archive_manifest(objects: DataFrame) -> DataFrame:
    """List archives with `name_order`, which sets their precedence when output names collide."""
    archives = find_archives(objects).select(
        "object_name", "system", "output_name", "size_bytes"
    )
    return with_row_number(archives, "object_name", "name_order")


def pending_archives(objects: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return archives whose `output_name` is not in `outputs`. Timestamps and content are ignored."""
    pending = find_archives(objects).join(outputs, "output_name", "anti")
    return pending.select("object_name", "output_name", "size_bytes")


def stale_outputs(objects: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return archives modified after their output. Ingestion matches on name only, so it never reprocesses them."""
    output_timestamps = outputs.select(
        "output_name", F.col("modified_at").alias("output_modified_at")
    )
    return (
        find_archives(objects)
        .join(output_timestamps, "output_name")
        .where("modified_at > output_modified_at")
        .select("object_name", "output_name", "modified_at", "output_modified_at")
    )
