"""List, stream and write objects in a storage directory."""

import os
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.dataset import build_file_stream_reader
from spokehouse.sources.tasks import (
    WorkItem,
    for_each_item,
    map_items,
    open_folder,
    qualify_path,
    repartition_items,
    write_atomic,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_LISTING_SCHEMA = "object_name string, size_bytes long"


def _list_children(
    filesystem: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[tuple[str, int | None]]:
    """Yield the path and size of each entry. Subdirectories have size None, or are traversed if `recursive` is set.

    Local and mounted directories are listed lazily. For other stores, Arrow only supports fetching the full listing.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        for info in filesystem.get_file_info(
            fs.FileSelector(folder, recursive=recursive)
        ):
            if info.is_file or not recursive:
                yield info.path, info.size if info.is_file else None
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_file():
                yield entry.path, entry.stat().st_size
            elif entry.is_dir():
                yield from (
                    _list_children(filesystem, entry.path, recursive)
                    if recursive
                    else [(entry.path, None)]
                )


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `object_name` (relative path) and `size_bytes` of every file under a directory, without opening any.

    Top-level directories are listed in parallel. Unlike Spark's file index, this includes names that start
    with a dot or an underscore.
    """
    filesystem, root = open_folder(qualify_path(spark, folder))

    def expand_directories(
        items: Iterator[WorkItem], recursive: bool
    ) -> Iterator[WorkItem]:
        """Replace each directory (an item with no size) with its contents."""
        for item in items:
            if item["size_bytes"] is not None:
                yield item
                continue
            for path, size in _list_children(
                filesystem, f"{root}/{item['object_name']}", recursive
            ):
                yield {"object_name": path[len(root) + 1 :], "size_bytes": size}

    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS object_name", "bigint(NULL) AS size_bytes"
    )
    top_level_df = map_items(
        root_df,
        lambda items: expand_directories(items, recursive=False),
        _LISTING_SCHEMA,
    )
    return map_items(
        repartition_items(top_level_df),
        lambda items: expand_directories(items, recursive=True),
        _LISTING_SCHEMA,
    )


def relative_path(path: Column, folder_uri: str) -> Column:
    """Convert the URI of a file under `folder_uri` to a path relative to that directory."""
    depth = len([segment for segment in folder_uri.split("/") if segment])
    return F.regexp_replace(path, f"^(?:[^/]++/++){{{depth}}}", "")


def stream_objects(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `object_name` and `modified_at` (UTC) of files as they arrive under a directory.

    As in any Spark file stream, names that start with a dot or an underscore are treated as incomplete and skipped.
    """
    uri = qualify_path(spark, folder)
    files_df = build_file_stream_reader(
        spark, BINARY_FILE_SCHEMA, files_per_batch
    ).load(uri, "binaryFile", recursiveFileLookup=True)
    modified_at_utc = F.expr(
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.001' SECOND * unix_millis(modificationTime)"
    )
    return files_df.select(
        relative_path(F.col("path"), uri).alias("object_name"),
        modified_at_utc.alias("modified_at"),
    )


def write_objects(objects: DataFrame, folder: str) -> None:
    """Write each row's `file_bytes` to `object_name` under `folder`. Each file is written atomically."""
    uri = qualify_path(objects.sparkSession, folder)
    filesystem, root = open_folder(uri)
    filesystem.create_dir(root)

    def write_partition(items: Iterator[WorkItem]) -> None:
        for item in items:
            name = item["object_name"]
            if name.endswith("/"):
                continue
            if {"", ".", ".."} & set(name.split("/")):
                raise ValueError(f"Object name {name!r} is not a plain relative path.")
            write_atomic(filesystem, f"{root}/{name}", item["file_bytes"])

    for_each_item(objects.select("object_name", "file_bytes"), write_partition)
