"""Filesystem access from within Spark tasks, for operations that Spark's readers do not support."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WorkItem = dict[str, Any]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI, so that tasks and Spark's readers use the same location."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and directory path for a URI produced by `qualify_path`."""
    scheme, authority, path = re.fullmatch(r"(?s)([^:]+):(//[^/]*)?(.*)", uri).groups(
        ""
    )
    if scheme == "file":
        return fs.LocalFileSystem(), path.rstrip("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}/"
    )
    return filesystem, root.rstrip("/") + path.rstrip("/")


def exists(files: fs.FileSystem, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    return files.get_file_info(path).type != fs.FileType.NotFound


def read_bytes(files: fs.FileSystem, path: str) -> bytes:
    """Read a small file into memory."""
    with files.open_input_stream(path, compression=None) as stream:
        return stream.read()


def write_bytes(files: fs.FileSystem, path: str, content: bytes) -> None:
    """Write a file, creating its parent directory if needed."""
    files.create_dir(posixpath.dirname(path))
    with files.open_output_stream(path, compression=None) as stream:
        stream.write(content)


def write_atomic(files: fs.FileSystem, path: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so that readers never see a partial file."""
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.partial")
    write_bytes(files, temp_path, content)
    files.move(temp_path, path)


def repartition_items(items: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition across all cores, into at least `min_partitions`. Spark would pack these small rows into few tasks."""
    return items.repartition(
        max(min_partitions, items.sparkSession.sparkContext.defaultParallelism)
    )


def batches_to_items(batches: Iterable[pa.RecordBatch]) -> Iterator[WorkItem]:
    """Convert Arrow record batches to work items, one per row."""
    return (item for batch in batches for item in batch.to_pylist())


def items_to_batches(
    items: Iterable[WorkItem], schema: pa.Schema, batch_size: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Convert work items to Arrow record batches. The inverse of `batches_to_items`."""
    iterator = iter(items)
    while chunk := list(islice(iterator, batch_size)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def map_items(
    items: DataFrame,
    func: Callable[[Iterator[WorkItem]], Iterable[WorkItem]],
    schema: StructType | str,
    batch_size: int = 1024,
) -> DataFrame:
    """Apply the generator `func` to each partition of work items, such as directories or files, using Arrow batches."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return items.mapInArrow(
        lambda batches: items_to_batches(
            func(batches_to_items(batches)), arrow_schema, batch_size
        ),
        spark_schema,
    )


def for_each_item(items: DataFrame, func: Callable[[Iterator[WorkItem]], None]) -> None:
    """Run `func` on each partition for its side effects. It must be idempotent because tasks may be retried."""
    empty_df = map_items(items, lambda partition: func(partition) or (), "done boolean")
    empty_df.write.format("noop").mode("append").save()
