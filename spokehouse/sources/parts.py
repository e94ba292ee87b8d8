"""Executor-side writer for uniform outputs. Writes CSV lines to gzip part files, with one directory per key.

Spark's partitioned writer spends tens of milliseconds per directory and then moves them all sequentially in one
process, which dominates the runtime for many small archives. Instead, each part file is written directly to its final
directory under a hidden name unique to the task attempt, and is committed only if that attempt succeeded.
"""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs

from spokehouse.schemas import UNIFORM_COLUMNS
from spokehouse.sources.tasks import exists

HEADER = ",".join(UNIFORM_COLUMNS).encode() + b"\n"

_GZIP_LEVEL = 2


def group_rows_by_key(
    batches: Iterable[pa.RecordBatch], max_buffered_rows: int
) -> Iterator[pa.RecordBatch]:
    """Cluster rows into long runs of the same `key`, buffering up to roughly `max_buffered_rows` at a time.

    Rows with the most frequent key pass straight through. The rest are buffered and flushed in key order.
    """
    non_empty_batches = (batch for batch in batches if batch.num_rows)
    for first_batch in non_empty_batches:
        keys, counts = pc.value_counts(first_batch["key"]).flatten()
        most_frequent_key = keys.take([counts.to_numpy().argmax()])
        buffer = []
        num_buffered = 0
        for batch in chain([first_batch], non_empty_batches):
            passthrough_mask = pc.is_in(batch["key"], most_frequent_key)
            yield batch.filter(passthrough_mask)
            buffer.append(batch.filter(pc.invert(passthrough_mask)))
            num_buffered += passthrough_mask.false_count
            if num_buffered >= max_buffered_rows:
                break
        yield pa.concat_batches(buffer).sort_by("key")


def split_into_parts(
    batches: Iterable[pa.RecordBatch], rows_per_part: int
) -> Iterator[tuple[str, int, pa.Array]]:
    """Slice each run of rows with the same `key`, yielding (key, part index within the run, `line` values)."""
    last_key, run_offset = None, 0
    for batch in batches:
        runs, start = pc.run_end_encode(batch["key"]), 0
        for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if key != last_key:
                last_key, run_offset = key, 0
            while start < end:
                size = min(end - start, rows_per_part - run_offset % rows_per_part)
                yield key, run_offset // rows_per_part, batch["line"].slice(start, size)
                start = start + size
                run_offset = run_offset + size


def write_part(
    filesystem: fs.FileSystem,
    folder: str,
    slices: Iterator[pa.Array],
    target_bytes: int,
) -> str:
    """Write the header and line slices to a hidden part file, and return the name it will have once committed.

    Stops consuming `slices` once the file reaches `target_bytes`.
    """
    name = f"part-{uuid.uuid4().hex}.csv.gz"
    filesystem.create_dir(folder)
    with (
        filesystem.open_output_stream(
            f"{folder}/.{name}", compression=None, buffer_size=1 << 16
        ) as stream,
        gzip.GzipFile("", "wb", _GZIP_LEVEL, stream, mtime=0) as gzip_file,
    ):
        gzip_file.write(HEADER)
        for lines in slices:
            text = pc.binary_join(
                pa.ListArray.from_arrays([0, len(lines)], lines),
                pa.scalar("\n", lines.type),
            )
            gzip_file.write(text[0].as_buffer())
            gzip_file.write(b"\n")
            if stream.tell() >= target_bytes:
                break
    return name


def commit_parts(
    filesystem: fs.FileSystem, folder: str, part_names: Iterable[str]
) -> None:
    """Rename the given part files to their final names and delete orphans from other task attempts. Idempotent."""
    for name in part_names:
        try:
            filesystem.move(f"{folder}/.{name}", f"{folder}/{name}")
        except OSError:
            if not exists(filesystem, f"{folder}/{name}"):
                raise
    for info in filesystem.get_file_info(fs.FileSelector(folder)):
        if info.base_name.startswith(".part-"):
            with suppress(FileNotFoundError):
                filesystem.delete_file(info.path)
