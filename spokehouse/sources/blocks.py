"""Parallel parsing of non-splittable CSV streams, such as ZIP members or gzip files.

A single task decompresses each stream and splits it into blocks at record boundaries. Blocks of large streams
are shuffled across the cluster before parsing, while blocks of small streams are parsed in the same task.
"""

import codecs
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.sources.tasks import WorkItem, batches_to_items, map_items

BLOCK_BYTES = 256 << 10
BLOCK_COLUMNS = "header_cells array<string>, records_before long, num_rows long"

# Blocks are large, so keep Arrow batches small to bound per-task memory usage.
BLOCKS_PER_BATCH = 16

_QUOTE, _COMMA, _CR, _LF = b'",\r\n'


def _is_line_break(chars: np.ndarray) -> np.ndarray:
    return (chars == _LF) | (chars == _CR)


def _is_separator(chars: np.ndarray) -> np.ndarray:
    return _is_line_break(chars) | (chars == _COMMA)


def _find_quote_offsets(chars: np.ndarray) -> np.ndarray:
    """Return the offsets of alternating opening and closing quotes. A doubled quote closes and reopens quoted text.

    Quotes inside an unquoted cell are literal characters and are excluded.
    """
    quotes = np.flatnonzero(chars == _QUOTE)
    if not len(quotes):
        return quotes
    is_run_start = chars[quotes - 1] != _QUOTE
    run_ids = np.cumsum(is_run_start) - 1
    # Only an odd-length run of quotes can change the quoting state. After a separator it toggles the state.
    # Anywhere else it either closes quoted text or is literal, so the following text is always unquoted.
    is_odd = np.bincount(run_ids) % 2 == 1
    after_separator = _is_separator(chars[quotes[is_run_start] - 1])
    toggles = np.cumsum(is_odd & after_separator)
    is_open_after_run = (
        toggles - np.maximum.accumulate(np.where(is_odd & ~after_separator, toggles, 0))
    ) % 2 == 1
    return quotes[(after_separator | np.r_[False, is_open_after_run][:-1])[run_ids]]


def _find_unquoted_offsets(mask: np.ndarray, quote_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets outside quoted text at which `mask` is true."""
    offsets = np.flatnonzero(mask)
    return offsets[np.searchsorted(quote_offsets, offsets) % 2 == 0]


def _find_record_ends(text: bytes) -> np.ndarray:
    """Return the offset of the line break that terminates each non-blank record."""
    chars = np.frombuffer(b"\n" + text, np.uint8)
    line_ends = (
        _find_unquoted_offsets(_is_line_break(chars), _find_quote_offsets(chars))[1:]
        - 1
    )
    return line_ends[~_is_line_break(chars[line_ends])]


def split_records(text: bytes) -> pa.StringArray:
    """Split a block into raw, non-blank records for Spark's CSV parser."""
    chars = np.frombuffer(b"\n" + text + b"\n", np.uint8)
    breaks = np.r_[
        _find_unquoted_offsets(_is_line_break(chars[:-1]), _find_quote_offsets(chars)),
        len(chars) - 1,
    ]
    offsets = np.unique(breaks - np.arange(len(breaks))).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(np.delete(chars, breaks))
    )


def split_cells(text: bytes) -> pa.ListArray:
    """Parse each non-blank record in a block into cells, removing CSV quoting.

    The Spark and Arrow CSV readers require a fixed column count, which the source files do not guarantee.
    """
    chars = np.frombuffer(b"\n" + text + b"\n", np.uint8)
    quotes = _find_quote_offsets(chars)
    separators = np.r_[
        _find_unquoted_offsets(_is_separator(chars[:-1]), quotes), len(chars) - 1
    ]
    is_escaped = (np.arange(len(quotes)) % 2 == 0) & (chars[quotes - 1] == _QUOTE)
    content = np.delete(chars, np.r_[separators, quotes[~is_escaped]])
    cell_ends = (
        separators
        - np.arange(len(separators))
        - np.searchsorted(quotes[~is_escaped], separators)
    )[1:]

    is_line_end = _is_line_break(chars[separators])
    is_cell = ~(is_line_end[:-1] & is_line_end[1:] & (np.diff(separators) == 1))
    offsets = np.r_[0, cell_ends[is_cell]].astype(np.int32)
    cells = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(content)
    )
    return pa.ListArray.from_arrays(
        np.flatnonzero(np.r_[True, is_line_end[1:][is_cell]]), cells
    )


def _iter_record_chunks(
    stream: BinaryIO, block_bytes: int
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield consecutive chunks of complete records from a stream, each with its record end offsets."""
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    while True:
        data = stream.read(max(block_bytes, len(buffer)))
        buffer += data
        if len(record_ends := _find_record_ends(buffer)):
            yield buffer[: record_ends[-1]], record_ends
            buffer = buffer[record_ends[-1] :]
        if not data:
            break
    if buffer:
        yield buffer, np.array([len(buffer)] if buffer.strip(b"\r\n") else [], int)


def split_csv_blocks(
    stream: BinaryIO, block_bytes: int = BLOCK_BYTES
) -> Iterator[WorkItem]:
    """Split a UTF-8 CSV stream into work items with `BLOCK_COLUMNS` and `text`. The first line is the header.

    A non-empty stream yields at least one block. Records never span blocks. Invalid UTF-8 raises a `ValueError`.
    """
    header, record_offset = None, 0
    for text, record_ends in _iter_record_chunks(stream, block_bytes):
        codecs.decode(text, "utf-8")
        num_rows = len(record_ends)
        if header is None and text[0] in (_CR, _LF):
            header = []
        elif header is None:
            header = split_cells(text[: record_ends[0]])[0].as_py()
            text = text[record_ends[0] :]
            num_rows = num_rows - 1
        elif not num_rows:
            continue
        yield {
            "header_cells": header,
            "records_before": record_offset,
            "num_rows": num_rows,
            "text": text,
        }
        record_offset += num_rows


@dataclass(frozen=True)
class BlockReader:
    """Reads streams into blocks with `columns`, `BLOCK_COLUMNS` and a `records` array.

    `cut` expands each stream's work item into blocks, and `split` parses block text into records of `record_type`.
    """

    cut: Callable[[Iterator[WorkItem]], Iterator[WorkItem]]
    columns: str
    split: Callable[[bytes], pa.Array]
    record_type: str

    def read(self, small_df: DataFrame, large_df: DataFrame | None = None) -> DataFrame:
        """Read both sets of streams into blocks. The only difference is that `large_df` blocks are shuffled first."""
        metadata_ddl = f"{self.columns}, {BLOCK_COLUMNS}"
        schema = f"{metadata_ddl}, records array<{self.record_type}>"
        arrow_schema = to_arrow_schema(StructType.fromDDL(metadata_ddl))

        def parse_blocks(blocks: Iterable[WorkItem]) -> Iterator[pa.RecordBatch]:
            empty_records = self.split(b"")
            while batch := list(islice(blocks, BLOCKS_PER_BATCH)):
                records = [
                    self.split(block["text"]) if block.get("text") else empty_records
                    for block in batch
                ]
                records_col = pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, records)]), pa.concat_arrays(records)
                )
                yield pa.RecordBatch.from_pylist(batch, arrow_schema).append_column(
                    "records", records_col
                )

        small_blocks = small_df.mapInArrow(
            lambda batches: parse_blocks(self.cut(batches_to_items(batches))), schema
        )
        if large_df is None:
            return small_blocks
        large_blocks = map_items(
            large_df, self.cut, f"{metadata_ddl}, text binary", BLOCKS_PER_BATCH
        )
        shuffled = large_blocks.repartition(large_blocks.columns[0], "records_before")
        return small_blocks.union(
            shuffled.mapInArrow(
                lambda batches: parse_blocks(batches_to_items(batches)), schema
            )
        )


def explode_block_records(blocks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode blocks into one row per record, with `passthrough_cols`, a per-stream `record_no` and `record`."""
    exploded_df = blocks.select(
        *passthrough_cols,
        "records_before",
        F.posexplode("records").alias("index", "record"),
    )
    return exploded_df.selectExpr(
        *passthrough_cols, "records_before + index + 1 AS record_no", "record"
    )
