"""NumPy helpers for Spark tasks. Nested lists are represented as flat values plus each list's start offset."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def get_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def sliding_uint_view(data: bytes | np.ndarray, width: int) -> np.ndarray:
    """Return a sliding-window view of `width`-byte little-endian unsigned integers with a one-byte stride."""
    return np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of fixed-size records into one binary value, which Spark transfers much faster than separate rows."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * records.itemsize),
        pa.py_buffer(records.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_partial_counts(
    chunks: Iterable[np.ndarray], capacity: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial (keys, counts) aggregates for a stream of integer keys, buffering about `capacity` keys at a time."""

    def merge_counts(
        partials: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*partials))
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(is_run_start(keys[order]))
        return keys[order[run_starts]], np.add.reduceat(counts[order], run_starts)

    buffer, num_keys = [], 0
    for chunk in chunks:
        buffer.append(np.unique(chunk, return_counts=True))
        num_keys += len(buffer[-1][0])
        if num_keys > capacity:
            buffer = [merge_counts(buffer)]
            num_keys = len(buffer[0][0])
            if num_keys > capacity // 2:
                yield buffer.pop()
                num_keys = 0
    if num_keys:
        yield merge_counts(buffer)
