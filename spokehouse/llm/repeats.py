"""Exact substring deduplication with a sparse suffix array, built by a distributed merge sort.

A window is a substring of `min_bytes` bytes. Its anchor is its minimizer: the position near its start whose next
bytes have the lowest hash. Equal windows have their anchors at the same offset, and adjacent windows usually share
one. Sorting only the suffixes at anchors, about one in 185 for 400-byte windows, therefore finds every repeat.

1. Sample the suffixes to choose the splitters for range partitioning.
2. Each task sorts its suffixes into runs, partitions each run at the splitters, and shuffles the front-coded pieces.
3. Merge the pieces of each range with a longest common prefix (LCP) loser tree (`suffix_runs`). If there are too
   many ranges for one pass, runs are first partitioned coarsely, merged into new runs and repartitioned.
4. A window is repeated if two suffixes match both after the anchor, according to the LCPs from the merge, and
   before the anchor, according to the preceding bytes stored with each suffix.

All suffixes with the same core (their first few bytes) must land in the same range. Duplicates within a run are
resolved locally and shuffled only once. If the sample shows that a core would still skew a range, its windows are
re-anchored in smaller groups, which have longer cores.
"""

import math
import struct
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint_view,
    pack_records,
    get_run_offsets,
    is_run_start,
)
from spokehouse.llm.frames import (
    Batches,
    Columns,
    BroadcastModel,
    annotate,
    join_document_lookup,
    pack_passthrough_columns,
    map_batches,
    map_groups,
    text_key,
    slice_text_batches,
)
from spokehouse.llm.suffix_runs import (
    Entry,
    adjacent_lcps,
    front_code,
    front_decode,
    merge_runs,
)
from spokehouse.operators.ordering import with_row_number
from spokehouse.scratch import Scratch, materialize, materialize_with_metrics

CORE_BYTES = 32
SAMPLES_PER_RANGE = 32
# Limits the number of broadcast splitters and skewed cores per level. Above this limit, ranges get larger instead.
MAX_RANGES = 1 << 22

_WINDOW_BATCH_SIZE = 1 << 16
_WINDOWS_PER_SAMPLE = 2048
_REFINEMENT_FACTOR = 4

# An anchor is a (suffix, origin) pair. The suffix is prefixed with its level and truncated after its last window. The
# origin is a `_LOCATION_DTYPE` record (text key and position), then the bytes from its first window up to the anchor.
Anchor = tuple[bytes, bytes]
_LOCATION_DTYPE = np.dtype([("text_key", "V16"), ("position", "<i4")])
_SPAN_DTYPE = np.dtype([("text_key", "V16"), ("start", "<i4"), ("end", "<i4")])
# A piece's `content` decompresses to `size` bytes: part of a run or, if `is_settled`, spans resolved within a run.
_PIECE_SCHEMA = "range int, is_settled boolean, size int, content binary"


@dataclass(frozen=True)
class SortSizes:
    """Suffixes per `run` and per `range`, and the maximum pieces per run. These settings do not affect the result."""

    run: int = 50_000
    range: int = 50_000
    fan_out: int = 8192


@dataclass(frozen=True)
class Anchoring:
    """Assigns anchors to windows of `min_bytes` bytes based only on their content. `flooding` holds the skewed cores."""

    min_bytes: int
    flooding: frozenset[bytes] = frozenset()

    @cached_property
    def widths(self) -> list[int]:
        """The number of possible anchor offsets within a window at each level."""
        widths = [max(self.min_bytes - CORE_BYTES + 1, 1)]
        while widths[-1] > 1:
            widths.append(math.ceil(widths[-1] / _REFINEMENT_FACTOR))
        return widths

    def core(self, suffix: bytes) -> bytes:
        """Return the suffix's level byte and the bytes contained in every window it could anchor."""
        return suffix[: self.min_bytes - self.widths[suffix[0]] + 2]

    def _minimizers(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the position of each level-0 anchor and the start offsets of its first and last windows."""
        width = self.widths[0]
        n_windows = len(text) - self.min_bytes + 1
        for start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            count = min(_WINDOW_BATCH_SIZE, n_windows - start) + width - 1
            # Pack the hash into the high 32 bits and the position into the low 32, so ties go to the leftmost position.
            min_hashes = sliding_uint_view(text, 8)[
                start : start + count
            ] * GOLDEN_GAMMA & np.uint64(0xFFFFFFFF00000000)
            min_hashes |= np.arange(start, start + count, dtype=np.uint64)
            covered = 1
            while covered < width:
                step = min(covered, width - covered)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered = covered + step
            run_offsets = get_run_offsets(min_hashes)
            bounds = (start + run_offsets).tolist()
            for position, first, end in zip(
                (min_hashes[run_offsets[:-1]] & 0xFFFFFFFF).tolist(), bounds, bounds[1:]
            ):
                yield position, first, end - 1

    def anchors(self, text: bytes, key: bytes) -> Iterator[Anchor]:
        """Yield anchors that together cover each window of the text exactly once."""
        for minimizer in self._minimizers(text):
            pending = [(0, *minimizer)]
            while pending:
                level, position, first, last = pending.pop()
                suffix = bytes([level]) + text[position : last + self.min_bytes]
                if not self.flooding or self.core(suffix) not in self.flooding:
                    yield suffix, struct.pack("<16si", key, position) + text[
                        first:position
                    ]
                    continue
                width = self.widths[level + 1]
                for new_position in range(position, first - 1, -width):
                    if new_position - width < last:
                        pending.append(
                            (
                                level + 1,
                                new_position,
                                max(first, new_position - width + 1),
                                min(last, new_position),
                            )
                        )

    def all_anchors(self, batches: Batches) -> Iterator[Anchor]:
        for batch in slice_text_batches(batches):
            for text, key in zip(
                batch["text"].to_pylist(), batch["text_key"].to_pylist()
            ):
                yield from self.anchors(text, key)


def _get_preceding_bytes(origin: bytes) -> bytes:
    return origin[_LOCATION_DTYPE.itemsize :]


def _get_anchor_context(anchor: Anchor) -> tuple[bytes, bytes]:
    """Return the bytes after and before an anchor. Anchors with the same context are duplicates."""
    return anchor[0], _get_preceding_bytes(anchor[1])


def _sample_cores(batches: Batches, anchoring: Anchoring) -> Iterator[Columns]:
    anchors = anchoring.all_anchors(batches)
    while chunk := list(islice(anchors, 4096)):
        yield [anchoring.core(suffix) for suffix, _ in chunk], [
            b"".join(_get_anchor_context(anchor)) for anchor in chunk
        ]


def _plan_ranges(
    texts: DataFrame, min_bytes: int, range_suffixes: int
) -> tuple[Anchoring, list[bytes]]:
    """Choose the anchoring and splitters from sampled text chunks. They only affect which range merges a suffix."""
    starts = F.sequence(
        F.lit(1), F.length("text") - min_bytes + 1, F.lit(_WINDOWS_PER_SAMPLE)
    )
    chunks = texts.select("text", F.explode(starts).alias("at"))
    sampled_chunks = chunks.sample(min(1.0, SAMPLES_PER_RANGE / range_suffixes), seed=0)
    sample = sampled_chunks.selectExpr(
        f"substring(text, at, {_WINDOWS_PER_SAMPLE + min_bytes - 1}) AS text",
        "X'' AS text_key",
    )
    sample = materialize(sample.distinct())
    anchoring = Anchoring(min_bytes)
    while True:
        sampled_cores = map_batches(
            sample,
            partial(_sample_cores, anchoring=anchoring),
            "core binary, context binary",
        )
        core_counts = sampled_cores.groupBy("core").agg(
            F.count_distinct(F.xxhash64("context")).alias("n")
        )
        core_counts, metrics = materialize_with_metrics(
            core_counts, samples=F.sum("n"), most=F.max("n")
        )
        stride = max(
            min(SAMPLES_PER_RANGE, range_suffixes),
            math.ceil((metrics["samples"] or 0) / MAX_RANGES),
        )
        if (metrics["most"] or 0) <= stride:
            numbered_cores = with_row_number(
                core_counts.selectExpr("core", "explode(sequence(1, n))"),
                "core",
                "number",
            )
            splitters = numbered_cores.where(F.col("number") % stride == 0).toArrow()[
                "core"
            ]
            return anchoring, sorted(splitters.to_pylist())
        skewed_cores = core_counts.where(F.col("n") > stride).toArrow()["core"]
        anchoring = replace(
            anchoring, flooding=anchoring.flooding.union(skewed_cores.to_pylist())
        )


def _build_spans(
    origins: Iterable[bytes], bytes_before: np.ndarray, bytes_after: np.ndarray
) -> np.ndarray:
    """Build a `_SPAN_DTYPE` span around each anchor, merging spans that overlap or are adjacent."""
    locations = np.frombuffer(
        b"".join(origin[: _LOCATION_DTYPE.itemsize] for origin in origins),
        _LOCATION_DTYPE,
    )
    spans = np.empty(len(locations), _SPAN_DTYPE)
    spans["text_key"] = locations["text_key"]
    spans["start"], spans["end"] = (
        locations["position"] - bytes_before,
        locations["position"] + bytes_after,
    )
    spans = spans[np.lexsort((spans["start"], spans["text_key"].view("S16")))]
    text_offsets = np.cumsum(is_run_start(spans["text_key"])) << 32
    running_max_end = np.maximum.accumulate(np.append(-1, text_offsets + spans["end"]))
    group_starts = np.flatnonzero(text_offsets + spans["start"] > running_max_end[:-1])
    merged = spans[group_starts]
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


def _partition_run(
    run: list[Anchor], lcps: np.ndarray, splitters: list[bytes], step: int
) -> Columns:
    """Resolve duplicates in a sorted run and partition it into `_PIECE_SCHEMA` rows at every `step`-th splitter.

    A piece that covers several ranges is salted to one of them, so no task receives more than one range's worth of data.
    """
    first_index_by_context: dict[tuple[bytes, bytes], int] = {}
    first_indices = np.array(
        [
            first_index_by_context.setdefault(_get_anchor_context(anchor), i)
            for i, anchor in enumerate(run)
        ]
    )
    duplicates = list(compress(run, np.bincount(first_indices)[first_indices] > 1))
    lengths = np.array(
        [
            (len(_get_preceding_bytes(origin)), len(suffix) - 1)
            for suffix, origin in duplicates
        ],
        int,
    ).reshape(-1, 2)
    contents = [
        _build_spans((origin for _, origin in duplicates), *lengths.T).tobytes()
    ]

    is_first = first_indices == np.arange(len(run))
    (suffixes, origins), lcps = zip(*compress(run, is_first)), lcps[is_first]
    suffix_ranges = (
        np.array([bisect_right(splitters, suffix) for suffix in suffixes])
        // step
        * step
    )
    piece_offsets = get_run_offsets(suffix_ranges)
    lcps[piece_offsets[:-1]] = 0
    entries = zip(lcps.tolist(), suffixes, origins)
    contents += [
        front_code(islice(entries, count)) for count in np.diff(piece_offsets).tolist()
    ]

    salt = zlib.crc32(lcps.tobytes() + origins[0])
    n_ranges = len(splitters) + 1
    base_ranges = suffix_ranges[piece_offsets[:-1]]
    ranges = np.append(
        salt % n_ranges, base_ranges + salt % np.minimum(step, n_ranges - base_ranges)
    )
    compressed = [pa.compress(content, "zstd", asbytes=True) for content in contents]
    return ranges, np.arange(len(ranges)) == 0, list(map(len, contents)), compressed


def _sort_runs(
    batches: Batches, plan: BroadcastModel, run_suffixes: int, step: int
) -> Iterator[Columns]:
    anchoring, splitters = plan.get()
    anchors = anchoring.all_anchors(batches)
    while run := sorted(islice(anchors, run_suffixes)):
        yield _partition_run(
            run, adjacent_lcps([suffix for suffix, _ in run]), splitters, step
        )


def _decompress_pieces(pieces: pa.RecordBatch) -> Iterator[bytes]:
    return (
        pa.decompress(piece["content"], piece["size"], "zstd", asbytes=True)
        for piece in pieces.to_pylist()
    )


def _merge_and_repartition(
    batches: Batches, plan: BroadcastModel, step: int
) -> Iterator[Columns]:
    """Merge coarse pieces into a new run and repartition it into finer ranges."""
    runs = []
    for batch in batches:
        yield batch.filter(batch["is_settled"]).columns
        runs += map(
            front_decode,
            _decompress_pieces(batch.filter(pc.invert(batch["is_settled"]))),
        )
    if merged := list(merge_runs(runs)):
        yield _partition_run(
            [entry[1:] for entry in merged],
            np.array([entry[0] for entry in merged]),
            plan.get()[1],
            step,
        )


def _compute_max_lcps(lcps: np.ndarray) -> np.ndarray:
    """Return each string's maximum LCP with any other string in a sorted list."""
    return np.maximum(lcps, np.append(lcps[1:], 0))


def _find_repeat_offsets(
    lcps: np.ndarray, preceding_bytes: list[bytes], min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's maximum and minimum anchor offset within a repeated window, or -1 if it has none."""
    reversed_bytes = [preceding[::-1] for preceding in preceding_bytes]
    order = np.array(
        sorted(range(len(preceding_bytes)), key=reversed_bytes.__getitem__), np.int64
    )
    backward_lcps = adjacent_lcps([reversed_bytes[index] for index in order])
    rank = np.argsort(order)
    lower_bounds = min_bytes - _compute_max_lcps(lcps)
    upper_bounds = _compute_max_lcps(backward_lcps)[rank]

    max_offsets = np.full(len(lcps), -1)
    min_offsets = np.full(len(lcps), -1)
    for offset in range(upper_bounds.max(initial=-1) + 1):
        candidates = np.flatnonzero((lower_bounds <= offset) & (offset <= upper_bounds))
        # Two windows are equal if they are in the same LCP interval in both directions.
        forward_ids = np.cumsum(lcps < min_bytes - offset)
        backward_ids = np.cumsum(backward_lcps < offset)
        window_ids = (
            forward_ids[candidates] * (len(lcps) + 1) + backward_ids[rank[candidates]]
        )
        window_order = np.argsort(window_ids, kind="stable")
        is_first = is_run_start(window_ids[window_order])
        repeated = candidates[window_order[~(is_first & np.append(is_first[1:], True))]]
        max_offsets[repeated] = offset
        min_offsets[repeated[min_offsets[repeated] < 0]] = offset
    return max_offsets, min_offsets


def _find_repeats(suffix_array: Iterator[Entry], min_bytes: int) -> np.ndarray:
    """Return the repeated spans (`_SPAN_DTYPE`) around the anchors in a slice of the suffix array."""
    lcps, origins = [], []
    for lcp, _, origin in suffix_array:
        # Exclude the level byte, which is not part of the text.
        lcps.append(lcp - 1)
        origins.append(origin)
    # A suffix can only be part of a repeat if it shares its core with a neighbour.
    shares_core = _compute_max_lcps(np.array(lcps)) >= min(CORE_BYTES, min_bytes)
    origins = list(compress(origins, shares_core))
    max_offsets, min_offsets = _find_repeat_offsets(
        np.array(lcps)[shares_core], list(map(_get_preceding_bytes, origins)), min_bytes
    )
    return _build_spans(
        compress(origins, max_offsets >= 0),
        max_offsets[max_offsets >= 0],
        min_bytes - min_offsets[max_offsets >= 0],
    )


def _merge_range(batches: Batches, min_bytes: int) -> Iterator[Columns]:
    """Merge the pieces of one range and yield the `text_key`, `start` and `end` of the repeats around its anchors."""

    def to_columns(spans: np.ndarray) -> Columns:
        return (
            pack_records(spans["text_key"], np.arange(len(spans) + 1)),
            spans["start"],
            spans["end"],
        )

    runs = []
    for batch in batches:
        yield to_columns(
            np.frombuffer(
                b"".join(_decompress_pieces(batch.filter(batch["is_settled"]))),
                _SPAN_DTYPE,
            )
        )
        runs += map(
            front_decode,
            _decompress_pieces(batch.filter(pc.invert(batch["is_settled"]))),
        )
    if runs:
        yield to_columns(_find_repeats(merge_runs(runs), min_bytes))


def _select_text_bytes(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    text = (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    return docs.select(*extra_columns, text).select("*", text_key("text"))


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, sizes: SortSizes
) -> DataFrame:
    """Return the `text_key` and sorted maximal repeated `spans` of each text that contains a repeat."""
    texts = _select_text_bytes(docs).where(F.octet_length("text") >= min_bytes)
    anchoring, splitters = _plan_ranges(texts, min_bytes, sizes.range)
    plan = BroadcastModel(docs.sparkSession, lambda: (anchoring, splitters))
    n_tasks = (len(splitters) + 1) * sizes.range // SortSizes.range
    step = 1
    while step * sizes.fan_out <= len(splitters):
        step *= sizes.fan_out
    pieces = map_batches(
        texts,
        partial(_sort_runs, plan=plan, run_suffixes=sizes.run, step=step),
        _PIECE_SCHEMA,
    )
    while step := step // sizes.fan_out:
        pieces = map_groups(
            pieces,
            "range",
            partial(_merge_and_repartition, plan=plan, step=step),
            _PIECE_SCHEMA,
            ["content"],
            n_tasks,
        )
    schema = "text_key binary, start int, end int"
    spans = map_groups(
        pieces,
        "range",
        partial(_merge_range, min_bytes=min_bytes),
        schema,
        tasks=n_tasks,
    )

    # With starts and ends sorted independently, a new merged span begins exactly where a start exceeds the previous end.
    spans_by_text = spans.groupBy("text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    bounds = spans_by_text.selectExpr(
        "text_key", "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
    )
    merged_bounds = bounds.selectExpr(
        "text_key",
        "filter(starts, (at, i) -> i = 0 OR at > get(ends, i - 1)) AS start",
        "filter(ends, (at, i) -> i = size(ends) - 1 OR at < get(starts, i + 1)) AS end",
    )
    return merged_bounds.select("text_key", F.arrays_zip("start", "end").alias("spans"))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    as_text: bool = False,
    sizes: SortSizes = SortSizes(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All are removed, so
    a duplicate row loses its entire text unless it is shorter than `min_bytes`. Null text is treated as empty.

    Returns `n_bytes`, `n_removed`, the maximal removed `spans` (zero-based `start`, exclusive `end`) and the `kept`
    bytes. With `as_text`, `kept` is a string, and characters split by a span boundary are dropped.
    """
    if not 8 <= min_bytes <= 65_000:
        raise ValueError("A repeat must have from 8 to 65,000 bytes.")
    with Scratch(docs.sparkSession) as scratch:
        spans = _find_repeated_spans(docs, min_bytes, sizes)
        with scratch.keeping():
            docs_with_spans = join_document_lookup(
                _select_text_bytes(docs, pack_passthrough_columns(keep)),
                spans,
                "text_key",
            )

    def remove_spans(texts: pa.Array, all_spans: pa.Array) -> Columns:
        lengths = []
        removed_counts = []
        cleaned_texts = []
        for text, text_spans in zip(texts.to_pylist(), all_spans.to_pylist()):
            bounds = [
                0,
                *(bound for span in text_spans for bound in span.values()),
                len(text),
            ]
            remaining_parts = [
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            ]
            lengths.append(len(text))
            removed_counts.append(len(text) - sum(map(len, remaining_parts)))
            cleaned_texts.append(
                "".join(part.decode(errors="ignore") for part in remaining_parts)
                if as_text
                else b"".join(remaining_parts)
            )
        return lengths, removed_counts, all_spans, cleaned_texts

    docs_with_spans = docs_with_spans.select(
        "row", "text", F.coalesce("spans", F.array()).alias("spans")
    )
    output_type = "string" if as_text else "binary"
    return annotate(
        docs_with_spans,
        remove_spans,
        f"n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept {output_type}",
    )
