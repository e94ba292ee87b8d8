"""T-occurrence search over a single shard's inverted index, using DivideSkip (Li, Lu and Lu, 2008).

A set that meets the similarity threshold appears in at least T of the query's posting lists. All but the L longest
lists are merged with a heap, skipping ahead to the sets that appear in at least T - L of them. Only these
candidates are then looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from spokehouse.llm.arrays import get_parent_indices, get_run_offsets

# Cost of a probe relative to a merge step. Determines how many posting lists are treated as long.
_PROBE_COST = 0.0085


def merge_skip(
    postings: Sequence[int],
    list_ranges: list[tuple[int, int]],
    min_count: int,
    candidates: list[int],
) -> Iterator[tuple[int, int]]:
    """Yield (set id, count) for each candidate found in at least `min_count` posting lists, in ascending id order.

    Each list is a (start, end) range of `postings`. `candidates` must be sorted, and the caller may remove entries
    from it between yields.
    """
    heap: list[tuple[int, int, int]] = []
    to_advance, min_set_id = [(0, start, end) for start, end in list_ranges], 0
    while (position := bisect_left(candidates, min_set_id)) < len(candidates):
        target = candidates[position]
        while heap and heap[0][0] < target:
            to_advance.append(heapq.heappop(heap))
        for _, cursor, end in to_advance:
            if (cursor := bisect_left(postings, target, cursor, end)) < end:
                heapq.heappush(heap, (postings[cursor], cursor, end))
        if len(heap) < min_count:
            return
        to_advance = []
        while heap and heap[0][0] == target:
            to_advance.append(heapq.heappop(heap))
        if len(to_advance) >= min_count:
            yield target, len(to_advance)
            min_set_id = target + 1
        else:
            # Skip to the `min_count`-th smallest list head, since no smaller set id can appear in enough lists.
            to_advance += [
                heapq.heappop(heap) for _ in range(min_count - 1 - len(to_advance))
            ]
            min_set_id = heap[0][0]


class ShardIndex:
    """Inverted index over non-empty sets of hashes. `groups` tracks the connected components of the matches so far."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self._threshold = threshold
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self.groups = np.arange(len(self._sizes))

        set_ids = get_parent_indices(offsets)
        sort_order = np.argsort(hashes, kind="stable")
        self._starts = get_run_offsets(hashes[sort_order])
        self._postings = set_ids[sort_order]
        list_ids = get_parent_indices(self._starts)
        self._probe_keys = list_ids * len(self._sizes) + self._postings
        self._list_of = np.empty_like(sort_order)
        self._list_of[sort_order] = list_ids

        # Each element flips one bit of its set's sketch, so the Hamming distance between two sketches is a lower
        # bound on the size of the sets' symmetric difference.
        self._sketches = np.zeros(
            (len(self._sizes), int(self._sizes.mean()) // 16 + 1), np.uint64
        )
        word_indices = ((hashes >> 6) % self._sketches.shape[1]).view(np.int64)
        np.bitwise_xor.at(
            self._sketches.ravel(),
            set_ids * self._sketches.shape[1] + word_indices,
            1 << (hashes & 63),
        )

    def _reaches_threshold(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            overlap * self._threshold.denominator
            >= (total_size - overlap) * self._threshold.numerator
        )

    def _unfiltered(self, query: int) -> list[int]:
        """Return the ids of earlier sets in other groups that pass the size and sketch filters."""
        query_size = self._sizes[query]
        candidates = np.flatnonzero(self.groups[:query] != self.groups[query])
        candidates = candidates[
            self._reaches_threshold(
                np.minimum(self._sizes[candidates], query_size),
                self._sizes[candidates] + query_size,
            )
        ]
        hamming_distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[query]
        ).sum(axis=1, dtype=np.int64)
        total_size = self._sizes[candidates] + query_size
        return candidates[
            self._reaches_threshold((total_size - hamming_distances) // 2, total_size)
        ].tolist()

    def link(self, query: int) -> None:
        """Merge the query's group with the group of every earlier set that meets the Jaccard similarity threshold.

        Each group is identified by its smallest set id. Sets already in the query's group are skipped.
        """
        list_ids = self._list_of[self._offsets[query] : self._offsets[query + 1]]
        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        min_overlap = math.ceil(self._threshold * len(list_ids))
        n_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        # Drop posting lists of length 1, which contain only the query.
        shared_lists = list_ids[np.argsort(lengths)][np.count_nonzero(lengths == 1) :]
        if len(shared_lists) < min_overlap or not (
            candidates := self._unfiltered(query)
        ):
            return

        short_lists, long_lists = np.split(shared_lists, [len(shared_lists) - n_long])
        list_ranges = list(
            zip(
                self._starts[short_lists].tolist(),
                self._starts[short_lists + 1].tolist(),
            )
        )
        probe_bases = np.sort(long_lists) * len(self._sizes)
        for candidate, overlap in merge_skip(
            self._postings.data, list_ranges, min_overlap - n_long, candidates
        ):
            positions = np.searchsorted(self._probe_keys, probe_bases + candidate)
            overlap += np.count_nonzero(
                self._probe_keys[positions] == probe_bases + candidate
            )
            if self._reaches_threshold(overlap, len(list_ids) + self._sizes[candidate]):
                target_group, source_group = sorted(self.groups[[query, candidate]])
                self.groups[self.groups == source_group] = target_group
                candidates[:] = np.compress(
                    self.groups[candidates] != target_group, candidates
                ).tolist()
