"""Front coding and LCP-aware merging of sorted string runs (Bingmann, Sanders and Schimek, 2020).

Front coding stores each string as the length of its longest common prefix (LCP) with the previous string, plus
the remaining bytes. The LCPs also let a merge resolve most comparisons without reading any bytes.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

# (LCP, string, payload)
Entry = tuple[int, bytes, bytes]

_EXHAUSTED = (-1, b"", b"")
_LENGTHS, _LENGTHS_BYTES = "<HHH", 6
_ROW_BATCH_SIZE = 2048


def adjacent_lcps(strings: Sequence[bytes]) -> np.ndarray:
    """Return the length of each string's longest common prefix with the previous string."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    lcps = np.zeros(len(strings), np.int64)
    width = lengths.max(initial=0) + 1
    for start in range(1, len(strings), _ROW_BATCH_SIZE):
        rows = (
            np.array(strings[start - 1 : start + _ROW_BATCH_SIZE], f"S{width}")
            .view(np.uint8)
            .reshape(-1, width)
        )
        is_mismatch = rows[1:] != rows[:-1]
        is_mismatch[:, -1] = True
        lcps[start : start + _ROW_BATCH_SIZE] = is_mismatch.argmax(axis=1)
    return np.minimum(lcps, np.minimum(lengths, np.roll(lengths, 1)))


def front_code(run: Iterable[Entry]) -> bytes:
    """Serialize a sorted run, omitting common prefixes. The first entry's LCP must be 0."""
    return b"".join(
        struct.pack(_LENGTHS, lcp, len(string) - lcp, len(payload))
        + payload
        + string[lcp:]
        for lcp, string, payload in run
    )


def front_decode(content: bytes) -> Iterator[Entry]:
    """Decode a run serialized by `front_code`."""
    string, end = b"", 0
    while end < len(content):
        lcp, tail_length, payload_length = struct.unpack_from(_LENGTHS, content, end)
        tail_start = end + _LENGTHS_BYTES + payload_length
        end = tail_start + tail_length
        string = string[:lcp] + content[tail_start:end]
        yield lcp, string, content[tail_start - payload_length : tail_start]


def _compare_suffixes(first: bytes, second: bytes, known_lcp: int) -> tuple[bool, int]:
    """Return whether `first` sorts before `second`, and their LCP. Skips the first `known_lcp` bytes."""
    min_length = min(len(first), len(second))
    if known_lcp < min_length and first[known_lcp] != second[known_lcp]:
        return first[known_lcp] < second[known_lcp], known_lcp
    step = 8
    while known_lcp < min_length:
        end = min(known_lcp + step, min_length)
        left = int.from_bytes(first[known_lcp:end], "big")
        right = int.from_bytes(second[known_lcp:end], "big")
        if left != right:
            return left < right, end - ((left ^ right).bit_length() + 7) // 8
        known_lcp, step = end, step * 8
    return len(first) < len(second), min_length


def merge_runs(runs: Iterable[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one with an LCP loser tree.

    Each node stores the losing run and its LCP with that node's winner. Along the path of the last emitted string,
    all LCPs are relative to that string, as is the LCP of the next string in its run. Of two strings, the one with
    the longer LCP sorts first, so bytes are compared only when the LCPs are equal, and only past the common prefix.
    """
    runs = list(runs)
    n_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    runs += [iter(())] * (n_leaves - len(runs))
    heads = [b""] * n_leaves
    payloads = [b""] * n_leaves
    losers = [-1] * n_leaves
    loser_lcps = [0] * n_leaves

    def advance_run(run: int) -> tuple[int, int]:
        lcp, heads[run], payloads[run] = next(runs[run], _EXHAUSTED)
        node = (n_leaves + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run < 0:
                # The tree is still being initialized: store this run until the sibling subtree has a winner.
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                other_is_smaller, loser_lcps[node] = _compare_suffixes(
                    heads[other_run], heads[run], lcp
                )
                if other_is_smaller:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, lcp = [advance_run(run) for run in range(n_leaves)][-1]
    while lcp >= 0:
        yield lcp, heads[winner], payloads[winner]
        winner, lcp = advance_run(winner)
