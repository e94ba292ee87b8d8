"""Tokenize texts into arrays of word hashes, one Arrow batch at a time."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from spokehouse.llm.arrays import (
    flatten_bytes,
    sliding_uint_view,
    mix64,
    lengths_to_offsets,
    spans,
)

SPACE_BYTE = ord(" ")

_ALL_BYTES = [bytes([value]) for value in range(256)]
_WHITESPACE_TO_SPACE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _ALL_BYTES
)
_NON_LETTER_TO_SPACE = b"".join(
    b" " if byte.isascii() and not byte.isalpha() else byte for byte in _ALL_BYTES
)


class NormalizedTexts(NamedTuple):
    """Concatenated UTF-8 texts with separators replaced by spaces. Each has a leading space, and eight spaces pad the end."""

    chars: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The 64-bit hash and byte range of every word, and the offsets of each text's words."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _normalize_texts(texts: pa.Array, translation_table: bytes) -> NormalizedTexts:
    chars, offsets = flatten_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    return NormalizedTexts(
        np.frombuffer(
            chars.tobytes().translate(translation_table) + b" " * 8, np.uint8
        ),
        offsets,
    )


def normalize_whitespace_and_case(texts: pa.Array) -> NormalizedTexts:
    """Replace ASCII whitespace with spaces and lowercase ASCII letters only."""
    return _normalize_texts(texts, _WHITESPACE_TO_SPACE)


def normalize_to_letters(texts: pa.Array) -> NormalizedTexts:
    """Lowercase the texts and replace everything except Unicode letters and combining marks with spaces."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " "
    )
    return _normalize_texts(lowercased, _NON_LETTER_TO_SPACE)


def split_words(texts: NormalizedTexts) -> Words:
    """Split the texts on spaces and hash each full word in eight-byte chunks."""
    in_word = texts.chars != SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * spans(
        np.zeros_like(chunk_counts), chunk_counts
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
    chunks = sliding_uint_view(texts.chars, 8)[chunk_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes), lengths_to_offsets(chunk_counts)[:-1]
    )
    return Words(hashes, np.searchsorted(starts, texts.offsets), starts, ends)
