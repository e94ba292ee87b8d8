"""Byte-pair encoding by dynamic programming over prefixes, for byte-level vocabularies in `tokenizer.json` format.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own text
(Berglund and van der Merwe, 2023). So exactly one of the tokens ending at a given position is compatible with the
last token of the prefix before it. An Aho-Corasick automaton finds the candidate tokens at each position, a
compatibility check selects the valid one, and backtracking from the end yields the token ids. Merges are never
applied explicitly, and the running time is linear in the word length.
"""

import json
from array import array
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyarrow import compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from spokehouse.llm.arrays import flatten_lists, build_list_array, lengths_to_offsets
from spokehouse.llm.frames import (
    Batches,
    Columns,
    BroadcastModel,
    annotate,
    pack_passthrough_columns,
    map_batches,
    unpacked,
    sanitize_text,
)

# The pattern the ByteLevel pre-tokenizer uses to split text into words.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches anything but Latin letters and common punctuation, which are stable across Unicode versions and under NFC.
_NON_LATIN_PATTERN = regex.compile("[^\x00-\u024f\u2010-\u2027]")
# A space after a non-whitespace character is a safe chunk boundary, since no word spans it.
_CHUNK_BOUNDARY_PATTERN = regex.compile(r"(?<=\S) ")
_CHUNK_CHARS = 4096

_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHED_WORD_CHARS = 64
# Offset that maps a word's last byte to a distinct symbol when the vocabulary has an end-of-word suffix.
_WORD_END = 256


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, else the next free code point from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


class _BoundedCache(dict):
    """Memoization cache that is cleared when it reaches `_MAX_CACHE_ENTRIES`."""

    def __init__(self, compute: Callable, should_cache: Callable = lambda key: True):
        self._compute = compute
        self._worth_keeping = should_cache

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if self._worth_keeping(key):
            self[key] = value
        return value


class PrefixEncoder:
    """BPE encoder for symbol strings, built from a symbol-to-token map and (left, right, result) merges in rank order."""

    def __init__(self, symbols: dict[str, int], merges: Sequence[tuple[int, int, int]]):
        self._size = 1 + max([*symbols.values(), *(result for _, _, result in merges)])
        self._rank_of_pair: dict[int, int] = {}
        self._origin: list[tuple[int, int, int]] = [(-1, 0, 0)] * self._size
        token_to_symbols = {token: symbol for symbol, token in symbols.items()}
        for rank, (left, right, result) in enumerate(merges):
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if (
                left in token_to_symbols
                and right in token_to_symbols
                and self._are_compatible(left * self._size + right)
            ):
                token_to_symbols[result] = (
                    token_to_symbols[left] + token_to_symbols[right]
                )
                self._origin[result] = rank, left, right
                self._rank_of_pair[left * self._size + right] = rank

        self._lengths = [
            len(token_to_symbols.get(token, "")) for token in range(self._size)
        ]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_symbols in token_to_symbols.items():
            self._automaton.add_word(token_symbols, token)
        self._automaton.make_automaton()
        self._compatible = _BoundedCache(self._are_compatible)

    def _are_compatible(self, pair: int) -> bool:
        """Return whether the concatenated text of two tokens encodes back to the same pair.

        Undoes their merges in reverse rank order, checking at each step that no merge across the token boundary
        has priority over the one just undone. On equal ranks, the leftmost merge has priority.
        """
        left, right = divmod(pair, self._size)
        rank_limit = float("inf")
        while (
            self._rank_of_pair.get(left * self._size + right, rank_limit) >= rank_limit
        ):
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a word as token ids."""
        lengths = self._lengths
        compatible = self._compatible
        size = self._size
        last_tokens, prefix_end = [], -1
        for end, token in self._automaton.iter(word):
            if end > prefix_end:
                previous_end = end - lengths[token]
                if (
                    previous_end < 0
                    or compatible[last_tokens[previous_end] * size + token]
                ):
                    last_tokens.append(token)
                    prefix_end = end

        tokens = []
        while prefix_end >= 0:
            token = last_tokens[prefix_end]
            tokens.append(token)
            prefix_end -= lengths[token]
        return tokens[::-1]


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _build_latin_splitter(spec: dict) -> Callable[[str], list[str]] | None:
    """Build a regex splitter equivalent to the normaliser and pre-tokenizer on Latin text, or None if unsupported."""
    normalizers = _get_component_steps(spec["normalizer"], "normalizers")
    pre_tokenizers = _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
    match normalizers, pre_tokenizers:
        case [], [{"type": "ByteLevel", "use_regex": True}]:
            return regex.compile(_BYTE_LEVEL_PATTERN).findall
        case (
            [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
            [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"use_regex": False},
            ],
        ) if not regex.search(pattern, " "):
            find_words = regex.compile(pattern).findall
            return lambda text: find_words(text.lower())
    return None


class Codec:
    """Encodes and decodes text, exactly matching the `tokenizers` library for the same tokenizer file.

    The library is only used to normalise and pre-tokenize non-Latin text, where its Unicode tables are authoritative.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        alphabet = _build_byte_alphabet()
        self._split_latin = _build_latin_splitter(spec)
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            step.get("add_prefix_space")
            for step in _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
        ]
        if (
            model["type"] != "BPE"
            or self._split_latin is None
            or any(unsupported_options)
        ):
            raise ValueError(
                "Only plain byte-level BPE, with or without lower-cased word ends, is supported."
            )
        self._front_end = Tokenizer.from_str(
            json.dumps(spec | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._byte_of = {ord(char): byte for byte, char in enumerate(alphabet)}

        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        symbols = {chr(byte): vocabulary[char] for byte, char in enumerate(alphabet)}
        if suffix:
            symbols |= {
                chr(_WORD_END + byte): vocabulary[char + suffix]
                for byte, char in enumerate(alphabet)
            }
        self._end_shift = _WORD_END if suffix else 0
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._encoder = PrefixEncoder(
            symbols,
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
        )
        self._word_ids = _BoundedCache(
            self._encode_word, lambda word: len(word) <= _MAX_CACHED_WORD_CHARS
        )

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._split_special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        ).split
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._special).items()
        }
        self.size = max(id_to_token) + 1
        self.is_lossless = (spec["decoder"] or {}).get("type") == "ByteLevel" and spec[
            "normalizer"
        ] is None
        if spec["decoder"] and not self.is_lossless:
            raise ValueError(
                f"The decoder {spec['decoder']['type']} is not supported with this vocabulary."
            )
        to_bytes = self._to_bytes if self.is_lossless else str.encode
        self._spellings = pa.array(
            [to_bytes(id_to_token.get(token_id, "")) for token_id in range(self.size)],
            pa.large_binary(),
        )

    def _to_bytes(self, byte_level_text: str) -> bytes:
        return byte_level_text.translate(self._byte_of).encode("latin-1")

    def _encode_word(self, word: str) -> bytes:
        data = word.encode()
        symbols = data[:-1].decode("latin-1") + chr(data[-1] + self._end_shift)
        return array("i", self._encoder.encode(symbols)).tobytes()

    def _words(self, chunk: str) -> list[str]:
        if chunk.isascii() or not _NON_LATIN_PATTERN.search(chunk):
            return self._split_latin(chunk)
        normalizer = self._front_end.normalizer
        pre_tokenizer = self._front_end.pre_tokenizer
        pre_tokens = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(chunk) if normalizer else chunk
        )
        return [self._to_bytes(pre_token).decode() for pre_token, _ in pre_tokens]

    def _ordinary_ids(self, text: str) -> Iterator[bytes]:
        start = 0
        while start < len(text):
            boundary = _CHUNK_BOUNDARY_PATTERN.search(text, start + _CHUNK_CHARS)
            end = boundary.start() if boundary else len(text)
            yield b"".join(
                map(self._word_ids.__getitem__, self._words(text[start:end]))
            )
            start = end

    def encode_ordinary(self, text: str) -> np.ndarray:
        """Encode text as token ids, treating special token strings as ordinary text."""
        return np.frombuffer(b"".join(self._ordinary_ids(text)), np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, mapping special token strings to their ids."""
        if not any(special in text for special in self._special):
            return self.encode_ordinary(text)
        parts = enumerate(self._split_special(text))
        ids = [
            [self._special[part]] if index % 2 else self.encode_ordinary(part)
            for index, part in parts
        ]
        return np.concatenate(ids, dtype=np.int32)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Apply `encode` to each text in a batch."""
        ids = [self.encode(text) for text in texts.to_pylist()]
        return build_list_array(
            np.concatenate(ids),
            lengths_to_offsets(np.array([len(text_ids) for text_ids in ids])),
        )

    def decode_all(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. If the tokenizer has no decoder, join the token strings with spaces."""
        tokens, offsets = flatten_lists(ids)
        in_vocab = (tokens >= 0) & (tokens < self.size)
        token_bytes = build_list_array(
            self._spellings.take(tokens[in_vocab]),
            lengths_to_offsets(in_vocab)[offsets],
        )
        joined = pc.binary_join(
            token_bytes, pa.scalar(b"" if self.is_lossless else b" ", pa.large_binary())
        )
        return [data.decode(errors="replace") for data in joined.to_pylist()]


def broadcast_codec(spark: SparkSession, tokenizer_file: str) -> BroadcastModel[Codec]:
    """Broadcast a codec for `tokenizer_file`. The file only needs to exist on the driver."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return BroadcastModel(spark, lambda: Codec(tokenizer_json))


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    keep: Sequence[str] = ("doc_id",),
    finish: tuple[Callable[[Codec, pa.ListArray], Columns], str] | None = None,
) -> DataFrame:
    """Tokenize each document into `n_tokens` and `token_ids`. Null or empty text produces no tokens.

    No special tokens are added, and there is no truncation or padding. `finish` is an optional pair of a
    post-processing function, called with the codec and a batch of ids, and its output schema. Its columns
    replace `token_ids`, so the ids never leave the task.
    """
    codec_broadcast = broadcast_codec(docs.sparkSession, tokenizer_file)
    postprocess, output_schema = finish or (
        lambda _, ids: [ids],
        "token_ids array<int>",
    )

    def encode(texts: pa.Array) -> Columns:
        ids = codec_broadcast.get().encode_all(texts)
        return ids.value_lengths(), *postprocess(codec_broadcast.get(), ids)

    return annotate(
        docs.select(pack_passthrough_columns(keep), sanitize_text()),
        encode,
        f"n_tokens long, {output_schema}",
    )


def decode_ids(
    df: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's `token_ids` into `text`. Null and unknown ids are skipped; a null list is treated as empty."""
    codec_broadcast = broadcast_codec(df.sparkSession, tokenizer_file)
    input_df = df.select(
        pack_passthrough_columns(keep), F.array_compact("token_ids").alias("token_ids")
    )

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["row"], codec_broadcast.get().decode_all(batch["token_ids"])

    return unpacked(
        map_batches(
            input_df,
            decode,
            StructType([input_df.schema["row"], StructField("text", StringType())]),
        )
    )
