"""Tokenize chat transcripts and build loss masks, assembling token segments rather than encoding a rendered string.

Each turn consists of `<|im_start|>`, the role and a newline, the text, `<|im_end|>` and a newline. Role and text
are encoded separately, and the two markers are inserted as reserved ids just above the vocabulary. As a result, no
token crosses a mask boundary and input text cannot inject a marker. Control strings in the text are also escaped,
so that decoded transcripts are unambiguous.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    spans,
)
from spokehouse.llm.bpe import Codec, broadcast_codec
from spokehouse.llm.frames import (
    Batches,
    Columns,
    map_batches,
    slice_text_batches,
    sanitize_text,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SORT_COLUMNS = ("conv_id", "section", "piece")

_TOKENS_PER_BATCH = 1 << 18
_KEY_SCHEMA = "conv_id long, section long, piece long"
# Each turn has five segments: start marker, header, text, end marker, newline.
_SEGMENTS, _TEXT, _END = 5, 2, 3


def escape(text: str) -> str:
    """Escape control strings by inserting an extra backslash between each `<` and `|`."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def _format_role_header(role: str) -> str:
    return escape(role.replace("%", "%25").replace("\n", "%0A")) + "\n"


def _parse_role_header(header: str) -> str:
    return unescape(header).replace("%0A", "\n").replace("%25", "%")


class _Turn(NamedTuple):
    header: np.ndarray
    text: np.ndarray
    is_learned: bool


def _chunk_turns(turns: Iterable[_Turn], max_tokens: int) -> Iterator[list[_Turn]]:
    """Group consecutive turns into chunks of at most `max_tokens` tokens. An oversized turn gets its own chunk."""
    chunk, n_tokens = [], 0
    for turn in turns:
        turn_length = len(turn.header) + len(turn.text) + 3
        if chunk and n_tokens + turn_length > max_tokens:
            yield chunk
            chunk, n_tokens = [], 0
        chunk.append(turn)
        n_tokens += turn_length
    yield chunk


def _assemble_chat_batch(
    keys: list[tuple], chunks: list[list[_Turn]], codec: Codec, learn_end: bool
) -> Columns:
    turns = [turn for chunk in chunks for turn in chunk]
    start_marker = np.int32([codec.size])
    end_marker = np.int32([codec.size + 1])
    newline = codec.encode_ordinary("\n")
    segments = [
        segment
        for turn in turns
        for segment in (start_marker, turn.header, turn.text, end_marker, newline)
    ]
    segment_offsets = lengths_to_offsets(
        np.array([len(segment) for segment in segments])
    )

    # Build the mask as a cumulative sum of deltas: +1 at the start of each loss span and -1 at its end.
    learned_turn_starts = _SEGMENTS * np.flatnonzero(
        [turn.is_learned for turn in turns]
    )
    mask_deltas = np.zeros(segment_offsets[-1], np.int8)
    mask_deltas[segment_offsets[learned_turn_starts + _TEXT]] += 1
    mask_deltas[segment_offsets[learned_turn_starts + _END + learn_end]] -= 1

    n_turns = np.array([len(chunk) for chunk in chunks])
    offsets = segment_offsets[_SEGMENTS * lengths_to_offsets(n_turns)]
    ids = build_list_array(np.concatenate(segments), offsets)
    mask = build_list_array(np.cumsum(mask_deltas) > 0, offsets)
    return *map(list, zip(*keys)), n_turns, ids, mask


def format_chats(
    turns: DataFrame,
    tokenizer_file: str,
    learned_roles: Sequence[str] = ("assistant",),
    learn_end: bool = False,
    section_turns: int = 4096,
    max_tokens: int = 1 << 20,
) -> DataFrame:
    """Convert `conv_id`, `turn`, `role`, `text` rows into `n_turns`, `token_ids` and `loss_mask` per conversation.

    The mask is true for the text of `learned_roles` turns, and for their end markers if `learn_end` is set. To
    bound task and row size, long conversations are split into multiple rows: one `section` per `section_turns`
    turn numbers, further split at turn boundaries into one `piece` per `max_tokens`. Sort by `SORT_COLUMNS` to
    reconstruct the full conversation.

    A null text or role is treated as empty, null turns sort first, and rows with a null `conv_id` form one
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text. Other columns are ignored.
    """
    codec_broadcast = broadcast_codec(turns.sparkSession, tokenizer_file)

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        codec = codec_broadcast.get()
        if not codec.is_lossless:
            raise ValueError(
                "Chats need a tokenizer that decodes to the very text it was given."
            )
        rows = (
            row for batch in slice_text_batches(batches) for row in batch.to_pylist()
        )
        keys, chunks, n_tokens = [], [], 0
        for key, section_rows in groupby(
            rows, lambda row: (row["conv_id"], row["section"])
        ):
            encoded_turns = (
                _Turn(
                    *map(
                        codec.encode_ordinary,
                        (_format_role_header(row["role"]), escape(row["text"])),
                    ),
                    row["is_learned"],
                )
                for row in section_rows
            )
            for chunk_index, chunk in enumerate(
                _chunk_turns(encoded_turns, max_tokens)
            ):
                keys.append((*key, chunk_index))
                chunks.append(chunk)
                n_tokens += sum(len(turn.text) + _SEGMENTS for turn in chunk)
                if n_tokens >= _TOKENS_PER_BATCH:
                    yield _assemble_chat_batch(keys, chunks, codec, learn_end)
                    keys, chunks, n_tokens = [], [], 0
        if keys:
            yield _assemble_chat_batch(keys, chunks, codec, learn_end)

    role = F.coalesce(F.make_valid_utf8(F.col("role").cast("string")), F.lit(""))
    input_df = turns.select(
        F.col("conv_id").cast("long"),
        F.floor(F.col("turn") / section_turns).alias("section"),
        F.col("turn").cast("long"),
        role.alias("role"),
        sanitize_text(),
        role.isin(*learned_roles).alias("is_learned"),
    )
    sorted_df = input_df.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    return map_batches(
        sorted_df,
        encode_partition,
        f"{_KEY_SCHEMA}, n_turns long, token_ids array<int>, loss_mask array<boolean>",
    )


def read_chats(formatted_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row of `format_chats` output using only its token ids and loss mask.

    Returns `turns` (role and text), the unescaped `loss_text` selected by the mask, and the decoded `transcript`.
    """
    codec_broadcast = broadcast_codec(formatted_df.sparkSession, tokenizer_file)

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        codec = codec_broadcast.get()
        for batch in (
            input_batch.slice(start, 256)
            for input_batch in batches
            for start in range(0, len(input_batch), 256)
        ):
            ids, offsets = flatten_lists(batch["token_ids"])
            starts, ends = np.flatnonzero(ids == codec.size) + 1, np.flatnonzero(
                ids == codec.size + 1
            )
            body_indices = spans(starts, ends - starts)
            body_offsets = lengths_to_offsets(ends - starts)
            loss_mask = (
                batch["loss_mask"]
                .flatten()
                .to_numpy(zero_copy_only=False)[body_indices]
            )
            bodies = codec.decode_all(build_list_array(ids[body_indices], body_offsets))
            loss_texts = codec.decode_all(
                build_list_array(
                    ids[body_indices][loss_mask],
                    lengths_to_offsets(loss_mask)[body_offsets],
                )
            )
            turns = [
                (_parse_role_header(header), unescape(text))
                for header, _, text in (body.partition("\n") for body in bodies)
            ]
            row_slices = [
                slice(*pair) for pair in pairwise(np.searchsorted(starts, offsets))
            ]
            yield (
                *(batch[name] for name in SORT_COLUMNS),
                [turns[row_slice] for row_slice in row_slices],
                [
                    "".join(map(unescape, loss_texts[row_slice]))
                    for row_slice in row_slices
                ],
                [
                    "".join(
                        f"{TURN_START}{body}{TURN_END}\n" for body in bodies[row_slice]
                    )
                    for row_slice in row_slices
                ],
            )

    schema = f"{_KEY_SCHEMA}, turns array<struct<role: string, text: string>>, loss_text string, transcript string"
    return map_batches(
        formatted_df.select(*SORT_COLUMNS, "token_ids", "loss_mask"),
        decode_partition,
        schema,
    )
