import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokehouse.llm import queries
from spokehouse.llm.bpe import Codec, decode_ids, encode_texts
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows

FRAGMENTS = ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "</w>", "'s", "'LL"]
FRAGMENTS += [" ", "\n", "ΟΔΟΣ", "İ", "é", "aa", ".", ",", "\xa0"]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def pair(request):
    path = tokenizer_path(request.param)
    return Codec(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def assert_matches_library(pair, texts):
    codec, tokenizer = pair
    expected_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode_all(pa.array(texts))
    assert [
        text
        for text, actual, expected in zip(texts, ids.to_pylist(), expected_ids)
        if actual != expected
    ] == []
    assert codec.decode_all(ids) == tokenizer.decode_batch(
        expected_ids, skip_special_tokens=False
    )


@settings(deadline=None, max_examples=300)
@given(parts=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12))
def test_codec_matches_library_on_arbitrary_text(pair, parts):
    assert_matches_library(pair, ["".join(parts), *parts, ""])


def test_codec_matches_library_on_all_fast_path_characters(pair):
    characters = map(chr, [*range(0x300), *range(0x2000, 0x2070)])
    assert_matches_library(
        pair, [f"{c}a{c}{c}1{c} {c}'{c}  {c}!{c}" for c in characters]
    )


def test_codec_matches_library_on_full_vocabulary(pair):
    tokens = pair[1].decode_batch([[token_id] for token_id in range(pair[0].size)])
    assert_matches_library(
        pair,
        [text for token in tokens for text in (token.removesuffix("</w>"), token * 2)],
    )


def test_codec_matches_library_on_long_words_and_texts(pair):
    spaced_text = "  \n ".join(generate_text(3, 5000, "east").split())
    assert_matches_library(
        pair,
        [
            "a" * 50_001,
            "!" * 9_999,
            generate_text(1, 20_000).replace(" ", ""),
            generate_text(2, 9000),
            spaced_text,
        ],
    )


def test_edge_case_rows_round_trip(spark):
    path = tokenizer_path(queries.BYTE_TOKENIZER)
    encoded_df = encode_texts(
        documents(spark, make_edge_case_rows()),
        path,
        keep=["doc_id", "n_tokens", "row"],
    )
    assert encoded_df.columns == ["doc_id", "row", "n_tokens", "token_ids"]
    assert_same_rows(
        decode_ids(encoded_df, path),
        [(row[0], row[1] or "") for row in make_edge_case_rows()],
    )
    assert decode_ids(encode_texts(documents(spark, []), path), path).isEmpty()


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 10**6, 65])], "doc_id long, token_ids array<int>"
    )
    assert collect_rows(
        decode_ids(ids_df.coalesce(1), tokenizer_path(queries.BYTE_TOKENIZER))
    ) == [(1, ""), (2, "ab")]


def test_token_digests_match_library_on_sample(spark, datasets):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc in read_table_rows(datasets["sf0.01"], "documents"):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        contents = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    assert_same_rows(queries.token_digests(spark, datasets["sf0.01"]), expected)
