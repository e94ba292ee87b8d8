import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from spokehouse.llm import jaccard, queries
from spokehouse.llm.arrays import lengths_to_offsets
from spokehouse.llm.divide_skip import ShardIndex, merge_skip
from spokehouse.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.brute_force import jaccard_groups, shingles
from tests.llm.support import documents, make_edge_case_rows, generate_text, words
from tests.support import assert_same_rows, read_table_rows

STRICT_SIMILARITY = SimilarityConfig(3, Fraction(9, 10))


def generate_near_duplicate_texts(seed, count):
    """Generate texts by applying small edits to earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [words(rng, length) for length in (1, 2, 4, 9, 12, 22, 40, 70, 120, 200)]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
        texts.append(text)
    return [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(text))
        for doc_id, text in enumerate(texts)
    ]


@given(
    st.lists(st.sets(st.integers(0, 15)), max_size=7),
    st.integers(1, 4),
    st.sets(st.integers(0, 15)),
)
@example([{0, 1, 2}, {1}], 1, {0, 2})
def test_merge_skip_counts_occurrences(posting_lists, min_count, candidates):
    postings = [doc_id for doc_ids in posting_lists for doc_id in sorted(doc_ids)]
    ranges = list(
        pairwise(
            lengths_to_offsets([len(doc_ids) for doc_ids in posting_lists]).tolist()
        )
    )
    expected = sorted(
        (doc_id, count)
        for doc_id, count in Counter(postings).items()
        if count >= min_count and doc_id in candidates
    )
    assert list(merge_skip(postings, ranges, min_count, sorted(candidates))) == expected


@pytest.mark.parametrize(
    "similarity",
    [
        STRICT_SIMILARITY,
        SimilarityConfig(),
        SimilarityConfig(1, Fraction(3, 5)),
        SimilarityConfig(2, Fraction(1)),
    ],
)
def test_similar_texts_meet_signature_overlap_and_shard_index_groups_them(similarity):
    rows = [row for row in generate_near_duplicate_texts(1, 250) if row[1]]
    hashes, offsets = similarity.shingles(pa.array([text for _, text in rows]))
    signatures, signature_counts = similarity.signatures(hashes, offsets)
    signature_sets = [
        set(signatures[start:end])
        for start, end in pairwise(lengths_to_offsets(signature_counts))
    ]
    shingle_sets = [shingles(text, similarity.words) for _, text in rows]
    min_overlap = similarity.signatures_needed(np.diff(offsets))
    index = ShardIndex(hashes, offsets, similarity.threshold)
    for a in range(len(rows)):
        index.link(a)
        for b in range(a):
            if len(shingle_sets[a] & shingle_sets[b]) >= similarity.threshold * len(
                shingle_sets[a] | shingle_sets[b]
            ):
                assert len(signature_sets[a] & signature_sets[b]) >= max(
                    min_overlap[a], min_overlap[b]
                )
    expected = jaccard_groups(rows, similarity.words, similarity.threshold)
    assert [rows[root][0] for root in index.groups] == [row[2] for row in expected]


@pytest.mark.parametrize(
    ("similarity", "shard_shingles"),
    [(STRICT_SIMILARITY, 1500), (SimilarityConfig(), 1 << 20)],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, shard_shingles):
    monkeypatch.setattr(jaccard, "BROADCAST_SHINGLES", shard_shingles // 10)
    monkeypatch.setattr(jaccard, "_POSTINGS_AT_A_TIME", shard_shingles)
    rows = [
        *generate_near_duplicate_texts(2, 400),
        *make_edge_case_rows(),
        (950, "ONE two"),
        (951, "one\x0btwo"),
        (952, "É a"),
        (953, "é a"),
    ]
    result_df = near_duplicate_groups(
        documents(spark, rows), similarity, shard_shingles
    )
    assert_same_rows(
        result_df, jaccard_groups(rows, similarity.words, similarity.threshold)
    )


def test_cluster_outliers_have_bounded_shard_fanout(spark, monkeypatch):
    rng = random.Random(3)
    base_words = generate_text("crowd", 150).split()
    rows = []
    for doc_id in range(400):
        edit_positions = set(rng.sample(range(150), doc_id % 12))
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{word}{doc_id}" if pos in edit_positions else word
                    for pos, word in enumerate(base_words)
                ),
            )
        )
    visit_counts = []
    original_visits = jaccard._visits
    monkeypatch.setattr(
        jaccard,
        "_visits",
        lambda df: visit_counts.append(original_visits(df).count())
        or original_visits(df),
    )
    result_df = near_duplicate_groups(documents(spark, rows), shard_shingles=16_000)
    assert_same_rows(result_df, jaccard_groups(rows, 5, Fraction(4, 5)))
    assert 0 < visit_counts[0] < 2 * len(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base_text = generate_text("hot", 100)
    near_duplicates = [(2000 - i, f"{base_text} {i % 700}") for i in range(1000)] + [
        (None, base_text),
        (1001, base_text),
    ]
    docs_df = documents(spark, [*near_duplicates, *make_edge_case_rows()])
    deduplicated_df = drop_near_duplicates(docs_df, shard_shingles=30_000)
    assert deduplicated_df.columns == docs_df.columns
    expected = [1001, 900, 901, 902, 903, 904, 905, 905, None, None]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_dataset(spark, datasets):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_rows(datasets["odd"], "documents")
    ]
    result_df = queries.near_duplicate_documents(spark, datasets["odd"])
    assert_same_rows(result_df, jaccard_groups(rows, 3, STRICT_SIMILARITY.threshold))
