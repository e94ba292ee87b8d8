import hashlib
import os
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokehouse.llm import queries
from spokehouse.llm.repeats import (
    Anchoring,
    SortSizes,
    _get_anchor_context,
    _plan_ranges,
    _select_text_bytes,
    remove_repeats,
)
from spokehouse.llm.suffix_runs import (
    adjacent_lcps,
    front_code,
    front_decode,
    merge_runs,
)
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_rows, read_table_rows


def generate_texts_with_repeats(seed, count, width):
    """Generate texts mixing random words with shared passage excerpts both shorter and longer than `width`."""
    rng = random.Random(seed)
    passages = [
        generate_text(i, width, lang) for i, lang in enumerate(["north", "south"] * 2)
    ]

    def generate_fragment():
        start = rng.randrange(2 * width)
        excerpt = rng.choice(passages)[
            start : start + rng.randint(width // 2, 3 * width // 2)
        ]
        return rng.choice(
            [excerpt, generate_text(rng.random(), rng.randint(0, width // 4))]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(1, 5)))
        for _ in range(count)
    ]
    exact_width_text = generate_text("exact", width)[:width]
    return [
        *texts,
        "x" * width,
        "y" * (width + 1),
        "\0" * 3 * width,
        "ab" * width,
        exact_width_text,
        f"<{exact_width_text}>",
        exact_width_text[1:],
    ]


@given(
    st.lists(
        st.lists(st.text("\0a", max_size=24).map(str.encode), max_size=8).map(sorted),
        max_size=6,
    )
)
def test_loser_tree_merge_sorts_and_maintains_lcps(runs):
    def build_entries(strings):
        return [
            (len(os.path.commonprefix(pair)), pair[1], pair[1][::-1])
            for pair in zip([b"", *strings], strings)
        ]

    merged = merge_runs(front_decode(front_code(build_entries(run))) for run in runs)
    assert list(merged) == build_entries(
        sorted(string for run in runs for string in run)
    )
    assert all(
        adjacent_lcps(run).tolist() == [lcp for lcp, _, _ in build_entries(run)]
        for run in runs
    )


@pytest.mark.parametrize(
    ("width", "sizes"),
    [
        (400, SortSizes()),
        (400, SortSizes(40, 4)),
        (60, SortSizes(100, 8, 4)),
        (12, SortSizes(500, 200)),
    ],
)
def test_removed_spans_match_brute_force(spark, width, sizes):
    rows = [
        *enumerate(generate_texts_with_repeats(width, 60, width)),
        *(make_edge_case_rows() if sizes == SortSizes() else []),
    ]
    result_df = remove_repeats(
        documents(spark, rows), width, sizes=sizes, keep=["doc_id", "spans", "kept"]
    )
    expected = [
        (row[0], *reference)
        for row, reference in zip(
            rows, remove_repeated_spans([row[1] for row in rows], width)
        )
    ]
    assert_same_rows(
        [
            (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
            for row in result_df.collect()
        ],
        expected,
    )


def test_passage_shared_by_all_documents_does_not_skew_ranges(spark):
    texts = [
        f"{generate_text(seed, 70)} {generate_text('hot', 90)} {generate_text(-seed, 70)}"
        for seed in range(1, 200)
    ]
    planned_anchoring, _ = _plan_ranges(
        _select_text_bytes(documents(spark, texts)), 400, 32
    )

    def get_max_contexts_per_core(anchoring):
        contexts = {
            _get_anchor_context(anchor)
            for text in texts
            for anchor in anchoring.anchors(text.encode(), b"")
        }
        return max(Counter(anchoring.core(suffix) for suffix, _ in contexts).values())

    assert get_max_contexts_per_core(Anchoring(400)) > 100
    assert get_max_contexts_per_core(planned_anchoring) <= 32


def test_text_output_drops_partial_utf8_characters(spark):
    shared_text = generate_text(1, 100)
    result_df = remove_repeats(
        documents(spark, [f"1{shared_text}é!", f"2{shared_text}è?"]), as_text=True
    )
    assert sorted(collect_rows(result_df.select("kept", "n_removed"))) == [
        ("1!", len(shared_text) + 1),
        ("2?", len(shared_text) + 1),
    ]


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_dataset(spark, datasets):
    docs = read_table_rows(datasets["odd"], "documents")
    expected = []
    for doc, (spans, retained_bytes) in zip(
        docs, remove_repeated_spans([doc["text"] for doc in docs], 400)
    ):
        size = len((doc["text"] or "").encode())
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, datasets["odd"]), expected)
