import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokehouse.llm import queries
from spokehouse.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import read_table_rows

# Synthetic toxic terms used as test data.
INSULTS = ["grumkin", "blorf", "snarp"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        tokens = words(rng, 80)
        for _ in range(3 * (doc_id % 8 == 0)):
            tokens.insert(rng.randrange(80), rng.choice(INSULTS))
        texts.append(" ".join(tokens))
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
    ]
    return fit_toxicity(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


@given(st.lists(st.integers(-5, 5), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = np.cumsum([0, *scores])
    positive_indices = np.flatnonzero(np.array(scores) > 0)
    segments = maximal_segments(
        prefix_sums[positive_indices], prefix_sums[positive_indices + 1]
    )
    assert [
        (positive_indices[first], positive_indices[last] + 1)
        for first, last in segments
    ] == brute_force.maximal_segments(scores)


def test_detects_all_toxic_passages_in_long_text(spark, model):
    text = f"{generate_text(1, 3000)} Grumkin, an BLORF! {generate_text(2, 9000)} snarp “snarp”"
    row = score_toxicity(documents(spark, [text]), model).first()
    assert row.score > 0.5
    assert [
        (passage.first_word, passage.n_words, passage.words) for passage in row.passages
    ] == [
        (3000, 3, "grumkin an blorf"),
        (12003, 2, "snarp snarp"),
    ]
    assert all(0 < passage.e_value < 1 for passage in row.passages)


def test_e_value_scales_with_text_length(spark, model):
    rows = collect_by_id(
        score_toxicity(
            documents(spark, [f"{generate_text(3, n)} blorf snarp" for n in (98, 998)]),
            model,
        )
    )
    assert rows[1].passages[0].e_value == pytest.approx(
        10 * rows[0].passages[0].e_value
    )


def test_edge_case_rows_score_as_non_toxic(spark, model):
    result_df = score_toxicity(
        documents(spark, make_edge_case_rows()),
        model,
        keep=["doc_id", "score", "row", "a.b"],
    )
    assert result_df.columns == ["doc_id", "row", "a.b", "score", "passages"]
    assert [(0 < row.score < 0.5, row.passages) for row in result_df.collect()] == [
        (True, [])
    ] * len(make_edge_case_rows())


def test_untrained_model_predicts_non_toxic(spark):
    untrained = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(documents(spark, INSULTS), untrained)
        .where("score < 0.5")
        .count()
        == 3
    )
    assert score_toxicity(documents(spark, []), untrained).isEmpty()


def test_held_out_accuracy(spark, datasets):
    scores = collect_by_id(queries.toxicity_scores(spark, datasets["sf0.1"]))
    held_out = [
        label
        for label in read_table_rows(datasets["sf0.1"], "labels")
        if scores[label["doc_id"]].held_out
    ]
    for toxic, min_recall in ((1, 0.85), (0, 0.98)):
        assert (
            np.mean(
                [
                    scores[label["doc_id"]].predicted == toxic
                    for label in held_out
                    if label["toxic"] == toxic
                ]
            )
            >= min_recall
        )
