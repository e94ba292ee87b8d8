import random

import numpy as np
import pyarrow as pa
import pytest

from spokehouse.llm import queries
from spokehouse.llm.language import fit_languages, identify_languages
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def filters(spark):
    examples = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(40)
    ]
    mislabelled = (99, generate_text(99, 60, "east"), "south")
    return fit_languages(
        documents(spark, [*examples, mislabelled, *make_edge_case_rows()])
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    texts = [generate_text("new", 4, lang).upper() for lang in SYLLABLES]
    rows = collect_by_id(identify_languages(documents(spark, texts), filters))
    assert [(rows[n].lang_pred, rows[n].score > 0.9) for n in range(3)] == [
        (lang, True) for lang in SYLLABLES
    ]


def test_prediction_uses_full_text(spark, filters):
    text = f"{generate_text(1, 30_000, 'north')} {generate_text(2, 40_000, 'east')}"
    assert (
        identify_languages(documents(spark, [text]), filters).first().lang_pred
        == "east"
    )


def test_handles_edge_case_rows(spark, filters):
    result_df = identify_languages(
        documents(spark, [*make_edge_case_rows(), (1, "́ — ½"), (2, "漢字")]), filters
    )
    undetermined = [(doc_id, "und", False) for doc_id in (900, 901, 902, 903, None, 1)]
    identified = [(doc_id, "north", True) for doc_id in (904, 905, 905, None)] + [
        (905, "south", True)
    ]
    tie = (2, "north", False)
    assert_same_rows(
        result_df.selectExpr("doc_id", "lang_pred", "score > 0"),
        [*undetermined, *identified, tie],
    )


def test_scores_correct_for_false_positives_in_saturated_filter(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{n}": [chr(0x4E00 + 64 * n + i) for i in range(2)] for n in range(10)
    } | {"wide": "abcdefghij"}

    def sample_text(alphabet, num_words):
        return " ".join("".join(rng.choices(alphabet, k=6)) for _ in range(num_words))

    train_df = documents(
        spark,
        [
            (0, sample_text(alphabet, 2000), lang)
            for lang, alphabet in alphabets.items()
        ],
    )
    small_filters = fit_languages(train_df, slot_bits=13)
    wide_index = small_filters.languages.index("wide")
    assert small_filters.false_positive_rates[wide_index] > 0.5
    assert (
        small_filters.shares(pa.array([sample_text("klmnopqrstuvwxyz", 3000)]))[
            0, wide_index
        ]
        < 0.1
    )
    shares = small_filters.shares(
        pa.array(
            [sample_text(alphabets[lang], 200) for lang in small_filters.languages]
        )
    )
    assert shares.argmax(axis=1).tolist() == list(range(11))


def test_handles_empty_input_and_empty_training_set(spark, filters):
    assert identify_languages(documents(spark, []), filters).isEmpty()
    untrained = fit_languages(documents(spark, []))
    assert collect_rows(identify_languages(documents(spark, ["word"]), untrained)) == [
        (0, "und", 0)
    ]


def test_held_out_accuracy(spark, datasets):
    predictions = collect_by_id(queries.language_ids(spark, datasets["sf0.01"]))
    held_out = [
        doc
        for doc in read_table_rows(datasets["sf0.01"], "documents")
        if predictions[doc["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
