import math
from collections import Counter, defaultdict

import pytest
import regex

from spokehouse.llm.cross_entropy import DISCOUNT, score_cross_entropy
from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

TARGET_TEXTS = [generate_text(f"target{index}", 150) for index in range(10)] + [None]
ROWS = [
    (doc_id, generate_text(doc_id, 60, ("north", "south")[doc_id % 2]))
    for doc_id in range(40)
]


def reference_scores(rows, target_texts, order):
    def tokenize(text):
        return regex.findall(r"\p{L}+", (text or "").lower())

    vocab = {
        word
        for word, count in Counter(
            word for text in target_texts for word in tokenize(text)
        ).items()
        if count > 1
    }

    def ngrams(text):
        tokens = (
            ["|"] * (order - 1)
            + [word if word in vocab else "?" for word in tokenize(text)]
            + ["|"]
        )
        return [
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        ]

    def fit_model(texts):
        counts_by_context = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in ngrams(text)):
            for start in range(order):
                counts_by_context[ngram[start:-1]][ngram[-1]] += 1
        totals = {
            context: counts.total() for context, counts in counts_by_context.items()
        }

        def probability(ngram):
            backoff_prob = (
                probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(vocab) + 2)
            )
            if not (counts := counts_by_context[ngram[:-1]]):
                return backoff_prob
            return (
                max(counts[ngram[-1]] - DISCOUNT, 0)
                + DISCOUNT * len(counts) * backoff_prob
            ) / totals[ngram[:-1]]

        return lambda text: -sum(
            math.log2(probability(ngram)) for ngram in ngrams(text)
        ) / len(ngrams(text))

    target_loss = fit_model(target_texts)
    corpus_loss = fit_model([row[1] for row in rows])
    losses = [
        (row[0], len(ngrams(row[1])), target_loss(row[1]), corpus_loss(row[1]))
        for row in rows
    ]
    return [(*row, row[2] - row[3]) for row in losses]


@pytest.mark.parametrize(
    ("order", "broadcast_ngrams"), [(2, 1_000_000), (2, 0), (3, 500)]
)
def test_losses_match_reference_models(spark, order, broadcast_ngrams):
    rows = ROWS + make_edge_case_rows()
    docs_df = documents(spark, rows)
    target_df = documents(spark, TARGET_TEXTS)
    scores_df = score_cross_entropy(
        docs_df, target_df, order, broadcast_ngrams=broadcast_ngrams
    )
    assert_same_rows(scores_df, reference_scores(rows, TARGET_TEXTS, order))


def test_target_text_scores_lowest(spark):
    docs_df = documents(spark, [*ROWS, make_edge_case_rows()[4], (99, TARGET_TEXTS[0])])
    scores = collect_by_id(score_cross_entropy(docs_df, documents(spark, TARGET_TEXTS)))
    assert min(scores, key=lambda doc_id: scores[doc_id].score) == 99


def test_empty_tables(spark):
    assert score_cross_entropy(documents(spark, []), documents(spark, [])).isEmpty()
    assert_same_rows(
        score_cross_entropy(documents(spark, ROWS), documents(spark, [])),
        reference_scores(ROWS, [], 3),
    )
