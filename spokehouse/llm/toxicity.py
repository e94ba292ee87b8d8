"""Detect toxic passages as maximal-scoring segments of word log-odds.

A few slurs make a long document toxic, but averaging over all its words would dilute them, so scoring is local:

1. Score each word by its toxic-versus-clean log-odds, smoothed with a Dirichlet prior (Monroe et al., 2008).
   Its stem is also scored, to cover rare or unseen forms, and the higher score is used. Uninformative words
   get a small penalty, so the cumulative score decreases over ordinary text.
2. Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).
3. Compute each segment's E-value (Karlin and Altschul, 1993): the expected number of segments scoring as high in a
   clean text of the same length. Passages with an E-value below 1 are significant and count towards the evidence.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    sliding_uint_view,
    build_list_array,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    get_run_offsets,
    spans,
    iter_partial_counts,
)
from spokehouse.llm.frames import (
    Batches,
    Columns,
    BroadcastModel,
    annotate,
    join_document_lookup,
    pack_passthrough_columns,
    map_batches,
    slice_text_batches,
    unpacked,
    sanitize_text,
)
from spokehouse.llm.jaccard import SimilarityConfig
from spokehouse.llm.words import (
    NormalizedTexts,
    Words,
    normalize_to_letters,
    split_words,
)
from spokehouse.scratch import Scratch, materialize, materialize_with_metrics

# Calibration uses out-of-fold scores: each example is scored by a lexicon trained on the other folds.
NUM_FOLDS = 4
# The low bits of a word's hash are reserved for the (fold, label) cell it is counted in.
_NUM_CELLS = 2 * NUM_FOLDS

# The minimum log-odds and minimum log-likelihood ratio against chance for a word to enter the lexicon.
MIN_LOG_ODDS, MIN_SURPRISE = 1.0, 6.0
# The penalty for any other word, which controls how far apart the toxic words in one passage can be.
GAP_COST = 0.25
STEM_BYTES = 6

# Bottom-k sketch size. Examples that share one of their k smallest shingle hashes are treated as near-duplicates.
_SKETCH_SIZE = 4
_SEGMENTS_SCHEMA = """n_words long, variety double,
               segments array<struct<first_word: long, n_words: long, log_odds: double, words: string>>"""


class Lexicon(NamedTuple):
    """The log-odds of words and stems that indicate toxicity, indexed by hash."""

    words: pd.Index
    log_odds: np.ndarray


@dataclass(frozen=True)
class Tail:
    """Null model: a clean text of n words is expected to have `rate * n * exp(-decay * s)` segments scoring at least s."""

    rate: float
    decay: float

    def surprise(self, segment: Column) -> Column:
        """Return the negative log E-value of a segment in a text of `n_words` words."""
        return self.decay * segment["log_odds"] - F.log(self.rate * F.col("n_words"))

    def significant(self) -> Column:
        return F.filter("segments", lambda segment: self.surprise(segment) > 0)

    def evidence(self) -> Column:
        """Return log1p of the significant segments' total surprise, scaled by `variety` to discount repeated words."""
        total = F.aggregate(
            self.significant(),
            F.lit(0.0),
            lambda acc, segment: acc + self.surprise(segment),
        )
        return F.log1p(total * F.col("variety"))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its tail distribution on clean text, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    tail: Tail
    intercept: float
    slope: float


def maximal_segments(
    cumsum_before: Sequence[float], cumsum_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal-scoring segment, in linear time.

    The arguments are the cumulative sums before and after each positive score. If two nested segments have
    the same score, the shorter one is returned.
    """
    segments: list[tuple[int, int, int]] = []
    for last in range(len(cumsum_before)):
        first, predecessor = last, len(segments) - 1
        while True:
            # Each segment links to the nearest earlier one with a lower starting sum, which avoids rescanning.
            while (
                predecessor >= 0
                and cumsum_before[segments[predecessor][0]] >= cumsum_before[first]
            ):
                predecessor = segments[predecessor][2]
            if (
                predecessor < 0
                or cumsum_after[segments[predecessor][1]] >= cumsum_after[last]
            ):
                break
            first, _, next_predecessor = segments[predecessor]
            del segments[predecessor:]
            predecessor = next_predecessor
        segments.append((first, last, predecessor))
    return [(first, last) for first, last, _ in segments]


def _word_ids(normalized: NormalizedTexts, words: Words) -> np.ndarray:
    """Return a two-row array of word ids and stem ids."""
    stem_bits = 8 * np.minimum(words.ends - words.starts, STEM_BYTES).view(np.uint64)
    stems = mix64(
        sliding_uint_view(normalized.chars, 8)[words.starts] << (64 - stem_bits)
    )
    return np.stack([words.hashes, stems]).view(np.int64) // _NUM_CELLS


def _find_segments(
    texts: pa.Array, lexicon_indices: np.ndarray, lexicons: Sequence[Lexicon]
) -> Columns:
    normalized = normalize_to_letters(texts)
    words = split_words(normalized)
    ids = _word_ids(normalized, words)
    text_indices = get_parent_indices(words.offsets)
    scores = np.empty(len(text_indices))
    for i, lexicon in enumerate(lexicons):
        uses_lexicon, log_odds = lexicon_indices[text_indices] == i, np.append(
            lexicon.log_odds, -GAP_COST
        )
        scores[uses_lexicon] = np.maximum(
            *(
                log_odds[lexicon.words.get_indexer(id_row[uses_lexicon])]
                for id_row in ids
            )
        )

    hits = np.flatnonzero(scores > 0)
    segments = []
    counts = np.zeros(len(texts), int)
    distinct_ratios = np.ones(len(texts))
    for start, end in pairwise(get_run_offsets(text_indices[hits])):
        text_hits = hits[start:end]
        text_index = text_indices[hits[start]]
        cumsum_after = np.cumsum(scores[text_hits[0] : text_hits[-1] + 1])[
            text_hits - text_hits[0]
        ]
        cumsum_before, distinct_ratios[text_index] = cumsum_after - scores[
            text_hits
        ], len(set(ids[0, text_hits].tolist())) / len(text_hits)
        for first, last in maximal_segments(
            cumsum_before.tolist(), cumsum_after.tolist()
        ):
            passage = (
                normalized.chars[
                    words.starts[text_hits[first]] : words.ends[text_hits[last]]
                ]
                .tobytes()
                .split()
            )
            position = text_hits[first] - words.offsets[text_index]
            segments.append(
                (
                    position,
                    len(passage),
                    cumsum_after[last] - cumsum_before[first],
                    b" ".join(passage),
                )
            )
            counts[text_index] += 1
    fields = {
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "log_odds": pa.float64(),
        "words": pa.string(),
    }
    return (
        np.diff(words.offsets),
        distinct_ratios,
        build_list_array(
            pa.array(segments, pa.struct(fields)), lengths_to_offsets(counts)
        ),
    )


def _annotate_segments(df: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Given `row`, `text` and a lexicon index, return the fields of `row` and the `_SEGMENTS_SCHEMA` columns."""
    broadcast_lexicons = BroadcastModel(df.sparkSession, lambda: lexicons)
    return annotate(
        df,
        lambda texts, indices: _find_segments(
            texts, indices.to_numpy(), broadcast_lexicons.get()
        ),
        _SEGMENTS_SCHEMA,
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a bounded sample with `text` and `toxic`, dropping near-duplicates as they are not independent evidence."""
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean").cast("int")).alias("toxic")
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1)))
    sampled_labels = (
        doc_labels.where(sample_key < max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    examples = join_document_lookup(
        docs.select("doc_id", "text"), sampled_labels, "doc_id", "inner"
    ).select("toxic", sanitize_text())
    examples = materialize(
        examples.distinct().withColumn("example", F.xxhash64("text", "toxic"))
    )

    def compute_sketches(texts: pa.Array) -> Columns:
        hashes, offsets = SimilarityConfig().shingles(texts)
        sizes = np.minimum(np.diff(offsets), _SKETCH_SIZE)
        return [
            build_list_array(
                hashes[spans(offsets[:-1], sizes)].view(np.int64),
                lengths_to_offsets(sizes),
            )
        ]

    sketches = annotate(
        examples.select(pack_passthrough_columns(["example", "toxic"]), "text"),
        compute_sketches,
        "lowest array<long>",
    )
    buckets = sketches.withColumn("low", F.explode("lowest"))
    buckets = materialize(
        buckets.select("example", F.xxhash64("low", "toxic").alias("mark"))
    )
    representatives = (
        buckets.groupBy("mark")
        .agg(F.min("example").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = (
        join_document_lookup(buckets, representatives, "mark")
        .where("example > first")
        .select("example")
        .distinct()
    )
    return join_document_lookup(examples, duplicates, "example", "anti")


def _iter_cell_keys(batches: Batches) -> Iterator[np.ndarray]:
    """Yield keys that combine each example's (fold, label) cell with its distinct words and their stems."""
    for batch in slice_text_batches(batches):
        normalized = normalize_to_letters(batch["text"])
        words = split_words(normalized)
        ids = _word_ids(normalized, words)
        text_indices = get_parent_indices(words.offsets)
        is_first = ~pd.Index(words.hashes + text_indices.view(np.uint64)).duplicated()
        yield (
            ids[:, is_first] * _NUM_CELLS
            + batch["cell"].to_numpy()[text_indices[is_first]]
        ).ravel()


def _build_lexicon(
    words: np.ndarray, counts: np.ndarray, totals: np.ndarray, prior: float
) -> Lexicon:
    """Score words from their (clean, toxic) counts. `prior` is a pseudocount, split in proportion to the class totals."""
    class_proportions = (totals + 1) / (totals + 1).sum()
    log_lift = np.log((counts + prior * class_proportions) / class_proportions)
    log_odds = log_lift[:, 1] - log_lift[:, 0]
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_proportions
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=1
    )
    is_selected = (log_odds >= MIN_LOG_ODDS) & (log_likelihood_ratio >= MIN_SURPRISE)
    return Lexicon(pd.Index(words[is_selected]), log_odds[is_selected])


def _learn_lexicons(
    examples: DataFrame, prior: float, max_words: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Return a lexicon trained on all examples and, for each fold, one trained on the other folds."""
    cells = examples.select("text", (2 * F.col("fold") + F.col("toxic")).alias("cell"))
    partial_counts = map_batches(
        cells,
        lambda batches: iter_partial_counts(_iter_cell_keys(batches)),
        "key long, n long",
    )
    cell = F.pmod("key", F.lit(_NUM_CELLS))
    count_columns = [f"n{i}" for i in range(_NUM_CELLS)]
    cell_sums = (
        F.sum(F.when(cell == i, F.col("n")).otherwise(0)).alias(name)
        for i, name in enumerate(count_columns)
    )
    word_counts = partial_counts.groupBy(
        F.shiftright("key", _NUM_CELLS.bit_length() - 1).alias("word")
    ).agg(*cell_sums)
    word_counts, metrics = materialize_with_metrics(
        word_counts, **{name: F.sum(name) for name in count_columns}
    )

    totals = np.array([metrics[name] or 0 for name in count_columns]).reshape(
        NUM_FOLDS, 2
    )
    clean_freq, toxic_freq = (
        sum(map(F.col, count_columns[label::2])) / int(totals[:, label].sum() + 1)
        for label in (0, 1)
    )
    top_words = (
        word_counts.where(toxic_freq > 2 * clean_freq)
        .orderBy((toxic_freq - clean_freq).desc(), "word")
        .limit(max_words)
        .toArrow()
    )
    words = top_words["word"].to_numpy()
    counts = np.stack(
        [top_words[name].to_numpy() for name in count_columns], axis=1
    ).reshape(-1, NUM_FOLDS, 2)
    all_counts = counts.sum(axis=1)
    all_totals = totals.sum(axis=0)
    fold_lexicons = [
        _build_lexicon(
            words, all_counts - counts[:, fold], all_totals - totals[fold], prior
        )
        for fold in range(NUM_FOLDS)
    ]
    return _build_lexicon(words, all_counts, all_totals, prior), fold_lexicons


def _fit_logistic_regression(
    evidence: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the intercept and slope by Newton's method. A weak prior keeps them finite and defaults to predicting clean."""
    features = np.stack([np.ones_like(evidence), evidence], axis=1)
    prior = np.array([-1.0, 0.0])
    l2_penalty = 0.02
    coefficients = prior
    for _ in range(200):
        probabilities = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        gradient = features.T @ (weights * (labels - probabilities)) - l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients + step / max(1.0, np.abs(step).max())
    return coefficients


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_words: int = 100_000,
    prior: float = 10.0,
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

    At most `max_examples` labels are used, sampled by a hash of the id. Duplicate rows and near-duplicates count
    once. The lexicon holds at most `max_words` words and stems. `prior` is the weight of the Dirichlet prior, as a
    pseudocount per word. Label rows containing nulls are ignored, and a document with conflicting labels is toxic.
    With no training examples, every text scores as clean.
    """
    with Scratch(docs.sparkSession):
        examples = _sample_training_examples(docs, labels, max_examples).withColumn(
            "fold", F.pmod("example", F.lit(NUM_FOLDS))
        )
        lexicon, fold_lexicons = _learn_lexicons(examples, prior, max_words)

        scored_examples = _annotate_segments(
            examples.select(pack_passthrough_columns(["toxic"]), "text", "fold"),
            fold_lexicons,
        )
        is_clean = 1 - F.col("toxic")
        scored_examples, clean_metrics = materialize_with_metrics(
            scored_examples,
            words=F.sum(is_clean * F.col("n_words")),
            segments=F.sum(is_clean * F.size("segments")),
            score=F.sum(
                is_clean
                * F.aggregate("segments.log_odds", F.lit(0.0), lambda acc, x: acc + x)
            ),
        )
        # Smooth with one pseudo-segment in 10,000 words, so the tail is defined even if the clean examples have no segments.
        n_segments = (clean_metrics["segments"] or 0) + 1
        decay = n_segments / (
            (clean_metrics["score"] or 0) - (n_segments - 1) * MIN_LOG_ODDS + 1
        )
        tail = Tail(
            n_segments
            / ((clean_metrics["words"] or 0) + 10_000)
            * math.exp(decay * MIN_LOG_ODDS),
            decay,
        )
        histogram = (
            scored_examples.groupBy(F.round(tail.evidence(), 2), "toxic")
            .count()
            .toArrow()
        )
    intercept, slope = _fit_logistic_regression(
        *(column.to_numpy() for column in histogram.columns)
    )
    return ToxicityModel(lexicon, tail, float(intercept), float(slope))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's `score` (the probability that it is toxic) and all its significant `passages`.

    Each passage has a zero-based `first_word`, `n_words`, `log_odds`, lowercased `words` and `e_value`, the
    number of such passages expected by chance. Null or empty text has no passages and gets the lowest score.
    """

    def with_e_value(segment: Column) -> Column:
        return segment.withField("e_value", F.exp(-model.tail.surprise(segment)))

    input_df = docs.select(
        F.struct(pack_passthrough_columns(keep)).alias("row"),
        sanitize_text(),
        F.lit(0).alias("lexicon"),
    )
    score = 1 / (1 + F.exp(-model.intercept - model.slope * model.tail.evidence()))
    passages = F.transform(model.tail.significant(), with_e_value)
    return unpacked(
        _annotate_segments(input_df, [model.lexicon]).select(
            "row", score.alias("score"), passages.alias("passages")
        )
    )
