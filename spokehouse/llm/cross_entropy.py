"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on a sample of the target domain and another on the full corpus. Both use the same
vocabulary, order and smoothing (interpolated absolute discounting). A text's inherent difficulty therefore cancels
out, and the loss difference indicates which corpus it is closer to.

N-grams are not pruned. Losses for the most frequent n-grams are broadcast, and the rest are looked up with a join.
Each n-gram is packed into one integer, using its word ids as digits and the vocabulary size as the base.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    get_parent_indices,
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
    collect_most_frequent,
    map_batches,
    text_key,
    slice_text_batches,
    unpacked,
    sanitize_text,
)
from spokehouse.llm.words import normalize_to_letters, split_words
from spokehouse.scratch import Scratch, materialize

DISCOUNT = 0.75
MODELS = ("target", "background")

# Id 0 marks the start and end of a text, and id 1 represents all out-of-vocabulary words.
_NUM_RESERVED_IDS = 2


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes and n-gram order shared by both models."""

    words: pd.Index
    order: int

    @property
    def size(self) -> int:
        return len(self.words) + _NUM_RESERVED_IDS

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed n-grams ending at each word and end-of-text marker, along with per-text offsets."""
        words = split_words(normalize_to_letters(texts))
        lengths = np.diff(words.offsets)
        context_length = self.order - 1
        padded_offsets = lengths_to_offsets(lengths + self.order)
        tokens = np.zeros(padded_offsets[-1], np.int64)
        tokens[spans(padded_offsets[:-1] + context_length, lengths)] = (
            self.words.get_indexer(words.hashes.view(np.int64)) + _NUM_RESERVED_IDS
        )
        ngram_starts = spans(padded_offsets[:-1], lengths + 1)
        ngrams = tokens[ngram_starts]
        for position in range(1, self.order):
            ngrams = ngrams * self.size + tokens[ngram_starts + position]
        return ngrams, lengths_to_offsets(lengths + 1)


def _build_vocabulary(
    target: DataFrame, order: int, min_count: int, max_words: int
) -> Vocabulary:
    def iter_word_hashes(batches: Batches) -> Iterator[np.ndarray]:
        return (
            split_words(normalize_to_letters(batch["text"])).hashes.view(np.int64)
            for batch in slice_text_batches(batches)
        )

    partial_counts = map_batches(
        target.select(sanitize_text()),
        lambda batches: iter_partial_counts(iter_word_hashes(batches)),
        "word long, n long",
    )
    frequent_words = (
        partial_counts.groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )
    vocabulary = Vocabulary(
        pd.Index(
            np.sort(
                collect_most_frequent(materialize(frequent_words), max_words)["word"]
            )
        ),
        order,
    )
    if order < 1 or vocabulary.size**order >= 1 << 63:
        raise ValueError(
            f"N-grams of order {order} over {vocabulary.size} words do not fit into 63 bits."
        )
    return vocabulary


def _count_ngrams(
    corpora: Sequence[DataFrame], vocabulary_broadcast: BroadcastModel[Vocabulary]
) -> DataFrame:
    """Count n-grams in both corpora, returning one row per `gram` with a count column for each of `MODELS`."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        return iter_partial_counts(
            vocabulary_broadcast.get().ngrams(batch["text"])[0]
            for batch in slice_text_batches(batches)
        )

    target_counts, background_counts = (
        map_batches(
            corpus.select(sanitize_text()), count_partition, f"gram long, {model} long"
        )
        for corpus, model in zip(corpora, MODELS)
    )
    partial_counts = target_counts.unionByName(
        background_counts, allowMissingColumns=True
    )
    return materialize(
        partial_counts.groupBy("gram").agg(
            *(F.zeroifnull(F.sum(model)).alias(model) for model in MODELS)
        )
    )


def _compute_ngram_probabilities(
    counts: DataFrame, vocab_size: int, order: int
) -> DataFrame:
    """Return each `gram` with its counts and `p_<model>`, the smoothed probability of its last word given its context.

    These joins have no hot keys: each join key has at most one row per vocabulary word.
    """
    if order == 1:
        ngrams = counts.withColumns(
            {f"p_{model}": F.lit(1 / vocab_size) for model in MODELS}
        )
    else:
        ngrams = counts.withColumn("shorter", F.col("gram") % vocab_size ** (order - 1))
        lower_order_counts = ngrams.groupBy(F.col("shorter").alias("gram")).agg(
            *(F.sum(model).alias(model) for model in MODELS)
        )
        lower_order_probs = materialize(
            _compute_ngram_probabilities(
                materialize(lower_order_counts), vocab_size, order - 1
            ).drop(*MODELS)
        )
        ngrams = ngrams.join(
            lower_order_probs.withColumnRenamed("gram", "shorter"), "shorter"
        )

    context = F.expr(f"gram div {vocab_size}").alias("context")
    context_stats = counts.groupBy(context).agg(
        *(F.sum(model).alias(f"total_{model}") for model in MODELS),
        *(F.count_if(F.col(model) > 0).alias(f"types_{model}") for model in MODELS),
    )
    smoothed_probs = []
    for model in MODELS:
        discounted_count = F.greatest(F.col(model) - DISCOUNT, F.lit(0.0))
        backoff_mass = DISCOUNT * F.col(f"types_{model}") * F.col(f"p_{model}")
        smoothed_probs.append(
            F.coalesce(
                F.try_divide(discounted_count + backoff_mass, f"total_{model}"),
                f"p_{model}",
            ).alias(f"p_{model}")
        )
    return (
        ngrams.select("*", context)
        .join(materialize(context_stats), "context")
        .select("gram", *MODELS, *smoothed_probs)
    )


def _sum_common_ngram_losses(
    df: DataFrame,
    common_losses: pa.Table,
    vocabulary_broadcast: BroadcastModel[Vocabulary],
) -> DataFrame:
    """Compute `n_tokens`, each model's total loss on common n-grams, and the `rare` n-grams per `row` and `text_key`."""
    keys, *losses = (common_losses[name].to_numpy() for name in ("gram", *MODELS))
    lookup_broadcast = BroadcastModel(df.sparkSession, lambda: (pd.Index(keys), losses))

    def sum_losses(texts: pa.Array) -> Columns:
        (index, losses_by_model), (ngrams, offsets) = (
            lookup_broadcast.get(),
            vocabulary_broadcast.get().ngrams(texts),
        )
        positions = index.get_indexer(ngrams)
        is_rare = positions < 0
        text_indices = get_parent_indices(offsets)[~is_rare]
        common_positions = positions[~is_rare]
        totals = (
            np.bincount(text_indices, loss[common_positions], len(texts))
            for loss in losses_by_model
        )
        return (
            np.diff(offsets),
            *totals,
            build_list_array(ngrams[is_rare], lengths_to_offsets(is_rare)[offsets]),
        )

    keyed_df = df.select(F.struct("row", text_key("text")).alias("row"), "text")
    return annotate(
        keyed_df,
        sum_losses,
        "n_tokens long, target double, background double, rare array<long>",
    )


def _add_rare_ngram_losses(partial_totals: DataFrame, losses: DataFrame) -> DataFrame:
    """Add rare n-gram losses to the totals from `_sum_common_ngram_losses`. The join keys are all rare, so none is hot."""
    rare_losses = partial_totals.select(
        "text_key", F.explode("rare").alias("gram")
    ).join(losses, "gram")
    mean_losses = rare_losses.groupBy("text_key").agg(
        *(F.avg(model).alias(f"rare_{model}") for model in MODELS)
    )
    total_exprs = (
        f"{model} + size(rare) * nvl(rare_{model}, 0) AS {model}" for model in MODELS
    )
    return join_document_lookup(partial_totals, mean_losses, "text_key").selectExpr(
        "row", "n_tokens", *total_exprs
    )


def score_cross_entropy(
    docs: DataFrame,
    target: DataFrame,
    order: int = 3,
    min_count: int = 2,
    max_words: int = 2_000_000,
    broadcast_ngrams: int = 500_000,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each document by the cross-entropy difference between a model of `target.text` and a model of all `docs`.

    Returns `n_tokens`, the mean `target_loss` and `background_loss` in bits per token, and their difference as
    `score`. Lower scores are closer to the target. End-of-text counts as a token, so null or empty text has one token.

    The vocabulary is the `max_words` most frequent target words that occur at least `min_count` times; all other
    words map to a single unknown token. An empty target gives a uniform target model. `broadcast_ngrams` limits
    how many losses are broadcast and does not affect the result.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        vocabulary = _build_vocabulary(target, order, min_count, max_words)
        vocabulary_broadcast = BroadcastModel(spark, lambda: vocabulary)
        probabilities = _compute_ngram_probabilities(
            _count_ngrams([target, docs], vocabulary_broadcast), vocabulary.size, order
        )
        loss_exprs = ((-F.log2(f"p_{model}")).alias(model) for model in MODELS)
        losses = materialize(
            probabilities.select("gram", F.col("background").alias("n"), *loss_exprs)
        )
        partial_totals = _sum_common_ngram_losses(
            docs.select(pack_passthrough_columns(keep), sanitize_text()),
            collect_most_frequent(losses, broadcast_ngrams),
            vocabulary_broadcast,
        )
        totals = scratch.keep(
            _add_rare_ngram_losses(materialize(partial_totals), losses)
        )
    mean_exprs = (f"{model} / n_tokens AS {model}_loss" for model in MODELS)
    return unpacked(
        totals.selectExpr(
            "row", "n_tokens", *mean_exprs, "(target - background) / n_tokens AS score"
        )
    )
