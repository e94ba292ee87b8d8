"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored
transposed, so that a slot holds one bit per language. The bitwise AND of an n-gram's slots is then the bitmask of
all languages that contain it, at the cost of a single lookup. The predicted language is the one with the most
hits over a text, after correcting for its filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint_view,
    mix64,
    get_parent_indices,
    iter_partial_counts,
)
from spokehouse.llm.frames import (
    Batches,
    Columns,
    BroadcastModel,
    annotate,
    pack_passthrough_columns,
    map_batches,
    map_groups,
    slice_text_batches,
    sanitize_text,
)
from spokehouse.llm.words import SPACE_BYTE, normalize_to_letters
from spokehouse.scratch import Scratch, materialize

UNDETERMINED = "und"
NUM_HASH_FUNCTIONS = 3
# Caps the model size at 256 MB with the default filter size.
MAX_LANGUAGES = 1024

_NGRAM_BATCH_SIZE = 1 << 16
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (n-grams, text indices), with one n-gram per word byte `i`, spanning `i - 1` to `i + 2`."""
    chars, offsets = normalize_to_letters(texts)
    byte_windows = sliding_uint_view(chars, 4)
    for start in range(0, offsets[-1], _NGRAM_BATCH_SIZE):
        end = min(start + _NGRAM_BATCH_SIZE, offsets[-1])
        in_word = chars[start + 1 : end + 1] != SPACE_BYTE
        ngrams = byte_windows[start:end].copy()
        ngrams[chars[start + 2 : end + 2] == SPACE_BYTE] &= 0x00FFFFFF
        yield ngrams[in_word], get_parent_indices(np.clip(offsets, start, end))[in_word]


def _hash_to_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    """Yield the slot indices of the n-grams for each multiply-shift hash function."""
    ngrams_u64 = ngrams.astype(np.uint64)
    for multiplier in (
        mix64(GOLDEN_GAMMA * np.arange(1, NUM_HASH_FUNCTIONS + 1, dtype=np.uint64)) | 1
    ):
        yield (ngrams_u64 * multiplier >> (64 - slot_bits)).view(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, with the most frequent language first.

    `masks[b, slot]` holds the bits of languages `8b` to `8b + 7`.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams found in each language, corrected for false positives."""
        slot_bits = self.masks.shape[1].bit_length() - 1
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, text_indices in _iter_ngrams(texts):
            if not len(ngrams):
                continue
            text_slice = slice(text_indices[0], text_indices[-1] + 1)
            local_indices = text_indices - text_indices[0]
            totals[text_slice, 0] += np.bincount(local_indices)
            slots_per_hash = list(_hash_to_slots(ngrams, slot_bits))
            for byte_index, table in enumerate(self.masks):
                masks = np.bitwise_and.reduce(
                    [table[slots] for slots in slots_per_hash]
                )
                # Positional popcount: multiply the histogram of masks by the bits of each mask.
                mask_counts = np.bincount(
                    local_indices * 256 + masks, minlength=(local_indices[-1] + 1) * 256
                )
                hits[text_slice, byte_index] += (
                    mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
                )
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )


def _select_typical_ngrams(
    examples: DataFrame, languages: list[str], min_share: float, min_ratio: float
) -> DataFrame:
    """Return each language's typical n-grams as (`language`, `gram`) rows, where `language` indexes `languages`."""

    def iter_packed_keys(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_text_batches(batches):
            lang_prefixes = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
                << 32
            )
            yield np.concatenate(
                [
                    lang_prefixes[indices] | ngrams
                    for ngrams, indices in _iter_ngrams(batch["text"])
                ]
            )

    partials = map_batches(
        examples,
        lambda batches: iter_partial_counts(iter_packed_keys(batches)),
        "key long, n long",
    )
    counts = partials.groupBy("key").agg(F.sum("n").alias("n"))
    counts = materialize(
        counts.selectExpr(
            "shiftright(key, 32) AS language", "key & 4294967295 AS gram", "n"
        )
    )
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    shares = counts.join(totals, "language").withColumn(
        "share", F.col("n") / F.col("total")
    )
    shares = shares.withColumn(
        "highest", F.max("share").over(Window.partitionBy("gram"))
    )
    is_typical = F.col("share") >= F.greatest(
        F.lit(min_share), min_ratio * F.col("highest")
    )
    return shares.where(is_typical).select("language", "gram")


def fit_languages(
    docs: DataFrame,
    slot_bits: int = 21,
    min_share: float = 2e-6,
    min_ratio: float = 0.1,
) -> LanguageFilters:
    """Build a Bloom filter of `2 ** slot_bits` bits for each non-null value of `lang`.

    An n-gram is added to a language's filter if its relative frequency there is at least `min_share`, and at least
    `min_ratio` times that in any other language. The first threshold prevents a filter from saturating as the
    corpus grows, and the second excludes n-grams from quotations and mislabelled documents.
    """
    examples = docs.select(F.col("lang").cast("string"), sanitize_text()).where(
        "lang IS NOT NULL"
    )
    language_counts = examples.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    def build_filter(batches: Batches) -> Iterator[Columns]:
        bits = np.zeros(1 << slot_bits, bool)
        for batch in batches:
            for slots in _hash_to_slots(batch["gram"].to_numpy(), slot_bits):
                bits[slots] = True
        yield batch["language"][:1], [np.packbits(bits).tobytes()]

    masks = np.zeros(((len(languages) + 7) // 8, 1 << slot_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    with Scratch(docs.sparkSession):
        ngrams = _select_typical_ngrams(examples, languages, min_share, min_ratio)
        for lang_index, bitmap in map_groups(
            ngrams, "language", build_filter, "language long, bits binary"
        ).collect():
            bits = np.unpackbits(np.frombuffer(bitmap, np.uint8))
            masks[lang_index // 8] |= bits << (7 - lang_index % 8)
            fill_ratios[lang_index] = bits.sum() / (len(bits) + 1)
    return LanguageFilters(languages, masks, fill_ratios**NUM_HASH_FUNCTIONS)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict each document's language as `lang_pred`, with the fraction of its n-grams in that language as `score`.

    Ties go to the language with more training documents. Texts that are null or contain no letters are labelled
    `und` with score 0, as is every text if the model has no languages.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, lambda: filters)

    def predict_batch(texts: pa.Array) -> Columns:
        model = broadcast_model.get()
        if not model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = model.shares(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(model.languages).take(scores.argmax(axis=1))
        return pc.if_else(has_letter, predictions, UNDETERMINED), pc.if_else(
            has_letter, scores.max(axis=1), 0.0
        )

    return annotate(
        docs.select(pack_passthrough_columns(keep), sanitize_text()),
        predict_batch,
        "lang_pred string, score double",
    )
