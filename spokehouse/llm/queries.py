"""Queries of the form `f(spark, data_dir)` that run each operator on a full table in a directory of Parquet tables.

If an operator's output is as large as its input, the query returns a digest of it instead.
"""

import hashlib
import os
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm import (
    bpe,
    chat,
    cross_entropy,
    embedding_dedup,
    jaccard,
    language,
    maxscore,
    mixing,
    repeats,
    toxicity,
)
from spokehouse.llm.arrays import flatten_lists
from spokehouse.llm.frames import Batches, Columns, map_batches
from spokehouse.sources.dataset import read_with_inferred_schema

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

_CHAT_DIGESTS = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
                   formatted_chars long"""


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate toxic passages. A fifth of the labels are held out for evaluation."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(
        docs,
        read_with_inferred_schema(spark, data_dir, "labels").where(~_in_fold(0, 5)),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _in_fold(0, 5), "score", predicted, "passages"
    )


def language_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A third of the documents are held out for evaluation."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    filters = language.fit_languages(docs.where(~_in_fold(1, 3)))
    return language.identify_languages(docs, filters).select(
        "doc_id", _in_fold(1, 3), "lang_pred", "score"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark items relative to the overall corpus."""
    docs, target = (
        read_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    return cross_entropy.score_cross_entropy(docs, target)


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 60% of the tokens, downweighting large sources, languages and topics."""
    return mixing.mix_to_targets(
        read_with_inferred_schema(spark, data_dir, "documents"),
        mixing.build_tempered_targets(),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings and select one representative per group."""
    return embedding_dedup.link_embeddings(
        read_with_inferred_schema(spark, data_dir, "embeddings"), threshold=0.93
    )


def _compute_round_trip_digests(codec: bpe.Codec, ids: pa.ListArray) -> Columns:
    tokens, offsets = flatten_lists(ids)
    id_digests = [
        hashlib.sha256(tokens[start:end].astype("<u4")).hexdigest()
        for start, end in pairwise(offsets)
    ]
    return id_digests, [
        hashlib.sha256(text.encode()).hexdigest() for text in codec.decode_all(ids)
    ]


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    digest_spec = (
        _compute_round_trip_digests,
        "ids_sha256 string, decoded_sha256 string",
    )
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    return bpe.encode_texts(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), finish=digest_spec
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding by quantised inner product, excluding itself."""
    vectors = maxscore.quantize_embeddings(
        read_with_inferred_schema(spark, data_dir, "embeddings"), scale=1024
    )
    return maxscore.top_k(
        vectors.where("id % 100 = 0"), vectors, k=10
    ).withColumnRenamed("id", "vec_id")


def _compute_conversation_digests(batches: Batches) -> Iterator[Columns]:
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    rows = []
    for conv_id, conv_chunks in groupby(chunks, lambda chunk: chunk["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for chunk in conv_chunks:
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in chunk["turns"]
                ).encode()
            )
            loss_hash.update(chunk["loss_text"].encode())
            n_turns += len(chunk["turns"])
            loss_chars += len(chunk["loss_text"])
            formatted_chars += chunk["formatted_chars"]
        rows.append(
            (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
        )
        if len(rows) == 4096:
            yield list(map(list, zip(*rows)))
            rows = []
    if rows:
        yield list(map(list, zip(*rows)))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, decode it from its token ids and loss mask, and hash its turns and loss text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    chunks = chat.read_chats(chat.format_chats(turns, tokenizer_path), tokenizer_path)
    chunks = chunks.withColumn("formatted_chars", F.length("transcript")).drop(
        "transcript"
    )
    # Hashing is sequential, so all chunks of a conversation must stream through one task in order.
    sorted_chunks = chunks.repartition("conv_id").sortWithinPartitions(
        *chat.SORT_COLUMNS
    )
    return map_batches(sorted_chunks, _compute_conversation_digests, _CHAT_DIGESTS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose word trigrams have a Jaccard similarity of at least 0.9."""
    similarity = jaccard.SimilarityConfig(words=3, threshold=Fraction(9, 10))
    return jaccard.near_duplicate_groups(
        read_with_inferred_schema(spark, data_dir, "documents"), similarity
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 400 bytes or more, returning per-document counts and a digest of the remaining text."""
    deduplicated = repeats.remove_repeats(
        read_with_inferred_schema(spark, data_dir, "documents"), min_bytes=400
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
