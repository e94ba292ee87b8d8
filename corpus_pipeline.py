"""Five-stage pipeline from raw documents to a tokenised training mix, materialised after each stage.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve their input columns, including extra ones. Empty input produces empty output.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.bpe import Codec, encode_texts
from spokehouse.llm.frames import Columns, pack_passthrough_columns
from spokehouse.llm.jaccard import drop_near_duplicates
from spokehouse.llm.language import UNDETERMINED, fit_languages, identify_languages
from spokehouse.llm.mixing import mix_to_targets, build_tempered_targets
from spokehouse.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from spokehouse.llm.repeats import remove_repeats
from spokehouse.scratch import Scratch, materialize
from spokehouse.sources.dataset import read_with_inferred_schema

MIN_LANGUAGE_SCORE = 0.25
# Roughly 50 short words.
MIN_REPEAT_BYTES = 240


def _nest_documents(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns and pack the full row into a `document` struct to avoid column name collisions."""
    return docs.select(
        pack_passthrough_columns(docs.columns).alias("document"), *required_columns
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the existing `lang` labels and overwrite them with its predictions.

    Drops documents whose text is null or has no letters, or where no language matches at least 25% of the n-grams.
    If no document has a `lang` label, there is no training data and all documents are dropped.
    """
    predictions = identify_languages(
        _nest_documents(docs, "text"), fit_languages(docs), keep=["document"]
    )
    accepted = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted.select(
        F.col("document").withField("lang", F.col("lang_pred")).alias("new")
    ).select("new.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a Jaccard threshold of 0.8 on five-word shingles, keeping the smallest id in each cluster.

    Exact duplicate rows collapse to one. Documents whose text is null or has no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of at least `MIN_REPEAT_BYTES` and update `n_chars`.

    Drops documents whose text is null or ends up blank, such as long duplicate rows.
    """
    deduped = remove_repeats(
        _nest_documents(docs, "text"), MIN_REPEAT_BYTES, as_text=True, keep=["document"]
    )
    updated = (
        F.col("document")
        .withField("text", F.col("kept"))
        .withField("n_chars", F.length("kept").cast("long"))
    )
    return (
        deduped.where(F.col("kept").rlike(r"\S"))
        .select(updated.alias("new"))
        .select("new.*")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens, downweighting large sources, languages and topics.

    A null source or language forms its own group. Null and empty texts are never sampled, and duplicate rows
    are kept or dropped together.
    """
    nested = _nest_documents(docs, "doc_id", "text", "lang", "source")
    return mix_to_targets(nested, build_tempered_targets(), keep=["document"]).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids` and decoded text length. Null text produces no tokens."""

    def with_decoded_length(codec: Codec, token_ids: pa.ListArray) -> Columns:
        return token_ids, [len(text) for text in codec.decode_all(token_ids)]

    postprocessor = with_decoded_length, "token_ids array<int>, decoded_chars long"
    return encode_texts(
        docs,
        resolve_tokenizer_path(WORD_TOKENIZER),
        ["doc_id", "lang", "source"],
        postprocessor,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", balance_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, materialising each result in the shared checkpoint directory."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))
