"""Synthetic documents for testing the training-data operators."""

import os
import random

import pyarrow as pa
import pytest

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names the operators use internally. They are added to every test table to catch name collisions.
CONFLICTING_COLUMNS = "row score SCORE2 text_key route root spans kept n_tokens values document _salt a.b".split()

SYLLABLES = {
    "north": "th an er ing st wh ou ed".split(),
    "south": "é eau oi que ment la ç ier".split(),
    "east": "ж да не ов ски ть про я".split(),
}


def tokenizer_path(name):
    return os.path.join(
        os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set."),
        name,
    )


def words(rng, num_words, lang="north"):
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words, lang="north"):
    return " ".join(words(random.Random(seed), num_words, lang))


def with_conflicting_columns(spark, table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table)


def documents(spark, rows):
    """Build a documents DataFrame from strings or (doc_id, text[, lang[, source]]) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        dict(
            zip(DOCUMENTS_SCHEMA.names, row),
            n_chars=None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return with_conflicting_columns(
        spark, pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    )


def make_edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    duplicate_row = (905, generate_text("repeated", 120), "north", "a")
    return [
        (900, None, "north", "a"),
        (901, "", None, "a"),
        (902, " \n\t ", "north", None),
        (903, "12 + 34 = 46", "south", "b"),
        (904, generate_text("long", 40_000), "north", "b"),
        duplicate_row,
        duplicate_row,
        (905, generate_text("same id", 90, "south"), "south", "b"),
        (None, generate_text("no id", 100), None, None),
        (None, None, None, None),
    ]


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
