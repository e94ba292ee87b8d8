import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokehouse.llm import queries
from spokehouse.llm.mixing import (
    Target,
    classify_topic,
    mix_to_targets,
    rake,
    build_tempered_targets,
    word_count,
)
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed toward one source, with language correlated with source."""
    rng, rows = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["hot", "b", "c", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["x", "y"], [4, 1] if source == "hot" else [1, 1])[0]
        rows.append((doc_id, "w " * rng.randint(1, 20), lang, source))
    return documents(spark, rows)


def count_tokens_by(cells, dimension, kept=True):
    token_counts = Counter()
    for cell in cells:
        token_counts[cell["values"][dimension]] += cell.tokens * (
            cell.probability if kept else 1
        )
    return token_counts


def shares(token_counts):
    return {
        value: count / token_counts.total() for value, count in token_counts.items()
    }


def test_raking_and_sampling_match_target_marginals(corpus):
    source_shares = {"hot": 0.4, "b": 0.3, "c": 0.15, None: 0.15}
    lang_shares = {"x": 0.5, "y": 0.5}
    targets = {
        "source": Target(F.col("source"), source_shares),
        "lang": Target(F.col("lang"), lang_shares),
    }
    cells = rake(
        corpus, list(targets.values()), 0.3, word_count(F.col("text"))
    ).collect()
    assert shares(count_tokens_by(cells, 0)) == pytest.approx(source_shares, abs=1e-3)
    assert shares(count_tokens_by(cells, 1)) == pytest.approx(lang_shares, abs=1e-3)
    assert count_tokens_by(cells, 0).total() == pytest.approx(
        0.3 * count_tokens_by(cells, 0, kept=False).total()
    )

    sample_df = mix_to_targets(corpus, targets, 0.3)
    sampled_tokens = Counter(
        dict(collect_rows(sample_df.groupBy("source").sum("n_tokens")))
    )
    assert shares(sampled_tokens) == pytest.approx(source_shares, abs=0.02)
    assert not re.search(
        "Python|Pandas|InArrow",
        sample_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_raking_caps_scarce_values_and_excludes_unlisted_values(corpus):
    target = Target(F.col("source"), {"hot": 1, "b": 1, "c": 1}, ceiling=0.9)
    cells = rake(corpus, [target], 0.4, word_count(F.col("text"))).collect()
    allocated_tokens = count_tokens_by(cells, 0)
    available_tokens = count_tokens_by(cells, 0, kept=False)
    uncapped_quota = (0.4 * available_tokens.total() - 0.9 * available_tokens["c"]) / 2
    assert allocated_tokens == pytest.approx(
        {
            "hot": uncapped_quota,
            "b": uncapped_quota,
            "c": 0.9 * available_tokens["c"],
            None: 0,
        }
    )


def test_tempered_targets_are_feasible_on_sample_dataset(spark, datasets, caplog):
    assert (
        0.5 < queries.balanced_sample(spark, datasets["sf0.1"]).count() / 10_000 < 0.7
    )
    assert "missed" not in caplog.text


def test_conflicting_targets_are_logged(spark, caplog):
    docs_df = documents(spark, [(1, "w", "x", "a"), (2, "w", "y", "b")])
    targets = [
        Target(F.col("lang"), {"x": 3, "y": 1}),
        Target(F.col("source"), {"a": 1, "b": 3}),
    ]
    cells = rake(
        docs_df, targets, 0.5, word_count(F.col("text")), max_sweeps=4
    ).collect()
    assert (
        count_tokens_by(cells, 1) == pytest.approx({"a": 0.25, "b": 0.75})
        and "missed by 66.67%" in caplog.text
    )


def test_keeps_edge_case_rows_with_tokens(spark):
    docs_df = documents(spark, make_edge_case_rows())
    result_df = mix_to_targets(
        docs_df, build_tempered_targets(), 1.0, keep=["doc_id", "n_tokens", "values"]
    )
    assert result_df.columns == [
        "doc_id",
        "values",
        "topic",
        "lang",
        "source",
        "n_tokens",
        "probability",
    ]
    expected = [
        (row[0], len(row[1].split()), 1.0)
        for row in make_edge_case_rows()
        if (row[1] or "").strip()
    ]
    assert_same_rows(result_df.select("doc_id", "n_tokens", "probability"), expected)


def test_handles_empty_input(spark):
    assert mix_to_targets(documents(spark, []), build_tempered_targets()).isEmpty()


def test_classify_topic_uses_first_matching_rule(spark):
    topics_df = documents(spark, ["a | b, Copyright", "a | b", "plain", None]).select(
        classify_topic(F.col("text"))
    )
    assert collect_rows(topics_df) == [
        ("legal",),
        ("tabular",),
        ("general",),
        ("general",),
    ]
