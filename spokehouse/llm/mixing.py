"""Corpus mixing to target weights by iterative proportional fitting, using only DataFrame functions.

Targets are set on the marginals of several dimensions, such as source, language and topic, not on their joint
distribution. Tokens are summed per combination of values (a cell), the cells' sampling probabilities are raked until
every marginal meets its target (Deming and Stephan, 1940), and each document is sampled with its cell's probability.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.frames import (
    join_document_lookup,
    pack_passthrough_columns,
    unpacked,
)
from spokehouse.scratch import Scratch, materialize_with_metrics

log = logging.getLogger(__name__)

# Substrings that indicate a topic, for corpora without topic labels. The first matching topic is used.
TOPIC_MARKERS = {
    "legal": ("License", "Copyright", "rights reserved"),
    "technical": (" = ", "://", "{"),
    "tabular": (" | ", "\t"),
    "contact": ("@",),
}

SWEEPS_PER_JOB = 4
# Up to this many cells are raked in a single task to avoid shuffles.
CELLS_PER_TASK = 200_000


@dataclass(frozen=True)
class Target:
    """The target token distribution over the `values` of one dimension. Null is treated as a regular value.

    If `weights` is set, shares are proportional to it, and values without a weight are excluded. Otherwise they are
    proportional to the available tokens raised to `exponent`: 1 preserves the distribution, and 0 makes it uniform.
    `ceiling` caps the target fraction of each value's tokens, and is raised to the overall fraction if below it.
    """

    values: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    ceiling: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        by_name = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(by_name)).cast("array<string>"), F.lit(list(by_name.values()))
        )
        return F.when(value.isNull(), self.weights.get(None, 0.0)).otherwise(
            F.zeroifnull(weight_map[value])
        )


def word_count(text: Column) -> Column:
    """Count whitespace-separated words as a proxy for tokens. Null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def classify_topic(
    text: Column, markers: Mapping[str, Sequence[str]] = TOPIC_MARKERS
) -> Column:
    """Return the first topic with a marker in the text, or `general` if none matches."""
    matches = (
        F.when(reduce(or_, map(text.contains, substrings)), topic)
        for topic, substrings in markers.items()
    )
    return F.coalesce(*matches, F.lit("general"))


def _compute_token_goals(
    cells: DataFrame, targets: Sequence[Target], budget: float
) -> DataFrame:
    """Compute the target token count (`goal`) for each `value` of each `dimension` by water-filling.

    Values with too few tokens for their share are capped, and the shortfall is redistributed to the others. If a
    dimension still cannot meet the budget, the budget is reduced for all dimensions.
    """
    marginals = cells.select(
        F.posexplode("values").alias("dimension", "value"), "tokens"
    )
    marginals = marginals.groupBy("dimension", "value").agg(
        F.sum("tokens").alias("tokens")
    )
    weights = F.array(
        *(target.weight(F.col("value"), F.col("tokens")) for target in targets)
    )
    ceilings = F.lit([float(target.ceiling) for target in targets])
    ceiling = F.greatest(
        ceilings[F.col("dimension")],
        budget / F.sum("tokens").over(Window.partitionBy("dimension")),
    )
    caps = marginals.select(
        "*",
        weights[F.col("dimension")].alias("weight"),
        (ceiling * F.col("tokens")).alias("most"),
    )
    caps = caps.where("weight > 0")
    max_budget = (
        caps.groupBy("dimension")
        .agg(F.sum("most").alias("most"))
        .agg(F.min("most"))
        .first()[0]
    )

    # Compute each row's water level assuming only the preceding values are capped. The true level is the maximum.
    saturation_window = Window.partitionBy("dimension").orderBy(
        F.col("most") / F.col("weight"), "value"
    )
    capped_tokens = F.zeroifnull(
        F.sum("most").over(saturation_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    capped_weight = F.zeroifnull(
        F.sum("weight").over(
            saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    by_dim = Window.partitionBy("dimension")
    level = F.try_divide(
        min(budget, max_budget or 0.0) - capped_tokens,
        F.sum("weight").over(by_dim) - capped_weight,
    )
    goal = F.least("most", F.col("weight") * F.max("level").over(by_dim))
    return caps.withColumn("level", level).select(
        "dimension", "value", goal.alias("goal")
    )


def _join_token_goals(
    cells: DataFrame, goals: DataFrame, n_dimensions: int
) -> DataFrame:
    for dim in range(n_dimensions):
        dim_goals = goals.where(F.col("dimension") == dim).selectExpr(
            "value", f"goal AS goal{dim}"
        )
        cells = cells.join(
            dim_goals, F.col("values")[dim].eqNullSafe(F.col("value")), "left"
        ).drop("value")
    return cells.fillna(0.0, [f"goal{dim}" for dim in range(n_dimensions)])


def _run_raking_sweep(cells: DataFrame, n_dimensions: int) -> DataFrame:
    """Rescale the probabilities to fit each dimension in turn, recording the maximum relative error in `missed`."""
    probability = F.col("probability")
    cells = cells.withColumn("missed", F.lit(0.0))
    for dim in range(n_dimensions):
        by_value = Window.partitionBy(F.col("values")[dim])
        goal = F.col(f"goal{dim}")
        expected_tokens = F.sum(probability * F.col("tokens")).over(by_value)
        # Cells at probability 1 cannot be scaled up, so the other cells must cover any shortfall.
        saturated_tokens = F.sum(F.when(probability >= 1, F.col("tokens"))).over(
            by_value
        )
        fixed_tokens = F.zeroifnull(F.when(goal > expected_tokens, saturated_tokens))
        factor = F.coalesce(
            F.try_divide(goal - fixed_tokens, expected_tokens - fixed_tokens),
            F.lit(1.0),
        )
        max_error = F.greatest(
            "missed",
            F.try_divide(
                F.abs(goal - expected_tokens), F.greatest(goal, expected_tokens)
            ),
        )
        cells = cells.withColumns(
            {
                "probability": F.least(probability * factor, F.lit(1.0)),
                "missed": max_error,
            }
        )
    return cells


def _build_dimension_values(targets: Sequence[Target]) -> Column:
    return F.array(*(target.values.cast("string") for target in targets)).alias(
        "values"
    )


def rake(
    docs: DataFrame,
    targets: Sequence[Target],
    fraction: float,
    tokens: Column,
    tolerance: float = 1e-4,
    max_sweeps: int = 48,
) -> DataFrame:
    """Fit sampling probabilities, returning `values`, `tokens` and `probability` for each cell that has tokens.

    Stops once the relative error of every marginal is within `tolerance`. If the targets conflict, for example when
    a source is the only one in its language, a warning is logged and the last target is matched most closely.
    """
    if not 0 < fraction <= 1:
        raise ValueError("The share of tokens to keep must be above 0 and at most 1.")
    totals = (
        docs.select(_build_dimension_values(targets), tokens.alias("n"))
        .groupBy("values")
        .agg(F.sum("n").alias("tokens"))
    )
    cells, counts = materialize_with_metrics(
        totals.where("tokens > 0"), cells=F.count("*"), tokens=F.sum("tokens")
    )

    def coalesce_if_small(df: DataFrame) -> DataFrame:
        return df.coalesce(1) if counts["cells"] <= CELLS_PER_TASK else df

    goals = _compute_token_goals(
        coalesce_if_small(cells), targets, fraction * (counts["tokens"] or 0)
    )
    cells = _join_token_goals(coalesce_if_small(cells), goals, len(targets)).withColumn(
        "probability", F.lit(fraction)
    )
    for _ in range(0, max_sweeps, SWEEPS_PER_JOB):
        cells = coalesce_if_small(cells)
        for _ in range(SWEEPS_PER_JOB):
            cells = _run_raking_sweep(cells, len(targets))
        cells, error_metrics = materialize_with_metrics(cells, most=F.max("missed"))
        if (error_metrics["most"] or 0) <= tolerance:
            break
    else:
        log.warning(
            "After %d sweeps, a target is still missed by %.2f%%.",
            max_sweeps,
            100 * error_metrics["most"],
        )
    return cells.select("values", "tokens", "probability")


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    fraction: float = 0.6,
    tokens: Column | None = None,
    seed: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sample about `fraction` of the tokens, so that each dimension matches its target shares in expectation.

    Returns the sampled documents with one column per target, `n_tokens` (`word_count` by default) and their
    sampling `probability`. Sampling is without replacement and uses a hash of the seed, id and text, so it is
    deterministic and duplicate rows are kept or dropped together. Documents without tokens, such as null and
    empty texts, are never sampled.
    """
    tokens = word_count(F.col("text")) if tokens is None else tokens
    dimensions = list(targets.values())
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 11
    ) / float(1 << 53)
    candidates = docs.select(
        pack_passthrough_columns(keep),
        _build_dimension_values(dimensions),
        tokens.alias("n_tokens"),
        uniform_hash.alias("draw"),
    )
    with Scratch(docs.sparkSession) as scratch:
        cells = rake(docs, dimensions, fraction, tokens)
        with scratch.keeping():
            candidates = join_document_lookup(
                candidates, cells.drop("tokens"), "values", "inner"
            )
    sampled = candidates.where(
        F.when(F.col("draw") < F.col("probability"), F.col("n_tokens") > 0)
    )
    dimension_columns = (
        F.col("values")[dim].alias(name) for dim, name in enumerate(targets)
    )
    return unpacked(
        sampled.select("row", *dimension_columns, "n_tokens", "probability")
    )


def build_tempered_targets(ceiling: float = 0.75) -> dict[str, Target]:
    """Build targets that weight each inferred topic, `lang` and `source` by the square root of its token count.

    `ceiling` leaves slack in each dimension. Without it, they would all compete for the same scarce documents.
    """
    dimensions = {
        "topic": classify_topic(F.col("text")),
        "lang": F.col("lang"),
        "source": F.col("source"),
    }
    return {
        name: Target(values, ceiling=ceiling) for name, values in dimensions.items()
    }
