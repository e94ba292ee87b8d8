"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES = 128 << 20
ROWS_PER_TASK = 2_000_000


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a fact table to a lookup table with one row per key (`how`: inner, left, semi or anti).

    The lookup is broadcast if its estimated size is within `broadcast_bytes`, which avoids shuffling the facts.
    Otherwise both sides are shuffled, with hot keys salted to target `rows_per_task` rows per task.
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*lookup.columns)))
    lookup, metrics = materialize_with_metrics(lookup, size=F.sum(row_bytes))
    if (metrics["size"] or 0) <= broadcast_bytes:
        return facts.join(F.broadcast(lookup), list(on), how)
    return _salted_join(facts, lookup, list(on), how, rows_per_task)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str, rows_per_task: int
) -> DataFrame:
    key_hash = F.xxhash64(*on).alias("_key_hash")
    tasks_needed = F.ceil(F.count("*") / rows_per_task).alias("_tasks")
    # At most one two-column row per `rows_per_task` facts, so Spark auto-broadcasts it based on its materialized size.
    hot_keys = materialize(
        facts.groupBy(key_hash).agg(tasks_needed).where("_tasks > 1")
    )

    def with_task_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, "_key_hash", "left")
            .drop("_key_hash")
        )

    num_tasks = F.coalesce("_tasks", F.lit(1))
    # Hashing the values spreads rows within a partition; the partition id spreads duplicates from different partitions.
    # Unlike a random salt, this is deterministic across task retries.
    values = [
        facts[index]
        for index, field in enumerate(facts.schema)
        if "map<" not in field.dataType.simpleString()
    ]
    salt = F.when(
        num_tasks > 1, F.pmod(F.xxhash64(F.spark_partition_id(), *values), num_tasks)
    ).otherwise(0)
    salted = with_task_count(facts).withColumn("_salt", salt).drop("_tasks")
    replicated = (
        with_task_count(lookup)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_tasks - 1)))
        .drop("_tasks")
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def upsert(
    existing: DataFrame, updates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return `updates` plus the existing rows for all other keys. Intended for tables with few rows per key.

    Key matching is null-safe. Each input is read once to avoid recomputing a stateful micro-batch.
    """
    combined = updates.withColumn("_is_new", F.lit(True)).unionByName(
        existing.withColumn("_is_new", F.lit(False))
    )
    flagged = combined.withColumn(
        "_has_new", F.max("_is_new").over(Window.partitionBy(*key_columns))
    )
    return flagged.where("_is_new = _has_new").drop("_is_new", "_has_new")


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine single-row aggregates with distinct column names into one row."""
    combined = aggregates[0]
    for df in aggregates[1:]:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
