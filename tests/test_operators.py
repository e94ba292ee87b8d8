"""Tests for generic operators, covering code paths normally reached only by large or skewed input."""

import random

import pytest
from pyspark.sql import functions as F

from spokehouse.operators.audits import clock_change_trips
from spokehouse.operators.components import find_component_roots
from spokehouse.operators.joins import join_lookup
from spokehouse.operators.ordering import with_row_number
from spokehouse.operators.trips import unify_trips
from spokehouse.schemas import RAW_TRIPS
from spokehouse.scratch import materialize
from spokehouse.session import using_settings
from tests.support import assert_same_rows, make_df, raw_trip, collect_rows

FIXED_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Skewed fact table: half of the rows share one key, and some keys are null or missing from the lookup."""
    return spark.range(4000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 101, 7)) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(90).selectExpr("id AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(facts, lookup, how):
    salted_df = join_lookup(
        facts, lookup, ["key"], how, broadcast_bytes=0, rows_per_task=100
    )
    assert_same_rows(salted_df, facts.join(lookup, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, facts, lookup):
    with using_settings(spark, FIXED_PARTITIONS_CONF):
        salted_df = join_lookup(
            facts, lookup, ["key"], broadcast_bytes=0, rows_per_task=100
        )
        counts_df = (
            salted_df.withColumn("task", F.spark_partition_id())
            .where("key = 0")
            .groupBy("task")
            .count()
        )
        assert max(row["count"] for row in counts_df.collect()) < 2000 / 3


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(1000).selectExpr("id * 37 % 1000 AS place")
    with using_settings(spark, FIXED_PARTITIONS_CONF):
        assert sorted(collect_rows(with_row_number(df, "place", "number"))) == [
            (n, n + 1) for n in range(1000)
        ]


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(3).sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:380]
    ring = nodes[380:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        find_component_roots(spark.createDataFrame(edges * 2, "a int, b int")), expected
    )


def test_detects_trips_spanning_dst_transitions(spark):
    times = {
        "spring": ("2021-03-14 01:50:00", "2021-03-14 03:10:00"),
        "into the repeated hour": ("2021-11-07 01:50:00", "2021-11-07 01:05:00"),
        "past the repeated hour": ("2021-11-07 00:50:00", "2021-11-07 02:00:00"),
        "before the change": ("2021-11-07 00:50:00", "2021-11-07 01:10:00"),
        "backwards in summer": ("2021-07-01 01:50:00", "2021-07-01 01:05:00"),
        "backwards in spring": ("2021-03-14 01:50:00", "2021-03-14 01:05:00"),
    }
    raw = [
        raw_trip(ride_id=name, started_at=start, ended_at=end)
        for name, (start, end) in times.items()
    ]
    result_df = clock_change_trips(
        unify_trips(make_df(spark, RAW_TRIPS, [*raw, raw_trip(ended_at=None)]))
    )
    expected = [
        ("spring", 4800, 1200),
        ("into the repeated hour", -2700, 900),
        ("past the repeated hour", 4200, 7800),
    ]
    assert_same_rows(
        result_df.select("ride_id", "duration_seconds", "true_seconds"), expected
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_using_settings_restores_set_and_unset_keys(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    with using_settings(
        spark, {"spark.sql.session.timeZone": "Asia/Tokyo", "spokehouse.unset": "1"}
    ):
        assert spark.conf.get("spokehouse.unset") == "1"
    assert (
        spark.conf.get("spark.sql.session.timeZone"),
        spark.conf.get("spokehouse.unset", None),
    ) == (zone, None)
