"""Streaming rollups of raw trips.

Trips can arrive months late, so there is no watermark and late data is never dropped. Rollup state
holds a few aggregates per day and group, so it grows with the date range rather than trip volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse import schemas
from spokehouse.operators.joins import upsert
from spokehouse.operators.summary import (
    daily_counts_and_means,
    system_days,
    sum_trailing_windows,
)
from spokehouse.operators.trips import filter_parsed_trips, unify_trips, with_source_era
from spokehouse.operators.weather import with_weather
from spokehouse.session import using_settings
from spokehouse.sources.tables import StoredTable
from spokehouse.streaming.batches import StreamOptions, start_foreach_batch

_SYSTEM_DAY_KEY = ("trip_date", "system")
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTables:
    """Output tables of the streaming rollups, stored under one base directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.serving = StoredTable(
            spark, f"{base_dir}/live_serving", schemas.LIVE_SERVING
        )
        self.days = StoredTable(spark, f"{base_dir}/system_days", schemas.SYSTEM_DAYS)
        self.trend = StoredTable(
            spark, f"{base_dir}/ridership_trend", schemas.RIDERSHIP_TREND
        )
        self.rides = StoredTable(
            spark, f"{base_dir}/distinct_rides", schemas.DISTINCT_RIDES
        )


def _upsert_changes(
    table: StoredTable, updates_df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Upsert updated groups. The rows hold running totals, so replaying a batch is idempotent."""
    table.replace(upsert(table.read_or_empty(), updates_df, key_columns))


def maintain_serving_table(
    raw_df: DataFrame,
    weather_df: DataFrame,
    serving_table: StoredTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain a `LIVE_SERVING` table's counts and means. `weather_df` is static `with_weather_flags` output."""

    def write_batch(updates_df: DataFrame, _: str) -> None:
        _upsert_changes(
            serving_table, with_weather(updates_df, weather_df), schemas.SUMMARY_KEY
        )

    return start_foreach_batch(
        daily_counts_and_means(unify_trips(raw_df)), write_batch, options, "update"
    )


def maintain_ridership_trend(
    raw_df: DataFrame,
    days_table: StoredTable,
    trend_table: StoredTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain a `SYSTEM_DAYS` table and a derived `RIDERSHIP_TREND` table of trailing 28-day windows."""

    def write_batch(updates_df: DataFrame, _: str) -> None:
        _upsert_changes(days_table, updates_df, _SYSTEM_DAY_KEY)
        trend_table.replace(sum_trailing_windows(days_table.read()))

    return start_foreach_batch(
        system_days(filter_parsed_trips(raw_df)), write_batch, options, "update"
    )


def _count_new_rides(raw_df: DataFrame) -> DataFrame:
    """Return the `num_rides` increment for each ride in a batch, or 0 if it was seen in an earlier batch.

    Uses an aggregation instead of `dropDuplicates`, because only an aggregation combines duplicate
    rides map-side before the shuffle. Trips with a null ID form one new group per batch, day and system.
    """
    has_id = F.isnotnull("ride_id")
    batch_time = F.col("batch_time")
    is_new = F.min(batch_time) == F.max(batch_time)
    return (
        with_source_era(filter_parsed_trips(raw_df))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(
            *_SYSTEM_DAY_KEY,
            "ride_id",
            F.when(~has_id, batch_time).alias("anonymous_batch"),
        )
        .agg(
            F.when(has_id, is_new.cast("long"))
            .otherwise(F.count("*"))
            .alias("num_rides")
        )
        .select(*_SYSTEM_DAY_KEY, "num_rides")
    )


def maintain_distinct_rides(
    raw_df: DataFrame, rides_table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain a `DISTINCT_RIDES` table, counting each ride ID once plus every trip with a null ID.

    Duplicates can arrive arbitrarily late, so this stream retains every ID in its state store, on
    disk and hash-partitioned across the state partitions.
    """

    def write_batch(increments_df: DataFrame, batch_name: str) -> None:
        if rides_table.has(batch_name):
            # This replayed batch is already committed, but it must be evaluated to advance the state store.
            increments_df.write.format("noop").mode("append").save()
            return
        grouped_counts = increments_df.union(rides_table.read_or_empty()).groupBy(
            *_SYSTEM_DAY_KEY
        )
        rides_table.replace(
            grouped_counts.agg(F.sum("num_rides").alias("num_rides")), batch_name
        )

    with using_settings(raw_df.sparkSession, _ROCKSDB_STATE_CONF):
        return start_foreach_batch(
            _count_new_rides(raw_df), write_batch, options, "update"
        )
