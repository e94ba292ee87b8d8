"""Bike and station supply metrics for explaining ridership changes beyond seasonality and weather."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.numbers import percent, total
from spokehouse.functions.times import DAY_SECONDS, month_start, wall_clock_seconds


def _daily_concurrency_changes(trips: DataFrame) -> DataFrame:
    """Return the `net` concurrency change, peak `rise` and its `second` per system and day with a trip start or end."""
    intervals = trips.select(
        "system",
        wall_clock_seconds(F.col("started_at")).alias("start"),
        wall_clock_seconds(F.col("ended_at")).alias("end"),
    )
    deltas = (
        intervals.where("end > start")
        .selectExpr("system", "stack(2, start, 1, end, -1) AS (at, change)")
        .groupBy("system", "at")
        .agg(F.sum("change").alias("change"))
        .selectExpr(
            "system",
            "change",
            f"int(at div {DAY_SECONDS}) AS day",
            f"at % {DAY_SECONDS} AS second",
        )
    )
    running_window = (
        Window.partitionBy("system", "day")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    max_rise = F.max(F.expr("struct(rise, -second AS earliness)"))
    midnight_baseline = F.when(
        F.min("second") > 0, F.expr("struct(0L AS rise, 0L AS earliness)")
    )
    return (
        deltas.withColumn("rise", F.sum("change").over(running_window))
        .groupBy("system", "day")
        .agg(
            F.sum("change").alias("net"),
            F.greatest(max_rise, midnight_baseline).alias("peak"),
        )
        .selectExpr("system", "day", "net", "peak.rise", "-peak.earliness AS second")
    )


def peak_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per system and date, and the first second it was reached.

    This is a lower bound on fleet size, even when trips have no bike id. A trip is active over [start, end),
    in whole seconds, and may span multiple days. Trips are aggregated to net changes per second, running
    totals are computed within each date, and only the closing count is carried forward to the next.
    """
    day_window = Window.partitionBy("system").orderBy("day")
    return (
        _daily_concurrency_changes(trips)
        .withColumns(
            {
                "closing": F.sum("net").over(day_window),
                "next_day": F.lead("day").over(day_window),
            }
        )
        .withColumn(
            "later",
            F.explode(F.expr("sequence(0, IF(closing > 0, next_day - day - 1, 0))")),
        )
        .selectExpr(
            "system",
            "date_add(DATE '0001-01-01', day + later) AS use_date",
            "closing + IF(later = 0, rise - net, 0) AS peak_bikes",
            "CAST(use_date AS timestamp_ntz) + INTERVAL 1 SECOND * IF(later = 0, second, 0) AS peak_at",
        )
        .where("peak_bikes > 0")
    )


def same_station_growth(trips: DataFrame, station_id_mapping: DataFrame) -> DataFrame:
    """Break down each month's year-over-year change in trips by retained, added and dropped stations.

    Trips are attributed to their start station's `canonical_id` from `resolve_station_ids`, so a station
    whose id changed is not counted as new. Trips without a start station are reported separately, so
    the components sum to the total change. Months with no prior-year trips are excluded.
    """
    counts = trips.groupBy(
        "system",
        month_start("trip_date"),
        F.col("start_station_id").alias("station_id"),
    ).count()
    yoy_counts = counts.join(station_id_mapping, "station_id", "left").selectExpr(
        "system",
        "canonical_id",
        "stack(2, month_start, count, 0L, add_months(month_start, 12), 0L, count) AS (month_start, now, before)",
    )
    station_counts = yoy_counts.groupBy("system", "month_start", "canonical_id").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before")
    )
    current_trips = F.col("now")
    prior_trips = F.col("before")
    is_known = F.isnotnull("canonical_id")
    is_retained = is_known & (current_trips > 0) & (prior_trips > 0)
    same_station_change = total(F.when(is_retained, current_trips - prior_trips))
    return (
        station_counts.groupBy("system", "month_start")
        .agg(
            total(current_trips).alias("num_trips"),
            total(prior_trips).alias("prior_year_trips"),
            same_station_change.alias("same_station_change"),
            total(F.when(is_known & (prior_trips == 0), current_trips)).alias(
                "added_station_trips"
            ),
            total(F.when(is_known & (current_trips == 0), prior_trips)).alias(
                "dropped_station_trips"
            ),
            total(F.when(~is_known, current_trips - prior_trips)).alias(
                "unknown_station_change"
            ),
            percent(same_station_change, total(F.when(is_retained, prior_trips))).alias(
                "same_station_growth_pct"
            ),
        )
        .where("num_trips > 0 AND prior_year_trips > 0")
    )
