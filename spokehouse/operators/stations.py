"""Station and route metrics for drilling down into the system-level summary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.text import fold
from spokehouse.operators.components import find_component_roots
from spokehouse.operators.summary import avg_duration_minutes
from spokehouse.scratch import materialize, materialize_with_metrics

ROUTE_KEY = ("start_station_id", "end_station_id")


def _filter_trips_with_station_ids(trips: DataFrame) -> DataFrame:
    return trips.where("start_station_id IS NOT NULL AND end_station_id IS NOT NULL")


def station_daily_summary(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals per date, system and station. Arrivals use the trip's end date."""
    station_events = trips.selectExpr(
        "system",
        "member_casual",
        """stack(2, trip_date, start_station_id, true, to_date(ended_at), end_station_id, false)
           AS (station_date, station_id, departs)""",
    )
    is_departure = F.col("departs")
    return (
        station_events.where(F.isnotnull("station_id"))
        .groupBy("station_date", "system", "station_id")
        .agg(
            F.count_if(is_departure).alias("departures"),
            F.count_if(is_departure & (F.col("member_casual") == "casual")).alias(
                "casual_departures"
            ),
            F.count_if(~is_departure).alias("arrivals"),
        )
        .withColumn("net_arrivals", F.col("arrivals") - F.col("departures"))
    )


def top_routes(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each station's `top_n` destinations. Aggregating before ranking avoids skew from busy stations."""
    rank_window = Window.partitionBy("start_station_id").orderBy(
        F.desc("num_trips"), "end_station_id"
    )
    return (
        _filter_trips_with_station_ids(trips)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("num_trips"),
            avg_duration_minutes().alias("avg_duration_min"),
            F.avg("distance_km_straight_line").alias("avg_distance_km"),
        )
        .withColumn("route_rank", F.row_number().over(rank_window))
        .where(F.col("route_rank") <= top_n)
        .select(
            "start_station_id",
            "route_rank",
            "end_station_id",
            "num_trips",
            "avg_duration_min",
            "avg_distance_km",
        )
    )


def frequent_routes(trips: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return routes that account for at least 1 / `inverse_support` of all trips between stations.

    `est_trips` is exact. Per-route counts merge in parallel, whereas heavy-hitter sketches
    from all scan tasks would have to be merged in a single task.
    """
    route_counts = (
        _filter_trips_with_station_ids(trips)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("est_trips"))
    )
    routes, metrics = materialize_with_metrics(route_counts, total=F.sum("est_trips"))
    return routes.where(F.col("est_trips") * inverse_support >= (metrics["total"] or 0))


def resolve_station_ids(raw: DataFrame) -> DataFrame:
    """Map station ids linked by shared names to a canonical id, the minimum id in their connected component.

    Each id is linked only to the minimum id with the same name, so the number of edges grows
    linearly rather than quadratically.
    """
    endpoints = raw.selectExpr(
        "stack(2, start_station_id, start_station_name, end_station_id, end_station_name) AS (station_id, name)"
    )
    # Deduplicate first so that names are normalized once per variant rather than once per trip.
    name_variants = endpoints.where(F.isnotnull("station_id")).distinct()
    normalized = materialize(name_variants.withColumn("name", fold(F.col("name"))))

    named_stations = normalized.where(F.col("name") != "")
    min_ids = named_stations.groupBy("name").agg(F.min("station_id").alias("first_id"))
    roots = find_component_roots(
        named_stations.join(min_ids, "name").select("station_id", "first_id")
    )
    alias_counts = roots.groupBy(F.col("root").alias("canonical_id")).agg(
        F.count("*").alias("other_ids")
    )
    return (
        normalized.select("station_id")
        .distinct()
        .join(roots, F.col("station_id") == F.col("node"), "left")
        .select("station_id", F.coalesce("root", "station_id").alias("canonical_id"))
        .join(alias_counts, "canonical_id", "left")
        .select(
            "station_id",
            "canonical_id",
            (F.coalesce("other_ids", F.lit(0)) + 1).alias("num_ids"),
        )
    )
