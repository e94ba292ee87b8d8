"""Approximate quantiles and distinct counts using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import month_start

# The rank error of an approximate quantile is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# Theta sketches are exact up to 2 ** HLL_LG_CONFIG_K distinct values, with a standard error of 0.8% above that.
HLL_LG_CONFIG_K = 14


def estimate_active_fleet(
    trips: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of trip duration per year, system and rider type."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_seconds", [p / 100 for p in percentiles], accuracy
    )
    return (
        trips.groupBy(F.year("trip_date").alias("trip_year"), "system", "member_casual")
        .agg(F.count("*").alias("num_trips"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}_seconds": F.col("quantiles")[i] for i, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def active_fleet(trips: DataFrame, lg_nom_entries: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimate distinct bikes and stations per system and month. Rows with a null month are all-time totals.

    All-time totals come from the union of the monthly sketches, so the trips are scanned once.
    """

    def build_sketch(column_name: str) -> Column:
        # Hash the values first, because theta sketches ignore empty strings.
        return F.theta_sketch_agg(
            F.when(F.isnotnull(column_name), F.xxhash64(column_name)), lg_nom_entries
        )

    def estimate_distinct(column_name: str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(column_name, lg_nom_entries))

    monthly_sketches = trips.groupBy("system", month_start("trip_date")).agg(
        F.count("*").alias("num_trips"),
        build_sketch("bikeid").alias("bikes"),
        F.theta_union(
            build_sketch("start_station_id"),
            build_sketch("end_station_id"),
            lg_nom_entries,
        ).alias("stations"),
    )
    return monthly_sketches.groupingSets(
        [["system", "month_start"], ["system"]], "system", "month_start"
    ).agg(
        F.sum("num_trips").alias("num_trips"),
        estimate_distinct("bikes").alias("active_bikes"),
        estimate_distinct("stations").alias("active_stations"),
    )
