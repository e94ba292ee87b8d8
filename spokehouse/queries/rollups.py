"""Rollups of the cleaned trips by day, month, station and route."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import sketches, stations, summary, supply
from spokehouse.queries import inputs
from spokehouse.schemas import SUMMARY_KEY


def bike_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total, classic and electric trip counts. Other bike types count only toward the total."""
    daily_stats = summary.daily_counts_and_means(inputs.trips(spark, data_dir))
    return daily_stats.select(
        *SUMMARY_KEY, "num_trips", "num_classic_trips", "num_electric_trips"
    )


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean duration and mean distance from the daily summary."""
    daily_stats = summary.daily_counts_and_means(inputs.trips(spark, data_dir))
    return daily_stats.select(
        *SUMMARY_KEY, "avg_trip_duration_minutes", "avg_distance_km_straight_line"
    )


def daily_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median duration per day, system and rider type."""
    return summary.daily_median_duration(inputs.trips(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth, share of all trips and electric bike share per system and month."""
    return summary.monthly_growth(inputs.trips(spark, data_dir))


def ebike_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly revenue from electric bikes at the assumed rates."""
    return summary.ebike_revenue(inputs.trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail duration quantiles per year, system and rider type."""
    return sketches.estimate_active_fleet(inputs.trips(spark, data_dir))


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active bikes and stations per system, monthly and overall."""
    return sketches.active_fleet(inputs.trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station pairs that account for at least 0.1% of all trips."""
    return stations.frequent_routes(inputs.trips(spark, data_dir))


def station_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures and arrivals per station and day."""
    return stations.station_daily_summary(inputs.trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's top three destinations by trip count."""
    return stations.top_routes(inputs.trips(spark, data_dir))


def station_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve station IDs linked by shared names to a canonical ID."""
    return stations.resolve_station_ids(inputs.raw(spark, data_dir))


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of bikes in concurrent use per system and day."""
    return supply.peak_bikes_in_use(inputs.trips(spark, data_dir))


def same_station_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's year-over-year growth into same-station growth and changes from other stations."""
    return supply.same_station_growth(
        inputs.trips(spark, data_dir), station_identity(spark, data_dir)
    )
