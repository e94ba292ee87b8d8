"""Rollups of cleaned trips. Each uses map-side partial aggregation before the shuffle."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.numbers import percent
from spokehouse.functions.times import month_index, month_start
from spokehouse.schemas import DAILY_SUMMARY, SUMMARY_KEY

# The rank error of the approximate median is at most n / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 500

# Assumed electric-bike rates in cents per minute.
EBIKE_RATES = MappingProxyType({"member": 20, "casual": 30})


def avg_duration_minutes(seconds: Column | str = "duration_seconds") -> Column:
    """Average durations given in seconds and convert the result to minutes."""
    return F.avg(seconds) / 60


def count_casual_trips() -> Column:
    """Count trips taken by casual riders."""
    return F.count_if(F.col("member_casual") == "casual")


def _count_trips_by_bike_type(rideable_type: str) -> Column:
    return F.count_if(F.col("rideable_type") == rideable_type)


def _summary_aggregates() -> list[Column]:
    return [
        F.count("*").alias("num_trips"),
        _count_trips_by_bike_type("classic_bike").alias("num_classic_trips"),
        _count_trips_by_bike_type("electric_bike").alias("num_electric_trips"),
        avg_duration_minutes().alias("avg_trip_duration_minutes"),
        F.avg("distance_km_straight_line").alias("avg_distance_km_straight_line"),
    ]


def daily_counts_and_means(trips: DataFrame) -> DataFrame:
    """Compute the daily summary without the median, limiting streaming state to a few values per group."""
    return trips.groupBy(*SUMMARY_KEY).agg(*_summary_aggregates())


def daily_summary(
    trips: DataFrame, median_accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Compute counts, means and an approximate median per date, system and rider type, including null keys."""
    median = F.percentile_approx("duration_seconds", 0.5, median_accuracy) / 60
    return (
        trips.groupBy(*SUMMARY_KEY)
        .agg(*_summary_aggregates(), median.alias("median_trip_duration_minutes"))
        .selectExpr(*DAILY_SUMMARY.names)
    )


def daily_median_duration(trips: DataFrame) -> DataFrame:
    """Compute the exact lower median duration for each summary key.

    Trips are first aggregated into a histogram of whole seconds, so even on a busy day the window
    processes one row per distinct duration rather than one per trip.
    """
    window = Window.partitionBy(*SUMMARY_KEY).orderBy("duration_seconds")
    histogram = trips.groupBy(*SUMMARY_KEY, "duration_seconds").agg(
        F.count("*").alias("equal")
    )
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("equal").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "num_trips": F.sum("equal").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    return cumulative_counts.where(
        "(num_trips + 1) DIV 2 BETWEEN up_to - equal + 1 AND up_to"
    ).select(
        *SUMMARY_KEY,
        "num_trips",
        (F.col("duration_seconds") / 60).alias("median_trip_duration_minutes")
    )


def system_days(trips: DataFrame) -> DataFrame:
    """Count total and casual trips per system and date."""
    return trips.groupBy("system", "trip_date").agg(
        F.count("*").alias("num_trips"), count_casual_trips().alias("casual_trips")
    )


def sum_trailing_windows(daily_counts: DataFrame, window_days: int = 28) -> DataFrame:
    """Sum `system_days` over every sliding window of `window_days` calendar days that contains a trip.

    Exploding daily counts into their windows is far cheaper than exploding individual trips.
    """
    window_end_dates = F.sequence("trip_date", F.date_add("trip_date", window_days - 1))
    return (
        daily_counts.withColumn("last_date", F.explode(window_end_dates))
        .groupBy("system", "last_date")
        .agg(
            F.sum("num_trips").alias("num_trips"),
            F.sum("casual_trips").alias("casual_trips"),
        )
        .withColumn("avg_daily_trips", F.col("num_trips") / window_days)
    )


def monthly_growth(trips: DataFrame) -> DataFrame:
    """Compute year-over-year growth, share of all trips and electric-bike share per system and month."""
    monthly_counts = trips.groupBy("system", month_start("trip_date")).agg(
        F.count("*").alias("num_trips"),
        _count_trips_by_bike_type("electric_bike").alias("electric_trips"),
    )
    prior_year_window = (
        Window.partitionBy("system")
        .orderBy(month_index("month_start"))
        .rangeBetween(-12, -12)
    )
    return monthly_counts.withColumn(
        "prior_year_trips", F.sum("num_trips").over(prior_year_window)
    ).select(
        "system",
        "month_start",
        "num_trips",
        "prior_year_trips",
        percent(
            F.col("num_trips") - F.col("prior_year_trips"), "prior_year_trips"
        ).alias("growth_pct"),
        percent(
            "num_trips", F.sum("num_trips").over(Window.partitionBy("month_start"))
        ).alias("system_pct"),
        percent("electric_trips", "num_trips").alias("electric_pct"),
    )


def ebike_revenue(
    trips: DataFrame, cents_per_minute: Mapping[str, int] = EBIKE_RATES
) -> DataFrame:
    """Compute monthly electric-bike usage revenue, rounding each trip up to a whole minute.

    Revenue is null for rider types without a rate.
    """
    billed_minutes = F.expr(
        "IF(duration_seconds > 0, (duration_seconds - 1) DIV 60 + 1, 0)"
    )
    rates = (
        F.when(F.col("member_casual") == rider, cents)
        for rider, cents in cents_per_minute.items()
    )
    rate = F.coalesce(*rates, F.lit(None).cast("long"))
    return (
        trips.where(F.col("rideable_type") == "electric_bike")
        .groupBy(month_start("trip_date"), "system", "member_casual")
        .agg(
            F.count("*").alias("num_trips"),
            F.sum(billed_minutes).alias("billed_minutes"),
        )
        .withColumn("revenue_cents", F.col("billed_minutes") * rate)
    )
