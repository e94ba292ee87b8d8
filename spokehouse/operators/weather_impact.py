"""Measure the effect of temperature, rain and snow on ridership by rider type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.numbers import percent, varies
from spokehouse.functions.times import is_weekend
from spokehouse.functions.weather import (
    BAND_LABELS,
    DAY_TYPES,
    band_label,
    band_order,
    day_type,
)
from spokehouse.operators.weather import with_weather

# Floor for the freezing-day share (in percent) in the uplift denominator, which keeps the ratio bounded.
MIN_FREEZING_PCT = 0.1


def _filter_known_rider_types(df: DataFrame) -> DataFrame:
    return df.where(F.isnotnull("member_casual"))


def _trips() -> Column:
    return F.sum("num_trips").alias("num_trips")


def _count_distinct_days() -> Column:
    return F.count_distinct("trip_date").alias("num_days")


def with_temperature_band(df: DataFrame) -> DataFrame:
    """Add `temp_band` and `band_order`, dropping rows whose `tavg_f` is not in any band."""
    banded = df.withColumn("band_order", band_order(F.col("tavg_f"))).where(
        F.isnotnull("band_order")
    )
    return banded.withColumn("temp_band", band_label(F.col("band_order")))


def with_day_type(df: DataFrame) -> DataFrame:
    """Add `day_type`, dropping rows with a null rain or snow flag."""
    labelled = df.withColumn("day_type", day_type(F.col("is_rainy"), F.col("is_snowy")))
    return labelled.where(F.isnotnull("day_type"))


def temperature_points(selected: DataFrame) -> DataFrame:
    """Return a scatter plot point of trips against temperature for each row with a non-null temperature."""
    return selected.where(F.isnotnull("tavg_f")).select(
        "trip_date", "system", "member_casual", "tavg_f", "num_trips"
    )


def temperature_correlation(selected: DataFrame) -> DataFrame:
    """Compute Pearson's r over `temperature_points` per rider type; null if either variable is constant."""
    # `corr` raises on a constant column in ANSI mode.
    r = F.try_divide(
        F.covar_pop("tavg_f", "num_trips"),
        F.stddev_pop("tavg_f") * F.stddev_pop("num_trips"),
    )
    r = F.when(varies("tavg_f") & varies("num_trips"), r)
    points = _filter_known_rider_types(temperature_points(selected))
    return points.groupBy("member_casual").agg(
        F.count("*").alias("num_points"), r.alias("r")
    )


def rider_share_by_band(selected: DataFrame) -> DataFrame:
    """Compute each rider type's trip count and percentage share within each temperature band."""
    return (
        with_temperature_band(_filter_known_rider_types(selected))
        .groupBy("temp_band", "band_order", "member_casual")
        .agg(_trips())
        .withColumn(
            "pct",
            percent(
                "num_trips", F.sum("num_trips").over(Window.partitionBy("band_order"))
            ),
        )
    )


def casual_share_uplift(selected: DataFrame) -> DataFrame:
    """Compute the ratio of the casual share on hot days to that on freezing days; empty if either is missing."""

    def get_casual_share(band: str) -> Column:
        return F.max(
            F.when(
                (F.col("member_casual") == "casual") & (F.col("temp_band") == band),
                F.col("pct"),
            )
        )

    return (
        rider_share_by_band(selected)
        .agg(
            get_casual_share(BAND_LABELS[0]).alias("freezing_pct"),
            get_casual_share(BAND_LABELS[-1]).alias("hot_pct"),
        )
        .dropna()
        .withColumn(
            "uplift",
            F.col("hot_pct") / F.greatest("freezing_pct", F.lit(MIN_FREEZING_PCT)),
        )
    )


def avg_trips_by_day_type(selected: DataFrame) -> DataFrame:
    """Compute average trips per dry, rainy and snowy day for each rider type, counting only days it has trips."""
    return (
        with_day_type(_filter_known_rider_types(selected))
        .groupBy("day_type", "member_casual")
        .agg(_trips(), _count_distinct_days())
        .withColumn("avg_trips", F.col("num_trips") / F.col("num_days"))
    )


def snow_drop(selected: DataFrame) -> DataFrame:
    """Compute the percentage drop in average trips from dry to snowy days, for rider types that have both."""
    averages = (
        F.max(F.when(F.col("day_type") == name, F.col("avg_trips"))).alias(
            f"{name.lower()}_avg"
        )
        for name in DAY_TYPES
    )
    return (
        avg_trips_by_day_type(selected)
        .groupBy("member_casual")
        .agg(*averages)
        .where("snowy_avg IS NOT NULL AND dry_avg > 0")
        .withColumn("drop_pct", (1 - F.col("snowy_avg") / F.col("dry_avg")) * 100)
    )


def promotion_targets(selected: DataFrame) -> DataFrame:
    """Rank weather conditions within each system by casual trips per day."""
    casual_trips = F.sum(
        F.when(F.col("member_casual") == "casual", F.col("num_trips")).otherwise(0)
    )
    return (
        with_day_type(with_temperature_band(selected))
        .groupBy("system", "temp_band", "day_type")
        .agg(_count_distinct_days(), _trips(), casual_trips.alias("casual_trips"))
        .withColumn("casual_pct", percent("casual_trips", "num_trips"))
        .withColumn("casual_per_day", F.col("casual_trips") / F.col("num_days"))
        .withColumn(
            "target_rank",
            F.rank().over(
                Window.partitionBy("system").orderBy(F.desc("casual_per_day"))
            ),
        )
    )


def matched_weather_effect(selected: DataFrame) -> DataFrame:
    """Compare rainy and snowy days with dry days in the same month, to control for seasonality."""
    is_dry = F.col("day_type") == DAY_TYPES[0]
    month_window = Window.partitionBy(
        "system", "member_casual", F.trunc("trip_date", "month")
    )
    return (
        with_day_type(selected)
        .withColumn(
            "baseline", F.avg(F.when(is_dry, F.col("num_trips"))).over(month_window)
        )
        .where(~is_dry & F.isnotnull("baseline"))
        .groupBy("system", "member_casual", "day_type")
        .agg(
            F.count("*").alias("num_rows"),
            _trips(),
            F.sum("baseline").alias("expected_trips"),
        )
        .withColumn("pct_of_dry", percent("num_trips", "expected_trips"))
    )


def hourly_weather_profile(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute trip count and mean duration by start hour, rider type, day type and weekend flag."""
    hourly_totals = (
        _filter_known_rider_types(trips)
        .groupBy("trip_date", "member_casual", F.hour("started_at").alias("start_hour"))
        .agg(
            F.count("*").alias("num_trips"),
            F.sum(F.col("duration_seconds").cast("double")).alias("seconds"),
        )
    )
    group_keys = ("member_casual", "day_type", "is_weekend")
    return (
        with_day_type(with_weather(hourly_totals, weather))
        .withColumn("is_weekend", is_weekend("trip_date"))
        .groupBy(*group_keys, "start_hour")
        .agg(
            _trips(),
            (F.sum("seconds") / F.sum("num_trips") / 60).alias("avg_duration_min"),
        )
        .withColumn(
            "pct_of_day",
            percent(
                "num_trips", F.sum("num_trips").over(Window.partitionBy(*group_keys))
            ),
        )
    )
