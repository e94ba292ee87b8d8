"""Weather-adjusted demand models that separate weather effects from operational changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.numbers import percent
from spokehouse.functions.times import month_start
from spokehouse.models.daily import (
    fill_calendar,
    usable_weather,
    with_expected_trips,
    with_out_of_month_expected,
)
from spokehouse.models.scores import Evaluation, evaluate, is_holdout_day
from spokehouse.schemas import RIDER_TYPES, SUMMARY_KEY
from spokehouse.scratch import materialize

_SERIES_KEY = ("system", "member_casual")


def weather_demand_model(trips: DataFrame, weather: DataFrame) -> Evaluation:
    """Predict trips per system and rider type for each day that has trips and usable weather.

    Reports mean squared error on the holdout days. The baseline is the training mean for the
    same series and month of the year.
    """
    counts = materialize(
        trips.groupBy(*SUMMARY_KEY).agg(F.count("*").alias("num_trips"))
    )
    date_ranges = (
        counts.where(F.col("member_casual").isin(*RIDER_TYPES))
        .select(*_SERIES_KEY)
        .distinct()
        .withColumn("from_date", counts.select(F.min("trip_date")).scalar())
        .withColumn("to_date", counts.select(F.max("trip_date")).scalar())
    )
    daily_weather = usable_weather(weather).join(counts, "trip_date", "semi")
    days = fill_calendar(counts, date_ranges, _SERIES_KEY).join(
        daily_weather, "trip_date"
    )

    is_holdout = F.col("is_holdout")
    actual = F.col("num_trips")
    month_window = Window.partitionBy(*_SERIES_KEY, F.month("trip_date"))
    scored = with_expected_trips(
        days.withColumn("is_holdout", is_holdout_day("trip_date")),
        _SERIES_KEY,
        ~is_holdout,
    )
    return evaluate(
        "Daily demand, mean squared error on held-out days",
        scored.withColumn(
            "month_mean", F.avg(F.when(~is_holdout, actual)).over(month_window)
        ),
        columns=[*SUMMARY_KEY, "num_trips", "is_holdout", "expected"],
        error=F.when(is_holdout, (actual - F.col("expected")) ** 2),
        baseline_error=F.when(is_holdout, (actual - F.col("month_mean")) ** 2),
    )


def weather_adjusted_months(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare monthly trip counts with out-of-fold predictions, using only days with usable weather."""
    days = (
        trips.groupBy("trip_date")
        .agg(F.count("*").alias("num_trips"))
        .join(usable_weather(weather), "trip_date")
    )
    return (
        with_out_of_month_expected(days, [])
        .groupBy(month_start("trip_date"))
        .agg(
            F.count("*").alias("num_days"),
            F.sum("num_trips").alias("num_trips"),
            F.sum("expected").alias("expected"),
        )
        .withColumn(
            "pct_diff", percent(F.col("num_trips") - F.col("expected"), "expected")
        )
    )
