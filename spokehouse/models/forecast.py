"""Short-term ridership forecasting and backtesting based on trip history and upcoming weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.models.daily import usable_weather, with_expected_trips, with_idle_runs
from spokehouse.models.scores import Evaluation, evaluate
from spokehouse.schemas import SUMMARY_KEY
from spokehouse.scratch import materialize_with_metrics

# Training weights decay exponentially with this half-life, measured in service days.
HALF_LIFE_DAYS = 540

# Forecasts are scaled by the ratio of actual to fitted trips over the last LEVEL_DAYS. LEVEL_SHIFT is the
# prior scale of that shift, and controls how strongly the ratio shrinks towards 1 at low trip counts.
LEVEL_DAYS = 14
LEVEL_SHIFT = 0.03

# Z-score for a two-sided 90% prediction interval.
_INTERVAL_Z_SCORE = 1.645


def _aggregate_daily_history(
    trips: DataFrame, *group_cols: Column | str
) -> tuple[DataFrame, Column]:
    """Return trip counts by date and `group_cols`, along with the last trip date."""
    daily_counts = trips.groupBy("trip_date", *group_cols).agg(
        F.count("*").alias("num_trips")
    )
    counts, metrics = materialize_with_metrics(
        daily_counts, last_day=F.max(F.unix_date("trip_date"))
    )
    return counts, F.date_from_unix_date(F.lit(metrics["last_day"]))


def _build_forecast_calendar(
    counts: DataFrame, origins: Column, num_days: int
) -> DataFrame:
    """For each `origin_date` in the `origins` array, return all service days up to it and the next `num_days` days.

    `horizon` indexes the days, with 1 on the day after the origin. It skips service pauses, so neither an
    outage nor a misdated trip reduces the weight of earlier history.
    """
    dates = (
        counts.select("trip_date")
        .distinct()
        .withColumn("origin_date", F.explode(origins))
    )
    history = with_idle_runs(
        dates.where("trip_date <= origin_date"), ["origin_date"], F.col("origin_date")
    )
    service_dates = F.expr(
        "sequence(trip_date, trip_date + IF(is_pause, 0, idle_days))"
    )
    past = history.select("origin_date", F.explode(service_dates).alias("trip_date"))
    recency_window = Window.partitionBy("origin_date").orderBy(F.desc("trip_date"))
    future = (
        dates.select("origin_date")
        .distinct()
        .selectExpr("*", f"explode(sequence(1, {num_days})) AS horizon")
    )
    future = future.withColumn("trip_date", F.date_add("origin_date", "horizon"))
    return past.withColumn(
        "horizon", 1 - F.row_number().over(recency_window)
    ).unionByName(future)


def _forecast_days(
    days: DataFrame, weather: DataFrame, series_cols: Sequence[str]
) -> DataFrame:
    """Train on rows with `horizon <= 0` and return the future rows with a `forecast` column."""
    horizon = F.col("horizon")
    weight = F.when(
        horizon <= 0, F.pow(F.lit(2.0), horizon / HALF_LIFE_DAYS)
    ).otherwise(0)
    days = days.fillna(0, ["num_trips"]).join(
        usable_weather(weather), "trip_date", "left"
    )
    fitted = with_expected_trips(days, series_cols, weight, clock=horizon)

    pseudocount = F.col("dispersion") / LEVEL_SHIFT**2
    actual, expected = (
        F.sum(
            F.when(horizon.between(1 - LEVEL_DAYS, 0), F.col(name)).otherwise(0)
        ).over(Window.partitionBy(*series_cols))
        for name in ("num_trips", "expected")
    )
    level_factor = (actual + pseudocount) / (expected + pseudocount)
    return fitted.withColumn("forecast", F.col("expected") * level_factor).where(
        horizon > 0
    )


def ridership_forecast(
    trips: DataFrame, weather: DataFrame, num_days: int = 14
) -> DataFrame:
    """Forecast trips per system and rider type (including null) for the `num_days` days after the last trip.

    Includes a 90% prediction interval. Days without usable weather (`has_weather` is false) use imputed
    seasonal weather.
    """
    # Wrap the join key in a struct to make the join null-safe.
    counts, last_date = _aggregate_daily_history(
        trips, F.struct("system", "member_casual").alias("series")
    )
    ranges = counts.groupBy("series").agg(
        F.min("trip_date").alias("from_date"), F.max(last_date).alias("origin_date")
    )
    days = ranges.join(
        _build_forecast_calendar(counts, F.array(last_date), num_days), "origin_date"
    ).where("trip_date >= from_date")
    days = (
        days.join(counts, ["series", "trip_date"], "left")
        .select("*", "series.*")
        .drop("series")
    )
    forecast = F.col("forecast")
    margin = _INTERVAL_Z_SCORE * F.sqrt(
        forecast * F.col("dispersion") + (forecast * LEVEL_SHIFT) ** 2
    )
    return _forecast_days(days, weather, ["system", "member_casual"]).select(
        *SUMMARY_KEY,
        "horizon",
        "forecast",
        F.greatest(forecast - margin, F.lit(0.0)).alias("forecast_low"),
        (forecast + margin).alias("forecast_high"),
        F.isnotnull("tavg_f").alias("has_weather"),
        "tavg_f",
        "prcp_in",
        "snow_in",
    )


def forecast_backtest(
    trips: DataFrame, weather: DataFrame, num_weeks: int = 26
) -> Evaluation:
    """Run a rolling-origin backtest of seven-day total trip forecasts over the last `num_weeks` weeks.

    Each forecast is trained only on data up to its origin date. Reports mean absolute error. The baseline
    is a seasonal naive forecast: the count from seven days earlier.
    """
    counts, last_date = _aggregate_daily_history(trips)
    origins = F.array(
        *(F.date_sub(last_date, 7 * weeks) for weeks in range(1, num_weeks + 1))
    )
    naive_counts = counts.select(
        F.date_add("trip_date", 7).alias("trip_date"),
        F.col("num_trips").alias("naive_trips"),
    )
    backtest_days = (
        _build_forecast_calendar(counts, origins, 7)
        .join(counts, "trip_date", "left")
        .join(naive_counts, "trip_date", "left")
    )
    forecasts = _forecast_days(
        backtest_days.fillna(0, ["naive_trips"]), weather, ["origin_date"]
    )
    return evaluate(
        "Seven-day forecast, mean absolute error",
        forecasts.withColumnRenamed("trip_date", "target_date"),
        columns=[
            "origin_date",
            "horizon",
            "target_date",
            "num_trips",
            "naive_trips",
            "forecast",
        ],
        error=F.abs(F.col("num_trips") - F.col("forecast")),
        baseline_error=F.abs(F.col("num_trips") - F.col("naive_trips")),
    )
