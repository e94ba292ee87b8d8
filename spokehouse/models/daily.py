"""Daily trip count model shared by the demand, forecast and disruption jobs.

Spark aggregates trips to one row per day and series and computes the features. Each series, and each
cross-validation fold of it, is then fitted in a separate task. A series has at most 366 rows per year,
regardless of trip volume.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.functions.times import month_index
from spokehouse.functions.weather import is_plausible_temperature
from spokehouse.models.poisson import fit_robust_means

# SQL expressions for the terms of the log-linear model, each mapped to the prior scale of its coefficient.
_CALENDAR_TERMS = {
    "weekday(trip_date) >= 5": 0.5,
    **{f"weekday(trip_date) = {day}": 0.03 for day in range(7)},
    "sin(2 * pi() * dayofyear(trip_date) / 365.25)": 0.1,
    "cos(2 * pi() * dayofyear(trip_date) / 365.25)": 0.1,
}
_WARMTH = "(least(greatest(tavg_f, 0), 100) - 55) / 20"
_WEATHER_TERMS = {
    _WARMTH: 0.5,
    f"pow({_WARMTH}, 2)": 0.1,
    f"pow({_WARMTH}, 3)": 0.05,
    "rainy": 0.3,
    "sqrt(prcp_in)": 0.5,
    "log1p(prcp_in)": 0.5,
    "snowy": 0.3,
    "log1p(snow_in)": 0.2,
}
_LEVEL_SIZE = 100.0
_GROWTH_SIZE = 0.3
_GROWTH_CHANGE_SIZE = 0.05
_DAYS_PER_GROWTH_RATE = 365

# Not a multiple of 12, so a fold never contains the same month from consecutive years.
MONTH_FOLDS = 13

# A gap longer than this multiple of the median interval between trip dates is a service pause, not zero demand.
PAUSE_WAITS = 28


def usable_weather(weather: DataFrame) -> DataFrame:
    """Return one row per `trip_date` with a plausible temperature and non-null precipitation, averaging duplicates."""

    def avg_clipped_inches(name: str) -> Column:
        return F.avg(F.least(F.greatest(name, F.lit(0.0)), F.lit(50.0))).alias(name)

    return (
        weather.where(
            is_plausible_temperature(F.col("tavg_f")) & F.isnotnull("prcp_in")
        )
        .groupBy(F.col("w_date").alias("trip_date"))
        .agg(
            F.avg("tavg_f").alias("tavg_f"),
            avg_clipped_inches("prcp_in"),
            avg_clipped_inches("snow_in"),
            F.avg(F.col("is_rainy").cast("int")).alias("rainy"),
            F.avg(F.col("is_snowy").cast("int")).alias("snowy"),
        )
    )


def fill_calendar(
    counts: DataFrame, ranges: DataFrame, series_cols: Sequence[str]
) -> DataFrame:
    """Expand each `from_date` to `to_date` range into one row per date, filling missing `num_trips` with 0."""
    dates = ranges.withColumn(
        "trip_date", F.explode(F.sequence("from_date", "to_date"))
    ).drop("from_date", "to_date")
    return dates.join(counts, [*series_cols, "trip_date"], "left").fillna(
        0, ["num_trips"]
    )


def with_idle_runs(
    dates: DataFrame, series_cols: Sequence[str], last_date: Column
) -> DataFrame:
    """Add `idle_days`, the gap after each `trip_date` in a series up to `last_date`, and an `is_pause` flag.

    A pause is an outage or a gap caused by a misdated trip, so it carries no information about demand.
    """
    series_window = Window.partitionBy(*series_cols)
    next_date = F.coalesce(
        F.lead("trip_date").over(series_window.orderBy("trip_date")),
        F.date_add(last_date, 1),
    )
    gaps = dates.withColumn("idle_days", F.datediff(next_date, "trip_date") - 1)
    median_interval = F.percentile_approx("idle_days", 0.5).over(series_window) + 1
    return gaps.withColumn(
        "is_pause", F.col("idle_days") > PAUSE_WAITS * median_interval
    )


def _column_to_matrix(days: pa.Table, name: str) -> np.ndarray:
    return (
        days[name]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(days), -1)
    )


def _build_growth_terms(
    years: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, list[float]]:
    """Return the intercept and piecewise linear trend terms, with their prior scales.

    The growth rate can change after each full year of training days.
    """
    train = years[train_mask] if train_mask.any() else years
    knots = train[
        _DAYS_PER_GROWTH_RATE : len(train)
        - _DAYS_PER_GROWTH_RATE // 2 : _DAYS_PER_GROWTH_RATE
    ]
    terms = np.column_stack(
        [
            np.ones(len(years)),
            years - np.median(train),
            *(np.maximum(years - k, 0) for k in knots),
        ]
    )
    return terms, [_LEVEL_SIZE, _GROWTH_SIZE] + [_GROWTH_CHANGE_SIZE] * len(knots)


def _fit_series(days: pa.Table) -> pa.Table:
    days = days.sort_by("trip_date")
    weights = days["weight"].to_numpy()
    has_weather = days["tavg_f"].is_valid().to_numpy()
    growth, growth_scales = _build_growth_terms(
        days["clock"].to_numpy() / 365.25, weights > 0
    )
    calendar = _column_to_matrix(days, "calendar")
    weather = _column_to_matrix(days, "weather")

    # Impute missing weather with a seasonal regression fitted on the training days.
    season = np.column_stack([growth[:, 0], calendar[:, -2:]])
    observed = has_weather & (weights > 0)
    imputed = season @ np.linalg.solve(
        season[observed].T @ season[observed] + np.eye(3),
        season[observed].T @ weather[observed],
    )
    design = np.hstack(
        [growth, calendar, np.where(has_weather[:, None], weather, imputed)]
    )

    prior_scales = np.array(
        [*growth_scales, *_CALENDAR_TERMS.values(), *_WEATHER_TERMS.values()]
    )
    expected, dispersion = fit_robust_means(
        design, days["num_trips"].to_numpy(), weights, prior_scales**-2
    )
    fitted = days.drop_columns(["calendar", "weather", "clock"]).append_column(
        "expected", pa.array(expected)
    )
    return fitted.append_column("dispersion", pa.array(np.full(len(days), dispersion)))


def with_expected_trips(
    days: DataFrame,
    series_cols: Sequence[str],
    weight: Column,
    clock: Column | None = None,
) -> DataFrame:
    """Fit each series and add the daily `expected` trip count (always positive) and the series' `dispersion`.

    `days` must contain `trip_date`, `num_trips` and the `usable_weather` columns, which may be null. Rows with
    `weight` 0 are predicted but do not affect the fit. `clock` is the trend's time index in days. It defaults
    to the calendar date; a custom index can skip service pauses.
    """

    def build_feature_array(term_scales: dict[str, float]) -> Column:
        return F.expr(
            "array(" + ", ".join(f"double({term})" for term in term_scales) + ")"
        )

    weighted = days.withColumn("weight", weight.cast("double"))
    schema = (
        StructType(list(weighted.schema))
        .add("expected", "double")
        .add("dispersion", "double")
    )
    features = weighted.withColumns(
        {
            "calendar": build_feature_array(_CALENDAR_TERMS),
            "weather": build_feature_array(_WEATHER_TERMS),
        }
    )
    features = features.withColumn(
        "clock", F.unix_date("trip_date") if clock is None else clock
    )
    return (
        features.groupBy(*series_cols).applyInArrow(_fit_series, schema).drop("weight")
    )


def with_out_of_month_expected(
    days: DataFrame, series_cols: Sequence[str], clock: Column | None = None
) -> DataFrame:
    """Add out-of-fold `with_expected_trips` predictions, scoring each month with a model not trained on it."""
    is_holdout = month_index("trip_date") % MONTH_FOLDS == F.col("fold")
    folds = days.withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(MONTH_FOLDS - 1)))
    )
    return (
        with_expected_trips(folds, [*series_cols, "fold"], ~is_holdout, clock)
        .where(is_holdout)
        .drop("fold")
    )
