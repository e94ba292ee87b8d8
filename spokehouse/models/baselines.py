"""Descriptive models with exact solutions: a multiplicative calendar baseline and a linear weather regression."""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.numbers import percent, varies
from spokehouse.functions.times import is_weekend
from spokehouse.functions.weather import is_plausible_temperature
from spokehouse.models.poisson import fit_means
from spokehouse.operators.weather import with_weather
from spokehouse.schemas import RIDER_TYPES

_FACTORS = ("year", "month", "weekday")
_SLOPES = ("tavg_f", "is_rainy", "is_snowy", "is_weekend", "years")

# Reference date at which the `years` trend feature is zero.
YEARS_ORIGIN = "2020-01-01"


def _fit_factors(days: pa.Table) -> pa.Table:
    factor_values = [days[name].to_numpy() for name in _FACTORS]
    design = np.hstack(
        [values[:, None] == np.unique(values) for values in factor_values]
    ).astype(float)
    expected = fit_means(
        design,
        days["num_trips"].to_numpy(),
        np.ones(len(days)),
        np.zeros(design.shape[1]),
    )
    return days.drop_columns(list(_FACTORS)).append_column(
        "expected", pa.array(expected)
    )


def growth_adjusted_baseline(trips: DataFrame) -> DataFrame:
    """Compare each system's daily trip counts with a baseline of multiplicative year, month and weekday factors.

    Poisson regression on one-hot encoded factors makes the expected and actual totals match for every
    year, month of the year and weekday. Each system is fitted separately on one row per day.
    """
    return (
        trips.groupBy("system", "trip_date")
        .agg(F.count("*").alias("num_trips"))
        .selectExpr("*", *(f"{factor}(trip_date) AS {factor}" for factor in _FACTORS))
        .groupBy("system")
        .applyInArrow(
            _fit_factors,
            "system string, trip_date date, num_trips long, expected double",
        )
        .withColumn("pct_of_expected", percent("num_trips", "expected"))
    )


def _solve_least_squares(moments: pa.Table) -> pa.Table:
    """Solve for OLS coefficients from one row of means and covariances, with the target variable last.

    The coefficients are null if there is no unique solution.
    """
    means = np.array(moments["means"][0].as_py())
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = moments["covariances"][0].as_py()
    covariance += np.triu(covariance, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]

    stddevs = np.sqrt(np.diag(cov_xx))
    coefficients = None
    all_features_vary = all(moments["varying"][0].as_py()) and stddevs.all()
    if (
        all_features_vary
        and np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0] > 1e-11
    ):
        slopes = np.linalg.solve(cov_xx, cov_xy)
        coefficients = [means[-1] - slopes @ means[:-1], *slopes]
    solution = pa.array([coefficients], pa.list_(pa.float64()))
    return moments.select(["member_casual", "num_points"]).append_column(
        "coefficients", solution
    )


def weather_effects(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate the effects of temperature, rain, snow, weekends and annual trend on daily trips per rider type.

    Uses ordinary least squares. Spark aggregates the moments, leaving five normal equations to solve.
    """
    observations = (
        trips.where(F.col("member_casual").isin(*RIDER_TYPES))
        .groupBy("member_casual", "trip_date")
        .agg(F.count("*").alias("num_trips"))
        .transform(with_weather, weather)
        .where(is_plausible_temperature(F.col("tavg_f")) & F.isnotnull("is_rainy"))
        .withColumn("is_weekend", is_weekend("trip_date"))
        .withColumn("years", F.datediff("trip_date", F.lit(YEARS_ORIGIN)) / 365.25)
    )
    variables = [F.col(name).cast("double") for name in (*_SLOPES, "num_trips")]
    moments = observations.groupBy("member_casual").agg(
        F.count("*").alias("num_points"),
        F.array(*map(varies, variables[:-1])).alias("varying"),
        F.array(*map(F.avg, variables)).alias("means"),
        F.array(
            *(
                F.covar_pop(*pair)
                for pair in combinations_with_replacement(variables, 2)
            )
        ).alias("covariances"),
    )
    fitted = moments.groupBy("member_casual").applyInArrow(
        _solve_least_squares,
        "member_casual string, num_points long, coefficients array<double>",
    )
    coefficients_by_term = F.map_from_arrays(
        F.lit(["intercept", *_SLOPES]), "coefficients"
    )
    return fitted.select(
        "member_casual",
        F.explode(coefficients_by_term).alias("term", "coefficient"),
        "num_points",
    )
