"""Estimate the probability that a trip with a missing rider type was made by a casual rider.

Trips are binned by features such as start time, duration and speed. A logistic regression is fitted
on the bins, whose number is bounded regardless of trip volume. A correction per start station then
accounts for the regression's residuals at that station.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.numbers import total
from spokehouse.models.scores import Evaluation, evaluate, is_holdout_day
from spokehouse.operators.joins import join_lookup
from spokehouse.schemas import RIDER_TYPES
from spokehouse.scratch import materialize_with_metrics

# Duration is binned in log2 steps of 0.5 relative to 10 minutes, and speed in log2 steps of 0.25 relative to 10 km/h.
_BINS = {
    "weekend": "int(weekday(trip_date) >= 5)",
    "hour": "hour(started_at)",
    "month": "month(trip_date)",
    "bike": "CASE rideable_type WHEN 'electric_bike' THEN 1 WHEN 'docked_bike' THEN 2 ELSE 0 END",
    "round_trip": "coalesce(start_station_id = end_station_id, false)",
    "length": "rint(2 * log2(least(greatest(duration_seconds, 75), 9600) / 600)) / 2",
    "speed": """CASE WHEN duration_seconds BETWEEN 60 AND 86400 AND distance_km_straight_line BETWEEN 0.05 AND 100
                THEN rint(4 * log2(least(greatest(distance_km_straight_line / duration_seconds * 360, 0.25), 2))) / 4
                END""",
}
_TERMS = (
    "weekend",
    "weekend = 0 AND hour BETWEEN 6 AND 9",
    "weekend = 0 AND hour BETWEEN 16 AND 19",
    "sin(hour * pi() / 12)",
    "cos(hour * pi() / 12)",
    "sin(month * pi() / 6)",
    "cos(month * pi() / 6)",
    "bike = 1",
    "bike = 2",
    "round_trip",
    "length",
    "greatest(length - 1, 0)",
    "speed IS NULL",
    "coalesce(speed, 0)",
    "greatest(speed, 0)",
    "least(speed + 1, 0)",
)
_STATION_KEY = ["system", "start_station_id"]

# Prior scales, in log-odds, for standardised coefficients and per-station corrections.
_TERM_PRIOR_SCALE = 0.2
_STATION_PRIOR_SCALE = 0.5


def _bin_trip_features(trips: DataFrame) -> DataFrame:
    """Select binned features, with a `casual` label for training rows and a `trip` struct for rows to score."""
    rider_type = F.col("member_casual")
    is_training = rider_type.isNotNull() & ~is_holdout_day("trip_date")
    return trips.where(rider_type.isNull() | rider_type.isin(*RIDER_TYPES)).select(
        *_STATION_KEY,
        *(F.expr(bin_expr).alias(name) for name, bin_expr in _BINS.items()),
        rider_type,
        F.when(is_training, (rider_type == "casual").cast("int")).alias("casual"),
        F.when(
            ~is_training, F.struct("source_file", "ride_id", "started_at", "ended_at")
        ).alias("trip"),
    )


def _fit_log_odds(train_df: DataFrame, num_trips: int, num_casual: int) -> Column:
    """Fit a logistic regression on per-bin counts and return its log-odds as an expression over the bin columns."""
    if num_casual in (0, num_trips):
        return F.lit(math.log((num_casual + 0.5) / (num_trips - num_casual + 0.5)))
    terms = [F.expr(f"double({term})") for term in _TERMS]
    bins = (
        train_df.groupBy(*_BINS)
        .agg(F.count("*").alias("weight"), F.avg("casual").alias("label"))
        .select("weight", "label", array_to_vector(F.array(*terms)).alias("features"))
        .persist()
    )
    fisher_information = num_casual * (1 - num_casual / num_trips)
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=_TERM_PRIOR_SCALE**-2 / fisher_information,
        tol=1e-3,
    )
    try:
        model = regression.fit(bins)
    finally:
        bins.unpersist()
    return sum(
        (term * float(coef) for term, coef in zip(terms, model.coefficients)),
        F.lit(model.intercept),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def infer_rider_type(trips: DataFrame) -> Evaluation:
    """Predict `p_casual` for trips with a missing rider type and for labelled holdout trips.

    Reports mean squared error on the holdout trips. The baseline always predicts the training set's casual share.
    """
    binned, metrics = materialize_with_metrics(
        _bin_trip_features(trips), trips=F.count("casual"), casual=total("casual")
    )
    train_df = binned.where("casual IS NOT NULL")
    num_trips = metrics["trips"]
    num_casual = metrics["casual"]
    log_odds = _fit_log_odds(train_df, num_trips, num_casual)

    # Take one Newton step from zero, regularised so corrections for low-volume stations stay near zero.
    p = F.col("p")
    correction = F.sum(F.col("casual") - p) / (
        F.sum(p * (1 - p)) + _STATION_PRIOR_SCALE**-2
    )
    stations = (
        train_df.withColumn("p", _sigmoid(log_odds))
        .groupBy(*_STATION_KEY)
        .agg(correction.alias("correction"))
    )

    scored = join_lookup(
        binned.where("casual IS NULL"), stations, _STATION_KEY, "left"
    ).select(
        "system",
        "trip.*",
        "start_station_id",
        "member_casual",
        _sigmoid(log_odds + F.coalesce("correction", F.lit(0.0))).alias("p_casual"),
    )
    label = (F.col("member_casual") == "casual").cast("double")
    return evaluate(
        "Rider type, mean squared error on held-out trips",
        scored,
        columns=scored.columns,
        error=(label - F.col("p_casual")) ** 2,
        baseline_error=(label - (num_casual / num_trips if num_trips else 0.5)) ** 2,
    )
