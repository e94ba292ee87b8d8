"""Test that the models recover simulated effects and beat baselines on holdout data without data leakage."""

import math
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokehouse.models import baselines, demand, disruptions, forecast, riders
from spokehouse.operators.weather import with_weather_flags, with_weather
from spokehouse.operators.weather_impact import temperature_correlation
from spokehouse.queries import inputs, models
from spokehouse.session import using_settings
from tests.support import assert_same_rows, collect_rows

FIRST_DAY = date(2020, 1, 1)
NUM_DAYS = 900
DAYS_AHEAD = 14
LAST_DAY = FIRST_DAY + timedelta(NUM_DAYS - 1)
DAY = timedelta(1)
SERIES = {
    ("NYC", "member"): 60,
    ("NYC", "casual"): 25,
    ("JC", "member"): 8,
    ("JC", None): 1,
}


@pytest.fixture(scope="module")
def days():
    """Generate synthetic daily weather and a ridership multiplier (`level`) driven by weather, weekday and growth."""
    rng = np.random.default_rng(5)
    day_index = np.arange(NUM_DAYS + DAYS_AHEAD)
    pdf = pd.DataFrame(
        {"date": [FIRST_DAY + timedelta(int(offset)) for offset in day_index]}
    )
    pdf["tavg"] = (
        55
        - 22 * np.cos(day_index / 365.25 * 2 * np.pi)
        + rng.normal(0, 7, len(day_index))
    )
    pdf["prcp"] = rng.choice([0, 0, 0, 0.2, 1.0], len(day_index))
    pdf["snow"] = pdf.prcp * 4 * (pdf.tavg < 33)
    is_weekend = np.array([day.weekday() >= 5 for day in pdf.date])
    pdf["level"] = np.exp(
        0.02 * (pdf.tavg - 55)
        - 0.6 * np.sqrt(pdf.prcp)
        - 0.2 * is_weekend
        + day_index / 2000
    )
    return pdf.assign(tmax=pdf.tavg + 8, tmin=pdf.tavg - 8)


@pytest.fixture(scope="module")
def weather(spark, days):
    """Return weather readings with realistic defects: missing days, duplicates, NaN and an out-of-range value."""
    readings = pd.concat(
        [days.drop(index=[40, 41, NUM_DAYS - 3, NUM_DAYS + 2]), days.iloc[100:105]],
        ignore_index=True,
    )
    readings.loc[200, "tavg"], readings.loc[210, "prcp"] = 999.0, math.nan
    return with_weather_flags(spark.createDataFrame(readings))


@pytest.fixture(scope="module")
def trips(spark, days):
    rng = np.random.default_rng(6)
    counts = [
        (day, *series_key, int(rng.poisson(base_rate * level)))
        for day, level in zip(days.date[:NUM_DAYS], days.level)
        for series_key, base_rate in SERIES.items()
    ]
    counts_df = spark.createDataFrame(
        counts, "trip_date date, system string, member_casual string, count int"
    )
    return counts_df.withColumn(
        "count", F.explode(F.array_repeat(F.lit(1), "count"))
    ).drop("count")


def _duplicate_matching_trips(trips, condition):
    return trips.union(trips.where(condition))


def test_baseline_is_multiplicative_and_preserves_marginal_totals(spark, data_dir):
    fitted = models.growth_adjusted_baseline(spark, data_dir).toPandas()
    assert fitted.num_trips.sum() == inputs.trips(spark, data_dir).count()
    for _, group in fitted.groupby("system"):
        dates = pd.to_datetime(group.trip_date).dt
        factors = [dates.year, dates.month, dates.weekday]
        for factor in factors:
            marginals = group.groupby(factor)[["num_trips", "expected"]].sum()
            assert list(marginals.expected) == pytest.approx(
                list(marginals.num_trips), rel=1e-8
            )
        design = np.hstack([pd.get_dummies(factor, dtype=float) for factor in factors])
        log_y = np.log(group.expected)
        assert design @ np.linalg.lstsq(design, log_y)[0] == pytest.approx(
            log_y.to_numpy(), abs=1e-8
        )


def test_weather_effects_match_numpy_least_squares(spark, data_dir):
    counts = (
        inputs.trips(spark, data_dir)
        .groupBy("member_casual", "trip_date")
        .count()
        .toPandas()
    )
    readings = inputs.weather(spark, data_dir).where(
        "tavg_f > -100 AND tavg_f <= 200 AND prcp_in IS NOT NULL"
    )
    samples = counts.merge(readings.toPandas(), left_on="trip_date", right_on="w_date")
    expected = []
    for rider_type, group in samples[
        samples.member_casual.isin(["member", "casual"])
    ].groupby("member_casual"):
        features = group[["tavg_f", "is_rainy", "is_snowy"]].assign(
            intercept=1,
            is_weekend=[day.weekday() >= 5 for day in group.trip_date],
            years=[(day - date(2020, 1, 1)).days / 365.25 for day in group.trip_date],
        )
        coefficients = np.linalg.lstsq(features.astype(float), group["count"])[0]
        expected += [
            (rider_type, term, float(value), len(group))
            for term, value in zip(features, coefficients)
        ]
    assert_same_rows(models.weather_effects(spark, data_dir), expected)


@pytest.mark.parametrize("is_snowy", ["false", "is_rainy"])
def test_weather_effects_are_empty_for_collinear_features(trips, weather, is_snowy):
    assert baselines.weather_effects(
        trips, weather.withColumn("is_snowy", F.expr(is_snowy))
    ).isEmpty()


@pytest.mark.parametrize("degrees", [31.3, 31.9, 63.7])
def test_constant_temperature_yields_no_correlation_or_effects_regardless_of_partitioning(
    spark, trips, days, degrees
):
    constant_weather = with_weather_flags(
        spark.createDataFrame(days.assign(tavg=degrees))
    )
    serving = with_weather(
        trips.groupBy(*trips.columns).agg(F.count("*").alias("num_trips")),
        constant_weather,
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_rows(temperature_correlation(serving).select("r")) == [
            (None,),
            (None,),
        ]
        assert collect_rows(baselines.weather_effects(trips, constant_weather)) == []


@pytest.mark.parametrize(
    ("model", "bound"),
    [(demand.weather_demand_model, 0.9), (forecast.forecast_backtest, 1.0)],
)
def test_daily_models_beat_their_baselines(
    spark, datasets, trips, weather, model, bound
):
    sample_result = model(
        inputs.trips(spark, datasets["sf0.01"]),
        inputs.weather(spark, datasets["sf0.01"]),
    )
    assert sample_result.error < bound * sample_result.baseline_error
    simulated_result = model(trips, weather)
    assert simulated_result.error < 0.4 * simulated_result.baseline_error


def test_holdout_days_do_not_leak_into_expected_demand(trips, weather):
    original, perturbed = (
        demand.weather_demand_model(df, weather).predictions.drop("num_trips")
        for df in (trips, _duplicate_matching_trips(trips, "day(trip_date) % 5 = 0"))
    )
    assert original.count() == 3 * (NUM_DAYS - 5)
    assert_same_rows(perturbed, original)


def test_weather_adjusted_months_beat_the_seasonal_mean(spark, datasets):
    months = models.weather_adjusted_months(spark, datasets["sf0.01"]).toPandas()
    seasonal_mean = months.groupby(
        pd.to_datetime(months.month_start).dt.month
    ).num_trips.transform("mean")
    assert (months.num_trips - months.expected).abs().mean() < 0.75 * (
        months.num_trips - seasonal_mean
    ).abs().mean()


def test_month_does_not_leak_into_its_own_prediction(trips, weather):
    original, doubled = (
        demand.weather_adjusted_months(df, weather)
        .where("month_start = '2021-05-01'")
        .first()
        for df in (
            trips,
            _duplicate_matching_trips(
                trips, "trunc(trip_date, 'month') = '2021-05-01'"
            ),
        )
    )
    assert doubled.expected == pytest.approx(original.expected)
    assert (original.pct_diff, doubled.pct_diff) == pytest.approx((0, 100), abs=10)


def test_backtest_has_no_lookahead_bias(trips, weather):
    origin = LAST_DAY - timedelta(14)
    truncated_weather = weather.where(F.col("w_date") <= origin + timedelta(3))
    original, perturbed = (
        forecast.forecast_backtest(*args, num_weeks=2).predictions.where(
            F.col("origin_date") == origin
        )
        for args in (
            (trips, weather),
            (
                _duplicate_matching_trips(trips, F.col("trip_date") > origin),
                truncated_weather,
            ),
        )
    )
    assert original.count() == 7
    assert_same_rows(
        perturbed.where("horizon <= 3").drop("num_trips"),
        original.where("horizon <= 3").drop("num_trips"),
    )


def test_forecast_tracks_future_weather_despite_misdated_trip(
    spark, days, trips, weather
):
    misdated_df = spark.createDataFrame(
        [(date(1021, 5, 1), "NYC", "member")], trips.schema
    )
    result = (
        forecast.ridership_forecast(trips.union(misdated_df), weather)
        .toPandas()
        .sort_values("trip_date")
    )
    assert len(result) == len(SERIES) * DAYS_AHEAD
    assert (result.forecast_low <= result.forecast).all() and (
        result.forecast < result.forecast_high
    ).all()
    members = result[(result.system == "NYC") & (result.member_casual == "member")]
    assert list(members.horizon[~members.has_weather]) == [3]
    expected = SERIES["NYC", "member"] * days.level[NUM_DAYS:].to_numpy()
    assert list(members.forecast[members.has_weather]) == pytest.approx(
        list(expected[members.has_weather]), rel=0.1
    )


def test_forecast_retains_series_and_history_despite_far_future_trip(
    spark, trips, weather
):
    misdated_df = spark.createDataFrame(
        [(LAST_DAY.replace(year=2091), "NYC", "member")], trips.schema
    )
    forecasts = (
        forecast.ridership_forecast(df, weather.limit(0))
        for df in (trips, trips.union(misdated_df))
    )
    series_key = F.struct("system", "member_casual")
    original, perturbed = (
        dict(collect_rows(days.groupBy(series_key).sum("forecast")))
        for days in forecasts
    )
    assert set(original) == set(SERIES) and perturbed == pytest.approx(
        original, rel=0.1
    )


def test_outage_longer_than_one_year_is_single_episode(trips, weather):
    start_date = date(2020, 11, 1)
    end_date = date(2021, 12, 5)
    in_outage = (F.col("system") == "NYC") & F.col("trip_date").between(
        start_date, end_date
    )
    (episode,) = disruptions.disruption_episodes(
        trips.where(~in_outage), weather
    ).collect()
    assert (episode.episode_start, episode.episode_end, episode.days_without_trips) == (
        start_date,
        end_date,
        400,
    )
    assert episode.lost_trips == pytest.approx(trips.where(in_outage).count(), rel=0.25)


def test_gap_after_misdated_trip_is_reported_without_affecting_other_dates(
    spark, trips, weather
):
    misdated_df = spark.createDataFrame(
        [(date(1970, 1, 1), "NYC", "member")], trips.schema
    )
    episodes = disruptions.disruption_episodes(
        trips.union(misdated_df), weather
    ).select("episode_start", "episode_end")
    assert sorted(collect_rows(episodes)) == [
        (date(1970, 1, 1), date(1970, 1, 1)),
        (date(1970, 1, 2), FIRST_DAY - DAY),
    ]


def test_detects_ridership_drop_without_weather_data(trips, weather):
    in_drop_period = "system = 'NYC' AND member_casual = 'member' AND trip_date BETWEEN '2021-07-05' AND '2021-07-18'"
    (episode,) = disruptions.disruption_episodes(
        trips.where(f"NOT ({in_drop_period})"),
        weather.where("w_date NOT BETWEEN '2021-07-05' AND '2021-07-18'"),
    ).collect()
    assert episode.days_without_weather == episode.num_days >= 12


def test_detects_ridership_drop_and_outage_but_ignores_bad_weather(trips, weather):
    assert disruptions.disruption_episodes(trips, weather).isEmpty()
    in_drop_period = "system = 'NYC' AND member_casual = 'member' AND trip_date BETWEEN '2021-03-10' AND '2021-04-20'"
    in_outage = f"system = 'JC' AND trip_date > '{LAST_DAY - timedelta(6)}'"
    disrupted_df = trips.where(f"NOT ({in_drop_period}) AND NOT ({in_outage})")
    episodes = (
        disruptions.disruption_episodes(disrupted_df, weather)
        .orderBy("system")
        .collect()
    )
    assert [(episode.system, episode.days_without_trips) for episode in episodes] == [
        ("JC", 6),
        ("NYC", 0),
    ]
    assert episodes[0].episode_end == LAST_DAY
    assert (episodes[1].episode_start, episodes[1].episode_end) == (
        date(2021, 3, 10),
        date(2021, 4, 20),
    )
    assert episodes[1].drop_pct == pytest.approx(100 * 60 / 85, abs=4)


def test_infers_rider_type_without_holdout_labels_or_demographics(spark, datasets):
    sample_df = inputs.trips(spark, datasets["sf0.01"])
    result = riders.infer_rider_type(sample_df)
    assert result.error < 0.9 * result.baseline_error
    is_holdout = "day(trip_date) % 5 = 0 AND member_casual IN ('member', 'casual')"
    assert (
        result.predictions.count()
        == sample_df.where(f"member_casual IS NULL OR {is_holdout}").count()
    )

    masked_df = sample_df.withColumn(
        "member_casual", F.expr(f"IF({is_holdout}, 'casual', member_casual)")
    )
    masked_result = riders.infer_rider_type(masked_df.drop("birth_year", "gender"))
    assert_same_rows(
        masked_result.predictions.drop("member_casual"),
        result.predictions.drop("member_casual"),
    )


@pytest.mark.parametrize(
    ("query", "rule"),
    [
        (models.weather_demand_model, "expected BETWEEN 0 AND 1e6"),
        (models.weather_adjusted_months, "expected > 0 AND expected < 1e6"),
        (models.forecast_backtest, "forecast BETWEEN 0 AND 1e6"),
        (models.ridership_forecast, "forecast BETWEEN 0 AND 1e6"),
        (models.infer_rider_type, "p_casual BETWEEN 0 AND 1"),
    ],
)
def test_models_handle_edge_case_and_empty_input(spark, datasets, query, rule):
    assert (
        query(spark, datasets["awkward"])
        .selectExpr(f"every(({rule}) IS TRUE)")
        .first()[0]
    )
    assert query(spark, datasets["empty"]).isEmpty()


def test_disruption_episodes_handle_edge_case_and_empty_input(spark, datasets):
    active_days = sorted(
        collect_rows(
            inputs.trips(spark, datasets["awkward"])
            .select("system", "trip_date")
            .distinct()
        )
    )
    gaps = [
        (a, start, end)
        for (a, start), (b, end) in pairwise(active_days)
        if a == b and (end - start).days > 30
    ]
    episodes = models.disruption_episodes(spark, datasets["awkward"]).collect()
    assert gaps and all(
        episode.days_without_trips > 0.9 * episode.num_days for episode in episodes
    )
    for system, prev_date, next_date in gaps:
        system_episodes = (episode for episode in episodes if episode.system == system)
        assert any(
            ep.episode_start <= prev_date + DAY and ep.episode_end >= next_date - DAY
            for ep in system_episodes
        )
    assert models.disruption_episodes(spark, datasets["empty"]).isEmpty()
