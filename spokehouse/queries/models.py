"""Queries that fit models to the trips. Those with a holdout set log both model and baseline error."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import baselines, demand, disruptions, forecast, riders
from spokehouse.queries import inputs


def growth_adjusted_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily trips with a baseline decomposed into yearly growth, seasonality and day-of-week effects."""
    return baselines.growth_adjusted_baseline(inputs.trips(spark, data_dir))


def weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the marginal effects of temperature (per degree), rain and snow on daily trips by rider type."""
    return baselines.weather_effects(
        inputs.trips(spark, data_dir), inputs.weather(spark, data_dir)
    )


def weather_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict daily trips from weather and calendar features, holding out every fifth day."""
    return demand.weather_demand_model(
        inputs.trips(spark, data_dir), inputs.weather(spark, data_dir)
    ).predictions


def weather_adjusted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly trip counts with the counts expected from the observed weather."""
    return demand.weather_adjusted_months(
        inputs.trips(spark, data_dir), inputs.weather(spark, data_dir)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest seven-day forecasts over the last 26 weeks against actual counts and a naive baseline."""
    return forecast.forecast_backtest(
        inputs.trips(spark, data_dir), inputs.weather(spark, data_dir)
    ).predictions


def ridership_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast trips per system and rider type for the two weeks after the last loaded trip."""
    return forecast.ridership_forecast(
        inputs.trips(spark, data_dir), inputs.weather(spark, data_dir)
    )


def infer_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a casual rider for unlabeled trips and the holdout set."""
    return riders.infer_rider_type(inputs.trips(spark, data_dir)).predictions


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect date ranges when a system's ridership dropped more than seasonality, growth and weather explain."""
    return disruptions.disruption_episodes(
        inputs.trips(spark, data_dir), inputs.weather(spark, data_dir)
    )
