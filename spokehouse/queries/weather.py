"""Queries on the weather source and the effects of weather on ridership."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import weather, weather_impact
from spokehouse.queries import inputs
from spokehouse.schemas import SUMMARY_KEY
from spokehouse.sources.dataset import read_with_inferred_schema


def weather_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather source's column names and stored data types."""
    return weather.describe_columns(
        read_with_inferred_schema(spark, data_dir, "weather_daily")
    )


def weather_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest weather rows."""
    return weather.get_earliest_readings(
        read_with_inferred_schema(spark, data_dir, "weather_daily")
    )


def map_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize weather readings to standard column names and units."""
    return weather.normalize_weather(inputs.readings(spark, data_dir))


def weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized weather readings with rain and snow flags."""
    return inputs.weather(spark, data_dir)


def temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature band of each selected serving row, excluding rows without one."""
    banded_df = weather_impact.with_temperature_band(
        inputs.default_selection(spark, data_dir)
    )
    return banded_df.select(
        *SUMMARY_KEY, "num_trips", "tavg_f", "temp_band", "band_order"
    )


def day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each selected serving row with non-null weather flags as Dry, Rainy or Snowy."""
    labelled_df = weather_impact.with_day_type(
        inputs.default_selection(spark, data_dir)
    )
    return labelled_df.select(*SUMMARY_KEY, "num_trips", "day_type")


def temperature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for plotting ridership against temperature."""
    return weather_impact.temperature_points(inputs.default_selection(spark, data_dir))


def temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between temperature and ridership per rider type."""
    return weather_impact.temperature_correlation(
        inputs.default_selection(spark, data_dir)
    )


def rider_share_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider type's share of trips in each of the five temperature bands."""
    return weather_impact.rider_share_by_band(inputs.default_selection(spark, data_dir))


def casual_share_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the casual rider share on hot days to that on freezing days."""
    return weather_impact.casual_share_uplift(inputs.default_selection(spark, data_dir))


def avg_trips_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average trips per dry, rainy and snowy day for each rider type."""
    return weather_impact.avg_trips_by_day_type(
        inputs.default_selection(spark, data_dir)
    )


def snow_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider type's drop in daily trips on snowy days relative to dry days."""
    return weather_impact.snow_drop(inputs.default_selection(spark, data_dir))


def promotion_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather conditions by casual trips per day within each system."""
    return weather_impact.promotion_targets(inputs.default_selection(spark, data_dir))


def matched_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridership on rainy and snowy days with the dry-day baseline for the same month."""
    return weather_impact.matched_weather_effect(
        inputs.default_selection(spark, data_dir)
    )


def hourly_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly trip counts and average durations by weather condition, for weekdays and weekends."""
    return weather_impact.hourly_weather_profile(
        inputs.trips(spark, data_dir), inputs.weather(spark, data_dir)
    )
