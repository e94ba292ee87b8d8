"""Inspect daily weather data, normalize it to a standard schema and join it to the summary."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.numbers import nan_to_null

# Minimum precipitation and snowfall for a day to count as rainy and snowy, respectively.
RAIN_THRESHOLD_INCHES = 0.01
SNOW_THRESHOLD_INCHES = 0.1


@dataclass(frozen=True)
class WeatherSource:
    """Column name mapping and temperature unit of a source weather table."""

    date: str = "date"
    tavg: str = "tavg"
    tmax: str = "tmax"
    tmin: str = "tmin"
    prcp: str = "prcp"
    snow: str = "snow"
    celsius: bool = False


STANDARD_SOURCE = WeatherSource()


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the column names and data types in schema order, without scanning any data."""
    columns = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.sparkSession.tvf.inline(F.array(*columns))


def get_earliest_readings(
    readings: DataFrame, source: WeatherSource = STANDARD_SOURCE, limit: int = 5
) -> DataFrame:
    """Return the earliest readings unchanged, so their units can be checked manually."""
    return readings.orderBy(source.date, *readings.columns).limit(limit)


def normalize_weather(
    readings: DataFrame, source: WeatherSource = STANDARD_SOURCE
) -> DataFrame:
    """Return the readings with standard column names, in Fahrenheit and inches, with NaN replaced by null."""

    def to_double(name: str) -> Column:
        return nan_to_null(F.col(name).cast("double"))

    def to_fahrenheit(name: str) -> Column:
        return to_double(name) * 9 / 5 + 32 if source.celsius else to_double(name)

    return readings.select(
        F.col(source.date).cast("date").alias("w_date"),
        to_fahrenheit(source.tavg).alias("tavg_f"),
        to_fahrenheit(source.tmax).alias("tmax_f"),
        to_fahrenheit(source.tmin).alias("tmin_f"),
        to_double(source.prcp).alias("prcp_in"),
        to_double(source.snow).alias("snow_in"),
    )


def with_weather_flags(
    readings: DataFrame,
    source: WeatherSource = STANDARD_SOURCE,
    rain_threshold_inches: float = RAIN_THRESHOLD_INCHES,
    snow_threshold_inches: float = SNOW_THRESHOLD_INCHES,
) -> DataFrame:
    """Normalize the readings and add `is_rainy` and `is_snowy`.

    Null precipitation yields a null `is_rainy`. Null snowfall is treated as no snow, because
    stations leave it blank outside winter.
    """
    return normalize_weather(readings, source).withColumns(
        {
            "is_rainy": F.col("prcp_in") >= rain_threshold_inches,
            "is_snowy": F.coalesce(
                F.col("snow_in") >= snow_threshold_inches, F.lit(False)
            ),
        }
    )


def with_weather(days: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join `days` to the output of `with_weather_flags` on `trip_date`. Duplicate weather dates fan out.

    Call this after aggregating. Spark broadcasts the weather table as long as its on-disk size is small.
    """
    return days.join(weather, F.col("trip_date") == F.col("w_date"), "left").drop(
        "w_date"
    )
