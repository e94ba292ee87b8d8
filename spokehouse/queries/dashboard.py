"""Queries for the dashboard's filters, KPIs, trend and seasonal baseline."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import ridership, selection
from spokehouse.plans.dashboard import Dashboard
from spokehouse.queries import inputs

EXAMPLE_SELECTION = selection.Selection(
    start=datetime.date(2019, 1, 15),
    end=datetime.date(2023, 6, 15),
    systems=("NYC",),
    rider_types=("member", "casual"),
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, filters: selection.Selection = EXAMPLE_SELECTION
) -> DataFrame:
    """Return the KPIs and the values of all five charts for one selection of the stored serving table."""
    return Dashboard(
        inputs.create_serving_warehouse(spark, data_dir).serving, filters
    ).figures()


def select_slice(
    spark: SparkSession, data_dir: str, filters: selection.Selection = EXAMPLE_SELECTION
) -> DataFrame:
    """Return the rows of the stored serving table that match the filters."""
    return selection.select_slice(
        inputs.create_serving_warehouse(spark, data_dir).serving.read(), filters
    )


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range, systems and rider types available as filter values."""
    return selection.filter_domains(inputs.serving(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPIs."""
    return ridership.kpis(inputs.default_selection(spark, data_dir))


def kpis_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for every combination of year, system and rider type, with all subtotals."""
    return ridership.kpis_by_slice(inputs.default_selection(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per day."""
    return ridership.daily_totals(inputs.default_selection(spark, data_dir))


def rolling_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per day with its 28-day rolling average."""
    return ridership.rolling_daily_trips(inputs.default_selection(spark, data_dir))


def peak_and_trough_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with the most and the fewest trips."""
    return ridership.peak_and_trough_day(inputs.default_selection(spark, data_dir))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count per calendar month."""
    return ridership.monthly_totals(inputs.default_selection(spark, data_dir))


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the mean for the same calendar month across years."""
    return ridership.seasonal_baseline(inputs.default_selection(spark, data_dir))


def best_and_worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months furthest above and below their seasonal baseline."""
    return ridership.best_and_worst_month(inputs.default_selection(spark, data_dir))
