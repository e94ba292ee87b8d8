"""Trip data quality audits, and reconciliation across pipeline stages and against the control table."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import audits, reconcile
from spokehouse.operators.summary import daily_counts_and_means, daily_summary
from spokehouse.operators.weather import with_weather
from spokehouse.queries import inputs
from spokehouse.schemas import SUMMARY_KEY
from spokehouse.scratch import materialize
from spokehouse.sources.dataset import read_table


def _read_control_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "control_trips")


def _summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts_and_means(inputs.trips(spark, data_dir)).select(
        *SUMMARY_KEY, "num_trips"
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage and the rows dropped by timestamp parsing."""
    return reconcile.stage_row_counts(inputs.raw(spark, data_dir))


def weather_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the weather join preserves the summary row count, and count rows with a temperature."""
    summary = materialize(_summary_counts(spark, data_dir))
    return reconcile.weather_join_audit(
        summary, with_weather(summary, inputs.weather(spark, data_dir))
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dashboard's full-range total with the summary total and break down the difference."""
    summary = materialize(_summary_counts(spark, data_dir))
    weather = inputs.weather(spark, data_dir)
    return reconcile.reconcile_totals(summary, with_weather(summary, weather), weather)


def reconcile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily trip counts against the control table."""
    return reconcile.reconcile_daily(
        inputs.trips(spark, data_dir), _read_control_trips(spark, data_dir)
    )


def reconcile_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per monthly file and chunk against the control table."""
    return reconcile.reconcile_source_files(
        inputs.raw(spark, data_dir), _read_control_trips(spark, data_dir)
    )


def explain_reconciliation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly differences from the control table to missing files, incomplete files and surplus rows."""
    return reconcile.explain_reconciliation_gap(reconcile_source_files(spark, data_dir))


def reconcile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level mismatches between the cleaned trips and the control table."""
    return reconcile.reconcile_trips(
        inputs.trips(spark, data_dir), _read_control_trips(spark, data_dir)
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where a system has no trips or temperature data is missing."""
    return audits.coverage_gaps(
        inputs.trips(spark, data_dir), inputs.weather(spark, data_dir)
    )


def time_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by source file and timestamp format."""
    return audits.time_format_census(inputs.raw(spark, data_dir))


def duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous durations per month and measure their effect on the mean."""
    return audits.duration_audit(inputs.raw(spark, data_dir))


def distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often unusable coordinates and round trips make straight-line distance unreliable."""
    return audits.distance_audit(inputs.trips(spark, data_dir))


def source_era_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness by month and source schema era."""
    return audits.source_era_profile(inputs.trips(spark, data_dir))


def repeated_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides with duplicate records."""
    return audits.repeated_rides(inputs.raw(spark, data_dir))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files containing trips dated outside the file's month."""
    return audits.misfiled_trips(inputs.trips(spark, data_dir))


def clock_change_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that span a daylight saving time transition, with their actual elapsed time."""
    return audits.clock_change_trips(inputs.trips(spark, data_dir))


def median_rank_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank error of each approximate median in the daily summary."""
    trips = inputs.trips(spark, data_dir)
    return audits.median_rank_errors(trips, daily_summary(trips))


def weather_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates with missing, duplicate or implausible weather readings and count the affected trips."""
    return audits.weather_faults(
        inputs.trips(spark, data_dir), inputs.weather(spark, data_dir)
    )
