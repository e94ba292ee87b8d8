"""End-to-end pipeline: archives, uniform outputs, raw trips, daily summary, serving table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from spokehouse.operators.weather import STANDARD_SOURCE, WeatherSource
from spokehouse.plans.ingest import ingest_archives
from spokehouse.plans.warehouse import StageCounts, Warehouse, WeatherJoinStats
from spokehouse.sources.uniform import UniformStore


@dataclass(frozen=True)
class RunReport:
    """Ingestion status per archive, row counts per stage and weather join statistics."""

    archives: DataFrame
    stages: StageCounts
    weather: WeatherJoinStats


def run_all(
    source_folder: str,
    output_folder: str,
    warehouse: Warehouse,
    readings: DataFrame,
    source: WeatherSource = STANDARD_SOURCE,
) -> RunReport:
    """Ingest new archives, then rebuild the warehouse from all outputs.

    Safe to interrupt at any stage: completed outputs are skipped on the next run, and each
    table is updated atomically.
    """
    spark = readings.sparkSession
    ingest_report = ingest_archives(spark, source_folder, output_folder)
    stage_counts = warehouse.build(UniformStore(spark, output_folder))
    return RunReport(
        ingest_report, stage_counts, warehouse.add_weather(readings, source)
    )
