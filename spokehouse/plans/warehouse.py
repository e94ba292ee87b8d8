"""The warehouse: raw trips, the views that clean and aggregate them, the daily summary and the serving table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.functions.times import parse_time
from spokehouse.operators.summary import daily_summary
from spokehouse.operators.trips import unify_trips, unparsed_trips
from spokehouse.operators.weather import (
    STANDARD_SOURCE,
    WeatherSource,
    with_weather_flags,
    with_weather,
)
from spokehouse.scratch import Scratch
from spokehouse.session import (
    SKETCH_AGGREGATION_CONF,
    ARROW_BATCH_CONF,
    set_defaults,
    using_settings,
)
from spokehouse.sources.raw_trips import RawTrips
from spokehouse.sources.tables import StoredTable, TableWrite, get_unprocessed_writes
from spokehouse.sources.uniform import UniformStore

log = logging.getLogger(__name__)

TRIPS_VIEW = "trips_unified"
SUMMARY_VIEW = "daily_summary"


@dataclass(frozen=True)
class StageCounts:
    """Row counts per stage. `raw_rows - cleaned_rows` is the number dropped for unparseable timestamps."""

    raw_rows: int
    cleaned_rows: int
    summary_rows: int


@dataclass(frozen=True)
class WeatherJoinStats:
    """Weather join statistics. The row counts differ if a trip date has duplicate weather readings."""

    summary_rows: int
    serving_rows: int
    rows_match: bool
    rows_with_weather: int
    pct_with_weather: float | None


def publish_trips_view(raw: DataFrame) -> DataFrame:
    """Create or replace the temp view of cleaned trips, and return them."""
    trips = unify_trips(raw)
    trips.createOrReplaceTempView(TRIPS_VIEW)
    return trips


def publish_views(raw: DataFrame) -> DataFrame:
    """Create or replace the temp views of cleaned trips and the daily summary, and return the summary.

    The views are session-scoped, so any unset `SKETCH_AGGREGATION_CONF` settings are applied to the session.
    """
    set_defaults(raw.sparkSession, SKETCH_AGGREGATION_CONF)
    summary = daily_summary(publish_trips_view(raw))
    summary.createOrReplaceTempView(SUMMARY_VIEW)
    return summary


class Warehouse:
    """The tables stored under one folder, and the jobs that fully rebuild them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.raw = RawTrips(spark, f"{folder}/raw_trips")
        self.summary = StoredTable(
            spark, f"{folder}/daily_summary", schemas.DAILY_SUMMARY
        )
        self.serving = StoredTable(
            spark, f"{folder}/daily_summary_with_weather", schemas.SERVING
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/unparsed_trips", schemas.QUARANTINE
        )
        self.file_days = StoredTable(spark, f"{folder}/file_days", schemas.FILE_DAYS)

    def load(self, store: UniformStore) -> int:
        """Overwrite the raw table with all uniform outputs. If any record is malformed, the table is unchanged."""
        with Scratch(self._spark), using_settings(self._spark, ARROW_BATCH_CONF):
            num_rows = self.raw.load(store.read())
        log.info("Loaded %d raw trips", num_rows)
        return num_rows

    def index(self, raw_writes: list[TableWrite]) -> DataFrame:
        """Update the `file_days` index to cover the given raw table writes, and return it.

        Raw timestamps are strings, so Parquet statistics cannot prune files by date. The index enables
        pruning by listing the source files and dates in each data file.
        """
        if unprocessed_writes := get_unprocessed_writes(
            self.file_days.writes(), raw_writes
        ):
            index_entries = self.raw.stored.read_writes(unprocessed_writes).select(
                F.col("_metadata.file_name").alias("data_file"),
                "source_file",
                F.to_date(parse_time(F.col("started_at"))).alias("trip_date"),
            )
            write = (
                self.file_days.replace
                if unprocessed_writes == raw_writes
                else self.file_days.append
            )
            write(index_entries.distinct(), str(unprocessed_writes[-1].number))
        return self.file_days.read_or_empty()

    def summarize(self, indexed: bool = True) -> tuple[int, int]:
        """Publish the views, overwrite the stored summary, and return the cleaned and summary row counts.

        Pass `indexed=False` to skip indexing if the warehouse will never be refreshed incrementally.
        """
        raw_writes = self.raw.stored.writes()
        raw_version = self.raw.stored.version()
        raw = self.raw.read()
        if indexed:
            self.index(raw_writes)
        metrics = self.summary.replace(
            publish_views(raw), str(raw_version), trips=F.sum("num_trips")
        )
        return metrics["trips"] or 0, metrics["rows"]

    def build(self, store: UniformStore) -> StageCounts:
        """Fully rebuild the raw table and the daily summary from the uniform outputs."""
        counts = StageCounts(self.load(store), *self.summarize())
        log.info("%s", counts)
        return counts

    def add_weather(
        self, readings: DataFrame, source: WeatherSource = STANDARD_SOURCE
    ) -> WeatherJoinStats:
        """Overwrite the serving table with the stored summary joined to daily weather."""
        summary = self.summary.read()
        metrics = self.serving.replace(
            with_weather(summary, with_weather_flags(readings, source)),
            known=F.count("tavg_f"),
        )
        before = summary.count()
        after = metrics["rows"]
        matched = metrics["known"]
        stats = WeatherJoinStats(
            before,
            after,
            before == after,
            matched,
            matched / after * 100 if after else None,
        )
        log.log(logging.INFO if stats.rows_match else logging.WARNING, "%s", stats)
        return stats

    def set_aside_unparsed(self) -> int:
        """Overwrite the quarantine table with the rows rejected during cleaning."""
        num_rejected = self.quarantine.replace(unparsed_trips(self.raw.read()))["rows"]
        log.info("Set aside %d rows with an unparsed time", num_rejected)
        return num_rejected
