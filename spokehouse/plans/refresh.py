"""Incrementally refresh the daily summary after new or corrected files are merged into the raw table.

Only new rows are indexed, and only data files containing an affected date are read. The index and the
summary are tagged with the raw table version they reflect, so the next run can resume after an
interruption.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.summary import daily_summary
from spokehouse.operators.trips import unify_trips
from spokehouse.plans.warehouse import Warehouse
from spokehouse.schemas import SUMMARY_KEY
from spokehouse.scratch import Scratch, materialize_with_metrics
from spokehouse.session import SKETCH_AGGREGATION_CONF, using_settings
from spokehouse.sources.tables import get_unprocessed_writes

log = logging.getLogger(__name__)


def refresh_summary(warehouse: Warehouse) -> None:
    """Recompute the summary for every trip date in the current or an earlier version of a changed source file."""
    raw_writes = warehouse.raw.stored.writes()
    unprocessed_writes = get_unprocessed_writes(warehouse.summary.writes(), raw_writes)
    if not unprocessed_writes:
        return
    if unprocessed_writes == raw_writes:
        warehouse.summarize()
        return

    file_days = warehouse.index(raw_writes)
    changed_files = (
        warehouse.raw.stored.read_writes(unprocessed_writes)
        .select("source_file")
        .distinct()
    )
    affected_dates = (
        file_days.join(changed_files, "source_file", "semi")
        .select("trip_date")
        .distinct()
    )
    with Scratch(affected_dates.sparkSession), using_settings(
        affected_dates.sparkSession, SKETCH_AGGREGATION_CONF
    ):
        dates, metrics = materialize_with_metrics(
            affected_dates, dates=F.count("trip_date")
        )
        raw = warehouse.raw.read(file_days.join(dates, "trip_date", "semi"))
        recomputed = daily_summary(unify_trips(raw).join(dates, "trip_date", "semi"))
        unchanged = warehouse.summary.read().join(dates, "trip_date", "anti")
        warehouse.summary.replace(
            unchanged.unionByName(recomputed), str(unprocessed_writes[-1].number)
        )
    log.info("Refreshed the summary of %d dates", metrics["dates"])


def apply_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries, refresh the summary and return it with each row's prior count as `previous_trips`."""
    before = warehouse.summary.read().alias("before")
    warehouse.raw.merge(deliveries)
    refresh_summary(warehouse)
    after = warehouse.summary.read().alias("after")
    join_condition = [
        F.col(f"after.{name}").eqNullSafe(F.col(f"before.{name}"))
        for name in SUMMARY_KEY
    ]
    return after.join(before, join_condition, "left").selectExpr(
        "after.*", "before.num_trips AS previous_trips"
    )
