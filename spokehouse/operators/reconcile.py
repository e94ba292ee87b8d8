"""Reconcile pipeline stages with each other, and trips with an independent control table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.names import (
    extract_chunk_number,
    file_month,
    extract_source_base_name,
)
from spokehouse.functions.numbers import percent, total
from spokehouse.functions.text import empty_to_null
from spokehouse.operators.joins import combine_aggregates
from spokehouse.operators.selection import select_slice
from spokehouse.operators.trips import BOTH_TIMES_PARSED, with_parsed_times
from spokehouse.operators.weather import with_weather
from spokehouse.schemas import SUMMARY_KEY


def stage_row_counts(raw: DataFrame) -> DataFrame:
    """Return one row of per-stage row counts. Dropped rows are grouped under a null date to allow a single scan."""
    trip_date = F.when(F.expr(BOTH_TIMES_PARSED), F.to_date("start_time"))
    counts = (
        with_parsed_times(raw)
        .withColumn("trip_date", trip_date)
        .groupBy(*SUMMARY_KEY)
        .count()
    )
    raw_rows = total("count")
    parse_loss = total(F.when(F.isnull("trip_date"), F.col("count")))
    return counts.agg(
        raw_rows.alias("raw_rows"),
        (raw_rows - parse_loss).alias("unified_rows"),
        parse_loss.alias("parse_loss"),
        F.count("trip_date").alias("summary_rows"),
        total(F.when(F.isnotnull("trip_date"), F.col("count"))).alias("summary_trips"),
    )


def weather_join_audit(summary: DataFrame, serving: DataFrame) -> DataFrame:
    """Return one row showing whether the weather join preserved the row count and how many rows have a temperature."""
    counts = combine_aggregates(
        summary.agg(F.count("*").alias("summary_rows")),
        serving.agg(
            F.count("*").alias("serving_rows"),
            F.count("tavg_f").alias("rows_with_weather"),
        ),
    )
    return counts.select(
        "summary_rows",
        "serving_rows",
        (F.col("summary_rows") == F.col("serving_rows")).alias("rows_match"),
        "rows_with_weather",
        percent("rows_with_weather", "serving_rows").alias("pct_with_weather"),
    )


def reconcile_totals(
    summary: DataFrame, serving: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row comparing the dashboard's full-range trip total with the summary's.

    Differences come from trips with a null rider type, which no filter selects, and from join
    fan-out on duplicate weather dates.
    """
    is_unknown_rider = F.isnull("member_casual")
    duplicated_trips = F.col("num_trips") * (F.col("readings") - 1)
    summary_totals = with_weather(
        summary, weather.groupBy("w_date").agg(F.count("*").alias("readings"))
    ).agg(
        total("num_trips").alias("summary_trips"),
        total(F.when(is_unknown_rider, F.col("num_trips"))).alias(
            "unknown_rider_trips"
        ),
        total(F.when(~is_unknown_rider, duplicated_trips)).alias(
            "repeated_weather_trips"
        ),
    )
    dashboard_total = select_slice(serving).agg(
        total("num_trips").alias("selection_trips")
    )
    return combine_aggregates(summary_totals, dashboard_total).select(
        "summary_trips",
        "selection_trips",
        "unknown_rider_trips",
        "repeated_weather_trips",
        (F.col("selection_trips") == F.col("summary_trips")).alias("totals_match"),
    )


def compare_counts(
    actual: DataFrame, control: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return `our_count` and `control_count` for every key in either input.

    A union needs only one shuffle, after partial aggregation, and makes key matching null-safe.
    """
    combined = actual.select(*key_columns, F.lit(True).alias("is_ours")).union(
        control.select(*key_columns, F.lit(False))
    )
    return combined.groupBy(*key_columns).agg(
        F.count_if("is_ours").alias("our_count"),
        F.count_if(~F.col("is_ours")).alias("control_count"),
    )


def reconcile_daily(trips: DataFrame, control: DataFrame) -> DataFrame:
    """Compare daily trip counts with the control table."""
    control_dates = control.select(F.to_date("started_at").alias("trip_date")).dropna()
    return (
        compare_counts(trips, control_dates, ["trip_date"])
        .withColumn("difference", F.col("our_count") - F.col("control_count"))
        .withColumn("pct_diff", percent("difference", "control_count"))
    )


def reconcile_trips(trips: DataFrame, control: DataFrame) -> DataFrame:
    """Return trips whose counts differ from the control table, keyed by system, id, start time and start station."""
    actual, expected = (
        df.withColumn("ride_id", empty_to_null(F.col("ride_id")))
        for df in (trips, control)
    )
    counts = compare_counts(
        actual, expected, ["system", "ride_id", "started_at", "start_station_id"]
    )
    return counts.where("our_count != control_count")


def reconcile_source_files(raw: DataFrame, control: DataFrame) -> DataFrame:
    """Compare row counts per system, month and chunk, and assign a status: match, missing, extra, short or long."""
    # Aggregate by file first so that each name is parsed once rather than once per trip.
    file_counts = compare_counts(raw, control, ["system", "source_file"])
    name = extract_source_base_name(F.col("source_file"))
    our_count = F.col("our_count")
    control_count = F.col("control_count")
    status = (
        F.when(our_count == control_count, "match")
        .when(our_count == 0, "missing")
        .when(control_count == 0, "extra")
        .when(our_count < control_count, "short")
        .otherwise("long")
    )
    return (
        file_counts.withColumns(
            {"file_month": file_month(name), "chunk": extract_chunk_number(name)}
        )
        .groupBy("system", "file_month", "chunk")
        .agg(
            F.sum(our_count).alias("our_count"),
            F.sum(control_count).alias("control_count"),
        )
        .withColumns({"difference": our_count - control_count, "status": status})
    )


def explain_reconciliation_gap(chunks: DataFrame) -> DataFrame:
    """Break down each month's gap in `reconcile_source_files` into missing files, incomplete files and surplus rows."""
    shortfall = F.greatest(-F.col("difference"), F.lit(0))
    digits = F.ltrim("chunk", F.lit("0"))
    numeric_sort_key = F.struct(F.length(digits), digits, "chunk")
    last_shortfall = F.max_by(
        shortfall, F.when(F.col("control_count") > 0, numeric_sort_key)
    )
    return (
        chunks.groupBy("system", "file_month")
        .agg(
            F.sum("our_count").alias("our_count"),
            F.sum("control_count").alias("control_count"),
            total(F.when(F.col("status") == "missing", shortfall)).alias(
                "missing_rows"
            ),
            total(F.when(F.col("status") == "short", shortfall)).alias("short_rows"),
            F.sum(F.greatest("difference", F.lit(0))).alias("surplus_rows"),
            F.coalesce(last_shortfall, F.lit(0)).alias("last_chunk_shortfall"),
        )
        .where("missing_rows + short_rows + surplus_rows > 0")
    )
