"""Ridership KPIs, trends and seasonal baselines for a selection of serving rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.numbers import percent
from spokehouse.functions.times import month_start


def _kpi_aggregates() -> list[Column]:
    total_trips = F.sum("num_trips")
    num_days = F.count_distinct("trip_date")

    def zero_if_null(metric: Column) -> Column:
        return F.coalesce(metric, F.lit(0))

    def trip_weighted_avg(mean_column: str) -> Column:
        return zero_if_null(
            F.try_divide(F.sum(F.col(mean_column) * F.col("num_trips")), total_trips)
        )

    return [
        zero_if_null(total_trips).alias("total_trips"),
        num_days.alias("num_days"),
        zero_if_null(F.try_divide(total_trips, num_days)).alias("avg_daily_trips"),
        trip_weighted_avg("avg_trip_duration_minutes").alias("avg_duration_min"),
        trip_weighted_avg("avg_distance_km_straight_line").alias("avg_distance_km"),
    ]


def kpis(selected: DataFrame) -> DataFrame:
    """Return one row with total trips, day count, trips per day, and trip-weighted mean duration and distance.

    Trips in rows with a null mean distance still count in the denominator. An empty selection returns zeros.
    """
    return selected.agg(*_kpi_aggregates())


def kpis_by_slice(selected: DataFrame) -> DataFrame:
    """Compute `kpis` over a cube of year, system and rider type, where null means all values."""
    with_year = selected.withColumn("trip_year", F.year("trip_date"))
    return with_year.cube("trip_year", "system", "member_casual").agg(
        *_kpi_aggregates()
    )


def daily_totals(selected: DataFrame) -> DataFrame:
    """Sum trips per date. Missing dates are not filled in."""
    return selected.groupBy("trip_date").agg(F.sum("num_trips").alias("num_trips"))


def rolling_daily_trips(
    selected: DataFrame, length: int = 28, min_length: int = 7
) -> DataFrame:
    """Return daily totals with a rolling mean over the last `length` rows, null until `min_length` rows exist."""
    # An unpartitioned window is safe here: at most 366 rows per year, regardless of trip volume.
    window = Window.orderBy("trip_date").rowsBetween(1 - length, Window.currentRow)
    rolling_avg = F.when(
        F.count("*").over(window) >= min_length, F.avg("num_trips").over(window)
    )
    return daily_totals(selected).withColumn(f"rolling_{length}d", rolling_avg)


def _get_max_and_min_rows(
    df: DataFrame, metric_column: str, date_column: str
) -> DataFrame:
    """Return the rows with the highest and lowest metric as two structs, breaking ties by earliest date."""
    row = F.struct(*df.columns)
    return df.agg(
        F.min_by(row, F.struct(-F.col(metric_column), date_column)).alias("highest"),
        F.min_by(row, F.struct(metric_column, date_column)).alias("lowest"),
    ).where(F.isnotnull("highest"))


def peak_and_trough_day(selected: DataFrame) -> DataFrame:
    """Return the days with the most and fewest trips and the ratio of their counts; no row for an empty selection."""
    return _get_max_and_min_rows(
        daily_totals(selected), "num_trips", "trip_date"
    ).selectExpr(
        "highest.trip_date AS peak_date",
        "highest.num_trips AS peak_trips",
        "lowest.trip_date AS trough_date",
        "lowest.num_trips AS trough_trips",
        "highest.num_trips / greatest(lowest.num_trips, 1) AS peak_ratio",
    )


def monthly_totals(selected: DataFrame) -> DataFrame:
    """Sum trips per calendar month."""
    by_month = selected.groupBy(
        month_start("trip_date"), F.month("trip_date").alias("month_num")
    )
    return by_month.agg(F.sum("num_trips").alias("num_trips"))


def seasonal_baseline(selected: DataFrame) -> DataFrame:
    """Compare each month's trips with the mean for that calendar month across years, including its own.

    Incomplete months are not scaled, and missing months do not count as zero.
    """
    return (
        monthly_totals(selected)
        .withColumn(
            "expected", F.avg("num_trips").over(Window.partitionBy("month_num"))
        )
        .withColumn(
            "pct_diff", percent(F.col("num_trips") - F.col("expected"), "expected")
        )
    )


def best_and_worst_month(selected: DataFrame) -> DataFrame:
    """Return the months furthest above and below their seasonal baseline, by percentage."""
    return (
        _get_max_and_min_rows(
            seasonal_baseline(selected).drop("month_num"), "pct_diff", "month_start"
        )
        .selectExpr("stack(2, 'best', highest, 'worst', lowest) AS (extreme, month)")
        .select("extreme", "month.*")
    )
