"""Detect periods when a system's ridership dropped by more than seasonality, trend and weather explain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.numbers import percent
from spokehouse.models.daily import (
    usable_weather,
    with_idle_runs,
    with_out_of_month_expected,
)
from spokehouse.scratch import materialize_with_metrics

# A day is a disruption candidate if its count is more likely at this fraction of the expected rate than at the full rate.
DISRUPTED_LEVEL = 0.6


def _estimate_daily_trips(
    counts: DataFrame, weather: DataFrame, last_date: Column
) -> DataFrame:
    """Return weather, actual trips and `expected` trips for every date from each system's first trip to `last_date`.

    For days in a service pause, `paused_after` is the last trip date before the pause. These days are excluded from
    the fit, and their `expected` value is the mean prediction over the preceding 365 service days.
    """
    days = (
        with_idle_runs(counts, ["system"], last_date)
        .withColumn("later", F.explode(F.sequence(F.lit(0), "idle_days")))
        .selectExpr(
            "system",
            "date_add(trip_date, later) AS trip_date",
            "IF(later = 0, num_trips, 0) AS num_trips",
            "IF(is_pause AND later > 0, trip_date, NULL) AS paused_after",
        )
        .join(usable_weather(weather), "trip_date", "left")
    )
    date_window = Window.partitionBy("system").orderBy("trip_date")
    service_days = days.where("paused_after IS NULL")
    fitted = with_out_of_month_expected(
        service_days, ["system"], clock=F.row_number().over(date_window)
    )
    fitted = fitted.withColumn(
        "usual", F.avg("expected").over(date_window.rowsBetween(-364, 0))
    )
    trailing_mean, dispersion = (
        F.last(name, ignorenulls=True).over(date_window)
        for name in ("usual", "dispersion")
    )
    all_days = fitted.unionByName(
        days.where("paused_after IS NOT NULL"), allowMissingColumns=True
    )
    return all_days.withColumns(
        {"expected": F.coalesce("expected", trailing_mean), "dispersion": dispersion}
    )


def _log_likelihood_ratio(rate_ratio: Column) -> Column:
    """Return the Poisson log-likelihood ratio of a day's count under `rate_ratio * expected` versus `expected`."""
    return F.col("num_trips") * F.log(rate_ratio) + F.col("expected") * (1 - rate_ratio)


def _find_max_evidence_interval(runs: DataFrame) -> DataFrame:
    """Keep the consecutive days with the highest total `evidence` in each run (the maximum subarray)."""
    run_window = Window.partitionBy("system", "run")
    cumulative_window = run_window.orderBy("trip_date")
    # The best interval ending on a given day starts right after the minimum prefix sum.
    previous_total = F.col("total") - F.col("evidence")
    return (
        runs.withColumn("total", F.sum("evidence").over(cumulative_window))
        .withColumn(
            "start", F.min_by("trip_date", previous_total).over(cumulative_window)
        )
        .withColumn(
            "gain", F.col("total") - F.min(previous_total).over(cumulative_window)
        )
        .withColumn(
            "best", F.max_by(F.struct("start", "trip_date"), "gain").over(run_window)
        )
        .where("trip_date BETWEEN best.start AND best.trip_date")
    )


def _find_candidate_intervals(days: DataFrame) -> DataFrame:
    """Find the most likely disruption interval in each run of days with positive daily or centred 7-day evidence.

    Each interval is detected at `DISRUPTED_LEVEL` and then trimmed using its own estimated rate ratio, so a
    slightly low day adjacent to a severe drop is not included.
    """
    date_window = Window.partitionBy("system").orderBy("trip_date")
    runs = (
        days.withColumn("evidence", _log_likelihood_ratio(F.lit(DISRUPTED_LEVEL)))
        .withColumn(
            "week_evidence", F.sum("evidence").over(date_window.rowsBetween(-3, 3))
        )
        .where("evidence > 0 OR week_evidence > 0")
        .withColumn("run", F.date_sub("trip_date", F.row_number().over(date_window)))
    )
    actual, expected = (
        F.sum(name).over(Window.partitionBy("system", "run"))
        for name in ("num_trips", "expected")
    )
    rate_ratio = (actual + DISRUPTED_LEVEL) / (expected + 1)
    return _find_max_evidence_interval(
        _find_max_evidence_interval(runs).withColumn(
            "evidence", _log_likelihood_ratio(rate_ratio)
        )
    )


def disruption_episodes(
    trips: DataFrame,
    weather: DataFrame,
    min_sigmas: float = 4.5,
    min_drop_pct: float = 25.0,
) -> DataFrame:
    """Return one row per system and episode with its date range, lost trips and shortfall in standard deviations.

    Days without trips count as zero, and every service pause is an episode regardless of length. Other episodes must
    meet both the significance (`min_sigmas`) and effect size (`min_drop_pct`) thresholds. Each month is scored out of
    fold, so a long disruption cannot lower its own baseline. Severe weather cannot be ruled out on an episode's
    `days_without_weather`.
    """
    daily_counts = trips.groupBy("system", "trip_date").agg(
        F.count("*").alias("num_trips")
    )
    counts, metrics = materialize_with_metrics(
        daily_counts, last_day=F.max(F.unix_date("trip_date"))
    )
    days = _estimate_daily_trips(
        counts, weather, F.date_from_unix_date(F.lit(metrics["last_day"]))
    )

    is_pause = F.isnotnull("paused_after")
    actual = F.col("num_trips")
    expected = F.col("expected_trips")
    deviance = 2 * (
        expected
        - actual
        + F.when(actual > 0, actual * F.log(actual / expected)).otherwise(0)
    )
    return (
        _find_candidate_intervals(days.where(~is_pause))
        .unionByName(days.where(is_pause), allowMissingColumns=True)
        .groupBy("system", "run", "paused_after")
        .agg(
            F.min("trip_date").alias("episode_start"),
            F.max("trip_date").alias("episode_end"),
            F.count("*").alias("num_days"),
            F.count_if(actual == 0).alias("days_without_trips"),
            F.count_if(F.isnull("tavg_f")).alias("days_without_weather"),
            F.sum("num_trips").alias("num_trips"),
            F.sum("expected").alias("expected_trips"),
            F.avg("dispersion").alias("dispersion"),
        )
        .withColumn("lost_trips", expected - actual)
        .withColumn("drop_pct", percent("lost_trips", expected))
        .withColumn("sigmas", F.sqrt(deviance / F.col("dispersion")))
        .where(
            is_pause
            | (F.col("sigmas") >= min_sigmas) & (F.col("drop_pct") >= min_drop_pct)
        )
        .drop("run", "paused_after", "dispersion")
    )
