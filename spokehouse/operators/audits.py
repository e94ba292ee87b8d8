"""Data quality audits for raw and cleaned trips, covering dropped rows and suspect values that pass cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import distance_kind
from spokehouse.functions.names import file_month, extract_source_base_name
from spokehouse.functions.numbers import percent, total
from spokehouse.functions.times import (
    DAY_SECONDS,
    elapsed_seconds,
    month_index,
    month_start,
    seconds_behind_utc,
    detect_time_format,
)
from spokehouse.functions.weather import is_plausible_temperature
from spokehouse.operators.joins import join_lookup
from spokehouse.operators.summary import avg_duration_minutes
from spokehouse.operators.trips import (
    filter_parsed_trips,
    with_duration,
    with_parsed_times,
    with_rounded_integers,
)
from spokehouse.operators.weather import with_weather
from spokehouse.schemas import COORDINATES, SUMMARY_KEY
from spokehouse.scratch import materialize

# Time zone in which trip timestamps are recorded.
LOCAL_ZONE = "America/New_York"


def time_format_census(raw: DataFrame) -> DataFrame:
    """Count rows by source file and start/end timestamp format, so new formats are detected."""
    return (
        with_parsed_times(raw)
        .groupBy(
            "source_file",
            detect_time_format(F.col("started_at"), F.col("start_time")).alias(
                "start_format"
            ),
            detect_time_format(F.col("ended_at"), F.col("end_time")).alias(
                "end_format"
            ),
        )
        .agg(F.count("*").alias("num_rows"))
    )


def duration_audit(raw: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Count inconsistent, non-positive and longer-than-a-day durations per month and system.

    Also reports the mean duration with and without out-of-range values.
    """
    seconds = F.col("duration_seconds")
    elapsed = elapsed_seconds(F.col("started_at"), F.col("ended_at"))
    is_consistent = F.col("tripduration").between(
        elapsed - tolerance_seconds, elapsed + tolerance_seconds
    )
    return (
        with_duration(with_rounded_integers(filter_parsed_trips(raw)))
        .groupBy(month_start("trip_date"), "system")
        .agg(
            F.count("*").alias("num_trips"),
            F.count("tripduration").alias("num_reported"),
            F.count_if(~is_consistent).alias("num_contradicted"),
            F.count_if(seconds <= 0).alias("num_nonpositive"),
            F.count_if(seconds > DAY_SECONDS).alias("num_over_day"),
            avg_duration_minutes().alias("avg_minutes"),
            avg_duration_minutes(
                F.when(seconds.between(1, DAY_SECONDS), seconds)
            ).alias("avg_plausible_minutes"),
        )
    )


def distance_audit(trips: DataFrame) -> DataFrame:
    """Count trips by year, system and `distance_kind`, which marks a distance as measured or says why it is not."""
    stats = trips.groupBy(
        F.year("trip_date").alias("trip_year"),
        "system",
        distance_kind(*COORDINATES).alias("distance_kind"),
    ).agg(
        F.count("*").alias("num_trips"),
        avg_duration_minutes().alias("avg_duration_min"),
        F.avg("distance_km_straight_line").alias("avg_distance_km"),
    )
    pct = percent(
        "num_trips", F.sum("num_trips").over(Window.partitionBy("trip_year", "system"))
    )
    return stats.select(
        "trip_year",
        "system",
        "distance_kind",
        "num_trips",
        pct.alias("pct"),
        "avg_duration_min",
        "avg_distance_km",
    )


def source_era_profile(trips: DataFrame) -> DataFrame:
    """Count non-null values of each optional field by month, system and source schema era."""
    fields = {
        "with_rider_type": "member_casual",
        "with_bikeid": "bikeid",
        "with_birth_year": "birth_year",
        "with_gender": "gender",
        "with_start_station": "start_station_id",
        "with_end_station": "end_station_id",
        "with_distance": "distance_km_straight_line",
    }
    return trips.groupBy(month_start("trip_date"), "system", "source_era").agg(
        F.count("*").alias("num_trips"),
        *(F.count(field).alias(name) for name, field in fields.items())
    )


def repeated_rides(raw: DataFrame) -> DataFrame:
    """Find duplicate ride IDs and count the distinct source files and versions of each.

    A first pass over only the ID hashes finds duplicate candidates. Only those rows are parsed and
    compared in full, so a hash collision adds a little work but never changes the result.
    """
    hashed_rides = raw.where(F.col("ride_id") != "").withColumn(
        "id_hash", F.xxhash64("ride_id")
    )
    duplicate_hashes = (
        hashed_rides.groupBy("id_hash").count().where("count > 1").select("id_hash")
    )
    return (
        filter_parsed_trips(
            join_lookup(hashed_rides, duplicate_hashes, ["id_hash"], "semi")
        )
        .groupBy("ride_id")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("source_file").alias("num_files"),
            F.count_distinct("started_at", "ended_at").alias("num_versions"),
            F.min("started_at").alias("first_started_at"),
            F.max("ended_at").alias("last_ended_at"),
        )
        .where("num_rows > 1")
    )


def coverage_gaps(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Find date ranges between the first and last trip with no trips for a system or no temperature reading."""
    trip_days = materialize(
        trips.select("system", F.col("trip_date").alias("day")).distinct()
    )
    start_sentinel = trip_days.select(F.date_sub(F.min("day"), 1)).scalar()
    end_sentinel = trip_days.select(F.date_add(F.max("day"), 1)).scalar()

    trips_key = (F.lit("trips").alias("missing_data"), F.col("system"))
    temperature_key = (
        F.lit("temperature").alias("missing_data"),
        F.lit(None).cast("string").alias("system"),
    )
    readings = weather.where(
        F.isnotnull("tavg_f")
        & (F.col("w_date") > start_sentinel)
        & (F.col("w_date") < end_sentinel)
    )
    # Add a sentinel row to each series on the day before the first trip, so leading gaps are detected too.
    covered_days = (
        trip_days.select(*trips_key, "day")
        .union(readings.select(*temperature_key, "w_date"))
        .union(trip_days.select("system").distinct().select(*trips_key, start_sentinel))
        .union(trip_days.select(*temperature_key, F.date_sub(F.min("day"), 1)))
    )
    next_day = F.lead("day").over(
        Window.partitionBy("missing_data", "system").orderBy("day")
    )
    return (
        covered_days.withColumn("next_day", next_day)
        .select(
            "missing_data",
            "system",
            F.date_add("day", 1).alias("gap_start"),
            F.date_sub(F.coalesce("next_day", end_sentinel), 1).alias("gap_end"),
        )
        .withColumn("num_days", F.datediff("gap_end", "gap_start").cast("long") + 1)
        .where("num_days > 0")
    )


def misfiled_trips(trips: DataFrame) -> DataFrame:
    """Find source files that contain trips outside the month in their file name.

    These trips cause mismatches between monthly file counts and daily counts. `max_months_late` shows
    how far back late-arriving data can change the summary.
    """
    monthly_counts = trips.groupBy(
        "source_file", month_index("trip_date").alias("trip_month")
    ).count()
    file_yyyymm = F.col("file_month").cast("int")
    months_late = (
        F.floor(file_yyyymm / 100) * 12 + file_yyyymm % 100 - F.col("trip_month")
    )
    return (
        monthly_counts.withColumn(
            "file_month", file_month(extract_source_base_name(F.col("source_file")))
        )
        .withColumn("late_by", F.when((file_yyyymm % 100).between(1, 12), months_late))
        .groupBy("source_file", "file_month")
        .agg(
            total("count").alias("num_trips"),
            total(F.when(F.col("late_by") > 0, F.col("count"))).alias("num_late"),
            total(F.when(F.col("late_by") < 0, F.col("count"))).alias("num_early"),
            F.greatest(F.max("late_by"), F.lit(0)).alias("max_months_late"),
        )
        .where("num_late + num_early > 0")
    )


def clock_change_trips(trips: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Return trips that span a DST transition, with the corrected `true_seconds` alongside `duration_seconds`.

    An ambiguous timestamp in the repeated autumn hour resolves to its first occurrence, unless the trip
    would then end before it starts.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    post_transition_offset = F.when(
        end < start, seconds_behind_utc(end + F.expr("INTERVAL 1 HOUR"), time_zone)
    )
    dst_shift = F.greatest(
        seconds_behind_utc(end, time_zone), post_transition_offset
    ) - seconds_behind_utc(start, time_zone)
    return trips.where(dst_shift != 0).select(
        "system",
        "source_file",
        "ride_id",
        start,
        end,
        "duration_seconds",
        (elapsed_seconds(start, end) + dst_shift).alias("true_seconds"),
    )


def median_rank_errors(trips: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute the rank error of each summary row's approximate median duration relative to the exact lower median.

    Counting the trips on either side of each median takes one scan and no sort.
    """
    # Use a struct as a null-safe join key, so groups with a null rider type still match.
    join_key = F.struct(*SUMMARY_KEY).alias("group")
    medians = summary.select(
        join_key, F.col("median_trip_duration_minutes").alias("median")
    )
    durations = trips.select(
        join_key, (F.col("duration_seconds") / 60).alias("minutes")
    )
    median_rank = F.floor((F.count("*") + 1) / 2)
    first_rank = F.expr("count_if(minutes < median) + 1")
    last_rank = F.expr("count_if(minutes <= median)")
    rank_error = F.greatest(first_rank - median_rank, median_rank - last_rank, F.lit(0))
    return (
        join_lookup(durations, medians, ["group"])
        .groupBy(*(F.col("group")[name].alias(name) for name in SUMMARY_KEY), "median")
        .agg(F.count("*").alias("num_trips"), rank_error.alias("ranks_off"))
        .withColumnRenamed("median", "median_trip_duration_minutes")
    )


def weather_faults(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per trip date and weather data `fault`, with the number of trips it excludes or duplicates."""
    num_readings = F.col("num_readings")
    daily_stats = weather.groupBy("w_date").agg(
        F.count("*").alias("num_readings"),
        F.count_distinct(
            F.struct("tavg_f", "tmax_f", "tmin_f", "prcp_in", "snow_in")
        ).alias("versions"),
        F.bool_or(F.isnull("tavg_f")).alias("no_temperature"),
        F.bool_or(~is_plausible_temperature(F.col("tavg_f"))).alias(
            "implausible_temperature"
        ),
        F.bool_or(F.isnull("prcp_in")).alias("no_precipitation"),
    )
    count_checks = {
        "no_reading": num_readings == 0,
        "repeated": num_readings > F.col("versions"),
        "revised": F.col("versions") > 1,
    }
    fault_cols = [
        *count_checks,
        "no_temperature",
        "implausible_temperature",
        "no_precipitation",
    ]
    return (
        with_weather(
            trips.groupBy("trip_date").agg(F.count("*").alias("num_trips")), daily_stats
        )
        .fillna(0, ["num_readings"])
        .withColumns(count_checks)
        .unpivot(
            ["trip_date", "num_readings", "num_trips"], fault_cols, "fault", "applies"
        )
        .where("applies")
        .select("trip_date", "fault", "num_readings", "num_trips")
    )
