"""DuckDB SQL for the shared input stages. Each `WITH_*` constant is a WITH clause that other queries extend."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from `expr`."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def _time_format_sql(expr: str) -> str:
    hour_minute_pattern = "([01]?[0-9]|2[0-3]):[0-5]?[0-9]"
    return rf"""CASE
        WHEN coalesce({expr}, '') = '' THEN 'missing'
        WHEN regexp_matches({expr}, '^0000-|/0000 ') THEN 'unparsed'
        WHEN try_strptime(split_part({expr}, ' ', 1), ['%Y-%m-%d', '%m/%d/%Y']) IS NULL THEN 'unparsed'
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d?-\d\d? {hour_minute_pattern}:[0-5]?\d(\.\d+)?') THEN 'iso'
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} {hour_minute_pattern}:[0-5]?\d') THEN 'us_seconds'
        WHEN regexp_full_match({expr}, '\d\d?/\d\d?/\d{{4}} {hour_minute_pattern}') THEN 'us_minutes'
        ELSE 'unparsed' END"""


def _parse_time_sql(expr: str, format_expr: str) -> str:
    return f"""CASE {format_expr}
        WHEN 'iso' THEN try_strptime(split_part({expr}, '.', 1), '%Y-%m-%d %H:%M:%S')
            + to_microseconds(TRY_CAST(rpad(split_part({expr}, '.', 2), 6, '0') AS BIGINT))
        WHEN 'us_seconds' THEN try_strptime({expr}, '%m/%d/%Y %H:%M:%S')
        WHEN 'us_minutes' THEN try_strptime({expr}, '%m/%d/%Y %H:%M') END"""


def build_trip_ctes(raw_table: str) -> str:
    """Build the `parsed`, `cleaned`, `trips` and `summary` CTEs over a table of raw trips."""
    return f"""
parsed AS (
    SELECT *,
        {strip("started_at")} AS start_text,
        {strip("ended_at")} AS end_text,
        {_time_format_sql("start_text")} AS start_format,
        {_time_format_sql("end_text")} AS end_format,
        {_parse_time_sql("start_text", "start_format")} AS start_time,
        {_parse_time_sql("end_text", "end_format")} AS end_time,
        CASE WHEN ride_id <> '' THEN 'schema_b' ELSE 'schema_a' END AS source_era,
        TRY_CAST(round(birth_year) AS BIGINT) AS whole_birth_year,
        TRY_CAST(round(gender) AS BIGINT) AS whole_gender,
        TRY_CAST(round(tripduration) AS BIGINT) AS reported
    FROM {raw_table}
), cleaned AS (
    SELECT *,
        start_time::DATE AS trip_date,
        date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time)) AS elapsed,
        coalesce(reported, elapsed) AS duration_seconds,
        CASE
            WHEN (isfinite(start_lat) AND isfinite(start_lng) AND isfinite(end_lat) AND isfinite(end_lng))
                IS NOT TRUE THEN 'missing'
            WHEN (start_lat = 0 AND start_lng = 0) OR (end_lat = 0 AND end_lng = 0) THEN 'zero_point'
            WHEN greatest(abs(start_lat), abs(end_lat)) > 90 THEN 'out_of_range'
            WHEN start_lat = end_lat AND start_lng = end_lng THEN 'round_trip'
            ELSE 'measured' END AS distance_kind,
        CASE WHEN distance_kind IN ('round_trip', 'measured') THEN 2 * 6371.0088 * asin(sqrt(least(1,
            pow(sin(radians(end_lat - start_lat) / 2), 2)
            + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2))))
        END AS distance_km_straight_line
    FROM parsed
    WHERE start_time IS NOT NULL AND end_time IS NOT NULL
), trips AS (
    SELECT system, source_era, source_file, nullif(ride_id, '') AS ride_id, rideable_type, bikeid,
        start_time AS started_at, end_time AS ended_at, trip_date, duration_seconds,
        start_station_id, start_station_name, start_lat, start_lng,
        end_station_id, end_station_name, end_lat, end_lng,
        member_casual, whole_birth_year AS birth_year, whole_gender AS gender, distance_km_straight_line
    FROM cleaned
), summary AS (
    SELECT trip_date, system, member_casual, count(*) AS num_trips,
        count(*) FILTER (rideable_type = 'classic_bike') AS num_classic_trips,
        count(*) FILTER (rideable_type = 'electric_bike') AS num_electric_trips,
        avg(duration_seconds) / 60 AS avg_trip_duration_minutes,
        quantile_disc(duration_seconds, 0.5) / 60 AS median_trip_duration_minutes,
        avg(distance_km_straight_line) AS avg_distance_km_straight_line
    FROM trips
    GROUP BY ALL
)"""


_WEATHER_CTE = """
weather AS (
    SELECT date AS w_date, if(isnan(tavg), NULL, tavg) AS tavg_f, if(isnan(tmax), NULL, tmax) AS tmax_f,
        if(isnan(tmin), NULL, tmin) AS tmin_f, if(isnan(prcp), NULL, prcp) AS prcp_in,
        if(isnan(snow), NULL, snow) AS snow_in, prcp_in >= 0.01 AS is_rainy, (snow_in >= 0.1) IS TRUE AS is_snowy
    FROM weather_daily
)"""

WITH_WEATHER = f"WITH {_WEATHER_CTE}"

WITH_TRIPS = f"WITH {build_trip_ctes('raw_trips')}"

WITH_SERVING = f"""{WITH_TRIPS}, {_WEATHER_CTE}, serving AS (
    SELECT * EXCLUDE (w_date) FROM summary LEFT JOIN weather ON trip_date = w_date
)"""


def build_dashboard_ctes(condition: str) -> str:
    """Build the `selected` CTE of serving rows matching `condition`, and the dashboard metric CTEs over it."""
    return f"""{WITH_SERVING}, selected AS (
    SELECT *,
        CASE WHEN tavg_f <= -100 THEN NULL WHEN tavg_f <= 32 THEN 1 WHEN tavg_f <= 50 THEN 2
            WHEN tavg_f <= 65 THEN 3 WHEN tavg_f <= 80 THEN 4 WHEN tavg_f <= 200 THEN 5 END AS band_order,
        ['<32F (freezing)', '32-50F', '50-65F', '65-80F', '80F+'][band_order] AS temp_band,
        CASE WHEN is_rainy IS NULL THEN NULL WHEN is_snowy THEN 'Snowy' WHEN is_rainy THEN 'Rainy'
            ELSE 'Dry' END AS day_type
    FROM serving
    WHERE {condition}
), headline AS (
    SELECT coalesce(sum(num_trips), 0)::BIGINT AS total_trips, count(DISTINCT trip_date) AS num_days,
        coalesce(sum(num_trips) / num_days, 0) AS avg_daily_trips,
        coalesce(sum(avg_trip_duration_minutes * num_trips) / total_trips, 0) AS avg_duration_min,
        coalesce(sum(avg_distance_km_straight_line * num_trips) / total_trips, 0) AS avg_distance_km
    FROM selected
), days AS (
    SELECT trip_date, sum(num_trips)::BIGINT AS num_trips FROM selected GROUP BY ALL
), trend AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY trip_date) > 6
        THEN avg(num_trips) OVER (ORDER BY trip_date ROWS 27 PRECEDING) END AS rolling_28d
    FROM days
), months AS (
    SELECT date_trunc('month', trip_date)::DATE AS month_start, month(trip_date)::INT AS month_num,
        sum(num_trips)::BIGINT AS num_trips
    FROM selected
    GROUP BY ALL
), baseline AS (
    SELECT *, (num_trips - expected) / expected * 100 AS pct_diff
    FROM months JOIN (SELECT month_num, avg(num_trips) AS expected FROM months GROUP BY ALL) USING (month_num)
), correlations AS (
    SELECT member_casual, count(*) AS num_points,
        CASE WHEN min(tavg_f) < max(tavg_f) AND min(num_trips) < max(num_trips) THEN corr(tavg_f, num_trips) END AS r
    FROM selected
    WHERE tavg_f IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT temp_band, band_order, member_casual, sum(num_trips)::BIGINT AS num_trips,
        sum(num_trips) / sum(sum(num_trips)) OVER (PARTITION BY temp_band) * 100 AS pct
    FROM selected
    WHERE temp_band IS NOT NULL
    GROUP BY temp_band, band_order, member_casual
), day_types AS (
    SELECT day_type, member_casual, sum(num_trips)::BIGINT AS num_trips, count(DISTINCT trip_date) AS num_days,
        sum(num_trips) / num_days AS avg_trips
    FROM selected
    WHERE day_type IS NOT NULL
    GROUP BY day_type, member_casual
)"""


WITH_DEFAULT_DASHBOARD = build_dashboard_ctes("member_casual IS NOT NULL")

WITH_MERGED = f"""
WITH merged AS (
    SELECT *, NULL::BIGINT AS delivery_id FROM raw_trips ANTI JOIN late_trips USING (source_file)
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivered_at) FROM late_trips
    QUALIFY rank() OVER (PARTITION BY source_file ORDER BY delivered_at DESC, delivery_id DESC) = 1
), {build_trip_ctes("merged")}"""
