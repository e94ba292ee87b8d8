"""DuckDB SQL for the audits and reconciliations."""

from spokehouse.queries.inputs_sql import WITH_SERVING, WITH_TRIPS

STAGE_ROW_COUNTS = f"""{WITH_TRIPS}
SELECT (SELECT count(*) FROM raw_trips) AS raw_rows, (SELECT count(*) FROM trips) AS unified_rows,
    (SELECT count(*) FROM parsed WHERE start_time IS NULL OR end_time IS NULL) AS parse_loss,
    count(*) AS summary_rows, coalesce(sum(num_trips), 0)::BIGINT AS summary_trips
FROM summary
"""

WEATHER_JOIN_AUDIT = f"""{WITH_SERVING}
SELECT (SELECT count(*) FROM summary) AS summary_rows, count(*) AS serving_rows,
    count(*) = (SELECT count(*) FROM summary) AS rows_match, count(tavg_f) AS rows_with_weather,
    count(tavg_f) / nullif(count(*), 0) * 100 AS pct_with_weather
FROM serving
"""

RECONCILE_TOTALS = f"""{WITH_SERVING}, totals AS (
    SELECT coalesce(sum(num_trips), 0)::BIGINT AS summary_trips,
        (SELECT coalesce(sum(num_trips), 0)::BIGINT FROM serving WHERE member_casual IS NOT NULL) AS selection_trips,
        coalesce(sum(num_trips) FILTER (member_casual IS NULL), 0)::BIGINT AS unknown_rider_trips,
        coalesce(sum(num_trips * (k - 1)) FILTER (member_casual IS NOT NULL), 0)::BIGINT AS repeated_weather_trips
    FROM summary LEFT JOIN (SELECT date, count(*) AS k FROM weather_daily GROUP BY ALL) ON trip_date = date
)
SELECT *, summary_trips = selection_trips AS totals_match FROM totals
"""

RECONCILE_DAILY = f"""{WITH_TRIPS}
SELECT trip_date, coalesce(ours, 0) AS our_count, coalesce(theirs, 0) AS control_count,
    our_count - control_count AS difference, difference / theirs * 100 AS pct_diff
FROM (SELECT trip_date, count(*) AS ours FROM trips GROUP BY ALL)
FULL JOIN (SELECT started_at::DATE AS trip_date, count(*) AS theirs FROM control_trips GROUP BY ALL) USING (trip_date)
WHERE trip_date IS NOT NULL
"""

RECONCILE_SOURCE_FILES = r"""
WITH names AS (
    SELECT *, regexp_extract(source_file, '(?s)^(?:.*(?:/|::))?(.*)$', 1) AS name
    FROM (
        SELECT system, source_file, true AS is_ours FROM raw_trips
        UNION ALL
        SELECT system, source_file, false FROM control_trips
    )
), counts AS (
    SELECT system, nullif(regexp_extract(name, '[0-9]{6}'), '') AS file_month,
        nullif(regexp_extract(lower(name), '_([0-9]+)(\.csv)?$', 1), '') AS chunk,
        count(*) FILTER (is_ours) AS our_count, count(*) FILTER (NOT is_ours) AS control_count
    FROM names
    GROUP BY ALL
)
SELECT *, our_count - control_count AS difference,
    CASE WHEN difference = 0 THEN 'match' WHEN our_count = 0 THEN 'missing' WHEN control_count = 0 THEN 'extra'
        WHEN difference < 0 THEN 'short' ELSE 'long' END AS status
FROM counts
"""

EXPLAIN_RECONCILIATION_GAP = f"""
SELECT system, file_month, sum(our_count)::BIGINT AS our_count, sum(control_count)::BIGINT AS control_count,
    sum(CASE WHEN status = 'missing' THEN control_count ELSE 0 END)::BIGINT AS missing_rows,
    sum(CASE WHEN status = 'short' THEN -difference ELSE 0 END)::BIGINT AS short_rows,
    sum(CASE WHEN status IN ('extra', 'long') THEN difference ELSE 0 END)::BIGINT AS surplus_rows,
    greatest(0, first(-difference ORDER BY chunk::DOUBLE DESC NULLS LAST, chunk DESC) FILTER (control_count > 0))
        AS last_chunk_shortfall
FROM ({RECONCILE_SOURCE_FILES})
GROUP BY system, file_month
HAVING bool_or(status <> 'match')
"""

RECONCILE_TRIPS = f"""{WITH_TRIPS}, sides AS (
    SELECT system, ride_id, started_at, start_station_id, true AS is_ours FROM trips
    UNION ALL
    SELECT system, nullif(ride_id, ''), started_at, start_station_id, false FROM control_trips
)
SELECT system, ride_id, started_at, start_station_id,
    count(*) FILTER (is_ours) AS our_count, count(*) FILTER (NOT is_ours) AS control_count
FROM sides
GROUP BY ALL
HAVING our_count <> control_count
"""

COVERAGE_GAPS = f"""{WITH_SERVING}, series AS (
    SELECT DISTINCT 'trips' AS missing_data, system FROM trips UNION ALL SELECT 'temperature', NULL
), calendar AS (
    SELECT *, unnest((SELECT generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY) FROM trips))::DATE AS day
    FROM series
), uncovered AS (
    SELECT * FROM calendar
    EXCEPT SELECT 'trips', system, trip_date FROM trips
    EXCEPT SELECT 'temperature', NULL, w_date FROM weather WHERE tavg_f IS NOT NULL
)
SELECT missing_data, system, min(day) AS gap_start, max(day) AS gap_end, count(*) AS num_days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY missing_data, system ORDER BY day))::INT AS run FROM uncovered)
GROUP BY missing_data, system, run
"""

TIME_FORMAT_CENSUS = f"""{WITH_TRIPS}
SELECT source_file, start_format, end_format, count(*) AS num_rows FROM parsed GROUP BY ALL
"""

DURATION_AUDIT = f"""{WITH_TRIPS}
SELECT date_trunc('month', trip_date)::DATE AS month_start, system, count(*) AS num_trips,
    count(reported) AS num_reported, count(*) FILTER (abs(reported::HUGEINT - elapsed) > 60) AS num_contradicted,
    count(*) FILTER (duration_seconds <= 0) AS num_nonpositive,
    count(*) FILTER (duration_seconds > 86400) AS num_over_day, avg(duration_seconds) / 60 AS avg_minutes,
    avg(duration_seconds) FILTER (duration_seconds BETWEEN 1 AND 86400) / 60 AS avg_plausible_minutes
FROM cleaned
GROUP BY ALL
"""

DISTANCE_AUDIT = f"""{WITH_TRIPS}
SELECT year(trip_date)::INT AS trip_year, system, distance_kind, count(*) AS num_trips,
    count(*) / sum(count(*)) OVER (PARTITION BY trip_year, system) * 100 AS pct,
    avg(duration_seconds) / 60 AS avg_duration_min, avg(distance_km_straight_line) AS avg_distance_km
FROM cleaned
GROUP BY trip_year, system, distance_kind
"""

SOURCE_ERA_PROFILE = f"""{WITH_TRIPS}
SELECT date_trunc('month', trip_date)::DATE AS month_start, system, source_era, count(*) AS num_trips,
    count(member_casual) AS with_rider_type, count(bikeid) AS with_bikeid, count(birth_year) AS with_birth_year,
    count(gender) AS with_gender, count(start_station_id) AS with_start_station,
    count(end_station_id) AS with_end_station, count(distance_km_straight_line) AS with_distance
FROM trips
GROUP BY ALL
"""

REPEATED_RIDES = f"""{WITH_TRIPS}
SELECT ride_id, count(*) AS num_rows, count(DISTINCT source_file) AS num_files,
    count(DISTINCT (started_at, ended_at)) AS num_versions,
    min(started_at) AS first_started_at, max(ended_at) AS last_ended_at
FROM trips
WHERE ride_id IS NOT NULL
GROUP BY ALL
HAVING num_rows > 1
"""

MISFILED_TRIPS = f"""{WITH_TRIPS}, filed AS (
    SELECT source_file,
        regexp_extract(regexp_split_to_array(source_file, '/|::')[-1], '[0-9]{{6}}') AS file_month,
        date_diff('month', trip_date, try_strptime(file_month, '%Y%m')::DATE) AS late_by
    FROM trips
)
SELECT source_file, file_month, count(*) AS num_trips, count(*) FILTER (late_by > 0) AS num_late,
    count(*) FILTER (late_by < 0) AS num_early, greatest(max(late_by), 0) AS max_months_late
FROM filed
GROUP BY ALL
HAVING bool_or(late_by <> 0)
"""

WEATHER_FAULTS = f"""{WITH_SERVING}, faults(trip_date, fault) AS (
    SELECT trip_date, 'no_reading' FROM trips ANTI JOIN weather ON w_date = trip_date
    UNION SELECT w_date, 'repeated' FROM (FROM weather EXCEPT ALL SELECT DISTINCT * FROM weather)
    UNION SELECT w_date, 'revised' FROM (SELECT DISTINCT * FROM weather) GROUP BY w_date HAVING count(*) > 1
    UNION SELECT w_date, 'no_temperature' FROM weather WHERE tavg_f IS NULL
    UNION SELECT w_date, 'implausible_temperature' FROM weather WHERE tavg_f <= -100 OR tavg_f > 200
    UNION SELECT w_date, 'no_precipitation' FROM weather WHERE prcp_in IS NULL
)
SELECT trip_date, fault, (SELECT count(*) FROM weather WHERE w_date = trip_date) AS num_readings, num_trips
FROM faults JOIN (SELECT trip_date, count(*) AS num_trips FROM trips GROUP BY ALL) USING (trip_date)
"""
