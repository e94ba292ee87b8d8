"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from spokehouse.queries.inputs_sql import WITH_MERGED, WITH_SERVING, WITH_TRIPS

STREAM_LATE_DELIVERIES = f"""{WITH_MERGED}
SELECT source_file, delivery_id, count(*) AS num_rows,
    count(*) FILTER (start_time IS NOT NULL AND end_time IS NOT NULL) AS num_trips
FROM parsed
GROUP BY ALL
"""

STREAM_SERVING_TABLE = (
    f"{WITH_SERVING} SELECT * EXCLUDE (median_trip_duration_minutes) FROM serving"
)

STREAM_DISTINCT_RIDES = f"""{WITH_TRIPS}
SELECT trip_date, system, count(DISTINCT ride_id) + count(*) FILTER (ride_id IS NULL) AS num_rides
FROM trips
GROUP BY ALL
"""

STREAM_RIDERSHIP_TREND = f"""{WITH_TRIPS}
SELECT system, last_date, count(*) AS num_trips, count(*) FILTER (member_casual = 'casual') AS casual_trips,
    count(*) / 28 AS avg_daily_trips
FROM (SELECT system, member_casual, trip_date + unnest(range(28))::INT AS last_date FROM trips)
GROUP BY ALL
"""
