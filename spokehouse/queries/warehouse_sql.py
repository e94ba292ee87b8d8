"""DuckDB SQL for the warehouse tables. Its median is exact, as the approximate one is for small groups."""

from spokehouse.queries.inputs_sql import WITH_MERGED, WITH_SERVING, WITH_TRIPS

DAILY_SUMMARY = f"{WITH_TRIPS} SELECT * FROM summary"

PUBLISHED_VIEWS = DAILY_SUMMARY

DAILY_SUMMARY_WITH_WEATHER = f"{WITH_SERVING} SELECT * FROM serving"

SERVING_TABLE_SCAN = DAILY_SUMMARY_WITH_WEATHER

MATERIALIZE_SUMMARY = f"""{WITH_SERVING}
SELECT 'summary' AS stored_table, count(*) AS num_rows, coalesce(sum(num_trips), 0)::BIGINT AS num_trips FROM summary
UNION ALL
SELECT 'serving', count(*), coalesce(sum(num_trips), 0)::BIGINT FROM serving
"""

MERGE_LATE_DELIVERIES = f"{WITH_MERGED} SELECT * FROM merged"

REFRESH_DAILY_SUMMARY = f"""
SELECT fresh.*, stale.num_trips AS previous_trips
FROM ({WITH_MERGED} SELECT * FROM summary) AS fresh
LEFT JOIN ({DAILY_SUMMARY}) AS stale
    ON fresh.trip_date = stale.trip_date AND fresh.system = stale.system
    AND fresh.member_casual IS NOT DISTINCT FROM stale.member_casual
"""
