"""DuckDB SQL for the cleaned trips and the individual cleaning rules."""

from spokehouse.queries.inputs_sql import WITH_TRIPS
from spokehouse.schemas import UNIFORM_COLUMNS

_RAW_COLUMNS = ", ".join(UNIFORM_COLUMNS)

TRIPS_UNIFIED = f"{WITH_TRIPS} SELECT * FROM trips"

UNPARSED_TRIPS = f"""{WITH_TRIPS}
SELECT {_RAW_COLUMNS},
    CASE WHEN start_time IS NULL AND end_time IS NULL THEN 'bad_both'
        WHEN start_time IS NULL THEN 'bad_start' ELSE 'bad_end' END AS reason
FROM parsed
WHERE start_time IS NULL OR end_time IS NULL
"""

TAG_SOURCE_ERA = f"{WITH_TRIPS} SELECT source_file, nullif(ride_id, '') AS ride_id, source_era FROM parsed"

ROUND_TO_INTEGERS = f"""{WITH_TRIPS}
SELECT source_file, ride_id, whole_birth_year AS birth_year, whole_gender AS gender, reported AS tripduration
FROM parsed
"""

PARSE_TRIP_TIMES = f"{WITH_TRIPS} SELECT source_file, ride_id, started_at, ended_at, start_time, end_time FROM parsed"

DROP_UNPARSED_TRIPS = f"{WITH_TRIPS} SELECT {_RAW_COLUMNS} FROM cleaned"

TRIP_DATE = f"{WITH_TRIPS} SELECT source_file, ride_id, started_at, ended_at, trip_date FROM trips"

TRIP_DURATION = f"{WITH_TRIPS} SELECT source_file, ride_id, started_at, ended_at, duration_seconds FROM trips"

TRIP_DISTANCE = f"""{WITH_TRIPS}
SELECT source_file, ride_id, start_lat, start_lng, end_lat, end_lng, distance_km_straight_line FROM trips
"""
