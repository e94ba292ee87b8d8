"""DuckDB SQL for the weather source and the effects of weather on ridership."""

from spokehouse.queries.inputs_sql import (
    WITH_DEFAULT_DASHBOARD,
    WITH_SERVING,
    WITH_WEATHER,
)

WEATHER_SCHEMA = """
SELECT (row_number() OVER ())::INT AS ordinal, column_name, lower(column_type) AS data_type
FROM (DESCRIBE weather_daily)
"""

WEATHER_SAMPLE = "SELECT * FROM weather_daily ORDER BY ALL NULLS FIRST LIMIT 5"

MAP_WEATHER = f"{WITH_WEATHER} SELECT * EXCLUDE (is_rainy, is_snowy) FROM weather"

WEATHER_FLAGS = f"{WITH_WEATHER} SELECT * FROM weather"

TEMPERATURE_BAND = f"""{WITH_DEFAULT_DASHBOARD}
SELECT trip_date, system, member_casual, num_trips, tavg_f, temp_band, band_order
FROM selected
WHERE temp_band IS NOT NULL
"""

DAY_TYPE = f"""{WITH_DEFAULT_DASHBOARD}
SELECT trip_date, system, member_casual, num_trips, day_type FROM selected WHERE day_type IS NOT NULL
"""

TEMPERATURE_POINTS = f"""{WITH_DEFAULT_DASHBOARD}
SELECT trip_date, system, member_casual, tavg_f, num_trips FROM selected WHERE tavg_f IS NOT NULL
"""

TEMPERATURE_CORRELATION = f"{WITH_DEFAULT_DASHBOARD} SELECT * FROM correlations"

RIDER_SHARE_BY_BAND = f"{WITH_DEFAULT_DASHBOARD} SELECT * FROM shares"

CASUAL_SHARE_UPLIFT = f"""{WITH_DEFAULT_DASHBOARD}
SELECT cold.pct AS freezing_pct, hot.pct AS hot_pct, hot.pct / greatest(cold.pct, 0.1) AS uplift
FROM shares AS cold JOIN shares AS hot USING (member_casual)
WHERE member_casual = 'casual' AND cold.band_order = 1 AND hot.band_order = 5
"""

AVG_TRIPS_BY_DAY_TYPE = f"{WITH_DEFAULT_DASHBOARD} SELECT * FROM day_types"

SNOW_DROP = f"""{WITH_DEFAULT_DASHBOARD}
SELECT member_casual,
    max(avg_trips) FILTER (day_type = 'Dry') AS dry_avg,
    max(avg_trips) FILTER (day_type = 'Rainy') AS rainy_avg,
    max(avg_trips) FILTER (day_type = 'Snowy') AS snowy_avg,
    (1 - snowy_avg / dry_avg) * 100 AS drop_pct
FROM day_types
GROUP BY member_casual
HAVING snowy_avg IS NOT NULL AND dry_avg > 0
"""

PROMOTION_TARGETS = f"""{WITH_DEFAULT_DASHBOARD}, conditions AS (
    SELECT system, temp_band, day_type, count(DISTINCT trip_date) AS num_days, sum(num_trips)::BIGINT AS num_trips,
        sum(CASE WHEN member_casual = 'casual' THEN num_trips ELSE 0 END)::BIGINT AS casual_trips
    FROM selected
    WHERE temp_band IS NOT NULL AND day_type IS NOT NULL
    GROUP BY ALL
)
SELECT *, casual_trips / num_trips * 100 AS casual_pct, casual_trips / num_days AS casual_per_day,
    (rank() OVER (PARTITION BY system ORDER BY casual_trips / num_days DESC))::INT AS target_rank
FROM conditions
"""

MATCHED_WEATHER_EFFECT = f"""{WITH_DEFAULT_DASHBOARD}, dry AS (
    SELECT system, member_casual, last_day(trip_date) AS month_end, avg(num_trips) AS dry_mean
    FROM selected
    WHERE day_type = 'Dry'
    GROUP BY ALL
), wet AS (
    SELECT *, last_day(trip_date) AS month_end FROM selected WHERE day_type <> 'Dry'
)
SELECT system, member_casual, day_type, count(*) AS num_rows, sum(num_trips)::BIGINT AS num_trips,
    sum(dry_mean) AS expected_trips, sum(num_trips) / sum(dry_mean) * 100 AS pct_of_dry
FROM wet JOIN dry USING (system, member_casual, month_end)
GROUP BY ALL
"""

HOURLY_WEATHER_PROFILE = f"""{WITH_SERVING}, hours AS (
    SELECT member_casual, CASE WHEN is_snowy THEN 'Snowy' WHEN is_rainy THEN 'Rainy' ELSE 'Dry' END AS day_type,
        isodow(trip_date) > 5 AS is_weekend, hour(started_at)::INT AS start_hour,
        count(*) AS num_trips, avg(duration_seconds) / 60 AS avg_duration_min
    FROM trips JOIN weather ON trip_date = w_date
    WHERE member_casual IS NOT NULL AND prcp_in IS NOT NULL
    GROUP BY ALL
)
SELECT *, num_trips / sum(num_trips) OVER (PARTITION BY member_casual, day_type, is_weekend) * 100 AS pct_of_day
FROM hours
"""
