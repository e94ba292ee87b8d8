"""DuckDB SQL for the rollups."""

from spokehouse.queries.inputs_sql import WITH_TRIPS, strip

BIKE_TYPE_COUNTS = f"""{WITH_TRIPS}
SELECT trip_date, system, member_casual, num_trips, num_classic_trips, num_electric_trips FROM summary
"""

DAILY_MEANS = f"""{WITH_TRIPS}
SELECT trip_date, system, member_casual, avg_trip_duration_minutes, avg_distance_km_straight_line FROM summary
"""

DAILY_MEDIAN_DURATION = f"""{WITH_TRIPS}
SELECT trip_date, system, member_casual, num_trips, median_trip_duration_minutes FROM summary
"""

MONTHLY_GROWTH = f"""{WITH_TRIPS}, months AS (
    SELECT system, date_trunc('month', trip_date)::DATE AS month_start, count(*) AS num_trips,
        count(*) FILTER (rideable_type = 'electric_bike') AS electric
    FROM trips
    GROUP BY ALL
)
SELECT m.system, m.month_start, m.num_trips, earlier.num_trips AS prior_year_trips,
    (m.num_trips - earlier.num_trips) / earlier.num_trips * 100 AS growth_pct,
    m.num_trips / sum(m.num_trips) OVER (PARTITION BY m.month_start) * 100 AS system_pct,
    m.electric / m.num_trips * 100 AS electric_pct
FROM months AS m
LEFT JOIN months AS earlier ON earlier.system = m.system AND earlier.month_start = m.month_start - INTERVAL 1 YEAR
"""

EBIKE_REVENUE_ESTIMATE = f"""{WITH_TRIPS}, billed AS (
    SELECT date_trunc('month', trip_date)::DATE AS month_start, system, member_casual, count(*) AS num_trips,
        sum((greatest(duration_seconds, 0) + 59) // 60)::BIGINT AS billed_minutes
    FROM trips
    WHERE rideable_type = 'electric_bike'
    GROUP BY ALL
)
SELECT *, billed_minutes * CASE member_casual WHEN 'member' THEN 20 WHEN 'casual' THEN 30 END AS revenue_cents
FROM billed
"""

_WITH_ROUTES = f"""{WITH_TRIPS}, routes AS (
    SELECT start_station_id, end_station_id, count(*) AS num_trips, avg(duration_seconds) / 60 AS avg_duration_min,
        avg(distance_km_straight_line) AS avg_distance_km
    FROM trips
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
)"""

APPROX_FREQUENT_ROUTES = f"""{_WITH_ROUTES}
SELECT start_station_id, end_station_id, num_trips AS est_trips
FROM routes
QUALIFY num_trips * 1000 >= sum(num_trips) OVER ()
"""

TOP_ROUTES = f"""{_WITH_ROUTES}
SELECT start_station_id,
    (row_number() OVER (PARTITION BY start_station_id ORDER BY num_trips DESC, end_station_id))::INT AS route_rank,
    * EXCLUDE (start_station_id)
FROM routes
QUALIFY route_rank <= 3
"""

STATION_DAILY_SUMMARY = f"""{WITH_TRIPS}, movements AS (
    SELECT trip_date AS station_date, system, start_station_id AS station_id, member_casual, -1 AS bikes FROM trips
    UNION ALL
    SELECT ended_at::DATE, system, end_station_id, member_casual, 1 FROM trips
)
SELECT station_date, system, station_id, count(*) FILTER (bikes < 0) AS departures,
    count(*) FILTER (bikes < 0 AND member_casual = 'casual') AS casual_departures,
    count(*) FILTER (bikes > 0) AS arrivals, sum(bikes)::BIGINT AS net_arrivals
FROM movements
WHERE station_id IS NOT NULL
GROUP BY ALL
"""

STATION_IDENTITY = f"""
WITH RECURSIVE spellings AS (
    SELECT start_station_id AS id, start_station_name AS spelling FROM raw_trips
    UNION
    SELECT end_station_id, end_station_name FROM raw_trips
), names AS (
    SELECT DISTINCT id, nullif(lower({strip("spelling")}), '') AS name FROM spellings WHERE id IS NOT NULL
), reach AS (
    SELECT id AS station_id, id FROM names
    UNION
    SELECT station_id, other.id FROM reach JOIN names USING (id) JOIN names AS other USING (name)
)
SELECT station_id, min(id) AS canonical_id, count(DISTINCT id) AS num_ids FROM reach GROUP BY ALL
"""

PEAK_BIKES_IN_USE = f"""{WITH_TRIPS}, spans AS (
    SELECT system, date_trunc('second', started_at) AS out_at, date_trunc('second', ended_at) AS back_at
    FROM trips
    WHERE back_at > out_at
), span_days AS (
    SELECT *, unnest(generate_series(out_at::DATE, back_at::DATE, INTERVAL 1 DAY)) AS day FROM spans
), moments AS (
    SELECT system, out_at AS moment FROM spans UNION SELECT system, day FROM span_days
), counted AS (
    SELECT system, moment, count(*) AS in_use
    FROM moments JOIN span_days USING (system)
    WHERE day::DATE = moment::DATE AND out_at <= moment AND moment < back_at
    GROUP BY ALL
)
SELECT system, moment::DATE AS use_date, in_use AS peak_bikes, moment AS peak_at
FROM counted
QUALIFY row_number() OVER (PARTITION BY system, use_date ORDER BY in_use DESC, moment) = 1
"""

SAME_STATION_GROWTH = f"""{WITH_TRIPS}, stations AS (
    SELECT system, date_trunc('month', trip_date)::DATE AS month_start, canonical_id, count(*) AS now
    FROM trips LEFT JOIN ({STATION_IDENTITY}) ON station_id = start_station_id
    GROUP BY ALL
), year_before AS (
    SELECT system, (month_start + INTERVAL 1 YEAR)::DATE AS month_start, canonical_id, now AS earlier FROM stations
)
SELECT system, month_start, sum(now)::BIGINT AS num_trips, sum(earlier)::BIGINT AS prior_year_trips,
    coalesce(sum(now - earlier), 0)::BIGINT AS same_station_change,
    coalesce(sum(now) FILTER (earlier IS NULL AND canonical_id IS NOT NULL), 0)::BIGINT AS added_station_trips,
    coalesce(sum(earlier) FILTER (now IS NULL AND canonical_id IS NOT NULL), 0)::BIGINT AS dropped_station_trips,
    coalesce(sum(coalesce(now, -earlier)) FILTER (canonical_id IS NULL), 0)::BIGINT AS unknown_station_change,
    sum(now - earlier) / sum(earlier) FILTER (now IS NOT NULL) * 100 AS same_station_growth_pct
FROM stations FULL JOIN year_before USING (system, month_start, canonical_id)
GROUP BY system, month_start
HAVING num_trips IS NOT NULL AND prior_year_trips IS NOT NULL
"""
