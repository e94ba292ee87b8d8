"""DuckDB SQL for the dashboard's filters, KPIs, trend and seasonal baseline."""

from spokehouse.queries.inputs_sql import (
    WITH_DEFAULT_DASHBOARD,
    WITH_SERVING,
    build_dashboard_ctes,
)

_EXAMPLE_SELECTION = """trip_date BETWEEN '2019-01-15' AND '2023-06-15'
    AND system = 'NYC' AND member_casual IN ('member', 'casual')"""

DASHBOARD_REFRESH = f"""{build_dashboard_ctes(_EXAMPLE_SELECTION)}
SELECT 'kpis' AS panel, label, NULL::VARCHAR AS member_casual, figure
FROM (SELECT COLUMNS(*)::DOUBLE FROM headline WHERE num_days > 0)
UNPIVOT (figure FOR label IN (total_trips, num_days, avg_daily_trips, avg_duration_min, avg_distance_km))
UNION ALL SELECT 'trend', strftime(trip_date, '%Y-%m-%d'), NULL, rolling_28d FROM trend
UNION ALL SELECT 'temperature', 'r', member_casual, r FROM correlations
UNION ALL SELECT 'share', temp_band, member_casual, pct FROM shares
UNION ALL SELECT 'day_type', day_type, member_casual, avg_trips FROM day_types
UNION ALL SELECT 'baseline', strftime(month_start, '%Y-%m'), NULL, pct_diff FROM baseline
"""

SELECT_SLICE = f"{WITH_SERVING} SELECT * FROM serving WHERE {_EXAMPLE_SELECTION}"

FILTER_DOMAINS = f"""{WITH_SERVING}
SELECT min(trip_date) AS min_date, max(trip_date) AS max_date,
    coalesce(list_sort(list_distinct(list(system))), []) AS systems,
    coalesce(list_sort(list_distinct(list(member_casual))), []) AS rider_types
FROM serving
"""

KPIS = f"{WITH_DEFAULT_DASHBOARD} SELECT * FROM headline"

KPIS_BY_SLICE = f"""{WITH_DEFAULT_DASHBOARD}
SELECT trip_year, system, member_casual, sum(num_trips)::BIGINT AS total_trips,
    count(DISTINCT trip_date) AS num_days, total_trips / num_days AS avg_daily_trips,
    sum(avg_trip_duration_minutes * num_trips) / total_trips AS avg_duration_min,
    sum(coalesce(avg_distance_km_straight_line, 0) * num_trips) / total_trips AS avg_distance_km
FROM (SELECT *, year(trip_date)::INT AS trip_year FROM selected)
GROUP BY CUBE (trip_year, system, member_casual)
HAVING count(*) > 0
"""

DAILY_TOTALS = f"{WITH_DEFAULT_DASHBOARD} SELECT * FROM days"

ROLLING_DAILY_TRIPS = f"{WITH_DEFAULT_DASHBOARD} SELECT * FROM trend"

PEAK_AND_TROUGH_DAY = f"""{WITH_DEFAULT_DASHBOARD}
SELECT first(trip_date ORDER BY num_trips DESC, trip_date) AS peak_date, max(num_trips) AS peak_trips,
    first(trip_date ORDER BY num_trips, trip_date) AS trough_date, min(num_trips) AS trough_trips,
    peak_trips / greatest(trough_trips, 1) AS peak_ratio
FROM days
HAVING count(*) > 0
"""

MONTHLY_TOTALS = f"{WITH_DEFAULT_DASHBOARD} SELECT * FROM months"

SEASONAL_BASELINE = f"{WITH_DEFAULT_DASHBOARD} SELECT * FROM baseline"

BEST_AND_WORST_MONTH = f"""{WITH_DEFAULT_DASHBOARD}
(SELECT 'best' AS extreme, * EXCLUDE (month_num) FROM baseline ORDER BY pct_diff DESC, month_start LIMIT 1)
UNION ALL
(SELECT 'worst', * EXCLUDE (month_num) FROM baseline ORDER BY pct_diff, month_start LIMIT 1)
"""
