"""DuckDB SQL for the queries on unpacked archives."""

from spokehouse.queries.inputs_sql import strip

_NULL_MARKERS = r"('\N', 'NULL', 'N/A', 'NA')"

_RIDER_TYPE = f"CASE lower({strip('usertype')}) WHEN 'subscriber' THEN 'member' WHEN 'customer' THEN 'casual' END"

_WITH_MEMBERS = f"""
WITH entries AS (
    SELECT *, container || entry_name AS full_name, string_split(container || entry_name, '/') AS segments,
        CASE WHEN entry_name ILIKE '%.csv' THEN 'csv' WHEN entry_name ILIKE '%.zip' THEN 'zip' ELSE 'other' END AS kind
    FROM zip_entries
    WHERE split_part(entry_name, '/', -1)[1] NOT IN ('', '.') AND NOT contains('/' || entry_name, '/__MACOSX')
), csvs AS (
    SELECT *, nullif(regexp_extract(segments[-1], '[0-9]{{6}}'), '') AS file_month,
        len([s FOR s IN segments[:-2] IF regexp_full_match(s, '[0-9][0-9]?[_ ][A-Za-z]+')]) > 0 AS in_month_folder
    FROM entries
    WHERE kind = 'csv'
), marked AS (
    SELECT *, NOT in_month_folder OR file_month IS NULL
        OR bool_and(in_month_folder) OVER (PARTITION BY archive_name, container, file_month) AS kept
    FROM csvs
), headers AS (
    SELECT *, [lower({strip("c")}) FOR c IN header_cells] AS names FROM marked WHERE kept AND header_cells IS NOT NULL
), layouts AS (
    SELECT *, archive_name || '::' || full_name AS source_file,
        CASE WHEN split_part(archive_name, '/', -1) ILIKE 'JC-%' THEN 'JC' ELSE 'NYC' END AS system,
        CASE WHEN list_contains(names, 'ride_id') THEN 'B'
            WHEN list_has_any(names, ['tripduration', 'starttime']) THEN 'A' ELSE 'unknown' END AS layout
    FROM headers
), members AS (
    SELECT *, bool_and(layout <> 'unknown') OVER (PARTITION BY archive_name) AS archive_ok FROM layouts
)"""

_WITH_RECORDS = f"""{_WITH_MEMBERS}, fields AS (
    SELECT entry_id, field_name, max(place) AS place, count(*) AS occurrences
    FROM (SELECT entry_id, unnest(names) AS field_name, generate_subscripts(names, 1) AS place FROM members)
    WHERE field_name IS NOT NULL
    GROUP BY ALL
), records AS (
    SELECT * FROM csv_records JOIN members USING (entry_id) WHERE len(cells) > 0 AND layout <> 'unknown'
), bound AS (
    SELECT record_id, entry_id, layout, field_name, cells[place] AS cell,
        CASE WHEN place > len(cells) THEN 'absent' WHEN coalesce(cell, '') = '' THEN 'empty'
            WHEN upper({strip("cell")}) IN {_NULL_MARKERS} THEN upper({strip("cell")}) ELSE 'filled' END AS spelling
    FROM records JOIN fields USING (entry_id)
), named AS (
    SELECT *, v['usertype'] AS usertype
    FROM records LEFT JOIN (
        SELECT record_id, map(list(field_name), list(cell)) AS v FROM bound WHERE spelling = 'filled' GROUP BY ALL
    ) USING (record_id)
), uniform AS (
    SELECT layout, archive_ok, record_id, NULL::VARCHAR AS ride_id, 'classic_bike' AS rideable_type,
        v['starttime'] AS started_at, v['stoptime'] AS ended_at,
        v['start station name'] AS start_station_name, v['start station id'] AS start_station_id,
        v['end station name'] AS end_station_name, v['end station id'] AS end_station_id,
        v['start station latitude'] AS start_lat, v['start station longitude'] AS start_lng,
        v['end station latitude'] AS end_lat, v['end station longitude'] AS end_lng,
        {_RIDER_TYPE} AS member_casual, v['bikeid'] AS bikeid, v['birth year'] AS birth_year,
        v['gender'] AS gender, v['tripduration'] AS tripduration, system, source_file
    FROM named
    WHERE layout = 'A'
    UNION ALL
    SELECT layout, archive_ok, record_id, v['ride_id'], v['rideable_type'], v['started_at'], v['ended_at'],
        v['start_station_name'], v['start_station_id'], v['end_station_name'], v['end_station_id'],
        v['start_lat'], v['start_lng'], v['end_lat'], v['end_lng'], v['member_casual'],
        NULL, NULL, NULL, NULL, system, source_file
    FROM named
    WHERE layout = 'B'
)"""

DROP_JUNK_MEMBERS = (
    f"{_WITH_MEMBERS} SELECT entry_id, archive_name, full_name, kind FROM entries"
)

DEDUP_MONTH_FILES = f"""{_WITH_MEMBERS}
SELECT entry_id, archive_name, full_name, file_month, in_month_folder, kept FROM marked
"""

DETECT_LAYOUT = f"{_WITH_MEMBERS} SELECT entry_id, archive_name, full_name, layout, archive_ok FROM members"

HELD_BACK_ARCHIVES = f"""{_WITH_MEMBERS}
SELECT archive_name, count(*) AS num_unknown_files, min(full_name) AS first_unknown_file
FROM members
WHERE layout = 'unknown'
GROUP BY ALL
"""

TAG_LINEAGE = f"{_WITH_MEMBERS} SELECT entry_id, source_file FROM members WHERE layout <> 'unknown'"

HEADER_DRIFT = f"""{_WITH_RECORDS}, documented AS (
    SELECT entry_id, true AS is_documented, unnest(CASE layout
        WHEN 'A' THEN ['tripduration', 'starttime', 'stoptime', 'start station id', 'start station name',
            'start station latitude', 'start station longitude', 'end station id', 'end station name',
            'end station latitude', 'end station longitude', 'bikeid', 'usertype', 'birth year', 'gender']
        ELSE ['ride_id', 'rideable_type', 'started_at', 'ended_at', 'start_station_name', 'start_station_id',
            'end_station_name', 'end_station_id', 'start_lat', 'start_lng', 'end_lat', 'end_lng', 'member_casual']
        END) AS field_name
    FROM members
), issues AS (
    SELECT entry_id, field_name, 'missing' AS issue FROM documented ANTI JOIN fields USING (entry_id, field_name)
    UNION ALL
    SELECT entry_id, field_name, 'extra' FROM fields ANTI JOIN documented USING (entry_id, field_name)
    UNION ALL
    SELECT entry_id, field_name, 'repeated' FROM fields WHERE occurrences > 1
)
SELECT members.layout, field_name, issue, count(DISTINCT entry_id) AS num_files, count(record_id) AS num_records
FROM issues JOIN members USING (entry_id) LEFT JOIN records USING (entry_id)
WHERE members.layout <> 'unknown'
GROUP BY ALL
"""

BIND_BY_HEADER = f"""{_WITH_RECORDS}, wanted AS (
    SELECT record_id, unnest(['start station name', 'start_station_name', 'birth year', 'tripduration']) AS field_name
    FROM records
)
SELECT record_id, field_name, CASE WHEN spelling = 'filled' THEN cell END AS field_value
FROM wanted LEFT JOIN bound USING (record_id, field_name)
"""

NORMALIZE_NULL_MARKERS = f"""
SELECT record_id, [CASE WHEN c <> '' AND upper({strip("c")}) NOT IN {_NULL_MARKERS} THEN c END FOR c IN cells] AS cells
FROM csv_records
"""

RECODE_RIDER_TYPE = f"""{_WITH_RECORDS}, spellings AS (
    SELECT cell AS usertype, count(*) AS num_records
    FROM records LEFT JOIN (SELECT record_id, cell FROM bound WHERE field_name = 'usertype') USING (record_id)
    WHERE layout = 'A'
    GROUP BY ALL
)
SELECT *, {_RIDER_TYPE} AS member_casual FROM spellings
"""

PROJECT_LEGACY = f"{_WITH_RECORDS} SELECT * EXCLUDE (layout, archive_ok) FROM uniform WHERE layout = 'A'"

PROJECT_MODERN = f"{_WITH_RECORDS} SELECT * EXCLUDE (layout, archive_ok) FROM uniform WHERE layout = 'B'"

UNIFORM_TRIPS = f"{_WITH_RECORDS} SELECT * EXCLUDE (layout, archive_ok) FROM uniform WHERE archive_ok"

NULL_MARKER_CENSUS = f"""{_WITH_RECORDS}
SELECT layout, field_name, spelling, count(*) AS num_cells, count(DISTINCT entry_id) AS num_files
FROM bound
GROUP BY ALL
"""

NUMERIC_LOAD_CHECK = rf"""{_WITH_RECORDS}
SELECT record_id, column_name, bad_value, source_file
FROM uniform
UNPIVOT (bad_value FOR column_name IN (start_lat, start_lng, end_lat, end_lng, birth_year, gender, tripduration))
WHERE archive_ok
    AND NOT regexp_full_match(lower({strip("bad_value")}), '[+-]?((\d+|\d+\.\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
"""
