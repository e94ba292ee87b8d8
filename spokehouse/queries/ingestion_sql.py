"""DuckDB SQL for the archive queries that do not need to open a file."""

_WITH_ARCHIVES = """
WITH archives AS (
    SELECT object_name,
        CASE WHEN split_part(object_name, '/', -1) ILIKE 'JC-%' THEN 'JC' ELSE 'NYC' END AS system,
        'uniform/' || object_name[:-5] || CASE WHEN object_name ILIKE '%.csv.zip' THEN '.gz' ELSE '.csv.gz' END
            AS output_name,
        size_bytes
    FROM trip_archives
    WHERE object_name ILIKE '%.zip' AND object_name NOT LIKE 'uniform/%'
)"""

ARCHIVE_MANIFEST = f"{_WITH_ARCHIVES} SELECT *, row_number() OVER (ORDER BY object_name) AS name_order FROM archives"

ARCHIVE_OUTPUT_NAME = f"{_WITH_ARCHIVES} SELECT object_name, output_name FROM archives"

TAG_SYSTEM = f"{_WITH_ARCHIVES} SELECT object_name, system FROM archives"

PENDING_ARCHIVES = f"""{_WITH_ARCHIVES}
SELECT object_name, output_name, size_bytes
FROM archives
WHERE output_name NOT IN (SELECT file_name FROM uniform_files)
"""

STALE_OUTPUTS = f"""{_WITH_ARCHIVES}
SELECT object_name, output_name, delivered.modified_at, written.modified_at AS output_modified_at
FROM archives
JOIN trip_archives AS delivered USING (object_name)
JOIN uniform_files AS written ON file_name = output_name AND written.modified_at < delivered.modified_at
"""

UNIFORM_CSV_SINK = r"""SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS "\0" FROM raw_trips"""
