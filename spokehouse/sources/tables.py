"""Parquet tables with atomic commits.

Each write goes to a new directory and becomes visible once it is recorded in the table's commit log. Data files
are never overwritten, so an interrupted job leaves the table unchanged and readers keep a consistent snapshot.
"""

import json
import uuid
from contextlib import suppress
from typing import Any, NamedTuple

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.sources.tasks import open_folder, qualify_path, read_bytes, write_bytes

# The commit log alternates between these two files, so the previous version survives an interrupted write.
_RECORDS = ("_writes.even.json", "_writes.odd.json")


class TableWrite(NamedTuple):
    """A commit log entry. `tag` is a writer-supplied label for the data, and `place` is its directory name or URI."""

    number: int
    tag: str
    place: str


class StoredTable:
    """A table consisting of its latest full write and subsequent appends. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.schema = schema
        self._spark = spark
        self._uri = qualify_path(spark, folder)
        self._files, self._root = open_folder(self._uri)

    def writes(self) -> list[TableWrite]:
        """Return the committed writes in the current snapshot, oldest first."""
        commit_logs = []
        for name in _RECORDS:
            with suppress(FileNotFoundError, json.JSONDecodeError):
                commit_logs.append(
                    list(
                        map(
                            TableWrite._make,
                            json.loads(read_bytes(self._files, f"{self._root}/{name}")),
                        )
                    )
                )
        return max(commit_logs, key=lambda writes: writes[-1].number, default=[])

    def version(self) -> int:
        """Return the number of the latest committed write, or 0 if there is none."""
        return max((write.number for write in self.writes()), default=0)

    def has(self, tag: str) -> bool:
        """Return whether the current snapshot includes a write with this tag."""
        return any(write.tag == tag for write in self.writes())

    def superseded(self) -> list[str]:
        """List the directories of replaced or failed writes, which a retention job may delete once readers are done."""
        writes = self.writes()
        listing = self._files.get_file_info(
            fs.FileSelector(self._root, allow_not_found=True)
        )
        unreferenced = {info.base_name for info in listing} - {
            write.place for write in writes
        }
        return sorted(
            f"{self._uri}/{name}"
            for name in unreferenced
            if writes and name < f"{writes[-1].number + 1:08d}"
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        writes = self.writes()
        if not writes:
            raise FileNotFoundError(f"The table {self._uri} has not been built.")
        return self.read_writes(writes)

    def read_or_empty(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if the table has never been written."""
        return self.read_writes(self.writes())

    def read_writes(self, writes: list[TableWrite]) -> DataFrame:
        """Read the rows from the given writes."""
        if not writes:
            return self._spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
            )
        return self._spark.read.schema(self.schema).parquet(
            *map(self._location, writes)
        )

    def _location(self, write: TableWrite) -> str:
        return write.place if "/" in write.place else f"{self._uri}/{write.place}"

    def _record(self, writes: list[TableWrite]) -> None:
        write_bytes(
            self._files,
            f"{self._root}/{_RECORDS[writes[-1].number % 2]}",
            json.dumps(writes).encode(),
        )

    def adopt(self, location: str) -> None:
        """Replace the table with the Parquet data at `location`, without copying it. The data must not change afterwards."""
        self._record(
            [TableWrite(self.version() + 1, "", qualify_path(self._spark, location))]
        )

    def replace(
        self, rows: DataFrame, tag: str = "", **metrics: Column
    ) -> dict[str, Any]:
        """Overwrite the table. Return the row count under the key `rows`, along with the aggregates in `metrics`."""
        return self._write(rows, [], tag, metrics)

    def append(
        self, rows: DataFrame, tag: str = "", **metrics: Column
    ) -> dict[str, Any]:
        """Append rows to the table. Return the same metrics as `replace`."""
        return self._write(rows, self.writes(), tag, metrics)

    def _write(
        self,
        rows: DataFrame,
        kept: list[TableWrite],
        tag: str,
        metrics: dict[str, Column],
    ) -> dict[str, Any]:
        next_version = self.version() + 1
        observation = Observation()
        write = TableWrite(
            next_version, tag, f"{next_version:08d}.{uuid.uuid4().hex[:8]}"
        )
        aggregates = (
            value.alias(name)
            for name, value in {"rows": F.count("*"), **metrics}.items()
        )
        rows.to(self.schema).observe(observation, *aggregates).write.parquet(
            self._location(write)
        )
        self._record([*kept, write])
        return observation.get


def get_unprocessed_writes(
    derived: list[TableWrite], source: list[TableWrite]
) -> list[TableWrite]:
    """Return source writes not yet applied to a derived table, which must tag its own writes with the source version."""
    last_processed_version = int(derived[-1].tag or 0) if derived else 0
    return [write for write in source if write.number > last_processed_version]


class CachedTable:
    """Caches a small stored table in executor memory across queries, until the table version changes."""

    def __init__(self, table: StoredTable):
        self._table = table
        self._version = 0
        self._rows: DataFrame | None = None

    def read(self) -> DataFrame:
        """Return the cached table, refreshing it if the version has changed since the last call."""
        version = self._table.version()
        if self._rows is None or version != self._version:
            self.release()
            self._version, self._rows = version, self._table.read().cache()
        return self._rows

    def release(self) -> None:
        """Unpersist the cached DataFrame."""
        if self._rows is not None:
            self._rows.unpersist()
            self._rows = None
