"""The raw trips table: loaded rows, plus late-arriving deliveries that replace entire source files.

The table is merge-on-read: a delivery is appended, and the rows it supersedes are filtered out at read time. A versions
table tracks each delivered file, so a merge scans neither the historical data nor the rows of earlier deliveries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.deliveries import (
    filter_current_rows,
    filter_newer_deliveries,
    get_latest_versions,
)
from spokehouse.schemas import DELIVERIES, FILE_VERSIONS
from spokehouse.scratch import Scratch
from spokehouse.sources.tables import StoredTable, TableWrite, get_unprocessed_writes

_DELIVERY_TAG_PREFIX = "delivered-"

# File names are hashed into this many buckets, which bounds the filter size regardless of the number of files.
_FILE_HASH_BUCKETS = 1 << 20


def _filter_delivery_writes(writes: list[TableWrite]) -> list[TableWrite]:
    return [write for write in writes if write.tag.startswith(_DELIVERY_TAG_PREFIX)]


def _build_data_file_filter(data_files: DataFrame) -> Column:
    """Build a file-pruning predicate matching each `data_file`, plus rare hash collisions. A join would scan all files."""
    hashes = (
        data_files.selectExpr(f"pmod(hash(data_file), {_FILE_HASH_BUCKETS})")
        .distinct()
        .toArrow()[0]
        .to_pylist()
    )
    return F.expr(
        f"pmod(hash(_metadata.file_name), {_FILE_HASH_BUCKETS}) IN ({', '.join(map(str, [-1, *hashes]))})"
    )


def _with_null_delivery_columns(raw_trips: DataFrame) -> DataFrame:
    return raw_trips.selectExpr(
        "bigint(NULL) AS delivery_id",
        "CAST(NULL AS timestamp_ntz) AS delivered_at",
        "*",
    )


class RawTrips:
    """Raw trips with `delivery_id` and `delivered_at`, which are null for loaded rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.stored = StoredTable(spark, folder, DELIVERIES)
        self._versions = StoredTable(spark, f"{folder}/versions", FILE_VERSIONS)

    def load(self, raw_trips: DataFrame) -> int:
        """Overwrite the table, including earlier deliveries, and return the row count."""
        return self.stored.replace(_with_null_delivery_columns(raw_trips))["rows"]

    def adopt(self, location: str) -> None:
        """Like `load`, but register an existing Parquet table of raw trips in place. Its files are never modified."""
        self.stored.adopt(location)

    def load_batch(self, raw_trips: DataFrame, batch_name: str) -> None:
        """Append a batch of loaded rows, skipping it if `batch_name` has already been committed."""
        if not self.stored.has(batch_name):
            self.stored.append(_with_null_delivery_columns(raw_trips), batch_name)

    def merge(self, deliveries: DataFrame) -> int:
        """Merge complete deliveries atomically and return the number of new rows."""
        return self._merge(deliveries, _DELIVERY_TAG_PREFIX, partial=False)

    def merge_batch(self, deliveries: DataFrame, batch_name: str) -> None:
        """Merge a batch of delivery rows unless it has already been committed. A delivery may span multiple batches."""
        if not self.stored.has(_DELIVERY_TAG_PREFIX + batch_name):
            self._merge(deliveries, _DELIVERY_TAG_PREFIX + batch_name, partial=True)

    def _merge(self, deliveries: DataFrame, tag: str, partial: bool) -> int:
        version_writes = self._versions.writes()
        data_writes = self.stored.writes()
        if _filter_delivery_writes(get_unprocessed_writes(version_writes, data_writes)):
            self._versions.replace(
                get_latest_versions(self._held(version_writes, data_writes)),
                str(data_writes[-1].number),
            )
        with Scratch(deliveries.sparkSession):
            new_rows_df = filter_newer_deliveries(
                deliveries, self._held(self._versions.writes(), data_writes), partial
            )
            return self.stored.append(new_rows_df, tag)["rows"]

    def _held(
        self, version_writes: list[TableWrite], data_writes: list[TableWrite]
    ) -> DataFrame:
        """Return file versions from unprocessed writes, plus the versions table unless an overwrite has made it stale."""
        unprocessed_writes = get_unprocessed_writes(version_writes, data_writes)
        new_versions_df = self.stored.read_writes(
            _filter_delivery_writes(unprocessed_writes)
        ).select(*FILE_VERSIONS.names)
        return (
            new_versions_df
            if unprocessed_writes == data_writes
            else new_versions_df.union(self._versions.read_writes(version_writes))
        )

    def read(self, data_files: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If `data_files` is given, other Parquet files may be pruned from the scan."""
        version_writes = self._versions.writes()
        data_writes = self.stored.writes()
        df = self.stored.read_writes(data_writes)
        if data_writes and data_files is not None:
            df = df.where(_build_data_file_filter(data_files))
        return (
            filter_current_rows(df, self._held(version_writes, data_writes))
            if _filter_delivery_writes(data_writes)
            else df
        )

    def compact(self) -> int:
        """Rewrite the table without superseded rows. Any streams writing to it must have stopped cleanly."""
        return self.stored.replace(self.read(), _DELIVERY_TAG_PREFIX)["rows"]
