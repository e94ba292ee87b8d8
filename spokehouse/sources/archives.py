"""Read a directory of ZIP archives into DataFrames of members and record blocks.

Each stage distributes work at a finer granularity (archives, nested ZIPs, members, then blocks of large
members), so even a single large archive uses the whole cluster.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.numbers import total
from spokehouse.operators.joins import join_lookup
from spokehouse.operators.members import csv_members
from spokehouse.scratch import materialize_with_metrics, new_scratch_path
from spokehouse.sources.blocks import (
    BLOCK_BYTES,
    BlockReader,
    explode_block_records,
    split_cells,
)
from spokehouse.sources.tasks import (
    WorkItem,
    map_items,
    open_folder,
    qualify_path,
    repartition_items,
)
from spokehouse.sources.zips import list_archives, expand_nested_archives, read_members

BYTES_PER_TASK = 128 << 20

_ENTRIES_SCHEMA = """archive_name string, container string, entry_name string, zip_uri string, position int,
              member_bytes long, bytes_before long, unopened boolean, error string"""


def _get_failed_archives(df: DataFrame) -> DataFrame:
    return df.where("error IS NOT NULL").select("archive_name").distinct()


class ArchiveReader:
    """Reads the archives listed in `archives.object_name` from a directory.

    The constructor lists their entries and copies nested ZIPs to scratch. `bytes_per_task` only affects partitioning.
    """

    def __init__(
        self, base_dir: str, archives: DataFrame, bytes_per_task: int = BYTES_PER_TASK
    ):
        spark = archives.sparkSession
        base_uri = qualify_path(spark, base_dir)
        scratch_uri = qualify_path(spark, new_scratch_path(spark, "nested"))
        fs, scratch_path = open_folder(scratch_uri)
        fs.create_dir(scratch_path)
        archive_names = archives.selectExpr("object_name AS archive_name")
        top_level_entries = map_items(
            archive_names, lambda items: list_archives(base_uri, items), _ENTRIES_SCHEMA
        )
        repartitioned_df = repartition_items(top_level_entries).sortWithinPartitions(
            "unopened", "zip_uri"
        )
        entries = map_items(
            repartitioned_df,
            lambda items: expand_nested_archives(scratch_uri, items),
            _ENTRIES_SCHEMA,
        )

        self._bytes_per_task = bytes_per_task
        self._is_large = F.zeroifnull("member_bytes") > bytes_per_task
        # Each member is decompressed by a single task, regardless of its size.
        task_fraction = F.least(
            F.zeroifnull("member_bytes") / bytes_per_task, F.lit(1.0)
        )
        metric_exprs = {
            "tasks": total(task_fraction),
            "large": F.count_if(self._is_large),
        }
        self._entries, metrics = materialize_with_metrics(entries, **metric_exprs)
        # Tasks have similar runtimes, so use a multiple of the core count to avoid idle cores.
        num_cores = spark.sparkContext.defaultParallelism
        self._tasks = num_cores * (1 + int(metrics["tasks"]) // num_cores)
        self._has_large = metrics["large"]

    def _in_tasks(self, members: DataFrame) -> DataFrame:
        """Repartition to co-locate consecutive small members of a ZIP and distribute large members across tasks."""
        offset_bucket = F.floor(F.col("bytes_before") / self._bytes_per_task)
        return members.repartition(
            self._tasks, "zip_uri", offset_bucket
        ).sortWithinPartitions("zip_uri", "position")

    def _to_read(self) -> DataFrame:
        deduped_df = (
            csv_members(self._entries).where("kept").drop("container", "entry_name")
        )
        return deduped_df.unionByName(
            self._entries.where("error IS NOT NULL").select("archive_name", "error"),
            True,
        )

    def _read(self, members: DataFrame) -> DataFrame:
        block_bytes = min(BLOCK_BYTES, self._bytes_per_task)
        columns_ddl = "full_name string, archive_name string, error string"
        reader = BlockReader(
            lambda items: read_members(items, block_bytes),
            columns_ddl,
            split_cells,
            "array<string>",
        )
        small_df, large_df = (
            self._in_tasks(members.where(cond))
            for cond in (~self._is_large, self._is_large)
        )
        return reader.read(small_df, large_df if self._has_large else None)

    def members(self) -> DataFrame:
        """Return the CSV members (see `csv_members`), excluding archives with any ZIP that fails to open."""
        return csv_members(self._entries).join(
            _get_failed_archives(self._entries), "archive_name", "anti"
        )

    def blocks(self) -> DataFrame:
        """Return the blocks of the deduplicated members, with `archive_name`, `full_name` and `records` of cells.

        Rows without records are status rows, holding the `num_rows` or `error` for a member or an unreadable ZIP.
        """
        return self._read(self._to_read())

    def records(self) -> DataFrame:
        """Return `archive_name`, `full_name`, `record_no` and `cells` for each record in fully readable archives.

        An initial pass detects corrupt archives, which is cheaper than storing all text until it is validated.
        """

        def find_read_errors(items: Iterator[WorkItem]) -> Iterator[WorkItem]:
            return (item for item in read_members(items, BLOCK_BYTES) if item["error"])

        errors_df = map_items(
            self._in_tasks(self._to_read()),
            find_read_errors,
            "archive_name string, error string",
        )
        valid_df = join_lookup(
            self._to_read(), _get_failed_archives(errors_df), ["archive_name"], "anti"
        )
        return explode_block_records(
            self._read(valid_df), "archive_name", "full_name"
        ).withColumnRenamed("record", "cells")
