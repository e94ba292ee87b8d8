"""Storage for uniform outputs: gzip CSV with the 19 uniform columns, one output per archive.

Outputs are written as part files, so that a large archive can be written and loaded in parallel. Part files
remain in their write attempt's directory under `uniform-parts/`. The output `uniform/x.csv.gz` is committed once the
marker `uniform/x.csv.gz.commit` points to their directory. Directories are never renamed, so this works on object stores.

External outputs (single files, or directories containing `_SUCCESS`) are also read, unless a marker supersedes them.
"""

import gzip
import uuid
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokehouse.functions.names import (
    OUTPUT_FOLDER,
    extract_archive_name,
    output_name_of,
)
from spokehouse.functions.numbers import parse_number, total
from spokehouse.schemas import NUMERIC_COLUMNS, UNIFORM_COLUMNS, UNIFORM_TEXT
from spokehouse.scratch import Scratch, materialize_with_metrics
from spokehouse.sources.gzips import BYTES_PER_TASK, read_gzips
from spokehouse.sources.objects import write_objects, list_objects, stream_objects
from spokehouse.sources.parts import (
    HEADER,
    split_into_parts,
    group_rows_by_key,
    commit_parts,
    write_part,
)
from spokehouse.sources.tasks import (
    WorkItem,
    items_to_batches,
    exists,
    for_each_item,
    map_items,
    open_folder,
    qualify_path,
    read_bytes,
    write_bytes,
    write_atomic,
)

PARTS_FOLDER = "uniform-parts"
ROWS_PER_PART = 500_000
# Loading a file larger than `BYTES_PER_TASK` shuffles its text, so keep part files well below that size.
BYTES_PER_PART = BYTES_PER_TASK // 2
# Without a full sort, a task can still group rows by archive within a chunk of this many rows (a few MB).
ROWS_PER_STRETCH = 20_000
# If chunks average more archives than this, writing without a shuffle would produce too many small files.
ARCHIVES_PER_STRETCH = 4

_MARKER, _SUCCESS = ".commit", "/_SUCCESS"
_NOTES = "notes"
_DIALECT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Schema of task reports. Each row holds either a `part` file written for a `key`, or a `note`.
_REPORTS = pa.schema({"key": pa.string(), "part": pa.string(), "note": pa.string()})

# Spark's file streams skip paths with a segment that starts with a dot or an underscore, so those segments are
# escaped with this prefix. Empty segments and directories named like an output are also escaped to avoid collisions.
_VISIBLE = "visible~"


def _escape_output_path(output_name: Column) -> Column:
    return F.regexp_replace(
        output_name, rf"/(?=[._/]|[^/]*(?:\.gz|\{_MARKER})/|{_VISIBLE})", f"/{_VISIBLE}"
    )


def _marker_path() -> Column:
    return F.concat(_escape_output_path(F.col("output_name")), F.lit(_MARKER)).alias(
        "marker"
    )


def _find_completed_outputs(listing: DataFrame) -> DataFrame:
    """Return the `output_name` and `path` of each file under `uniform/` that marks an output as complete."""
    path = F.concat(F.lit(f"{OUTPUT_FOLDER}/"), "object_name")
    name = F.replace(
        F.regexp_replace(path, rf"(?:\{_MARKER}|{_SUCCESS})\z", ""),
        F.lit(f"/{_VISIBLE}"),
        F.lit("/"),
    )
    is_output = name.rlike(r"(?i:\.csv)\.gz\z") & ~path.rlike(
        r"\.gz/(?:part-[^/]*\z|_temporary/)"
    )
    return listing.where(is_output).select(
        name.alias("output_name"), path.alias("path")
    )


def _list_data_files(
    filesystem: fs.FileSystem, root: str, output: WorkItem
) -> list[fs.FileInfo]:
    """Return the data files of an output from `_find_completed_outputs`, or an empty list if it has been superseded."""
    path = f"{root}/{output['path']}"
    marker = f"{root}/{output['marker']}"
    if path == marker:
        path = f"{root}/{read_bytes(filesystem, marker).decode()}"
    elif exists(filesystem, marker):
        return []
    output_info = filesystem.get_file_info(path.removesuffix(_SUCCESS))
    if output_info.is_file:
        return [output_info]
    parts = [
        info
        for info in filesystem.get_file_info(fs.FileSelector(output_info.path))
        if info.base_name.startswith("part-")
    ]
    if not parts:
        raise FileNotFoundError(
            f"The output {output['output_name']} has no parts in {output_info.path}."
        )
    return parts


def _cast_numeric_columns(text: DataFrame) -> DataFrame:
    def parse_or_raise(name: str) -> Column:
        message = F.format_string(
            f"Not a number in {name}: '%s' (%s)", name, "source_file"
        )
        return F.when(
            F.isnotnull(name),
            F.coalesce(parse_number(F.col(name)), F.raise_error(message)),
        )

    return text.select(*UNIFORM_COLUMNS).withColumns(
        {name: parse_or_raise(name) for name in NUMERIC_COLUMNS}
    )


def _count_rows_per_output(raw_trips: DataFrame) -> tuple[DataFrame, bool]:
    """Return `num_rows` for each output (`draft`), and whether the raw trips are already clustered by archive."""
    chunk_id = F.floor(F.monotonically_increasing_id() / ROWS_PER_STRETCH)
    chunked_df = raw_trips.select(
        extract_archive_name(F.col("source_file")).alias("archive"),
        chunk_id.alias("stretch"),
    )
    # Each extra chunk an archive spans may add a part file. An approximate count is enough to choose the write strategy.
    extra_chunks = F.approx_count_distinct("stretch", rsd=0.2) - 1
    archive_counts_df = chunked_df.groupBy("archive").agg(
        F.count("*").alias("num_rows"), extra_chunks.alias("further")
    )
    drafts_df = archive_counts_df.groupBy(
        output_name_of(F.col("archive")).alias("draft")
    ).agg(F.sum("num_rows").alias("num_rows"), F.sum("further").alias("further"))
    drafts_df, metrics = materialize_with_metrics(
        drafts_df, trips=total("num_rows"), further=total("further")
    )
    num_chunks = metrics["trips"] / ROWS_PER_STRETCH
    # A single chunk gives no evidence of clustering and is cheap to shuffle.
    return (
        drafts_df.drop("further"),
        num_chunks > 1 and metrics["further"] <= ARCHIVES_PER_STRETCH * num_chunks,
    )


class WriteAttempt:
    """A single attempt to write outputs. Staged rows are not visible to readers until they are committed."""

    def __init__(self, spark: SparkSession, store_uri: str):
        self._spark = spark
        self._folder = f"{PARTS_FOLDER}/{uuid.uuid4().hex}"
        self._uri = f"{store_uri}/{self._folder}"
        self._files, self._root = open_folder(store_uri)

    def stage(self, rows: DataFrame, clustered: bool = False) -> None:
        """Stage uniform rows as part files partitioned by `draft`, an arbitrary staging name.

        Rows with a `note` go to the task reports instead, so a single pass produces both the data and a report.
        Set `clustered` to skip the sort when rows are grouped by draft. If they are not, this produces more part files.
        """
        filesystem = self._files
        attempt_dir = f"{self._root}/{self._folder}"
        rows_per_part = ROWS_PER_PART

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[WorkItem]:
            grouped_batches = (
                group_rows_by_key(batches, ROWS_PER_STRETCH) if clustered else batches
            )
            for (key, _), keyed_slices in groupby(
                split_into_parts(grouped_batches, rows_per_part),
                lambda keyed_slice: keyed_slice[:2],
            ):
                slices = (lines for _, _, lines in keyed_slices)
                if key == _NOTES:
                    yield from (
                        {"note": note} for notes in slices for note in notes.to_pylist()
                    )
                else:
                    for first_slice in slices:
                        part_name = write_part(
                            filesystem,
                            f"{attempt_dir}/key={key}",
                            chain([first_slice], slices),
                            BYTES_PER_PART,
                        )
                        yield {"key": key, "part": part_name}

        lines_df = rows.select(
            F.when(F.isnull("note"), F.md5("draft")).otherwise(_NOTES).alias("key"),
            F.coalesce("note", F.to_csv(F.struct(*UNIFORM_COLUMNS), _DIALECT)).alias(
                "line"
            ),
        )
        if not clustered:
            lines_df = lines_df.sortWithinPartitions("key")
        reports_df = lines_df.mapInArrow(
            lambda batches: items_to_batches(write_partition(batches), _REPORTS),
            from_arrow_schema(_REPORTS),
        )
        # Spark commits the reports from exactly one attempt of each task.
        reports_df.write.parquet(f"{self._uri}/reports")

    def _reports(self) -> DataFrame:
        return self._spark.read.schema(from_arrow_schema(_REPORTS)).parquet(
            f"{self._uri}/reports"
        )

    def notes(self) -> DataFrame:
        """Return the `note` values recorded during staging."""
        return self._reports().where(F.isnotnull("note")).select("note")

    def commit(self, drafts: DataFrame) -> None:
        """Commit each `draft` as its `output_name`, or discard it if `output_name` is null.

        A draft with `num_rows` of 0 gets a header-only file. Part files of superseded outputs are left in place.
        """
        filesystem = self._files
        root = self._root
        attempt_dir = self._folder
        header = gzip.compress(HEADER)

        def commit_partition(items: Iterator[WorkItem]) -> None:
            for draft in items:
                parts_dir = f"{attempt_dir}/key={draft['key']}"
                if draft["marker"]:
                    if draft["num_rows"]:
                        commit_parts(filesystem, f"{root}/{parts_dir}", draft["parts"])
                    else:
                        write_bytes(
                            filesystem, f"{root}/{parts_dir}/part-00000.csv.gz", header
                        )
                    write_atomic(
                        filesystem, f"{root}/{draft['marker']}", parts_dir.encode()
                    )
                elif exists(filesystem, f"{root}/{parts_dir}"):
                    filesystem.delete_dir(f"{root}/{parts_dir}")

        parts_df = self._reports().where(F.isnotnull("part")).select("key", "part")
        combined_df = drafts.select(
            F.md5("draft").alias("key"), _marker_path(), "num_rows"
        ).unionByName(parts_df, True)
        repartitioned_df = combined_df.repartition(
            self._spark.sparkContext.defaultParallelism, "key"
        )
        with_parts_df = repartitioned_df.withColumn(
            "parts", F.collect_list("part").over(Window.partitionBy("key"))
        )
        for_each_item(with_parts_df.where(F.isnull("part")), commit_partition)


class UniformStore:
    """Reads and writes the outputs in a store's `uniform/` directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._uri = qualify_path(spark, folder)
        self._outputs_uri = f"{self._uri}/{OUTPUT_FOLDER}"

    def create(self) -> "UniformStore":
        """Create the output directory if it does not exist."""
        filesystem, root = open_folder(self._outputs_uri)
        filesystem.create_dir(root)
        return self

    def land(self, outputs: DataFrame) -> None:
        """Write completed outputs to the store from rows with `file_name` and `file_bytes` columns."""
        write_objects(
            outputs.withColumn("object_name", _escape_output_path(F.col("file_name"))),
            self._uri,
        )

    def _listed(self) -> DataFrame:
        return _find_completed_outputs(list_objects(self._spark, self._outputs_uri))

    def outputs(self) -> DataFrame:
        """Return the `output_name` of every completed output. Reads include exactly these outputs."""
        return self._listed().select("output_name").distinct()

    def mark_finished(self, archives: DataFrame) -> DataFrame:
        """Add a `has_output` column indicating whether each archive's `output_name` is a completed output."""
        combined_df = archives.unionByName(self._listed(), allowMissingColumns=True)
        repartitioned_df = combined_df.repartition(
            self._spark.sparkContext.defaultParallelism, "output_name"
        )
        has_output = F.count("path").over(Window.partitionBy("output_name")) > 0
        return (
            repartitioned_df.withColumn("has_output", has_output)
            .where(F.isnull("path"))
            .drop("path")
        )

    def new_run(self) -> WriteAttempt:
        """Start a new write attempt."""
        return WriteAttempt(self._spark, self._uri)

    def export(self, raw_trips: DataFrame) -> None:
        """Write raw trips to the outputs of their archives. Outputs of other archives are unchanged."""
        draft = output_name_of(extract_archive_name(F.col("source_file"))).alias(
            "draft"
        )
        attempt = self.new_run()
        trips_df = raw_trips.select("*", draft, F.lit(None).alias("note"))
        with Scratch(self._spark):
            drafts_df, clustered = _count_rows_per_output(raw_trips)
            # Rebalancing consolidates each archive's rows into a few part files and splits large archives across tasks.
            attempt.stage(
                trips_df if clustered else trips_df.hint("rebalance", F.col("draft")),
                clustered,
            )
            attempt.commit(drafts_df.withColumn("output_name", F.col("draft")))

    def _text(self, outputs: DataFrame, bytes_per_task: int) -> DataFrame:
        uri, (filesystem, root) = self._uri, open_folder(self._uri)

        def resolve_data_files(items: Iterator[WorkItem]) -> Iterator[WorkItem]:
            for output in items:
                for info in _list_data_files(filesystem, root, output):
                    yield {
                        "uri": uri + info.path[len(root) :],
                        "label": output["output_name"],
                        "size_bytes": info.size,
                    }

        data_files_df = map_items(
            outputs.select("*", _marker_path()),
            resolve_data_files,
            "uri string, label string, size_bytes long",
        )
        return read_gzips(
            data_files_df, UNIFORM_TEXT, bytes_per_task
        ).withColumnRenamed("label", "output_name")

    def read_text(self) -> DataFrame:
        """Read all records as string columns, along with the `output_name` each came from."""
        return self._text(self._listed(), BYTES_PER_TASK)

    def read(self, bytes_per_task: int = BYTES_PER_TASK) -> DataFrame:
        """Read all records as typed raw trips. Fails on an unreadable output, a malformed record or an invalid number."""
        return _cast_numeric_columns(self._text(self._listed(), bytes_per_task))

    def read_stream(
        self, files_per_batch: int | None = None, bytes_per_task: int = BYTES_PER_TASK
    ) -> DataFrame:
        """Like `read`, but stream outputs as they arrive. First writes markers for hidden outputs so Spark discovers them."""
        hidden_outputs_df = self._listed().where(F.col("path").rlike("/[._]"))
        filesystem, root = open_folder(self._uri)

        def write_missing_markers(items: Iterator[WorkItem]) -> None:
            for output in items:
                if not exists(filesystem, marker := f"{root}/{output['marker']}"):
                    write_atomic(filesystem, marker, output["path"].encode())

        for_each_item(
            hidden_outputs_df.select("path", _marker_path()), write_missing_markers
        )
        object_stream = stream_objects(self._spark, self._outputs_uri, files_per_batch)
        return _cast_numeric_columns(
            self._text(_find_completed_outputs(object_stream), bytes_per_task)
        )
