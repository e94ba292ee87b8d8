"""Streaming ingestion of archives as they arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.names import build_source_file_tag
from spokehouse.operators.manifest import find_archives
from spokehouse.plans.ingest import StagedArchives
from spokehouse.scratch import materialize
from spokehouse.sources.objects import write_objects
from spokehouse.sources.tables import StoredTable
from spokehouse.sources.tasks import repartition_items
from spokehouse.sources.uniform import UniformStore
from spokehouse.streaming.batches import StreamOptions, start_foreach_batch

# Every micro-batch reads the ledger, so compact it once it reaches this many directories.
LEDGER_FOLDERS = 32

_CLAIM = ["output_name", "modified_at", "object_name"]


def _select_claims(archives: DataFrame) -> DataFrame:
    return archives.where(F.isnull("message")).select(*_CLAIM)


def _get_earliest_claims(claims: DataFrame) -> DataFrame:
    """Return the earliest claim for each output by `modified_at`, breaking ties by `object_name`."""
    window = Window.partitionBy("output_name").orderBy("modified_at", "object_name")
    return (
        claims.withColumn("turn", F.row_number().over(window))
        .where("turn = 1")
        .drop("turn")
    )


def ingest_object_stream(
    object_stream: DataFrame,
    source_folder: str,
    store: UniformStore,
    ledger: StoredTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Ingest a stream of objects with `object_name` and `modified_at` columns.

    If the stream includes `file_bytes`, the objects are first written to `source_folder`;
    otherwise they must already exist there. When several valid archives map to the same output, the
    earliest is eventually published, regardless of arrival order. Archives are recorded in the `ARCHIVE_LEDGER`
    table only after their outputs are committed, so an interrupted micro-batch can be safely replayed.
    """

    def ingest_batch(batch_df: DataFrame, batch_name: str) -> None:
        if ledger.has(batch_name):
            return
        if "file_bytes" in batch_df.columns:
            write_objects(batch_df, source_folder)
        # Materialize the metadata, since every action on the batch rereads all columns, including `file_bytes`.
        deduplicated_df = batch_df.groupBy("object_name", "output_name", "system").agg(
            F.min("modified_at").alias("modified_at")
        )
        archives_df = materialize(deduplicated_df)
        staged = StagedArchives(source_folder, repartition_items(archives_df), store)
        validated_df = materialize(staged.judge(archives_df))
        earliest_claims_df = _get_earliest_claims(
            _select_claims(validated_df).union(_select_claims(ledger.read_or_empty()))
        ).withColumn("holds", F.lit(True))
        staged.commit(
            validated_df.join(earliest_claims_df, _CLAIM, "left"),
            F.col("holds") & F.isnull("message"),
        )

        source_file = build_source_file_tag(
            F.col("object_name"), F.col("full_name")
        ).alias("source_file")
        row_counts_df = staged.members.groupBy("object_name", source_file).agg(
            F.sum("num_rows").alias("num_rows")
        )
        ledger_entries_df = validated_df.drop("num_rows").join(
            row_counts_df, "object_name", "left"
        )
        if len(ledger.writes()) < LEDGER_FOLDERS:
            ledger.append(ledger_entries_df, batch_name)
        else:
            ledger.replace(ledger_entries_df.unionByName(ledger.read()), batch_name)

    return start_foreach_batch(find_archives(object_stream), ingest_batch, options)


def get_published_files(ledger: DataFrame) -> DataFrame:
    """Return each source file that has published records, with its output name, system and row count."""
    return (
        ledger.join(_get_earliest_claims(_select_claims(ledger)), _CLAIM, "semi")
        .where("message IS NULL AND num_rows > 0")
        .select("source_file", "output_name", "system", "num_rows")
        .distinct()
    )


def get_failed_archives(ledger: DataFrame) -> DataFrame:
    """Return each archive that failed ingestion, with its error message."""
    return (
        ledger.where(F.isnotnull("message"))
        .select("object_name", "modified_at", "message")
        .distinct()
    )
