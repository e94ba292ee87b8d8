"""Ingest a folder of ZIP archives in two CSV layouts, writing one uniform output per archive."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.numbers import total
from spokehouse.operators.manifest import find_archives
from spokehouse.operators.members import with_layout
from spokehouse.operators.records import build_binding_columns, project_uniform_columns
from spokehouse.schemas import UNKNOWN
from spokehouse.scratch import Scratch, materialize, materialize_with_metrics
from spokehouse.session import (
    CODEGEN_METHOD_LIMIT_CONF,
    ARROW_BATCH_CONF,
    using_settings,
)
from spokehouse.sources.archives import BYTES_PER_TASK, ArchiveReader
from spokehouse.sources.objects import list_objects
from spokehouse.sources.uniform import UniformStore

log = logging.getLogger(__name__)

_MEMBER_STATUS_SCHEMA = (
    "object_name string, full_name string, num_rows long, message string"
)


def _build_staging_rows(blocks: DataFrame) -> DataFrame:
    """Build uniform rows with the archive name in `draft`, plus a JSON `note` (`_MEMBER_STATUS_SCHEMA`) per member."""
    header_error = F.format_string(
        "%s: unknown header: %s", "full_name", F.array_join("header_cells", ",")
    )
    error = F.coalesce("error", F.when(F.col("layout") == UNKNOWN, header_error))
    status = F.struct(
        F.col("archive_name").alias("object_name"),
        "full_name",
        "num_rows",
        error.alias("message"),
    )
    is_status_row = F.size("records") == 0
    filtered = with_layout(blocks).where(is_status_row | (F.col("layout") != UNKNOWN))
    status_json = F.when(is_status_row, F.to_json(status)).alias("note")
    bound = filtered.select(
        F.col("archive_name").alias("draft"),
        status_json,
        "records",
        *build_binding_columns()
    )
    return project_uniform_columns(
        bound.withColumn("cells", F.explode_outer("records")), "draft", "note"
    )


class StagedArchives:
    """Archives from `find_archives`, read once and staged in a store pending validation and commit.

    `members` has the `object_name`, `full_name`, `num_rows` and any error `message` of each member that was read.
    """

    def __init__(
        self,
        source_folder: str,
        archives: DataFrame,
        store: UniformStore,
        bytes_per_task: int = BYTES_PER_TASK,
    ):
        spark = archives.sparkSession
        self._run = store.new_run()
        with Scratch(spark), using_settings(
            spark, ARROW_BATCH_CONF | CODEGEN_METHOD_LIMIT_CONF
        ):
            self._run.stage(
                _build_staging_rows(
                    ArchiveReader(source_folder, archives, bytes_per_task).blocks()
                )
            )
        self.members = (
            self._run.notes()
            .select(F.from_json("note", _MEMBER_STATUS_SCHEMA).alias("outcome"))
            .select("outcome.*")
        )

    def judge(self, archives: DataFrame) -> DataFrame:
        """Validate each archive, adding `num_rows` and an error `message` if any part cannot be ingested."""
        archive_aggs = [
            F.max(name).alias(name)
            for name in archives.columns
            if name != "object_name"
        ]
        grouped = archives.unionByName(self.members, allowMissingColumns=True).groupBy(
            "object_name"
        )
        return grouped.agg(
            *archive_aggs,
            total("num_rows").alias("num_rows"),
            F.min("message").alias("message")
        )

    def commit(self, validated: DataFrame, should_publish: Column) -> None:
        """Publish the selected archives, which must be error-free and have distinct outputs, and discard the rest."""
        output_name = F.when(should_publish, F.col("output_name")).alias("output_name")
        self._run.commit(
            validated.select(
                F.col("object_name").alias("draft"), output_name, "num_rows"
            )
        )


def _build_ingest_report(validated: DataFrame) -> DataFrame:
    """Assign each archive a status. If several share an output, only the first valid one by name is published."""
    name = F.col("object_name")
    is_valid = F.isnull("message")
    first_valid = F.min(F.when(is_valid, name)).over(Window.partitionBy("output_name"))
    status = (
        F.when(F.col("has_output") | (name > first_valid), "SKIP")
        .when(is_valid, "OK")
        .otherwise("ERROR")
    )
    return validated.withColumn("status", status).selectExpr(
        "object_name",
        "output_name",
        "status",
        "IF(status = 'OK', num_rows, NULL) AS num_rows",
        "IF(status = 'ERROR', message, NULL) AS message",
    )


def ingest_archives(
    spark: SparkSession,
    source_folder: str,
    output_folder: str,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Ingest every archive that has no output yet, and report OK, SKIP or ERROR for each archive.

    Each archive is ingested atomically: an unreadable ZIP, invalid UTF-8 or an unknown header rejects
    the whole archive without affecting the others. Rerunning after an interruption processes the rest.
    The source and output folders may be the same.
    """
    store = UniformStore(spark, output_folder).create()
    metrics = {
        status: F.count_if(F.col("status") == status)
        for status in ("OK", "SKIP", "ERROR")
    }
    with Scratch(spark) as scratch:
        archives = materialize(
            store.mark_finished(find_archives(list_objects(spark, source_folder)))
        )
        staged = StagedArchives(
            source_folder, archives.where("NOT has_output"), store, bytes_per_task
        )
        with scratch.keeping():
            report, counts = materialize_with_metrics(
                _build_ingest_report(staged.judge(archives)), **metrics
            )
    staged.commit(report, F.col("status") == "OK")
    log.info("Archives: %(OK)d OK, %(SKIP)d SKIP, %(ERROR)d ERROR", counts)
    return report
