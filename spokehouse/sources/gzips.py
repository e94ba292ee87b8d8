"""Strict reader for gzip CSV files, built on Spark's CSV parser.

Spark's file reader skips hidden files, silently replaces invalid UTF-8, and processes each gzip file in a
single task. Instead, tasks decompress the files themselves and pass each record to `from_csv`.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.functions.numbers import total
from spokehouse.scratch import materialize_with_metrics
from spokehouse.sources.blocks import (
    BlockReader,
    explode_block_records,
    split_csv_blocks,
    split_records,
)
from spokehouse.sources.tasks import WorkItem, open_folder, repartition_items

BYTES_PER_TASK = 32 << 20

_STRICT_CSV_OPTIONS = {
    "mode": "FAILFAST",
    "escape": '"',
    # The default is NUL, which the parser would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
}


def _escape_eof_char(record: Column) -> Column:
    """Escape U+FFFF, which `from_csv` treats as the end of input."""
    return F.replace(
        F.replace(record, F.lit("\ufffe"), F.lit("\ufffe0")),
        F.lit("\uffff"),
        F.lit("\ufffe1"),
    )


def _unescape_eof_char(value: Column) -> Column:
    return F.replace(
        F.replace(value, F.lit("\ufffe1"), F.lit("\uffff")),
        F.lit("\ufffe0"),
        F.lit("\ufffe"),
    )


def _decompress_to_blocks(items: Iterator[WorkItem]) -> Iterator[WorkItem]:
    for item in items:
        fs, path = open_folder(item["uri"])
        try:
            with fs.open_input_stream(path, compression="gzip") as stream:
                yield from (item | block for block in split_csv_blocks(stream))
        except (OSError, ValueError) as error:
            raise OSError(f"Cannot read {item['uri']}: {error}") from error


def read_gzips(
    files: DataFrame, schema: StructType, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read the data rows of each file (`uri`, `label`, `size_bytes`) as string columns, plus the file's `label`.

    Headers and blank lines are skipped, and empty values become null. Invalid UTF-8, a truncated file or a column
    count mismatch fails the read. Files larger than `bytes_per_task` are parsed by multiple tasks.
    """
    is_large, metrics = F.col("size_bytes") > bytes_per_task, {
        "large": True,
        "tasks": 1,
    }
    if not files.isStreaming:
        task_fraction = F.least(F.col("size_bytes") / bytes_per_task, F.lit(1.0))
        files, metrics = materialize_with_metrics(
            files, large=F.count_if(is_large), tasks=total(task_fraction)
        )
    small_df, large_df = (
        repartition_items(files.where(cond), int(metrics["tasks"]))
        for cond in (~is_large, is_large)
    )
    reader = BlockReader(_decompress_to_blocks, "label string", split_records, "string")
    blocks = reader.read(small_df, large_df if metrics["large"] else None)

    # If the first line is blank, the header appears as the first record.
    records = explode_block_records(
        blocks.withColumn("has_header", F.size("header_cells") > 0),
        "label",
        "has_header",
    )
    parsed = F.from_csv(
        _escape_eof_char(F.col("record")), schema.toDDL(), _STRICT_CSV_OPTIONS
    ).alias("parsed")
    value_cols = (
        _unescape_eof_char(F.col("parsed")[name]).alias(name) for name in schema.names
    )
    return (
        records.where("has_header OR record_no > 1")
        .select(parsed, "label")
        .select(*value_cols, "label")
    )
