"""Shared helpers for processing Arrow batches in Python workers and joining the results back to documents."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.llm.arrays import get_run_offsets
from spokehouse.operators.joins import join_lookup
from spokehouse.session import ARROW_BATCH_CONF, set_defaults

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | list]
T = TypeVar("T")

SLICE_BYTES = 512 << 10
BROADCAST_BYTES = 8 << 20
DOCUMENTS_PER_TASK = 20_000


def sanitize_text() -> Column:
    """The column `text`, with null as empty and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def text_key(text: Column | str) -> Column:
    """Return a 16-byte content hash (truncated SHA-256) of the text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("text_key")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pack_passthrough_columns(keep: Sequence[str]) -> Column:
    """Pack the caller's columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(_quote_identifier, keep)).alias("row")


def unpacked(df: DataFrame) -> DataFrame:
    """Reverse `pack_passthrough_columns`, dropping passthrough columns whose names collide with another column."""
    output_columns = [name for name in df.columns if name != "row"]
    reserved_names = {name.lower() for name in output_columns}
    passthrough_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in reserved_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *output_columns,
    )


def join_document_lookup(
    documents: DataFrame, lookup: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Join documents to a lookup table with unique keys, broadcasting it if small and salting hot keys otherwise."""
    return join_lookup(
        documents, lookup, [on], how, BROADCAST_BYTES, DOCUMENTS_PER_TASK
    )


def collect_most_frequent(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect the rows with the highest count `n`, using the lowest power-of-two cutoff that fits in `max_rows`."""
    bit_length = F.length(F.bin("n")).alias("bits")
    histogram = (
        counts.groupBy(bit_length).count().toArrow().sort_by([("bits", "descending")])
    )
    valid_cutoffs = histogram["bits"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_rows
    ]
    return counts.where(bit_length >= int(valid_cutoffs.min(initial=65))).toArrow()


class BroadcastModel(Generic[T]):
    """A bounded-size model that is broadcast once and lazily initialized by `build` once per Python worker."""

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        cache = self._slot.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache["build"])()
            del cache["build"]
        return cache["model"]


def slice_text_batches(batches: Batches) -> Batches:
    """Split batches at row boundaries into slices holding about `SLICE_BYTES` of `text` each."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(get_run_offsets(cumulative_bytes // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def _to_arrow_array(
    values: pa.Array | np.ndarray | list, kind: pa.DataType
) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields columns, using small batches unless the session sets a size."""
    set_defaults(df.sparkSession, ARROW_BATCH_CONF)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(_to_arrow_array, columns, arrow_schema.types)),
                    arrow_schema,
                )

    return df.mapInArrow(process_partition, spark_schema)


def annotate(
    df: DataFrame, func: Callable[..., Columns], output_schema: str
) -> DataFrame:
    """Compute the columns in `output_schema` without a shuffle and append them to the unpacked `row` struct.

    `df` must have the struct from `pack_passthrough_columns` first, then `text`, then any other columns. `func` is
    called once per slice with every column except the first.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            yield batch["row"], *func(*batch.columns[1:])

    return unpacked(
        map_batches(
            df,
            process_partition,
            StructType([df.schema["row"], *StructType.fromDDL(output_schema)]),
        )
    )


def get_min_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism (one task per core)."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Sequence[Column | str] = (),
    tasks: int = 1,
) -> DataFrame:
    """Group by the integer column `key` and stream each group through `func`, sorted by `order`.

    Unlike `applyInArrow`, this sorts each group and lets `func` decide how much of it to buffer. Groups are assigned
    to at least `tasks` partitions by key modulo partition count, so keys numbered from 0 are distributed evenly.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(get_run_offsets(keys)):
                yield keys[start], batch.slice(start, end - start)

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for _, group in groupby(
            split_by_key(batches), lambda keyed_batch: keyed_batch[0]
        ):
            yield from func(batch for _, batch in group)

    tasks = max(tasks, get_min_shuffle_partitions(df.sparkSession))
    partitioned = df.repartitionById(tasks, F.pmod(key, F.lit(tasks)).cast("int"))
    return map_batches(
        partitioned.sortWithinPartitions(key, *order), process_partition, schema
    )
