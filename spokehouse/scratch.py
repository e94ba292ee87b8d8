"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Directories allocated in the innermost active `Scratch` scope, or None if no scope is active.
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="spokehouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    path = f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _scratch_folders.get()) is not None:
        tracked_paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage, snapshots results that depend on mutable storage, and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute named numeric aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


class Scratch:
    """Context manager for a job or micro-batch. Scratch directories created in its scope are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "Scratch":
        self._outer = _scratch_folders.get()
        _scratch_folders.set(self._folders)
        return self

    def __exit__(self, *_: object) -> None:
        _scratch_folders.set(self._outer)
        for folder in self._folders:
            path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(folder)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
                path, True
            )

    @contextmanager
    def keeping(self) -> Iterator[None]:
        """Register directories created in this block with the enclosing scope, so job results survive cleanup."""
        token = _scratch_folders.set(self._outer)
        try:
            yield
        finally:
            _scratch_folders.reset(token)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a result so that it remains readable after this scope's intermediate data is deleted."""
        with self.keeping():
            return materialize(df)
