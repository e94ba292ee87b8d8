"""Spark session configuration tuned for this workload. None of these settings affect query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Each task processes a few thousand daily groups. Keeping their median sketches in a hash table avoids
# falling back to sort-based aggregation, which would sort all of the task's trips.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384"
}

# Rows containing text blocks are large. Spark's default batch size would use several hundred megabytes per task.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# The JVM does not JIT-compile larger methods, and whole-stage codegen would fuse all field rules into one method.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SPARK_CONF = {
    **SKETCH_AGGREGATION_CONF,
    **ARROW_BATCH_CONF,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("spokehouse").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply the SQL settings that are not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for jobs and streams started inside the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
