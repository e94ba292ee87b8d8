"""Readers for a directory of input tables, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from spokehouse import schemas

TABLE_SCHEMAS = {
    "trip_archives": schemas.TRIP_ARCHIVES,
    "uniform_files": schemas.UNIFORM_FILES,
    "zip_entries": schemas.ZIP_ENTRIES,
    "csv_records": schemas.CSV_RECORDS,
    "raw_trips": schemas.RAW_TRIPS,
    "late_trips": schemas.DELIVERIES,
    "control_trips": schemas.CONTROL_TRIPS,
    "weather_daily": schemas.WEATHER_DAILY,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read an input table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def build_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The streaming file source only accepts a single file if the path is a glob pattern.
    return build_file_stream_reader(
        spark, TABLE_SCHEMAS[name], files_per_batch
    ).parquet(table_path(data_dir, "{" + name + "}"))
