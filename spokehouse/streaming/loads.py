"""Streaming ingestion into the raw trip table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.session import ARROW_BATCH_CONF, using_settings
from spokehouse.sources.raw_trips import RawTrips
from spokehouse.streaming.batches import StreamOptions, start_foreach_batch


def load_uniform_files(
    records_df: DataFrame, raw_table: RawTrips, options: StreamOptions
) -> StreamingQuery:
    """Append records from `UniformStore.read_stream` to the raw table, loading each file exactly once."""
    with using_settings(records_df.sparkSession, ARROW_BATCH_CONF):
        return start_foreach_batch(records_df, raw_table.load_batch, options)


def merge_deliveries(
    deliveries_df: DataFrame, raw_table: RawTrips, options: StreamOptions
) -> StreamingQuery:
    """Merge the latest version of each source file, handling partial and out-of-order deliveries."""
    return start_foreach_batch(deliveries_df, raw_table.merge_batch, options)
