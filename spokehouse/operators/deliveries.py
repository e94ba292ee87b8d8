"""Source file versioning. A delivery replaces the whole file because trips have no merge key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import join_lookup
from spokehouse.operators.trips import BOTH_TIMES_PARSED, with_parsed_times


def _version() -> Column:
    return F.struct("delivered_at", "delivery_id")


def _versions(df: DataFrame) -> DataFrame:
    return df.where(F.isnotnull("delivery_id")).select(
        "source_file", "delivered_at", "delivery_id"
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the `delivered_at` and `delivery_id` of the latest version of each delivered `source_file`."""
    latest = (
        _versions(deliveries)
        .distinct()
        .groupBy("source_file")
        .agg(F.max(_version()).alias("newest"))
    )
    return latest.select("source_file", "newest.*")


def filter_current_rows(df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Keep rows from each file's latest version in `deliveries`, and all rows from files with no delivery."""
    latest = get_latest_versions(deliveries).select(
        "source_file", _version().alias("newest")
    )
    joined = join_lookup(df, latest, ["source_file"], "left")
    return joined.where(
        F.isnull("newest") | (_version() == F.col("newest"))
    ).selectExpr(*df.columns)


def filter_newer_deliveries(
    incoming: DataFrame, existing: DataFrame, partial: bool = False
) -> DataFrame:
    """Keep rows from each file's latest incoming delivery if it is newer than any existing version.

    Set `partial` when a delivery can span batches, to also accept further rows of the existing version.
    """
    is_existing = F.col("is_held")
    versions = (
        _versions(incoming)
        .withColumn("is_held", F.lit(False))
        .union(_versions(existing).withColumn("is_held", F.lit(True)))
        .distinct()
        .groupBy("source_file")
        .agg(
            F.max(F.when(~is_existing, _version())).alias("new"),
            F.max(F.when(is_existing, _version())).alias("held"),
        )
    )
    is_accepted = (
        F.col("new") >= F.col("held") if partial else F.col("new") > F.col("held")
    )
    accepted = versions.where(F.isnull("held") | is_accepted).select(
        "source_file", "new.*"
    )
    return join_lookup(incoming, accepted, accepted.columns, "semi")


def file_versions(raw: DataFrame) -> DataFrame:
    """Return the delivery id, row count and valid trip count for each source file in the current raw table."""
    return (
        with_parsed_times(raw)
        .groupBy("source_file", "delivery_id")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_if(F.expr(BOTH_TIMES_PARSED)).alias("num_trips"),
        )
    )
