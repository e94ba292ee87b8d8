"""Global row numbering without shuffling all rows into a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.scratch import materialize


def with_row_number(rows: DataFrame, order_by: str, name: str) -> DataFrame:
    """Add a 1-based global row number, ordered by `order_by`, as the column `name`.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. The partitions are materialized because their sampled bounds could differ between reads.
    """
    partitioned = materialize(
        rows.repartitionByRange(order_by).withColumn("_range", F.spark_partition_id())
    )
    # This global window only processes one row per shuffle partition.
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_offset"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(order_by)
    )
    return partitioned.join(offsets, "_range").select(
        *rows.columns, (F.col("_offset") + local_row_number).alias(name)
    )
