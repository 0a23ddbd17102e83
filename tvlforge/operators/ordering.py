"""Positions 1..n over a global sort order, without pulling all rows into one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead the rows are range-partitioned and sorted, each partition
numbers its rows locally, and each partition's offset comes from the row counts
of the partitions before it (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (ties broken arbitrarily).

    The sorted rows are checkpointed, so both passes see the same partitions.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    staged = sorted_df.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
    staged = staged.checkpoint()
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    out = staged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint")
    )
    return out.drop("_part", "_mid", "_off")
