"""Consecutive 0-based row ids in a global order, without a single-partition
window.

The rows are range-partitioned and sorted, each row records its partition and
its position inside it, and the result is saved with ``checkpoint()`` so those
positions are fixed.  Per-partition row counts (one small row per partition)
then give each partition's starting offset.  This is the DataFrame form of
``RDD.zipWithIndex``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brindle.session import ensure_checkpoint_dir


def assign_row_ids(df: DataFrame, order_cols: list[str | Column], id_col: str = "row_id") -> DataFrame:
    """Add ``id_col``: the number of rows before each row in ``order_cols``
    order (names or sort expressions such as ``F.desc("n")``; ties are broken
    arbitrarily, so give a unique order for unique ids)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = (df.orderBy(*order_cols)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33))
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_size")).alias("_offset"))
    # One row per partition: its size is bounded by the partition count.
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.col("_offset") + F.col("_pos"))
            .drop("_part", "_pos", "_offset"))
