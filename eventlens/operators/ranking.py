"""Top-k per group, global top-n and numbered total orders.

``top_k_per_group`` ranks with ``row_number`` over a window and keeps rank
``<= k``; Spark turns this into a ``WindowGroupLimit`` on both sides of the
shuffle, so each task keeps only k rows per group before anything moves and a
hot group costs no more than a cold one.  Ties are broken by the tie columns,
so the result never depends on shuffle order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import shared_root


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows of rank ``1..k`` within each group, ranked by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_n(df: DataFrame, order: Sequence[Column], n: int,
          position_col: str = "position") -> DataFrame:
    """The first ``n`` rows of ``order``, numbered from 1.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps
    its own n best rows and only those reach the final merge.  The numbering
    window then runs over at most n rows.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))


def number_in_order(df: DataFrame, order: Sequence[Column],
                    position_col: str = "position") -> DataFrame:
    """Every row with its 1-based position in a total order, at any size.

    A numbering window without a partition would pull all rows into one
    task.  Instead the rows are range-partitioned and sorted within each
    partition (the same layout as a global sort), and checkpointed so the
    layout is fixed.  Each row's position is then the row count of all
    earlier partitions plus its index inside its own partition; only one
    count per partition passes through the driver.
    """
    spark = df.sparkSession
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id()))
    shared_root(spark)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # _id is (partition index << 33) + index within the partition.
    local_index = F.col("_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(position_col, F.coalesce(F.col("_offset"), F.lit(0)) + local_index + 1)
            .drop("_part", "_id", "_offset"))
