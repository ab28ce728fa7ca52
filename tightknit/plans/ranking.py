"""Distributed ranking that avoids moving all rows to a single partition or a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tightknit.plans.staging import stage


def number_rows(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive row numbers starting at 0. ``order`` must have no ties.

    Rows are numbered within each range partition, then offset by the row count of the preceding partitions.
    """
    partitioned = stage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            "*",
            F.spark_partition_id().alias("range"),
            F.monotonically_increasing_id().alias("serial"),
        )
    ).df
    # One row per partition, so both the window and the broadcast are bounded.
    offsets = (
        partitioned.groupBy("range")
        .agg(F.count("*").alias("size"), F.min("serial").alias("first"))
        .selectExpr("range", "sum(size) OVER (ORDER BY range) - size - first AS shift")
    )
    return partitioned.join(F.broadcast(offsets), "range").select(
        *df.columns, F.expr("serial + shift").alias(output_col)
    )


def running_totals(
    df: DataFrame, order: Sequence[str], amount: Column, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of ``amount``, using range partitioning. ``order`` must have no ties."""
    partitioned = stage(
        df.repartitionByRange(*order).select("*", F.spark_partition_id().alias("range"))
    ).df
    partition_totals = partitioned.groupBy("range").agg(F.sum(amount).alias("size"))
    offsets = partition_totals.selectExpr(
        "range", "sum(size) OVER (ORDER BY range) - size AS shift"
    )
    local_sum = F.sum(amount).over(Window.partitionBy("range").orderBy(*order))
    return partitioned.join(F.broadcast(offsets), "range").select(
        *df.columns, (F.col("shift") + local_sum).alias(output_col)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit on the map side as well (``WindowGroupLimit``), so a skewed group shuffles at most
    ``limit`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= limit)
