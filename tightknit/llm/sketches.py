"""Mergeable quantile sketches for non-negative values, stored as ``(keys, bucket, n)`` rows.

Bucket widths grow geometrically, so quantile estimates are within ``RELATIVE_ACCURACY`` of the true value and a sketch
has a few hundred rows regardless of input size. Merging sums the counts, which is exact and order-independent. See
Masson, Rim and Lee, "DDSketch" (2019).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ACCURACY = 0.01

# Values at or below this threshold are treated as zero.
_MIN_VALUE = 1e-6
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of each group's non-null values. Map-side aggregation keeps large groups from causing skew."""
    bucket = F.ceil(
        F.log(
            _BUCKET_GROWTH_FACTOR, F.greatest(F.col(value_col) / _MIN_VALUE, F.lit(1.0))
        )
    )
    return (
        df.where(F.isnotnull(value_col))
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll sketches up to the coarser grouping given by ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return ``(keys, n, ...)`` with one quantile column per named probability.

    Each quantile is the smallest value whose cumulative fraction of the group reaches that probability.
    """
    window = Window.partitionBy(*keys)
    ranked = sketches.withColumn(
        "rank", F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(window)
    )
    value = F.when(
        F.col("bucket") > 0,
        _MIN_VALUE
        * F.pow(_BUCKET_GROWTH_FACTOR, F.col("bucket"))
        * (1 - RELATIVE_ACCURACY),
    ).otherwise(0.0)
    quantiles = [
        F.min(F.when(F.col("rank") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
