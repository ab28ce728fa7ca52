"""k-means on DataFrame columns, for inputs with many duplicate points or very few distinct ones."""

from __future__ import annotations

import math
import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tightknit.plans.staging import stage

_MAX_ATTEMPTS = 8

# Every iteration lowers the cost, so a fit always converges. It stops when no centroid moves further than this.
_TOLERANCE = 0.005
_NO_LIMIT = 2**31 - 1


def assign_clusters(
    df: DataFrame,
    coordinates: Sequence[Column],
    k: int,
    output_col: str,
    seed: int,
    max_cost: float = math.inf,
) -> DataFrame:
    """Add ``output_col`` with a cluster id below ``k``. Rows at the same point get the same id.

    The model is fitted to the distinct points, weighted by row count. While its sum of squared distances exceeds
    ``max_cost``, the fit is retried with a new seed, up to ``_MAX_ATTEMPTS`` fits, and the best model is used. If
    that still exceeds the bound, which is unavoidable when no k centroids can meet it, a warning reports its cost.
    """
    point = F.array(
        *[F.rint(coordinate * 1e6) / 1e6 for coordinate in coordinates]
    ).cast("array<double>")
    distinct_points = stage(df.groupBy(point.alias("point")).count())
    k = min(k, distinct_points.n_rows)
    if k < 2:
        return df.withColumn(output_col, F.lit(0))

    # Spark's k-means fails if initialisation finds fewer than k points, so use more steps when there are few points.
    init_steps = 2 * k if distinct_points.n_rows < 20 * k else 2
    kmeans = KMeans(
        k=k, initSteps=init_steps, maxIter=_NO_LIMIT, tol=_TOLERANCE, weightCol="count"
    )
    weighted_points = distinct_points.df.select(
        array_to_vector(F.col("point")).alias("features"), "count"
    )
    models = []
    for attempt in range(_MAX_ATTEMPTS):
        models.append(kmeans.setSeed(seed + attempt).fit(weighted_points))
        if models[-1].summary.trainingCost <= max_cost:
            break
    best = min(models, key=lambda model: model.summary.trainingCost)
    if best.summary.trainingCost > max_cost:
        warnings.warn(
            f"k-means reached a cost of {best.summary.trainingCost:.6g}, not {max_cost:.6g}",
            stacklevel=2,
        )
    return (
        best.setPredictionCol(output_col)
        .transform(df.withColumn("features", array_to_vector(point)))
        .drop("features")
    )
