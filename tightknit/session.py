"""SparkSession builder with the recommended configuration for this library."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split partitions that are still skewed after salting, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Graph rows are narrow but expensive to process, so even small partitions justify their own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterative jobs reuse their generated code, and slow down if every column records its Python call site.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tasks are short in local mode, so per-task startup overhead matters.
SINGLE_MACHINE_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    local_conf = SINGLE_MACHINE_CONF if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("tightknit").config(
        map={**RECOMMENDED_CONF, **local_conf, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
