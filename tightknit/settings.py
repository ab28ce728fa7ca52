"""Tuning settings read from the Spark session. None of them affects the results of exact computations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer config option that can be set with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured, uncompressed size of a broadcast table. Larger tables are shuffled.
BROADCAST_BYTES = Setting("spark.tightknit.broadcastBytes", 64 << 20)

# Entries per block when a long adjacency list or a large group is split across several tasks.
BLOCK_SIZE = Setting("spark.tightknit.blockSize", 256)

# Maximum number of rows that one Python task holds in memory. Larger groups fall back to Spark SQL.
TASK_ROWS = Setting("spark.tightknit.taskRows", 4_000_000)

# Rows per bucket of an incrementally maintained table. A key lookup reads one bucket from each active version.
BUCKET_ROWS = Setting("spark.tightknit.bucketRows", 500_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
