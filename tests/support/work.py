"""Helpers for measuring a job's staged data volume and partition skew."""

import threading
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import functions as F

from tightknit.plans import staging

_recording_state = threading.local()


def max_task_row_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def recording_tables():
    """Patch the staging writer so that ``staged_tables`` works in any thread while this context is active."""
    original_write = staging.write_measured

    def write_and_record(*args, **metrics):
        table = original_write(*args, **metrics)
        vars(_recording_state).get("tables", []).append(table)
        return table

    with mock.patch.object(staging, "write_measured", write_and_record):
        yield


@contextmanager
def staged_tables():
    """Yield a list that collects the tables staged by the current thread within this context."""
    _recording_state.tables = []
    try:
        yield _recording_state.tables
    finally:
        del _recording_state.tables
