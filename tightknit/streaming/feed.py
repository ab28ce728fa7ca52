"""The base class for incremental jobs, and a helper that replays historical data through a job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tightknit.plans.folders import list_names, touch
from tightknit.plans.staging import scratch
from tightknit.sources.batch_store import BatchStore, Table, TableWriter
from tightknit.sources.tables import SCHEMAS, content_digest, checksum_aggregates


class FeedJob(ABC):
    """Base class for jobs that merge a feed's micro-batches into tables stored under one folder.

    State is kept in those tables, not in executor memory, because an edge can be duplicated or close a triangle any
    time after it arrives. On restart, Spark retries the unfinished batch with the same id. Either the store has
    already committed that id and the batch is skipped, or none of its writes are visible.
    """

    # The input table that defines the feed's schema, and the tables that the job maintains.
    feed: ClassVar[str]
    tables: ClassVar[Mapping[str, Table]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.store = BatchStore(spark, self.folder, self.tables)

    @abstractmethod
    def apply(self, batch: DataFrame, write: TableWriter) -> None:
        """Write the updates for one batch. Reads from the store still return the state before the batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def process(self, batch: DataFrame, batch_id: int | str) -> None:
        """Apply a batch, skipping it if ``batch_id`` is already committed."""
        self.once(str(batch_id), lambda write: self.apply(batch, write))

    def once(self, batch_id: str, update_tables: Callable[[TableWriter], None]) -> None:
        """Run ``update_tables`` and commit it as ``batch_id``, unless that id is already committed."""
        if batch_id not in self.store.applied():
            with scratch(self.spark), self.store.batch(batch_id) as write:
                update_tables(write)

    def read_feed(self, folder: str, **options: Any) -> DataFrame:
        """Read the Parquet files arriving under a folder as a stream with the feed's declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[self.feed]).options(
            recursiveFileLookup=True, **options
        )
        return reader.parquet(folder)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the job on any stream with the feed's columns. The default trigger is ``availableNow``."""
        writer = stream.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def replay_feed(
    job: FeedJob, history: DataFrame, order: str, n_batches: int
) -> DataFrame:
    """Replay a stored table through a job, using the ``order`` column as arrival order, and return the job's result.

    The table is split into batches by equal-width ranges of that column. The stream stops after each batch and
    resumes from its checkpoint for the next. Calling this again with the same folder resumes the replay, or raises
    ``ValueError`` if the table's content or the number of batches has changed.
    """
    if n_batches < 1:
        raise ValueError(f"n_batches must be positive, but is {n_batches}")
    min_max = F.min(order).cast("bigint"), F.max(order).cast("bigint")
    digest, min_value, max_value = history.agg(
        content_digest(*checksum_aggregates(history.columns)), *min_max
    ).first()
    min_value, max_value = min_value or 0, max_value or 0
    cutoffs = [
        F.lit(min_value + (max_value - min_value) * i // n_batches)
        for i in range(1, n_batches)
    ]
    after_cutoffs = [
        (F.col(order) > cutoff.cast(history.schema[order].dataType))
        & F.col(order).isNotNull()
        for cutoff in cutoffs
    ]

    replay_id = f"{digest}_in_{n_batches}"
    if set(list_names(job.spark, f"{job.folder}/delivered")) - {replay_id}:
        raise ValueError(
            f"{job.folder} holds the replay of another table, or one with another number of batches"
        )
    feed_dir = f"{job.folder}/feed"
    marker_dir = f"{job.folder}/delivered/{replay_id}"
    for batch_index, (after_start, after_end) in enumerate(
        zip([F.lit(True), *after_cutoffs], [*after_cutoffs, F.lit(False)])
    ):
        if str(batch_index) not in list_names(job.spark, marker_dir):
            history.where(after_start & ~after_end).write.mode("overwrite").parquet(
                f"{feed_dir}/{batch_index}"
            )
            touch(job.spark, f"{marker_dir}/{batch_index}")
        job.start(job.read_feed(feed_dir)).awaitTermination()
    return job.result()
