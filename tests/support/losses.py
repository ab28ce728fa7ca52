"""Fault injection helpers that simulate executor loss by dropping shuffle output while a job is running."""

import threading
from contextlib import contextmanager


def with_many_partitions(base_session):
    """Create a session with the same plan settings as ``base_session`` and three shuffle partitions per core."""
    # Use more partitions than cores so that some tasks in a stage finish before the failure and others start after it.
    session = base_session.newSession()
    for key, value in base_session.conf.getAll.items():
        if key.startswith("spark.tightknit."):
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.shuffle.partitions", 3 * base_session.sparkContext.defaultParallelism
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@contextmanager
def losing_shuffles(spark):
    """Unregister all shuffle output once per Spark job, partway through a stage that reads a shuffle.

    Yields a function that returns whether any of the affected stages was retried.
    """
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    affected_stages = set()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.005):
            for job in filter(
                None, map(tracker.getJobInfo, tracker.getActiveJobsIds())
            ):
                final_stage = tracker.getStageInfo(max(job.stageIds))
                if (
                    len(job.stageIds) > 1
                    and final_stage
                    and final_stage.numCompletedTasks
                    and final_stage.stageId not in affected_stages
                ):
                    affected_stages.add(final_stage.stageId)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield lambda: any(
            tracker.getStageInfo(stage_id).currentAttemptId
            for stage_id in affected_stages
        )
    finally:
        stop_event.set()
        thread.join()
