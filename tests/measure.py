"""Collect job and stage metrics for a block of code from Spark's status store."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError


@dataclass
class Work:
    jobs: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    # Peak execution memory (sorting and aggregation), summed over tasks that write files.
    writer_memory_bytes: int = 0


@contextmanager
def measured(spark):
    """Yield a ``Work`` instance that is populated with metrics when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Work()

    def get_last_job_id():
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = jvm_context.statusStore().jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    previous_job_id = get_last_job_id()
    yield metrics
    job_ids = range(previous_job_id + 1, get_last_job_id() + 1)
    metrics.jobs = len(job_ids)
    stages = {
        stage.stageId(): stage
        for job_id in job_ids
        for stage in _get_job_stages(spark, job_id)
    }
    for stage in stages.values():
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        if stage.outputRecords():
            metrics.writer_memory_bytes += stage.peakExecutionMemory()


def _get_job_stages(spark, job_id):
    """Return the latest attempt of each of the job's stages in the status store.

    Long-running sessions evict skipped stages immediately, so those may be missing.
    All completed stages must still be present.
    """
    store = spark.sparkContext._jsc.sc().statusStore()
    stages = []
    for stage_id in spark.sparkContext.statusTracker().getJobInfo(job_id).stageIds:
        try:
            stages.append(store.lastStageAttempt(stage_id))
        except Py4JJavaError as error:
            if "No stage with id" not in str(error):
                raise
    n_complete = sum(stage.status().name() == "COMPLETE" for stage in stages)
    assert n_complete >= store.job(job_id).numCompletedStages()
    return stages
