"""Helpers for collecting per-stage task metrics from the Spark status store."""

import uuid
from contextlib import contextmanager


@contextmanager
def metered(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stage_metrics += get_stage_metrics(spark, job_group)


def get_stage_metrics(spark, job_group):
    """Return the metrics of each stage in a job group. A streaming query's group is its run ID."""
    tracker = spark.sparkContext.statusTracker()
    jvm_sc = spark.sparkContext._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(30_000)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        jvm_sc.statusStore().lastStageAttempt(i)
        for i in stage_ids
        if tracker.getStageInfo(i)
    ]
