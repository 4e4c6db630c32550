"""Measure the work Spark does in a block of code using stage metrics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the block's ``read`` and ``shuffled`` row counts."""
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # A long-running session does not retain info for skipped stages.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            metrics = jvm_context.statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=metrics.inputRecords(), shuffled=metrics.shuffleWriteRecords()
            )
