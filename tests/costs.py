"""Helpers for measuring the cost of Spark jobs with hardware-independent metrics."""

import uuid
from typing import NamedTuple


class JobMetrics(NamedTuple):
    result: object
    jobs: int
    shuffled_rows: int
    read_rows: int
    read_bytes: int
    shuffled_bytes: int
    written_bytes: int


def measure_job_metrics(spark, action, *args) -> JobMetrics:
    """Run ``action`` and sum the metrics of the Spark jobs it triggers from any thread."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action(*args)
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    job_ids = list(scala_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    stages = [
        scala_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if sc.statusTracker().getStageInfo(stage_id)
    ]
    stage_metrics = [
        (
            stage.shuffleWriteRecords(),
            stage.inputRecords(),
            stage.inputBytes(),
            stage.shuffleWriteBytes(),
            stage.outputBytes(),
        )
        for stage in stages
    ]
    return JobMetrics(result, len(job_ids), *map(sum, zip(*stage_metrics, strict=True)))
