"""Fault tolerance tests: results must not change when executor loss removes shuffle files."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import corpus_pipeline
from tests.llm.support import sort_rows


@contextmanager
def losing_shuffle_files(spark):
    """Unregister all shuffle output once during each job. Yield the IDs of the affected jobs."""
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.02):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()


def count_retried_stages(spark, job_ids):
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in map(tracker.getJobInfo, job_ids)
        if job
        for stage_id in job.stageIds
    }
    return sum(
        stage.currentAttemptId > 0
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


def test_pipeline_output_is_unchanged_after_shuffle_file_loss(spark, small_data):
    expected = corpus_pipeline.run(spark, small_data).collect()
    with losing_shuffle_files(spark) as affected_job_ids:
        result = corpus_pipeline.run(spark, small_data).collect()

    assert count_retried_stages(spark, affected_job_ids) > 0
    assert sort_rows(result) == sort_rows(expected)
