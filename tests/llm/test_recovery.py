"""Test that corpus jobs return the same rows when shuffle files are lost mid-run, as happens on executor loss."""

import threading
from contextlib import contextmanager

import pytest

from quayside.llm import queries
from tests.support import collect_sorted_rows, setting

SHUFFLING_JOBS = [
    queries.exact_copies,
    queries.near_copy_components,
    queries.repeated_passages,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.highest_inner_products,
    queries.balanced_sample,
    queries.sequence_plan,
]


@contextmanager
def losing_shuffle_files(spark):
    """Unregister all shuffle outputs once per Spark job, as soon as it is active. Yield the affected job ids."""
    spark_env = spark.sparkContext._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.002):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.update(active_job_ids)

    # Use more tasks than cores, so some tasks in a stage read the original shuffle files and others the recomputed ones.
    partitions_override = setting(
        spark,
        "spark.sql.shuffle.partitions",
        str(3 * spark.sparkContext.defaultParallelism),
    )
    injector_thread = threading.Thread(target=inject_shuffle_loss)
    with partitions_override, setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        injector_thread.start()
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            injector_thread.join()


def up_to_rounding(value):
    """Wrap floats in ``pytest.approx``, because the last digits of a floating-point sum depend on partitioning."""
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_results_are_unchanged_after_shuffle_file_loss(spark, sample_tables, job):
    expected = collect_sorted_rows(job(spark, sample_tables))
    with losing_shuffle_files(spark) as affected_job_ids:
        actual = collect_sorted_rows(job(spark, sample_tables))
    assert (
        affected_job_ids
        and expected
        and actual == [tuple(map(up_to_rounding, row)) for row in expected]
    )
