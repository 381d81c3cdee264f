"""Tests that operators that assign row or task ids stay deterministic under repeated shuffle file loss."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from dealscope.llm import queries
from tests.llm.support import sorted_rows


@contextmanager
def losing_shuffles(spark) -> Iterator[set[int]]:
    """Simulate losing the worker that holds all shuffle files during every other job. Yield the affected job ids."""
    jvm_context = spark.sparkContext._jsc.sc()
    affected_jobs = set()
    stop_event = threading.Event()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.01):
            if (
                target_jobs := {
                    job
                    for job in spark.sparkContext.statusTracker().getActiveJobsIds()
                    if job % 2
                }
                - affected_jobs
            ):
                affected_jobs.update(target_jobs)
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for a test"
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.near_copies,
        queries.archived_pages,
        queries.packed_pieces,
    ],
)
def test_shuffle_file_loss_does_not_change_results(spark, small, query):
    with losing_shuffles(spark) as affected_jobs:
        recovered_rows = sorted_rows(query(spark, small))
    assert affected_jobs and recovered_rows == sorted_rows(query(spark, small))
