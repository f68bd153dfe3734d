"""Tests that every job returns the same rows when shuffle output is lost, as on executor failure."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

import pytest
from py4j.protocol import Py4JJavaError

from starmart.llm import jobs
from tests.support import (
    NO_BROADCAST,
    NO_COALESCING,
    check_selected_jobs,
    collect_sorted_rows,
    settings,
)

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

JOBS = [
    "packed_documents",
    "packed_conversations",
    "document_quality",
    "deduplicated_lines",
    "page_texts",
    "document_shards",
    "document_languages",
    "near_duplicates",
    "url_verdicts",
    "benchmark_overlap",
]


@contextmanager
def losing_shuffle_output(spark):
    """Unregister the first map task's output once per new shuffle; yield the affected shuffle IDs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    shuffle_statuses = tracker.shuffleStatuses()
    lost_shuffle_ids = set()
    stop_event = Event()

    def get_shuffle_ids():
        return set(map(int, shuffle_statuses.keys().mkString(" ").split()))

    def drop_map_outputs(preexisting_ids):
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - lost_shuffle_ids:
                # A finished shuffle may be cleaned up between any two of these calls.
                with suppress(Py4JJavaError):
                    for map_status in filter(
                        None, list(shuffle_statuses.apply(shuffle_id).mapStatuses())[:1]
                    ):
                        tracker.unregisterMapOutput(
                            shuffle_id, 0, map_status.location()
                        )
                        lost_shuffle_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
            future.result()


@pytest.fixture(scope="module")
def runs(request, spark, small_dir, tmp_path_factory):
    """Run the jobs on multi-file tables, first as a baseline and then with shuffle output loss."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    for name in ("documents", "pages", "benchmark", "conversations"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        df.repartition(3).write.parquet(f"{data_dir}/{name}.parquet")

    def run_job(name):
        return collect_sorted_rows(getattr(jobs, name)(spark, data_dir))

    conf = (
        NO_BROADCAST
        | NO_COALESCING
        | {"spark.sql.shuffle.partitions": 3, SHUFFLE_CLEANUP_KEY: "false"}
    )
    with settings(spark, conf):
        baseline_runs = check_selected_jobs(request, spark, run_job)
        with losing_shuffle_output(spark) as lost_shuffle_ids:
            recovery_runs = check_selected_jobs(request, spark, run_job)
        assert (
            spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
        ), "jobs run side by side changed the session"
    assert len(lost_shuffle_ids) >= len(recovery_runs)
    return baseline_runs, recovery_runs


@pytest.mark.parametrize("name", JOBS)
def test_shuffle_output_loss_does_not_change_results(runs, name):
    baseline_runs, recovery_runs = runs
    assert recovery_runs[name].result() == baseline_runs[name].result()
