from threading import Barrier

import pytest

from rulebatch.session import run_concurrently


def test_jobs_run_concurrently_and_return_results_in_order(spark):
    start_barrier = Barrier(2, timeout=60)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(5)) == (
        3,
        5,
    )


def test_exception_propagates_after_other_jobs_finish(spark):
    counts = []

    def fail():
        raise LookupError("no such extract")

    with pytest.raises(LookupError):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(4).count()))
    assert counts == [4]
