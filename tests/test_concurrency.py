import threading

import pytest

from stowage.concurrency import run_concurrently


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=30)

    def get_job_description() -> str:
        barrier.wait()
        return spark.sparkContext.getLocalProperty("spark.job.description")

    spark.sparkContext.setJobDescription("nightly load")
    try:
        assert (
            run_concurrently(spark, get_job_description, get_job_description)
            == ["nightly load"] * 2
        )
    finally:
        spark.sparkContext.setJobDescription(None)


def test_exception_is_raised_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
