import threading
import time

import pytest

from quayside.concurrency import run_concurrently


def test_steps_run_concurrently_and_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def run_step(name: str) -> tuple[str, str]:
        barrier.wait()
        return name, sc.getLocalProperty("spark.scheduler.pool")

    sc.setLocalProperty("spark.scheduler.pool", "loads")
    try:
        assert run_concurrently(
            spark, lambda: run_step("a"), lambda: run_step("b")
        ) == [("a", "loads"), ("b", "loads")]
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)


def test_exception_is_raised_only_after_all_steps_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.3))
        )
    assert completed
