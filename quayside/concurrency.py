"""Run independent Spark jobs concurrently to keep the cluster busy during query planning and straggler tasks."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *steps: Callable, at_once: int | None = None
) -> list:
    """Run the steps in a thread pool and return their results in order. Wait for all of them, even if one fails.

    Their Spark jobs inherit the caller's job group and scheduler pool, so they are cancelled with the caller's.
    """
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
