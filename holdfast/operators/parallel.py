"""Helpers that increase parallelism when individual jobs or files are too small to saturate the cluster."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_STEPS = 12

Step = Callable[[], Any]


def spread(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if there are fewer. Use before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Step], Future]]:
    """Yield a function that submits a step (a callable that runs Spark jobs) to a thread pool.

    Steps inherit the caller's job group, so cancelling the group cancels them too. Steps that have
    not started when the context exits are cancelled.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_STEPS)
    try:
        yield lambda step: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(step)
        )
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, steps: Iterable[Step]) -> list[Any]:
    """Run independent steps concurrently and return their results in order; stop at the first failure."""
    with background(spark) as submit:
        futures = [submit(step) for step in steps]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
