"""Concurrent execution of independent Spark actions, so small jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class SparkThreadPool(ThreadPoolExecutor):
    """A thread pool whose actions inherit the job group and tags of the submitting thread."""

    def __init__(self, spark: SparkSession, max_workers: int):
        super().__init__(max_workers)
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        """Schedule ``action(*args, **kwargs)`` to run on a worker thread."""
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )
