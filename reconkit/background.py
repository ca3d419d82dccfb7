"""Run a job's independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def background_actions(
    spark: SparkSession, at_once: int = 4
) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs an action in a background thread.

    This keeps the cluster busy while an action's straggler tasks finish. On exit, the context waits
    for all actions and raises the first failure, cancelling any that have not started. Actions
    inherit the caller's job group and scheduler pool, so they are cancelled with the caller.
    """
    pool, futures = ThreadPoolExecutor(at_once), []

    def submit(action: Callable[..., Any], *args: Any) -> Future:
        thread_target = inheritable_thread_target(spark)(action)
        futures.append(pool.submit(copy_context().run, thread_target, *args))
        return futures[-1]

    try:
        yield submit
        for future in futures:
            future.result()
    finally:
        pool.shutdown(cancel_futures=True)
