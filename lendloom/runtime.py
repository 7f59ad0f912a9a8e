"""Shared scratch space, reliable checkpoints, scoped caching and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lendloom.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lendloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    folder = files.join(get_shared_folder(spark), f"lendloom-{uuid.uuid4().hex}")
    files.make_temporary_folder(spark, folder)
    return folder


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def map_concurrently[T, R](
    spark: SparkSession,
    function: Callable[[T], R],
    items: Iterable[T],
    workers: int = 8,
) -> list[R]:
    """Apply ``function`` to each item in a thread pool so that the Spark jobs run concurrently.

    The threads inherit the caller's job group and scheduler pool. After a failure, calls that
    have not started are cancelled.
    """
    pool = ThreadPoolExecutor(workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(function), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)
