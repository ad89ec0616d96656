"""Session configuration and helpers for running multiple Spark actions."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SLICE_ROWS_CONF = "spark.keyweave.sliceRows"
DEFAULT_SLICE_ROWS = 20_000

_COALESCE_CACHED_CONF = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_settings_lock = threading.Lock()


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. The settings do not affect results."""
    return (
        SparkSession.builder
        # One micro-batch generates more classes than the default codegen cache holds, so every
        # batch would recompile all of them.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Every micro-batch rebuilds its plans, and capturing Python call sites adds overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a skewed key should be split across tasks."""
    slice_rows = int(spark.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))
    if slice_rows < 1:
        raise ValueError(f"{SLICE_ROWS_CONF} must be at least 1, not {slice_rows}")
    return slice_rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session setting for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed.

    If ``eager`` is false, the first action populates the cache, which suits sequential actions.
    """
    # Without this setting, even a tiny result is cached as one block per shuffle partition.
    with _settings_lock, setting(rows.sparkSession, _COALESCE_CACHED_CONF, "true"):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently, wait for all of them and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
