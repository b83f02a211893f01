"""Helpers for running Spark actions concurrently, limiting partition size and caching shared inputs."""

import math
import re
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimstar.operators.combine import union_all

# Number of rows a task can sort or hash without spilling.
TASK_ROWS = 400_000
# Maximum compressed bytes per shuffle or file partition. Keys expand 10x or more in memory.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 12 << 20,
    "spark.sql.files.maxPartitionBytes": 32 << 20,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_STAGING_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Serialized blocks are compressed as a whole, which is cheaper than trying encodings on every column.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_conf_lock = threading.Lock()
_active_sizing_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


def run_in_parallel[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently to improve executor utilization.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to use every core with at most ``TASK_ROWS`` rows per task."""
    return max(math.ceil(row_count / TASK_ROWS), spark.sparkContext.defaultParallelism)


@contextmanager
def bounded_tasks(spark: SparkSession, inputs: Iterable[DataFrame]) -> Iterator[None]:
    """Temporarily configure Spark so that task count, rather than task size, scales with ``inputs``.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count, so
    sorts and hash tables spill on large loads. Unlike ``repartition``, config overrides still let adaptive query
    execution coalesce small partitions and split skewed ones. Existing settings that yield smaller partitions
    are kept. Overridden settings are restored when the session's last active context exits.
    """
    projected_dfs = [df.select() for df in inputs]
    num_partitions = (
        math.ceil(union_all(projected_dfs).count() / TASK_ROWS) if projected_dfs else 0
    )
    conf = spark.conf
    with _conf_lock:
        overrides = {
            key: str(limit)
            for key, limit in _PARTITION_SIZE_SETTINGS.items()
            if _parse_bytes(conf.get(key)) > limit
        }
        if num_partitions > int(
            conf.get(_INITIAL_PARTITIONS_KEY, None)
            or conf.get("spark.sql.shuffle.partitions")
        ):
            overrides[_INITIAL_PARTITIONS_KEY] = str(num_partitions)
        _original_settings[spark] = _swap_settings(
            spark, overrides
        ) | _original_settings.get(spark, {})
        _active_sizing_contexts[spark] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _active_sizing_contexts[spark] -= 1
            if not _active_sizing_contexts[spark]:
                del _active_sizing_contexts[spark]
                _swap_settings(spark, _original_settings.pop(spark))


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def _swap_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> dict[str, str | None]:
    """Apply session settings and return their previous values. ``None`` means unset."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
    return previous_settings


@contextmanager
def stage(df: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``df`` and unpersist it on exit. Lost partitions are recomputed.

    By default, a cached DataFrame keeps every shuffle partition, however small, and each becomes a
    separate file on write. Adaptive partition coalescing is enabled for this cached plan only.
    """
    with _conf_lock:
        previous_settings = _swap_settings(df.sparkSession, _STAGING_SETTINGS)
        try:
            df.persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            _swap_settings(df.sparkSession, previous_settings)
    try:
        df.count()
        yield df
    finally:
        df.unpersist()
