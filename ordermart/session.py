"""Spark session setup, shuffle tuning and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ordermart.sources.files import get_size_bytes

T = TypeVar("T")

# None of the settings in this module affect results. These must be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Successive loads reuse a few hundred generated classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied unless already configured by the cluster or the caller.
JOIN_DEFAULTS = {
    # Rows with a hot key compress well, so shuffle sizes understate the partition skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Use a shuffled hash join to avoid sorting when every build-side partition is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# This much Parquet expands to a few hundred megabytes of rows, which one task can sort in memory.
STORED_BYTES_PER_PARTITION = 128 * 2**20

# Above this limit, tracking shuffle blocks costs more than letting larger tasks spill.
MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `spark-submit` picks the master if unset."""
    builder = SparkSession.builder.appName("ordermart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, JOIN_DEFAULTS)
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for config keys not already set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def tune_shuffle_partitions(spark: SparkSession, input_paths: Iterable[str]) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        required_partitions = _estimate_partition_count(spark, input_paths)
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            max(required_partitions, spark.sparkContext.defaultParallelism),
        )


def increase_initial_partitions(spark: SparkSession, table_path: str) -> None:
    """Increase AQE's initial partition count to fit a table, unless shuffle partitions are set.

    The count never decreases. Adaptive execution coalesces the partitions of smaller shuffles.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        current_partitions = spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get(
            SHUFFLE_PARTITIONS
        )
        if (
            required_partitions := _estimate_partition_count(spark, [table_path])
        ) > int(current_partitions):
            spark.conf.set(INITIAL_PARTITIONS, required_partitions)


def _estimate_partition_count(spark: SparkSession, paths: Iterable[str]) -> int:
    input_bytes = sum(get_size_bytes(spark, path) for path in paths)
    return min(input_bytes // STORED_BYTES_PER_PARTITION, MAX_PARTITIONS)


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Writing one small table underutilizes the cluster, so independent tables are written in
    parallel. All actions finish before the first failure is raised.
    """
    # Wrap each action separately so that it gets its own copy of the job properties.
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(action) for action in thread_targets]
    return [future.result() for future in futures]
