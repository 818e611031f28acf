"""Spark session setup and tuning for these jobs. Results do not depend on these settings."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Spark 4.1 can plan a union as co-partitioned, then lose that partitioning when it reuses an exchange.
    "spark.sql.unionOutputPartitioning": "false",
    # Listing a few dozen partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Series data compresses so well that even a default 1 MB shuffle partition is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, splitting files and packing small ones pays off well below the default 4 MB.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Set this to false to prevent ``tune_task_size`` from modifying the session.
SIZE_TASKS_SETTING = "spark.quartermill.sizeTasks"

# About a million series rows, at roughly 4 bytes each in Parquet, 16 in a shuffle and over 100 in memory.
_SPLIT_BYTES = 4 * 2**20
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": _SPLIT_BYTES,
    "spark.sql.files.openCostInBytes": _SPLIT_BYTES // 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4 * _SPLIT_BYTES,
}
_TASK_ROWS = 1_000_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("quartermill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def supplied_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def limited_sizes(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Like ``supplied_settings`` for byte sizes, but also temporarily cap existing values at their limits."""
    configured = {key: spark.conf.get(key, None) for key in limits}
    over_limit = {
        key: size
        for key, size in configured.items()
        if size and _parse_byte_size(size) > limits[key]
    }
    for key in over_limit:
        spark.conf.set(key, limits[key])
    try:
        with supplied_settings(
            spark, {key: str(max_bytes) for key, max_bytes in limits.items()}
        ):
            yield
    finally:
        for key, size in over_limit.items():
            spark.conf.set(key, size)


def tune_task_size(
    spark: SparkSession, stored_bytes: int = 0, row_count: int = 0
) -> None:
    """Tune the session so larger inputs produce more tasks rather than larger ones. Results are unaffected.

    Spark sizes tasks by compressed bytes, so by default one task would sort or hash tens of millions of series rows.
    Size settings are only ever lowered. Shuffles start with at least one partition per split of ``stored_bytes``
    and at least one per million rows of ``row_count``, a bound that is independent of the compression ratio.
    The settings are not restored, because Spark reads them when a query is executed, not when it is defined.
    """
    if not is_task_sizing_enabled(spark):
        return
    for key, max_bytes in _TASK_BYTES.items():
        if _parse_byte_size(spark.conf.get(key)) > max_bytes:
            spark.conf.set(key, max_bytes)
    current_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    if (
        required_partitions := math.ceil(
            max(stored_bytes / _SPLIT_BYTES, row_count / _TASK_ROWS)
        )
    ) > current_partitions:
        spark.conf.set(_INITIAL_PARTITIONS, required_partitions)


def is_task_sizing_enabled(spark: SparkSession) -> bool:
    """Return whether the session allows jobs to tune task sizes."""
    return spark.conf.get(SIZE_TASKS_SETTING, "true").lower() != "false"


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores.

    Waits for all steps to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``1024``, ``16m`` or ``64MB``, to a byte count."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
