"""SparkSession setup and runtime helpers for the jobs."""

import re
import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from larder.errors import SettingError

CHECKPOINT_DIR = "spark.checkpoint.dir"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the session. Master and resources come from ``spark-submit`` or ``config``."""
    settings = {**_STARTUP_SETTINGS, **(config or {})}
    spark = SparkSession.builder.appName("larder").config(map=settings).getOrCreate()
    # Decimal sums and windows are expensive per byte, so even small shuffles should use every core.
    _set_conf_if_missing(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k"
    )
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE to split skewed join partitions, even if that adds a shuffle.

    One school or supplier can account for a third of a table. By default Spark keeps such a key in
    one task if an aggregation on the same key follows. An explicit session setting takes precedence.
    """
    _set_conf_if_missing(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local_mode(spark):
            raise SettingError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="larder-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that AQE must not coalesce.

    Uses the session setting, or one partition per core in local mode if none is configured.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured_partitions = initial_partitions or spark.conf.get(
        _SHUFFLE_PARTITIONS, None
    )
    if configured_partitions is None and _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured_partitions or spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use cores that would otherwise be idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _set_conf_if_missing(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
