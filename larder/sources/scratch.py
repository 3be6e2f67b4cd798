"""Intermediate results, stored in the cluster's shared directory to survive executor loss."""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from larder.session import get_shared_dir
from larder.sources.folders import ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table so that several steps can read it without recomputing it.

    Downstream steps benefit from column pruning and from accurate size statistics for join
    planning. The table is deleted when the application or the enclosing ``scratch_scope``
    exits.
    """
    return _read_scratch_table(df, _write(df))


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then free its intermediate tables and shuffles."""
    with scratch_scope():
        df = compute()
        folder = _write(df)
    result = _read_scratch_table(df, folder)
    del df
    free_shuffles(result.sparkSession)
    return result


def free_shuffles(spark: SparkSession) -> None:
    """Request garbage collection, since Spark only deletes unused shuffle files after a GC."""
    gc.collect()
    getattr(spark._jvm, "java.lang.System").gc()


def _write(df: DataFrame) -> ManagedFolder:
    spark = df.sparkSession
    folder = ManagedFolder(spark, f"{get_shared_dir(spark)}/larder/scratch")
    df.write.parquet(folder.path)
    folder.remove_at_exit()
    return folder


def _read_scratch_table(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, preserving its partitioning and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so that streams do not leak them."""
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()
