"""File operations for any Hadoop-compatible file system."""

from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the names in ``directory`` in descending order, or nothing if it does not exist."""
    fs, pattern = _get_fs_and_path(spark, f"{directory}/*")
    for status in reversed(fs.globStatus(pattern) or ()):
        yield status.getPath().getName()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file. Raises ``OSError`` if the destination exists or the rename fails."""
    fs, src_path = _get_fs_and_path(spark, path)
    _, dst_path = _get_fs_and_path(spark, new_path)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot rename {path} to {new_path}")


class ManagedFolder:
    """A uniquely named directory under ``parent``. These are the only paths that jobs delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{generate_unique_name()}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
