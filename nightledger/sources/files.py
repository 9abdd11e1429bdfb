"""File and directory utilities for any Hadoop-compatible file system."""

from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default a file stream silently skips a file that is a week older than the newest it has seen.
INCLUDE_OLD_FILES_OPTIONS = {"maxFileAge": "36500d"}

# Stored tables are written repeatedly, and string ids and dates take far more space with Spark's default, Snappy.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A catalog would resolve a relative path differently."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_exists(spark: SparkSession, glob: str) -> bool:
    """Return whether any path matches the glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, glob)
    return len(file_system.globStatus(hadoop_path) or ()) > 0


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def find_first_missing_index(
    marker_exists: Callable[[int], object], start: int = 0
) -> int:
    """Return the first index after a contiguous run of markers, using exponential search with O(log n) lookups."""
    step = 1
    while marker_exists(start + step - 1):
        start, step = start + step, 2 * step
    return start + bisect_left(
        range(start, start + step - 1), True, key=lambda index: not marker_exists(index)
    )


def create(spark: SparkSession, path: str, content: str = "") -> None:
    """Create a small text file. Fails if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content.encode())
