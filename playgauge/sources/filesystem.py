"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing files and folders that match a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_files_recursive(
    spark: SparkSession, pattern: str
) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each file matching ``pattern``, recursing into matching folders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    pending = list(fs.globStatus(hadoop_path) or [])
    while pending:
        status = pending.pop()
        if status.isDirectory():
            pending += fs.listStatus(status.getPath())
        else:
            yield status.getPath().toString(), status.getLen()


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a folder for deletion on exit. Use only for folders that this application has just created."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Immediately delete a folder registered for deletion on exit. No-op for any other path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
