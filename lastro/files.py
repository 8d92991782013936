"""File utilities for any Hadoop-compatible file system, resolved from the path."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    """Extract the paths from a ``FileStatus`` array in bulk, avoiding a JVM call per file."""
    if statuses is None:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\n")
        .splitlines()
    )


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.split("/")[-1]
        for path in _extract_paths(spark, fs.listStatus(hadoop_path))
    )


def list_committed_dirs(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a Spark ``_SUCCESS`` marker."""
    escaped_dir = re.sub(r"[][{}*?\\]", r"\\\g<0>", directory)
    fs, pattern = _get_fs_and_path(spark, f"{escaped_dir}/*/_SUCCESS")
    return sorted(
        path.split("/")[-2] for path in _extract_paths(spark, fs.globStatus(pattern))
    )


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total size in bytes of the files at or under a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def size(spark: SparkSession, path: str) -> int:
    return get_disk_usage(spark, path)[1]


def make_dirs(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete only that directory on exit."""
    temp_dir = f"{parent}/{prefix}_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raise ``FileExistsError`` if it already exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)
