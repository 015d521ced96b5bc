"""File system utilities for any Hadoop-compatible path (HDFS, object store or local)."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def list_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted names of the folders in ``parent`` that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, f"{parent}/{pattern}")
    statuses = fs.globStatus(path) or []
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def make_temporary_folder(spark: SparkSession, location: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, path = _resolve_hadoop_path(spark, location)
    if fs.exists(path) or not fs.mkdirs(path):
        raise OSError(f"Could not create the new folder {location}")
    fs.deleteOnExit(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that a file or folder name matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)
