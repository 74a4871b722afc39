"""Hadoop file-system calls for folder listings and markers (driver-side metadata only).

These go through the session's JVM gateway, which classic PySpark provides
and Spark Connect does not; they are kept in this one module.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str, child: str | None = None):
    """A Hadoop ``Path`` for ``path`` (or its ``child``)."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    return jvm.org.apache.hadoop.fs.Path(base, child) if child else base


def file_system(spark: SparkSession, path):
    """The Hadoop file system that serves ``path`` (a string or a Hadoop ``Path``)."""
    hpath = hadoop_path(spark, path) if isinstance(path, str) else path
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str, child: str | None = None) -> bool:
    """True when ``path`` (or ``path/child``) exists."""
    target = hadoop_path(spark, path, child)
    return bool(file_system(spark, target).exists(target))


def child_folders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """``(name, full path)`` of each folder directly under ``path``."""
    root = hadoop_path(spark, path)
    return [
        (status.getPath().getName(), status.getPath().toString())
        for status in file_system(spark, root).listStatus(root)
        if status.isDirectory()
    ]
