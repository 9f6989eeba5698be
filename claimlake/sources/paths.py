"""Resolve paths as Spark does, using the Hadoop FileSystem API since PySpark has no equivalent."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or []]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the path with its scheme and authority, as Spark's file sources report it."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
