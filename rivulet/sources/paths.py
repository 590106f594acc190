"""Questions to the file system that a path belongs to, local or not."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    files, where = _at(spark, path)
    return files.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = _at(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """Paths of what lies directly in a folder; none if it is missing."""
    files, where = _at(spark, path)
    return [str(f.getPath()) for f in files.listStatus(where)] if files.exists(where) else []


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder. Only for folders that the caller has made in the same run."""
    files, where = _at(spark, path)
    files.delete(where, True)
