"""File-system checks through Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, sorted; none if it doesn't exist."""
    fs, p = _resolve(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing one that exists."""
    fs, p = _resolve(spark, path)
    fs.create(p, True).close()
