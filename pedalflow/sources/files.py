"""Folders on any file system that Spark reaches, through Hadoop's own classes."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """(the file system that holds ``path``, the path as its objects take it)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return fs.exists(jpath)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    fs, jpath = file_system(spark, path)
    fs.delete(jpath, True)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a folder; readers find all of it at ``target`` or nothing, if the file system renames in one step."""
    fs, jpath = file_system(spark, path)
    if not fs.rename(jpath, file_system(spark, target)[1]):
        raise OSError(f"cannot rename {path} to {target}")


def last_batch(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """The highest batch id, under ``below`` if given, with a folder ``batch=<id>`` at ``path``."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    ids = [int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")]
    return max((i for i in ids if below is None or i < below), default=None)
