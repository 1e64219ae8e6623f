"""Folders and small files on whatever storage a path names, through Spark's own file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, in order; none if it does not exist."""
    files, where = _open(spark, path)
    return sorted(item.getPath().getName() for item in files.listStatus(where)) if files.exists(where) else []


def read_text(spark: SparkSession, path: str) -> str:
    files, where = _open(spark, path)
    stream = files.open(where)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a file that appears whole or not at all; false if the path is taken already."""
    files, where = _open(spark, path)
    _, draft = _open(spark, f"{path}.draft")
    stream = files.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    return not files.exists(where) and files.rename(draft, where)


def delete(spark: SparkSession, path: str) -> None:
    files, where = _open(spark, path)
    files.delete(where, True)
