"""Intermediate results as Parquet tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtime.session import run_folder

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` once and read it back: lost executors cost no recomputation, and its true size is known.

    What was shuffled to make it is released at once, so a job of many steps holds the disk of one step only.
    """
    spark = frame.sparkSession
    path = run_folder(spark, label)
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)
