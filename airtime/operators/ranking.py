"""Distributed numbering.

``number_rows`` assigns 1..N in a global sort order without funnelling the data
through one task: rows are range-partitioned on the sort key, sorted inside
each partition, numbered locally with ``monotonically_increasing_id`` and then
shifted by the row counts of all earlier partitions. The only single-partition
step is over one row per partition.

Borders of range partitions come from a sample, and another run of the same
plan may sample others. So the partitioned rows are written once, and counts
and numbers are both taken from what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.session import run_folder


def number_rows(df: DataFrame, order: list[Column], name: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (ties in arbitrary order).

    Ties only occur for rows that are identical in the sort key; callers sort on
    a unique key, or on whole rows where identical rows are interchangeable.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    path = run_folder(spark, "numbered")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = ranged.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1)
    counts = local.groupBy("_pid").agg(F.max("_local").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_pid", "_mono", "_local", "_offset"))
