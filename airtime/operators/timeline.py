"""Timeline operators: running ends, hole filling, gaps, coverage and overlaps.

A channel's timeline is an ordered scan (each row needs the largest end seen
so far and the next start). A window partitioned by channel alone would put a
whole channel -- possibly a large share of all rows -- into one task. Instead
``timeline_scan`` works in two levels:

1. a window per (timeline, time bucket) computes the in-bucket running end and
   the next start inside the bucket;
2. one summary row per (timeline, bucket) -- its largest end and first start --
   is scanned per timeline (a few hundred rows per channel and year) and joined
   back, carrying the running end across bucket borders.

Overlapping pairs use a binned self-join: each interval is listed under every
time bucket it touches and pairs are compared only inside a bucket, reported
once in the bucket where the later start falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.feedtime import seconds_between, truncated


def timeline_scan(df: DataFrame, keys: list[str], start: str, end: str, tiebreak: str,
                  bucket_unit: str = "DAY") -> DataFrame:
    """Add ``run_end`` (max end up to and including the row), ``prev_run_end``
    (max end of earlier rows) and ``next_start`` (start of the following row),
    for rows ordered by (start, tiebreak) within each ``keys`` group.

    Rows with a NULL start are returned with NULL scan columns.
    """
    dated = df.filter(F.col(start).isNotNull()).withColumn("_bucket", truncated(F.col(start), bucket_unit))
    undated = df.filter(F.col(start).isNull())

    order = [F.col(start), F.col(tiebreak)]
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    scanned = (dated
               .withColumn("_in_run_end", F.max(end).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_in_prev_end", F.max(end).over(inner.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_in_next_start", F.lead(start).over(inner)))

    summary = scanned.groupBy(*keys, "_bucket").agg(
        F.max(end).alias("_b_end"), F.min(start).alias("_b_first"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(
        *keys, "_bucket",
        F.max("_b_end").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_end"),
        F.lead("_b_first").over(across).alias("_next_first"))

    # Null-safe equality: a group whose key is NULL (say, an unparsable date) is still one group.
    renamed = summary.select(*[F.col(k).alias(f"_s_{k}") for k in [*keys, "_bucket"]], "_before_end", "_next_first")
    cond = [scanned[k].eqNullSafe(renamed[f"_s_{k}"]) for k in [*keys, "_bucket"]]
    joined = scanned.join(renamed, cond, "inner").drop(*[f"_s_{k}" for k in [*keys, "_bucket"]])
    result = (joined
              .withColumn("run_end", F.greatest("_in_run_end", "_before_end"))
              .withColumn("prev_run_end", F.greatest("_in_prev_end", "_before_end"))
              .withColumn("next_start", F.coalesce("_in_next_start", "_next_first"))
              .drop("_bucket", "_in_run_end", "_in_prev_end", "_in_next_start", "_before_end", "_next_first"))
    nulls = (undated.withColumn("run_end", F.lit(None).cast(df.schema[end].dataType))
             .withColumn("prev_run_end", F.lit(None).cast(df.schema[end].dataType))
             .withColumn("next_start", F.lit(None).cast(df.schema[start].dataType)))
    return result.unionByName(nulls)


def is_kept(changetypeex: Column) -> Column:
    """Rows not flagged deleted by the export's own flag (NULL counts as kept)."""
    return ~changetypeex.eqNullSafe("D")


def fill_holes(rows: DataFrame, premium_keys: DataFrame, key: str) -> DataFrame:
    """Stretch an airing to the next start when that start is later than every end so far.

    ``rows`` needs ``key``, ``broadcast_id``, ``stb_start_time``, ``stb_end_time`` and
    ``changetypeex``; ``premium_keys`` lists the ``key`` values whose timelines are filled.
    Deleted rows and other timelines pass through unchanged.
    """
    flagged = rows.join(premium_keys.select(key, F.lit(True).alias("_premium")), key, "left")
    target = flagged.filter(F.col("_premium").eqNullSafe(True) & is_kept(F.col("changetypeex")))
    others = flagged.filter(~(F.col("_premium").eqNullSafe(True) & is_kept(F.col("changetypeex"))))

    scanned = timeline_scan(target, [key], "stb_start_time", "stb_end_time", "broadcast_id")
    filled = scanned.withColumn(
        "stb_end_time",
        F.when(F.col("next_start") > F.col("run_end"), F.col("next_start")).otherwise(F.col("stb_end_time")),
    ).drop("run_end", "prev_run_end", "next_start")
    return (filled.unionByName(others)
            .drop("_premium")
            .withColumn("duration", seconds_between(F.col("stb_start_time"), F.col("stb_end_time"))))


def timeline_gaps(rows: DataFrame, key: str) -> DataFrame:
    """Gaps after each kept row: next start later than every end so far.

    Returns one row per gap with the row's columns plus ``gap_seconds``.
    """
    kept = rows.filter(is_kept(F.col("changetypeex")))
    scanned = timeline_scan(kept, [key], "stb_start_time", "stb_end_time", "broadcast_id")
    return (scanned.filter(F.col("next_start") > F.col("run_end"))
            .withColumn("gap_seconds", seconds_between(F.col("run_end"), F.col("next_start"))))


def covered_seconds(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Length of the union of [start, end) intervals per group, overlaps counted once."""
    scanned = timeline_scan(rows, keys, "stb_start_time", "stb_end_time", "broadcast_id", "HOUR")
    fresh_from = F.greatest(F.col("stb_start_time"), F.coalesce(F.col("prev_run_end"), F.col("stb_start_time")))
    contribution = F.greatest(F.lit(0), seconds_between(fresh_from, F.col("stb_end_time")))
    return (scanned.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_airings"),
                 F.coalesce(F.sum(F.when(F.col("stb_start_time").isNotNull(), contribution)), F.lit(0))
                 .cast("long").alias("covered_seconds")))


def overlapping_pairs(rows: DataFrame, key: str, bucket_unit: str = "HOUR") -> DataFrame:
    """Pairs of rows with the same ``key`` whose [start, end) intervals intersect with positive length."""
    step = F.expr(f"INTERVAL 1 {bucket_unit}")
    positive = rows.filter(F.col("stb_end_time") > F.col("stb_start_time"))
    last_instant = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("stb_end_time"))
    binned = positive.select(
        key, "broadcast_id", "stb_start_time", "stb_end_time",
        F.explode(F.sequence(truncated(F.col("stb_start_time"), bucket_unit),
                             truncated(last_instant, bucket_unit), step)).alias("_bucket"))
    a = binned.alias("a")
    b = binned.alias("b")
    later_start = F.greatest(F.col("a.stb_start_time"), F.col("b.stb_start_time"))
    cond = ((F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a._bucket") == F.col("b._bucket"))
            & (F.col("a.broadcast_id") < F.col("b.broadcast_id"))
            & (F.col("a.stb_start_time") < F.col("b.stb_end_time"))
            & (F.col("b.stb_start_time") < F.col("a.stb_end_time"))
            & (truncated(later_start, bucket_unit) == F.col("a._bucket")))
    earlier_end = F.least(F.col("a.stb_end_time"), F.col("b.stb_end_time"))
    return a.join(b, cond, "inner").select(
        F.col(f"a.{key}").alias(key),
        F.col("a.broadcast_id").alias("first_id"),
        F.col("b.broadcast_id").alias("second_id"),
        seconds_between(later_start, earlier_end).alias("overlap_seconds"))

