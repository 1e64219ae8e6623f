"""Retention: drop expired feed rows, export rows, logs and archived airings.

A row is dropped only when its date parses and is older than the limit; a
NULL or unparsable date keeps the row. Feed rows go only once processed, so a
pending row is never lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.feedtime import date_lit, feed_date

# Retention limits in days.
FEED_DAYS = 30
EXPORT_DAYS = 3
LOG_DAYS = 30
HISTORY_DAYS = 1


def record_expired(as_of: dt.date) -> Column:
    return F.coalesce((F.col("status") == "1")
                      & (feed_date(F.col("broadcast_date")) < date_lit(as_of - dt.timedelta(days=FEED_DAYS))),
                      F.lit(False))


def export_expired(as_of: dt.date) -> Column:
    return F.coalesce(feed_date(F.col("broadcast_date")) < date_lit(as_of - dt.timedelta(days=EXPORT_DAYS)),
                      F.lit(False))


def history_expired(as_of: dt.date) -> Column:
    return F.coalesce(feed_date(F.col("start_date")) < date_lit(as_of - dt.timedelta(days=HISTORY_DAYS)),
                      F.lit(False))


def log_expired(as_of: dt.date) -> Column:
    limit = F.lit(dt.datetime.combine(as_of - dt.timedelta(days=LOG_DAYS), dt.time())).cast("timestamp_ntz")
    return F.coalesce(F.col("created") <= limit, F.lit(False))


def expire_records(records: DataFrame, as_of: dt.date) -> DataFrame:
    return records.filter(~record_expired(as_of))


def expire_export(export: DataFrame, as_of: dt.date) -> DataFrame:
    return export.filter(~export_expired(as_of))


def expire_history(history: DataFrame, as_of: dt.date) -> DataFrame:
    return history.filter(~history_expired(as_of))


def expire_logs(log: DataFrame, as_of: dt.date) -> DataFrame:
    return log.filter(~log_expired(as_of))


def retention_counts(name: str, table: DataFrame, expired: Column) -> DataFrame:
    """One row: rows before, dropped and after, counted in a single pass."""
    return table.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(expired).alias("rows_dropped")).select(
        F.lit(name).alias("table_name"), "rows_before", "rows_dropped",
        (F.col("rows_before") - F.col("rows_dropped")).alias("rows_after"))
