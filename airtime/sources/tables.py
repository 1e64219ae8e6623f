"""Table catalogue: names, column layouts and Parquet I/O.

A *table set* is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``). Jobs read from one table set and write a new one;
they never overwrite the folder they read from, because Parquet has no
row-level update and a failed overwrite would lose data.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.feedtime import feed_date

# Column layout of the raw feed, in order (the staging rules of the importers).
FEED_COLUMNS = [
    "broadcast_id", "channel_name", "channel_id", "broadcast_date", "start_date",
    "start_time", "end_date", "end_time", "program_id", "is_rebroadcast",
    "title_en", "title_vi", "subtitle_en", "subtitle_vi", "summary_en", "summary_vi",
    "short_summary_en", "short_summary_vi", "director", "cast", "genre_id",
    "ott_enabled", "parental_rating", "image_url", "date_created", "date_updated",
    "status", "file_id", "from_source", "change_type",
]

FEED_SCHEMA = (
    "broadcast_id string, channel_name string, channel_id long, broadcast_date string, "
    "start_date string, start_time string, end_date string, end_time string, "
    "program_id string, is_rebroadcast string, title_en string, title_vi string, "
    "subtitle_en string, subtitle_vi string, summary_en string, summary_vi string, "
    "short_summary_en string, short_summary_vi string, director string, cast string, "
    "genre_id string, ott_enabled string, parental_rating string, image_url string, "
    "date_created timestamp_ntz, date_updated timestamp_ntz, status string, "
    "file_id string, from_source string, change_type string"
)

BROADCAST_COLUMNS = [
    "id", "isrebroadcast", "channelid", "broadcastdate", "startdate", "starttime",
    "enddate", "endtime", "programid", "imageurl", "datecreated", "dateupdated",
    "usercreated", "change_type",
]

PROGRAM_COLUMNS = [
    "programid", "program_code", "genreid", "title_en", "title_vi", "subtitle_en",
    "subtitle_vi", "shortsummary_en", "shortsummary_vi", "summary_en", "summary_vi",
    "imageurl", "director", "cast", "prcode", "ott_enabled", "user_created",
    "date_created", "date_updated", "duration",
]

EXPORT_COLUMNS = [
    "broadcast_id", "broadcast_date", "channel_id", "start_date", "start_time",
    "end_date", "end_time", "stb_start_time", "stb_end_time", "unix_start_time",
    "unix_end_time", "duration", "program_id", "title_en", "title_vi", "subtitle_en",
    "subtitle_vi", "short_summary_en", "short_summary_vi", "summary_en", "summary_vi",
    "director", "cast", "ott_enabled", "image_url", "is_rebroadcast", "genre_id",
    "parental_rating", "from_source", "change_type", "converted", "dateconverted",
    "changetypeex", "generate_json_status", "dateinserted",
]

TABLE_NAMES = [
    "epg_record", "broadcast", "program", "epg_export_data", "broadcast_history",
    "channel_service", "genre", "channel_zap", "web_channel_mapping", "web_document",
    "epg_export_to_ott_trace", "channel_request", "ott_rights_restrictions", "debug_log", "channel", "channel_lng",
]


# Tables written partitioned by a parsed day: table -> (partition column, feed date text it is parsed from).
# Readers that filter on a day window prune partitions through the partition column; rows whose
# date text does not parse land in the NULL partition and keep their text unchanged.
DAY_PARTITIONS = {
    "broadcast": ("start_day", "startdate"),
    "epg_export_data": ("broadcast_day", "broadcast_date"),
    "epg_record": ("start_day", "start_date"),
}


def prune_days(df: DataFrame, column: str, first=None, last=None) -> DataFrame:
    """Restrict a day-partitioned table to [first, last] (either end optional).

    A table without the partition column (one not written by these jobs) is returned as is;
    callers still apply their exact filter on the date text.
    """
    if column not in df.columns:
        return df
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col(column) >= F.lit(first).cast("date"))
    if last is not None:
        cond = cond & (F.col(column) <= F.lit(last).cast("date"))
    return df.filter(cond)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


class TableSet:
    """Reads the tables of one folder, lazily and with column pruning left to Spark."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None,
                 fallback: "TableSet | None" = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})
        self._frames: dict[str, DataFrame] = {}
        self._fallback = fallback
        # Names of the tables a job wrote into ``root`` (the others come from ``fallback``).
        self.written: list[str] = []

    def read(self, name: str) -> DataFrame:
        """The table as a lazy frame; each table's file listing is done once per set.

        A set with a ``fallback`` holds only the tables a job wrote (as overrides)
        and reads every other table from the set it was derived from.
        """
        if name in self._overrides:
            return self._overrides[name]
        if self._fallback is not None:
            return self._fallback.read(name)
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    def with_tables(self, **frames: DataFrame) -> "TableSet":
        """A view of this set where some tables are replaced by given frames."""
        merged = dict(self._overrides)
        merged.update(frames)
        return TableSet(self.spark, self.root, merged, self._fallback)


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> str:
    """Write a table as Parquet; feed and export tables are partitioned by their parsed day."""
    path = table_path(root, name)
    if name in DAY_PARTITIONS:
        column, source = DAY_PARTITIONS[name]
        dated = df.withColumn(column, feed_date(F.col(source)))
        dated.write.mode(mode).partitionBy(column).parquet(path)
        try:
            df.sparkSession.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # A partitioned write of no rows leaves no file to carry the schema; one empty file does.
            dated.filter(F.lit(False)).write.mode("append").parquet(path)
    else:
        df.write.mode(mode).parquet(path)
    return path
