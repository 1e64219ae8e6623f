"""Small hand-built tables for tests. All names, titles and ids here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from airtime.sources.tables import FEED_SCHEMA

FEED_DEFAULTS = {
    "broadcast_id": "B1", "channel_name": "Test One", "channel_id": 11, "broadcast_date": "05/01/2024",
    "start_date": "05/01/2024", "start_time": "10:00:00", "end_date": "05/01/2024", "end_time": "11:00:00",
    "program_id": "P1", "is_rebroadcast": "0", "title_en": "Morning Show", "title_vi": "Buổi sáng",
    "subtitle_en": None, "subtitle_vi": None, "summary_en": None, "summary_vi": None,
    "short_summary_en": None, "short_summary_vi": None, "director": None, "cast": None,
    "genre_id": "0x1_0x1_0", "ott_enabled": "Y", "parental_rating": "P", "image_url": "/img/p1.jpg",
    "date_created": dt.datetime(2024, 1, 1, 8, 0, 0), "date_updated": None, "status": "0",
    "file_id": "f1", "from_source": "3RD", "change_type": "C",
}

SERVICE_SCHEMA = ("channelid long, servicename string, servicetype string, serviceid long, logourl string, "
                  "ottenabled string, satenabled string, webenabled string, source string, "
                  "sendingupdated string, group_sendingott string")

EXPORT_SCHEMA = (
    "broadcast_id string, broadcast_date string, channel_id long, start_date string, start_time string, "
    "end_date string, end_time string, stb_start_time timestamp_ntz, stb_end_time timestamp_ntz, "
    "unix_start_time long, unix_end_time long, duration long, program_id long, title_en string, "
    "title_vi string, subtitle_en string, subtitle_vi string, short_summary_en string, "
    "short_summary_vi string, summary_en string, summary_vi string, director string, cast string, "
    "ott_enabled string, image_url string, is_rebroadcast string, genre_id string, parental_rating string, "
    "from_source string, change_type string, converted string, dateconverted timestamp_ntz, "
    "changetypeex string, generate_json_status string, dateinserted timestamp_ntz")

GENRE_SCHEMA = "genreid string, label_vi string, label_en string"
TRACE_SCHEMA = "traceid long, channel_name string, partner string, created timestamp_ntz, ack string"


def feed(spark: SparkSession, *rows: dict) -> DataFrame:
    full = [{**FEED_DEFAULTS, **r} for r in rows]
    columns = [c.split(" ")[0] for c in FEED_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in full], FEED_SCHEMA)


def service(channelid, name, source="3RD", ott="Y", sat="Y", web="Y", serviceid=None, stype="SD", group="G1"):
    return (channelid, name, stype, serviceid or channelid * 10, "", ott, sat, web, source, "N", group)


def services(spark: SparkSession, *rows) -> DataFrame:
    return spark.createDataFrame(list(rows), SERVICE_SCHEMA)


def genres(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([("0x1_0x1_0", "Phim truyện", "Drama"), ("0x0_0x0_0", "Chưa phân loại",
                                                                          "Unclassified")], GENRE_SCHEMA)


EXPORT_DEFAULTS = {
    "broadcast_id": "E1", "broadcast_date": "01/06/2025", "channel_id": 11, "start_date": "01/06/2025",
    "start_time": "10:00:00", "end_date": "01/06/2025", "end_time": "11:00:00",
    "stb_start_time": dt.datetime(2025, 6, 1, 3), "stb_end_time": dt.datetime(2025, 6, 1, 4),
    "unix_start_time": 0, "unix_end_time": 3600, "duration": 3600, "program_id": 1,
    "title_en": "Show", "title_vi": "Chương trình", "subtitle_en": None, "subtitle_vi": None,
    "short_summary_en": None, "short_summary_vi": None, "summary_en": None, "summary_vi": None,
    "director": None, "cast": None, "ott_enabled": "Y", "image_url": None, "is_rebroadcast": "0",
    "genre_id": "0x1_0x1_0", "parental_rating": "P", "from_source": "3RD", "change_type": "C",
    "converted": "0", "dateconverted": None, "changetypeex": "C", "generate_json_status": "0",
    "dateinserted": dt.datetime(2025, 5, 30),
}


def export(spark: SparkSession, *rows: dict) -> DataFrame:
    columns = [c.split(" ")[0] for c in EXPORT_SCHEMA.split(", ")]
    full = [{**EXPORT_DEFAULTS, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in full], EXPORT_SCHEMA)


def hours(h: float, day: dt.date = dt.date(2025, 6, 1)) -> dt.datetime:
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(hours=h)
