"""Set-top-box (XML) delivery: one guide document per satellite channel.

Unlike the JSON delivery there is no change gate and no trace: every
satellite channel with airings in the window gets its file rewritten. Text
rules run before hole filling, and only publishable ('C') rows are sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.feedtime import utc_text
from airtime.functions.text import clean_text, fold_code
from airtime.operators.clean import classify_channels
from airtime.operators.ott import export_window
from airtime.operators.timeline import fill_holes


def _filter_eq(col: Column, value: str | None) -> Column:
    if value is None:
        return F.lit(True)
    return fold_code(col) == fold_code(F.lit(value))


def select_stb_channels(services: DataFrame, source: str | None = None,
                        channel_name: str | None = None) -> DataFrame:
    """Satellite channels and their file name: the smallest passing service name."""
    passing = services.filter(F.coalesce((F.col("satenabled") == "Y")
                                         & _filter_eq(F.col("source"), source)
                                         & _filter_eq(F.col("servicename"), channel_name), F.lit(False)))
    return passing.groupBy("channelid").agg(F.min("servicename").alias("xml_name"))


def slice_stb_schedule(export: DataFrame, channels: DataFrame, as_of: dt.date, days: int | None) -> DataFrame:
    """Publishable window rows of satellite channels, titles cleaned with language fall-back."""
    window = export_window(export, as_of, days).filter(F.col("changetypeex") == "C")
    rows = window.join(channels.select(F.col("channelid").alias("channel_id")), "channel_id")
    en, vi = clean_text(F.col("title_en")), clean_text(F.col("title_vi"))
    return rows.select(F.col("channel_id").alias("channelid"), "broadcast_id", "stb_start_time",
                       "stb_end_time", F.coalesce(en, vi).alias("title_en"), F.coalesce(vi, en).alias("title_vi"))


def fill_stb_holes(schedule: DataFrame, services: DataFrame) -> DataFrame:
    premium = classify_channels(services).filter(F.col("is_premium")).select("channelid")
    rows = schedule.withColumn("changetypeex", F.lit("C"))
    filled = fill_holes(rows.select("channelid", "broadcast_id", "stb_start_time", "stb_end_time", "changetypeex"),
                        premium, "channelid").select("channelid", "broadcast_id", "stb_start_time", "stb_end_time")
    return schedule.drop("stb_start_time", "stb_end_time").join(filled, ["channelid", "broadcast_id"])


def render_xml(schedule: DataFrame, channels: DataFrame) -> DataFrame:
    """One XML document per channel with events ordered by UTC start, then broadcast id.

    Each document covers one channel over a bounded window of days.
    """
    event = F.struct(F.col("stb_start_time").alias("_order"), F.col("broadcast_id"),
                     utc_text(F.col("stb_start_time")).alias("start_utc"),
                     utc_text(F.col("stb_end_time")).alias("end_utc"),
                     F.col("title_en"), F.col("title_vi"))
    grouped = schedule.groupBy("channelid").agg(F.sort_array(F.collect_list(event)).alias("_events"),
                                                F.min("stb_start_time").alias("first_start_utc"),
                                                F.max("stb_end_time").alias("last_end_utc"))
    named = grouped.join(channels, "channelid")
    events = F.transform("_events", lambda e: e.dropFields("_order"))
    doc = F.struct(F.col("xml_name").alias("_name"), events.alias("event"))
    return named.select("channelid", "xml_name", F.size("_events").cast("long").alias("n_events"),
                        "first_start_utc", "last_end_utc",
                        F.to_xml(doc, {"rowTag": "channel", "nullValue": ""}).alias("document"))


def channel_list(zap: DataFrame, services: DataFrame, texts: DataFrame) -> DataFrame:
    """Every satellite channel's number, names and logo on each box type that has a number for it.

    A missing name is taken from the other language, then from the channel's file name.
    """
    titles = texts.groupBy(F.col("channelid").alias("_id")).agg(*[
        F.max(F.when(F.col("language") == language, clean_text(F.col("title")))).alias(f"_{language}") for language in ("vi", "en")])
    logos = services.groupBy(F.col("channelid").alias("_of")).agg(F.min(F.when(F.col("logourl") != "", F.col("logourl"))).alias("logourl"))
    rows = (zap.select("channelid", "stbtype", "zapnumber").join(select_stb_channels(services), "channelid")
            .join(titles, F.col("channelid") == F.col("_id"), "left").join(logos, F.col("channelid") == F.col("_of"), "left"))
    name = clean_text(F.col("xml_name"))
    return rows.select("channelid", "stbtype", "zapnumber", "xml_name", F.coalesce("_vi", "_en", name).alias("title_vi"),
                       F.coalesce("_en", "_vi", name).alias("title_en"), "logourl")


def list_documents(channels: DataFrame) -> DataFrame:
    """One JSON document per box type, its channels by number, then id. A list is as long as there are channels."""
    entry = F.struct("zapnumber", "channelid", "xml_name", "title_vi", "title_en", "logourl")
    return channels.groupBy("stbtype").agg(F.to_json(F.sort_array(F.collect_list(entry))).alias("document"))
