"""Website tables: bilingual programme pages and the per-page schedule.

Site 1 is the Vietnamese site; every other site is English. Sites are a short
list of configured websites, read with a size check and expanded per row, so
the per-site tables never need a join without keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.feedtime import feed_date, in_export_window, local_timestamp, truncated
from airtime.functions.text import EDGE_WHITESPACE, absolute_url, fold_code, stable_guid, unaccent
from airtime.operators.ranking import number_rows
from airtime.sources.tables import prune_days

# The website that shows Vietnamese text; any other site shows English.
VIETNAMESE_SITE = 1
# Website programme numbers start after this base.
EPGID_BASE = 70000


def web_channels(services: DataFrame, source: str | None) -> DataFrame:
    """Channels having a web-enabled service from ``source`` (any non-NULL source when None)."""
    src = F.col("source").isNotNull() if source is None else fold_code(F.col("source")) == fold_code(F.lit(source))
    return (services.filter(F.coalesce((F.col("webenabled") == "Y") & src, F.lit(False)))
            .select(F.col("channelid").alias("channel_id")).distinct())


def select_web_programs(export: DataFrame, services: DataFrame, source: str | None, as_of: dt.date) -> DataFrame:
    """Distinct programme ids airing on web channels from yesterday on, numbered from 70001."""
    since = F.lit(as_of - dt.timedelta(days=1)).cast("date")
    recent = prune_days(export, "broadcast_day", first=as_of - dt.timedelta(days=1))
    rows = (recent.filter((F.col("changetypeex") == "C") & (feed_date(F.col("broadcast_date")) >= since))
            .join(web_channels(services, source), "channel_id", "left_semi"))
    ids = rows.select("program_id").distinct()
    return number_rows(ids, [F.col("program_id")], "_rank").select(
        "program_id", (F.col("_rank") + EPGID_BASE).cast("long").alias("epgid"))


def enabled_sites(mapping: DataFrame) -> Column:
    """The sites with an enabled channel, as one array value."""
    return mapping.filter(F.col("web_enabled") == "Y").agg(F.collect_set(F.col("siteid").cast("long"))).scalar()


def _by_language(site: Column, vi: str, en: str) -> Column:
    return F.when(site == VIETNAMESE_SITE, F.col(vi)).otherwise(F.col(en))


def build_web_programs(selected: DataFrame, program: DataFrame, genres: DataFrame, sites: Column) -> DataFrame:
    """One row per (site, selected programme found in the catalogue), in the site's language."""
    labels = genres.groupBy(fold_code(F.col("genreid")).alias("_genre_key")).agg(
        F.min("label_vi").alias("_label_vi"), F.min("label_en").alias("_label_en"))
    rows = (selected.join(program, selected["program_id"] == program["programid"])
            .withColumn("_genre_key", fold_code(F.col("genreid")))
            .join(labels, "_genre_key", "left")
            .withColumn("_sites", sites).withColumn("siteid", F.explode("_sites")))
    site = F.col("siteid")
    slug = unaccent(F.regexp_replace(F.col("title_en"), EDGE_WHITESPACE, ""))
    return rows.select(
        "siteid",
        F.col("programid").cast("long").alias("program_code"),
        F.col("epgid").cast("long").alias("epgid"),
        _by_language(site, "title_vi", "title_en").alias("name"),
        _by_language(site, "summary_vi", "summary_en").alias("description"),
        F.col("imageurl").alias("images"),
        F.lit(None).cast("string").alias("trailers"),
        _by_language(site, "_label_vi", "_label_en").alias("genres"),
        F.lit(None).cast("string").alias("episode"),
        F.lit(None).cast("string").alias("isfeatured"),
        stable_guid(site, F.col("programid")).alias("guid"),
        F.col("date_created").alias("createdon"),
        F.coalesce(F.col("date_updated"), F.col("date_created")).alias("updatedon"),
        F.lit(0).cast("long").alias("isdeleted"),
        slug.alias("slug"),
        _by_language(site, "shortsummary_vi", "shortsummary_en").alias("shortdescription"),
        _by_language(site, "subtitle_vi", "subtitle_en").alias("subtitle"),
        "director", "cast",
        F.when(F.col("ott_enabled") == "Y", 1).otherwise(0).cast("long").alias("isottenabled"),
        F.col("prcode").alias("parentalrating"),
        # The website table stores the site id in its rebroadcast column, as its readers expect.
        site.cast("long").alias("isrebroadcast"))


def select_web_airings(export: DataFrame, services: DataFrame, source: str | None, as_of: dt.date,
                       days: int) -> DataFrame:
    """Publishable airings on web channels with broadcast date in [as_of - 1, as_of + days)."""
    window = prune_days(export, "broadcast_day", as_of - dt.timedelta(days=1), as_of + dt.timedelta(days=days - 1))
    return (window.filter((F.col("changetypeex") == "C") & in_export_window(F.col("broadcast_date"), as_of, days))
            .join(web_channels(services, source), "channel_id", "left_semi"))


def map_web_channels(mapping: DataFrame, documents: DataFrame) -> DataFrame:
    """(site, channel) -> website page and service type; one row per matching page."""
    enabled = mapping.filter(F.col("web_enabled") == "Y")
    pages = documents.select(F.col("id").alias("page_id"), F.col("epgid").alias("channel_code"), "siteid")
    return enabled.join(pages, ["siteid", "channel_code"]).select("siteid", "channelid", "page_id", "servicetype")


def build_web_schedule(airings: DataFrame, pages: DataFrame, web_programs: DataFrame,
                       broadcast: DataFrame) -> DataFrame:
    """One row per airing and page whose programme has a web programme on that site."""
    per_page = airings.join(pages.withColumnRenamed("channelid", "channel_id"), "channel_id")
    programs = web_programs.select("siteid", F.col("program_code").alias("program_id"), "epgid")
    linked = per_page.join(programs, ["siteid", "program_id"])
    audit = broadcast.select(F.col("id").alias("broadcast_id"), "datecreated", "dateupdated")
    rows = linked.join(audit, "broadcast_id", "left")
    return rows.select(
        F.col("siteid").cast("long").alias("siteid"),
        F.col("page_id").cast("long").alias("channelid"),
        F.concat(F.col("servicetype"), F.lit("_"), F.col("broadcast_id")).alias("epgbroadcastid"),
        truncated(local_timestamp(F.col("start_date"), F.col("start_time")), "MINUTE").alias("showingtime"),
        F.col("epgid").cast("long").alias("programid"),
        F.col("epgid").cast("long").alias("epgid"),
        F.col("program_id").cast("long").alias("epgprogramid"),
        F.col("datecreated").alias("createdon"),
        F.coalesce(F.col("dateupdated"), F.col("datecreated")).alias("updatedon"),
        F.lit(0).cast("long").alias("isdeleted"),
        stable_guid(F.col("siteid"), F.col("page_id"), F.col("broadcast_id")).alias("guid"))


def rewrite_web_images(web_programs: DataFrame, host: str) -> DataFrame:
    """Relative image paths point at the publishing host; empty and absolute ones stay."""
    images = F.col("images")
    keep = images.isNull() | (images == "")
    return web_programs.withColumn("images", F.when(keep, images).otherwise(absolute_url(images, host)))
