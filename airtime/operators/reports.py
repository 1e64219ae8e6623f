"""Operational reports over the feed and export tables.

All reports are grouped aggregates or timeline scans; none collects a group
into one task. Timeline reports reuse the two-level scan of
``airtime.operators.timeline`` so a busy channel is split by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.feedtime import feed_date
from airtime.functions.text import fold_code, fold_name
from airtime.operators.clean import classify_channels
from airtime.operators.timeline import covered_seconds, is_kept, overlapping_pairs, timeline_gaps
from airtime.sources.tables import FEED_COLUMNS

SECONDS_PER_DAY = 86400


def unresolved_channel_names(records: DataFrame, services: DataFrame) -> DataFrame:
    """Feed names with no channel id that match no service name, with their volume."""
    names = services.select(fold_name(F.col("servicename")).alias("_name_key")).distinct()
    missing = records.filter(F.col("channel_id").isNull() | (F.col("channel_id") == 0)) \
        .withColumn("_name_key", fold_name(F.col("channel_name")))
    unmatched = missing.join(names, "_name_key", "left_anti")
    return unmatched.groupBy(F.col("_name_key").alias("name_key")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("channel_name").alias("n_spellings"),
        F.min("date_created").alias("first_seen"),
        F.max("date_created").alias("last_seen"))


def resent_feed_versions(records: DataFrame) -> DataFrame:
    """Feed ids received more than once: copies, distinct versions and title changes.

    Ids seen more than once are found first by counting on the id alone (combined
    map-side), so only their rows take part in the grouping over all columns.
    """
    repeated = (records.groupBy("broadcast_id").agg(F.count(F.lit(1)).alias("n_rows"))
                .filter(F.col("n_rows") > 1))
    candidates = records.select(*FEED_COLUMNS).join(repeated.select("broadcast_id"), "broadcast_id", "left_semi")
    versions = candidates.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = versions.groupBy("broadcast_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.max("date_created").alias("latest_created"),
        (F.count_distinct("title_vi") > 1).alias("title_vi_changed"))
    return repeated.join(per_id, "broadcast_id").select(
        "broadcast_id", F.col("n_rows").cast("long"), "n_versions", "latest_created", "title_vi_changed")


def premium_gap_report(export: DataFrame, services: DataFrame) -> DataFrame:
    """Gaps in premium channel timelines per channel and broadcast day, before hole filling."""
    premium = classify_channels(services).filter(F.col("is_premium")).select(
        F.col("channelid").alias("channel_id"))
    rows = export.join(premium, "channel_id", "left_semi").select(
        "channel_id", "broadcast_id", "broadcast_date", "stb_start_time", "stb_end_time", "changetypeex")
    gaps = timeline_gaps(rows, "channel_id")
    return gaps.groupBy("channel_id", feed_date(F.col("broadcast_date")).alias("broadcast_date")).agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.sum("gap_seconds").cast("long").alias("gap_seconds"),
        F.max("gap_seconds").cast("long").alias("longest_gap_seconds"))


def schedule_overlaps(export: DataFrame) -> DataFrame:
    """Pairs of kept airings on one channel whose times overlap."""
    kept = export.filter(is_kept(F.col("changetypeex"))).select(
        "channel_id", "broadcast_id", "stb_start_time", "stb_end_time")
    return overlapping_pairs(kept, "channel_id")


def channel_day_coverage(export: DataFrame) -> DataFrame:
    """Share of each broadcast day covered by a channel's airings, overlaps counted once."""
    kept = export.filter(is_kept(F.col("changetypeex"))).select(
        "channel_id", feed_date(F.col("broadcast_date")).alias("broadcast_date"),
        "broadcast_id", "stb_start_time", "stb_end_time")
    covered = covered_seconds(kept, ["channel_id", "broadcast_date"])
    return covered.select("channel_id", "broadcast_date", "n_airings", "covered_seconds",
                          (F.col("covered_seconds") / F.lit(float(SECONDS_PER_DAY))).alias("coverage"))


def programme_airing_stats(export: DataFrame) -> DataFrame:
    """How often, where and for how long each programme airs."""
    kept = export.filter(is_kept(F.col("changetypeex")))
    return kept.groupBy("program_id").agg(
        F.count(F.lit(1)).alias("n_airings"),
        F.count_distinct("channel_id").alias("n_channels"),
        F.min("stb_start_time").alias("first_start"),
        F.max("stb_start_time").alias("last_start"),
        F.sum("duration").cast("long").alias("total_seconds"))



def duplicate_programme_codes(program: DataFrame) -> DataFrame:
    """Catalogue codes that differ only in case or trailing spaces but carry several programme ids.

    Links resolve such a code to its smallest id; the report lists each folded code
    with its ids and spellings so the catalogue can be merged.
    """
    keyed = program.withColumn("code_key", fold_code(F.col("program_code")))
    return (keyed.groupBy("code_key")
            .agg(F.count(F.lit(1)).alias("n_ids"),
                 F.array_sort(F.collect_set("programid")).alias("programids"),
                 F.array_sort(F.collect_set("program_code")).alias("spellings"))
            .filter(F.col("n_ids") > 1))


def unknown_genre_ids(records: DataFrame, genres: DataFrame) -> DataFrame:
    """Feed genre ids unknown to the genre table (case and trailing spaces ignored), with their volume."""
    known = genres.select(fold_code(F.col("genreid")).alias("genre_key")).distinct()
    keyed = records.withColumn("genre_key", fold_code(F.col("genre_id")))
    return (keyed.join(known, "genre_key", "left_anti")
            .groupBy("genre_key")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("status") == "0").alias("n_pending"),
                 F.count_distinct("genre_id").alias("n_spellings"),
                 F.min("broadcast_id").alias("example_id")))
