"""Merges of a cleaned batch into the airing, programme, export and feed tables.

Parquet tables have no row-level UPDATE or DELETE, so every merge returns the
whole new table: untouched rows pass through an anti join, touched rows are
rebuilt, and the job writes the result to a new location.

When one batch carries several feeds (``feed_rank`` 0, 1, 2 in import order),
the merges give the result of importing the feeds one after another: for a
programme code the last feed's row sets the descriptions, the first feed's row
inserts it, and new ids are numbered feed by feed in code order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.feedtime import local_timestamp
from airtime.functions.text import fold_code
from airtime.operators.ranking import number_rows
from airtime.sources.tables import BROADCAST_COLUMNS, EXPORT_COLUMNS, FEED_COLUMNS, PROGRAM_COLUMNS

# Programme fields overwritten from the batch: catalogue column -> batch column.
PROGRAM_FIELDS = {
    "genreid": "genre_id", "title_en": "title_en", "title_vi": "title_vi",
    "subtitle_en": "subtitle_en", "subtitle_vi": "subtitle_vi",
    "shortsummary_en": "short_summary_en", "shortsummary_vi": "short_summary_vi",
    "summary_en": "summary_en", "summary_vi": "summary_vi", "imageurl": "image_url",
    "director": "director", "cast": "cast", "prcode": "parental_rating",
    "ott_enabled": "ott_enabled", "duration": "duration",
}

# Threshold at or under which non-premium airings are hidden from exports.
NON_PREMIUM_MAX_HIDDEN = 60


def _with_feed_rank(batch: DataFrame) -> DataFrame:
    if "feed_rank" in batch.columns:
        return batch
    return batch.withColumn("feed_rank", F.lit(0))


def upsert_broadcasts(broadcast: DataFrame, batch: DataFrame, link: DataFrame | None = None) -> DataFrame:
    """New airings are inserted, known ones overwritten; ``usercreated`` is insert-only, and an unknown channel is 0.

    ``link`` (id, programid) supplies programme ids; without it batch rows get 0.
    """
    rows = batch.select(
        F.col("broadcast_id").alias("id"),
        F.col("is_rebroadcast").alias("isrebroadcast"),
        F.coalesce("channel_id", F.lit(0)).alias("channelid"),
        F.col("broadcast_date").alias("broadcastdate"),
        F.col("start_date").alias("startdate"),
        F.col("start_time").alias("starttime"),
        F.col("end_date").alias("enddate"),
        F.col("end_time").alias("endtime"),
        F.col("image_url").alias("imageurl"),
        F.col("date_created").alias("datecreated"),
        F.col("date_updated").alias("dateupdated"),
        F.col("from_source"),
        F.col("change_type"))
    if link is not None:
        rows = rows.join(link, "id", "left").withColumn("programid", F.coalesce("programid", F.lit(0)).cast("long"))
    else:
        rows = rows.withColumn("programid", F.lit(0).cast("long"))
    # Only the batch's ids are looked up in the (large) airing table: a semi join the
    # small batch side can serve, so the airing table is never shuffled.
    batch_ids = batch.select(F.col("broadcast_id").alias("id"))
    existing = (broadcast.select("id", F.col("usercreated").alias("_old_user"))
                .join(batch_ids, "id", "left_semi")
                .withColumn("_exists", F.lit(True)))
    merged = (rows.join(existing, "id", "left")
              .withColumn("usercreated", F.when(F.col("_exists"), F.col("_old_user")).otherwise(F.col("from_source")))
              .select(*BROADCAST_COLUMNS))
    untouched = broadcast.join(batch_ids, "id", "left_anti")
    return untouched.select(*BROADCAST_COLUMNS).unionByName(merged)


def program_winners(batch: DataFrame) -> DataFrame:
    """Per folded code: the row the catalogue takes its fields from and the row that inserts it."""
    source = _with_feed_rank(batch).filter(F.col("program_code").isNotNull())
    if "duration" not in source.columns:
        raise ValueError("batch needs derived times (duration) before programme upserts")
    fields = [F.col(v).alias(k) for k, v in PROGRAM_FIELDS.items()]
    record = F.struct(*fields, F.col("program_code"), F.col("from_source"), F.col("date_created"))
    latest = F.struct(local_timestamp(F.col("start_date"), F.col("start_time")), F.col("broadcast_id"))
    per_feed = (source.withColumn("_code_key", fold_code(F.col("program_code")))
                .groupBy("_code_key", "feed_rank")
                .agg(F.max_by(record, latest).alias("_row")))
    return per_feed.groupBy("_code_key").agg(
        F.max_by("_row", "feed_rank").alias("_last"),
        F.min_by("_row", "feed_rank").alias("_first"),
        F.min("feed_rank").alias("_first_feed"))


def upsert_programs(program: DataFrame, batch: DataFrame, now: dt.datetime) -> DataFrame:
    """Overwrite descriptions of known codes and insert unseen ones with new ids."""
    winners = program_winners(batch)
    now_lit = F.lit(now).cast("timestamp_ntz")
    catalogue = program.withColumn("_code_key", fold_code(F.col("program_code")))
    updated = catalogue.join(winners.select("_code_key", "_last"), "_code_key", "left")
    hit = F.col("_last").isNotNull()
    updated = updated.select(
        "programid", "program_code",
        *[F.when(hit, F.col(f"_last.{k}")).otherwise(F.col(k)).alias(k) for k in PROGRAM_FIELDS],
        "user_created", "date_created",
        F.when(hit, now_lit).otherwise(F.col("date_updated")).alias("date_updated"),
    ).select(*PROGRAM_COLUMNS)

    # Codes already in the catalogue; de-duplicated with a map-side combine (the catalogue
    # holds one row per programme, far fewer than the feed's airings).
    known_keys = catalogue.select("_code_key").distinct()
    fresh = winners.join(known_keys, "_code_key", "left_anti")
    max_id = program.agg(F.coalesce(F.max("programid"), F.lit(0)).cast("long")).scalar()
    numbered = number_rows(fresh.withColumn("_code", F.col("_first.program_code")),
                           [F.col("_first_feed"), F.col("_code")], "_rank")
    inserted = numbered.select(
        (max_id + F.col("_rank")).alias("programid"),
        F.col("_first.program_code").alias("program_code"),
        *[F.col(f"_last.{k}").alias(k) for k in PROGRAM_FIELDS],
        F.col("_first.from_source").alias("user_created"),
        F.col("_first.date_created").alias("date_created"),
        now_lit.alias("date_updated"),
    ).select(*PROGRAM_COLUMNS)
    return updated.unionByName(inserted)


def link_program_ids(batch: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Batch id -> smallest programme id whose code matches (case, trailing spaces ignored); 0 if none."""
    keyed = batch.select(F.col("broadcast_id").alias("id"), fold_code(F.col("program_code")).alias("_code_key"))
    # Only catalogue rows whose code occurs in the batch are aggregated.
    ids = (catalogue.withColumn("_code_key", fold_code(F.col("program_code")))
           .join(keyed.select("_code_key"), "_code_key", "left_semi")
           .groupBy("_code_key").agg(F.min("programid").alias("_pid")))
    return keyed.join(ids, "_code_key", "left").select(
        "id", F.coalesce(F.col("_pid"), F.lit(0)).cast("long").alias("programid"))


def build_export_rows(batch: DataFrame, link: DataFrame, now: dt.datetime) -> DataFrame:
    """The denormalised export row of each batch airing, delivery flags reset."""
    joined = batch.join(link.withColumnRenamed("id", "broadcast_id"), "broadcast_id", "left")
    return (joined
            .withColumn("program_id", F.coalesce(F.col("programid"), F.lit(0)).cast("long"))
            .withColumn("converted", F.lit("0"))
            .withColumn("dateconverted", F.lit(None).cast("timestamp_ntz"))
            .withColumn("changetypeex", F.col("change_type"))
            .withColumn("generate_json_status", F.lit("0"))
            .withColumn("dateinserted", F.lit(now).cast("timestamp_ntz"))
            .select(*EXPORT_COLUMNS))


def replace_export_rows(export: DataFrame, rows: DataFrame) -> DataFrame:
    """Delete the export rows of batch airings and insert their new rows."""
    kept = export.join(rows.select("broadcast_id"), "broadcast_id", "left_anti")
    return kept.select(*EXPORT_COLUMNS).unionByName(rows.select(*EXPORT_COLUMNS))


def short_airing_flag(is_premium: F.Column, duration: F.Column, threshold: int) -> F.Column:
    """True when an airing is too short to publish."""
    return F.coalesce(F.when(is_premium, duration < threshold).otherwise(duration <= NON_PREMIUM_MAX_HIDDEN),
                      F.lit(False))


def suppress_short_airings(rows: DataFrame, threshold: int) -> DataFrame:
    """Set ``changetypeex`` to 'D' on too-short airings; ``change_type`` is untouched.

    ``rows`` needs ``is_premium`` and ``duration``.
    """
    return rows.withColumn(
        "changetypeex",
        F.when(short_airing_flag(F.col("is_premium"), F.col("duration"), threshold), F.lit("D"))
        .otherwise(F.col("changetypeex")))


def mark_processed(records: DataFrame, batch: DataFrame) -> DataFrame:
    """Feed rows of batch ids become processed and take the resolved channel and genre."""
    marks = batch.select("broadcast_id", F.col("channel_id").alias("_new_channel"),
                         F.col("genre_id").alias("_new_genre"), F.lit(True).alias("_hit"))
    joined = records.join(marks, "broadcast_id", "left")
    hit = F.col("_hit").eqNullSafe(True)
    return (joined
            .withColumn("status", F.when(hit, F.lit("1")).otherwise(F.col("status")))
            .withColumn("channel_id", F.when(hit, F.col("_new_channel")).otherwise(F.col("channel_id")))
            .withColumn("genre_id", F.when(hit, F.col("_new_genre")).otherwise(F.col("genre_id")))
            .select(*FEED_COLUMNS))
