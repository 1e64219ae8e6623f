"""Cleaning steps applied to a feed batch before it is merged.

Order matters: the repaired genre goes into a generated programme code, and the
resolved channel decides whether the spill-over rule applies. Each step is a
DataFrame-to-DataFrame function over any frame with the feed's columns; the
dimension sides (services, genres) are reduced to one row per key first, so
the joins never multiply feed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.feedtime import feed_date, local_epoch, local_timestamp, shift_seconds
from airtime.functions.text import fold_code, fold_name, unaccent

# Genre id given to airings whose genre is not in the genre table.
UNCLASSIFIED_GENRE = "0x0_0x0_0"
PREMIUM_SOURCE = "hdvn"


def channel_by_name(services: DataFrame) -> DataFrame:
    """Folded service name -> smallest channel id carrying that name."""
    return (services.select(fold_name(F.col("servicename")).alias("_name_key"), "channelid")
            .groupBy("_name_key").agg(F.min("channelid").alias("_resolved_channel")))


def resolve_channels(batch: DataFrame, services: DataFrame) -> DataFrame:
    """Fill a NULL or 0 ``channel_id`` from the service whose name matches ``channel_name``."""
    keyed = batch.withColumn("_name_key", fold_name(F.col("channel_name")))
    joined = keyed.join(channel_by_name(services), "_name_key", "left")
    missing = F.col("channel_id").isNull() | (F.col("channel_id") == 0)
    return (joined.withColumn("channel_id",
                              F.when(missing, F.coalesce(F.col("_resolved_channel"), F.col("channel_id")))
                              .otherwise(F.col("channel_id")))
            .drop("_name_key", "_resolved_channel"))


def repair_genres(batch: DataFrame, genres: DataFrame) -> DataFrame:
    """Replace genre ids unknown to the genre table by the unclassified genre."""
    known = genres.select(fold_code(F.col("genreid")).alias("_genre_key")).distinct() \
        .withColumn("_known_genre", F.lit(True))
    joined = batch.withColumn("_genre_key", fold_code(F.col("genre_id"))).join(known, "_genre_key", "left")
    return (joined.withColumn("genre_id", F.when(F.col("_known_genre"), F.col("genre_id"))
                              .otherwise(F.lit(UNCLASSIFIED_GENRE)))
            .drop("_genre_key", "_known_genre"))


def generated_code() -> F.Column:
    return F.concat(unaccent(F.col("title_en")), F.lit("_"), F.col("genre_id"))


def assign_program_codes(batch: DataFrame) -> DataFrame:
    """A NULL or '0' programme code becomes unaccented English title + '_' + genre id."""
    unset = F.col("program_id").isNull() | (F.rtrim(F.col("program_id")) == "0")
    return batch.withColumn("program_code", F.when(unset, generated_code()).otherwise(F.col("program_id")))


def classify_channels(services: DataFrame) -> DataFrame:
    """One row per channel: premium when any of its services comes from the premium source."""
    return services.groupBy("channelid").agg(
        F.bool_or(fold_code(F.col("source")) == PREMIUM_SOURCE).alias("is_premium"))


def with_premium_flag(batch: DataFrame, services: DataFrame, channel_col: str = "channel_id") -> DataFrame:
    """Add ``is_premium``; unknown, NULL or 0 channels are not premium."""
    flags = classify_channels(services).withColumnRenamed("channelid", "_flag_channel")
    joined = batch.join(flags, F.col(channel_col) == F.col("_flag_channel"), "left")
    return joined.withColumn("is_premium", F.coalesce(F.col("is_premium"), F.lit(False))).drop("_flag_channel")


def flag_spillover(batch: DataFrame, services: DataFrame) -> DataFrame:
    """On non-premium channels, a start date unlike the broadcast date marks the airing deleted."""
    flagged = with_premium_flag(batch, services)
    differs = feed_date(F.col("broadcast_date")) != feed_date(F.col("start_date"))
    spill = ~F.col("is_premium") & F.coalesce(differs, F.lit(False))
    return flagged.withColumn("change_type", F.when(spill, F.lit("D")).otherwise(F.col("change_type")))


def derive_times(batch: DataFrame, offset_secs: int) -> DataFrame:
    """Add UTC set-top-box times, epoch seconds and duration from the feed text."""
    start_local = local_timestamp(F.col("start_date"), F.col("start_time"))
    end_local = local_timestamp(F.col("end_date"), F.col("end_time"))
    return (batch
            .withColumn("stb_start_time", shift_seconds(start_local, -offset_secs))
            .withColumn("stb_end_time", shift_seconds(end_local, -offset_secs))
            .withColumn("unix_start_time", local_epoch(F.col("start_date"), F.col("start_time"), offset_secs))
            .withColumn("unix_end_time", local_epoch(F.col("end_date"), F.col("end_time"), offset_secs))
            .withColumn("duration", F.col("unix_end_time") - F.col("unix_start_time")))


def clean_batch(batch: DataFrame, services: DataFrame, genres: DataFrame) -> DataFrame:
    """All cleaning steps in their required order; adds ``program_code`` and ``is_premium``."""
    resolved = resolve_channels(batch, services)
    repaired = repair_genres(resolved, genres)
    coded = assign_program_codes(repaired)
    return flag_spillover(coded, services)
