"""Feed import: select, validate, clean and merge one or more feeds.

``import_feeds`` is one step of a run on a store (see ``airtime.sources.store``).
The cleaned batch and other small intermediates are written once, so each merge
reads them instead of computing them again. All tables change together when the
run commits: after a stop in between the feed rows are still pending, and the
next import takes them again with the same result.

Running several feeds in one step gives the same tables as running their
imports one after another in the fixed order premium, national, third-party.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.config import GuideParams
from airtime.functions.feedtime import local_timestamp
from airtime.operators import intake, merge
from airtime.operators.clean import clean_batch, derive_times
from airtime.sources.store import Run, changed
from airtime.sources.tables import TableSet

SUMMARY_SCHEMA = ("broadcast_id string, channel_id long, program_code string, program_id long, "
                  "change_type string, changetypeex string, unix_start_time long, duration long, feed string")


def run_counts(tables: TableSet, params: GuideParams, feeds, batch: DataFrame) -> DataFrame:
    """Rows taken per feed in this run, zero for an empty feed."""
    return (intake.feed_labels(tables.spark)
            .filter(F.col("feed").isin(list(feeds)))
            .join(batch.groupBy("feed").agg(F.count(F.lit(1)).alias("n_rows")), "feed", "left")
            .select("feed", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.lit(params.as_of).alias("as_of"), F.lit(params.now).cast("timestamp_ntz").alias("run_at")))


def cleaned_batch(tables: TableSet, params: GuideParams, feeds=intake.FEEDS,
                  validated: DataFrame | None = None) -> DataFrame:
    """Accepted rows of the chosen feeds, cleaned, with derived times and ``feed_rank``."""
    selected = intake.accepted_selection(tables.epg_record, params.as_of, feeds, params.horizon_days, validated)
    rank = F.when(F.col("feed") == intake.PREMIUM, 0).when(F.col("feed") == intake.NATIONAL, 1).otherwise(2)
    cleaned = clean_batch(selected, tables.channel_service, tables.genre)
    return derive_times(cleaned, params.offset_seconds).withColumn("feed_rank", rank)


def new_export_rows(batch: DataFrame, link: DataFrame, params: GuideParams) -> DataFrame:
    """The batch's export rows, too short airings hidden."""
    rows = merge.build_export_rows(batch, link, params.now)
    flagged = rows.join(batch.select("broadcast_id", "is_premium"), "broadcast_id", "left")
    return merge.suppress_short_airings(flagged, params.short_threshold)


def check_feed(run: Run) -> None:
    """Validate pending rows in one write that parts accepted rows (``is_valid``) from rejected ones and their reasons.

    There are just two parts, so each task writes its own rows of both and no rows are shuffled for it.
    """
    run.write("feed_checked", intake.validate_rows(run.tables.epg_record), by=("is_valid",), clustered=True)


def import_feeds(run: Run, params: GuideParams, feeds=intake.FEEDS) -> None:
    """Import the chosen feeds; ``import_summary`` tells what was imported, ``import_counts`` how much of each feed.

    Only the days of the feed, airing and export tables that the batch touches are written. An empty batch changes none.
    """
    check_feed(run)
    tables = run.tables
    batch = run.work(cleaned_batch(tables, params, feeds, tables.feed_checked), "batch")
    run.write("import_counts", run_counts(tables, params, feeds, batch))
    if batch.isEmpty():
        run.write("import_summary", run.spark.createDataFrame([], SUMMARY_SCHEMA))
        return
    ids = batch.select("broadcast_id")
    run.write("program", merge.upsert_programs(tables.program, batch, params.now))
    link = run.work(merge.link_program_ids(batch, run.tables.program), "link")
    exported = run.work(new_export_rows(batch, link, params).drop("is_premium"), "export_rows")
    run.rewrite_days("broadcast", ids.toDF("id"), lambda old: merge.upsert_broadcasts(old, batch, link),
                     batch.select(F.col("start_date").alias("startdate")))
    run.rewrite_days("epg_export_data", ids, lambda old: merge.replace_export_rows(old, exported), exported)
    summary = (exported.join(batch.select("broadcast_id", "program_code", "feed"), "broadcast_id")
               .select("broadcast_id", F.coalesce(F.col("channel_id"), F.lit(0)).cast("long").alias("channel_id"),
                       "program_code", "program_id", "change_type", "changetypeex", "unix_start_time", "duration", "feed"))
    run.write("import_summary", summary)
    run.rewrite_days("epg_record", ids, lambda old: merge.mark_processed(old, batch))


def run_import(spark: SparkSession, tables: TableSet, out_root: str, params: GuideParams,
               feeds=intake.FEEDS) -> TableSet:
    """Import into a store of its own and return the new tables."""
    return changed(spark, tables, out_root, lambda run: import_feeds(run, params, feeds))


def channel_guide(tables: TableSet, params: GuideParams) -> DataFrame:
    """What each channel shows over the import horizon, straight from the pending feed.

    Nothing is written: the batch is cleaned in memory and airings that the
    import would publish (kept after spill-over and short-airing rules) are listed.
    """
    batch = cleaned_batch(tables, params)
    hidden = merge.short_airing_flag(F.col("is_premium"), F.col("duration"), params.short_threshold)
    kept = batch.filter((F.col("change_type") == "C") & ~hidden)
    return kept.select(
        "broadcast_id", "channel_id",
        local_timestamp(F.col("start_date"), F.col("start_time")).alias("start_local"),
        local_timestamp(F.col("end_date"), F.col("end_time")).alias("end_local"),
        "title_en", "title_vi", "program_code")
