"""Feed jobs and reports over a table folder.

Each function takes a Spark session and the folder holding the tables, plus
optional ``GuideParams``, and returns a DataFrame. Functions whose job writes
tables (the imports) write into a fresh run folder under the session's
checkpoint directory and return what the job reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.config import DEFAULT_PARAMS, GuideParams
from airtime.operators import clean, intake, merge
from airtime.plans import importing
from airtime.session import run_folder
from airtime.sources.store import changed
from airtime.sources.tables import FEED_COLUMNS, TableSet


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def select_premium_feed(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return intake.select_premium_feed(_tables(spark, tables_dir).epg_record, params.as_of, params.horizon_days)


def select_national_feed(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return intake.select_national_feed(_tables(spark, tables_dir).epg_record, params.as_of, params.horizon_days)


def select_third_party_feed(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return intake.select_third_party_feed(_tables(spark, tables_dir).epg_record, params.as_of,
                                          params.horizon_days)


def validate_feed(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    """Write pending rows parted into accepted and rejected ones, and return the verdict on each."""
    checked = changed(spark, _tables(spark, tables_dir), run_folder(spark, "validate"), importing.check_feed).feed_checked
    return checked.select("broadcast_id", "feed", "reasons", "is_valid")


def take_batch(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS, n: int = 200) -> DataFrame:
    return intake.take_batch(_tables(spark, tables_dir).epg_record, params.as_of, n, params.horizon_days)


def import_counts(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return intake.import_counts(_tables(spark, tables_dir).epg_record, params.as_of, params.horizon_days)


def feed_quarantine_summary(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return intake.feed_quarantine_summary(_tables(spark, tables_dir).epg_record)


def pending_backlog(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return intake.pending_backlog(_tables(spark, tables_dir).epg_record, params.as_of, params.horizon_days)


def resolve_channels(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return clean.resolve_channels(t.epg_record, t.channel_service).select(
        "broadcast_id", "channel_name", "channel_id")


def repair_genres(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    records = t.epg_record.withColumn("genre_id_in", F.col("genre_id"))
    return clean.repair_genres(records, t.genre).select("broadcast_id", "genre_id_in", "genre_id")


def assign_program_codes(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    repaired = clean.repair_genres(t.epg_record, t.genre)
    return clean.assign_program_codes(repaired).select("broadcast_id", "program_code")


def flag_spillover(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    resolved = clean.resolve_channels(t.epg_record, t.channel_service)
    return clean.flag_spillover(resolved, t.channel_service).select("broadcast_id", "channel_id", "change_type")


def classify_channels(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return clean.classify_channels(_tables(spark, tables_dir).channel_service)


def derive_times(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return clean.derive_times(_tables(spark, tables_dir).epg_record, params.offset_seconds).select(
        "broadcast_id", "stb_start_time", "stb_end_time", "unix_start_time", "unix_end_time", "duration")


def channel_guide_next_days(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return importing.channel_guide(_tables(spark, tables_dir), params)


def _batch(spark, tables_dir, params):
    """All feeds' rows as one batch, in which the latest airing of a code wins, whichever feed it is from.

    It is written once, as the merges read it several times.
    """
    t = _tables(spark, tables_dir)
    rows = importing.cleaned_batch(t, params).drop("feed_rank")
    path = run_folder(spark, "batch")
    rows.write.parquet(path)
    return t, spark.read.schema(rows.schema).parquet(path)


def _written(spark: SparkSession, tables: TableSet, rows: DataFrame, name: str) -> DataFrame:
    """Write the new table and return it with the columns it had."""
    return changed(spark, tables, run_folder(spark, name), lambda run: run.write(name, rows)).read(name).select(*rows.columns)


def _linked(t: TableSet, batch: DataFrame, params: GuideParams) -> DataFrame:
    return merge.link_program_ids(batch, merge.upsert_programs(t.program, batch, params.now))


def upsert_broadcasts(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t, batch = _batch(spark, tables_dir, params)
    return _written(spark, t, merge.upsert_broadcasts(t.broadcast, batch), "broadcast")


def upsert_programs(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t, batch = _batch(spark, tables_dir, params)
    return _written(spark, t, merge.upsert_programs(t.program, batch, params.now), "program")


def link_program_ids(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t, batch = _batch(spark, tables_dir, params)
    return _linked(t, batch, params)


def build_export_rows(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t, batch = _batch(spark, tables_dir, params)
    return merge.build_export_rows(batch, _linked(t, batch, params), params.now)


def replace_export_rows(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t, batch = _batch(spark, tables_dir, params)
    new = merge.build_export_rows(batch, _linked(t, batch, params), params.now)
    return _written(spark, t, merge.replace_export_rows(t.epg_export_data, new), "epg_export_data")


def suppress_short_airings(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    """The batch's airings with their length and whether exports show them; no programme ids are needed for that."""
    _, batch = _batch(spark, tables_dir, params)
    rows = batch.select("broadcast_id", "duration", "is_premium", F.col("change_type").alias("changetypeex"))
    return merge.suppress_short_airings(rows, params.short_threshold)


def mark_processed(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t, batch = _batch(spark, tables_dir, params)
    mark = lambda run: run.rewrite_days("epg_record", batch.select("broadcast_id"), lambda old: merge.mark_processed(old, batch))
    return changed(spark, t, run_folder(spark, "epg_record"), mark).epg_record.select(*FEED_COLUMNS)


def _run_import(spark, tables_dir, params, feeds, label) -> DataFrame:
    return importing.run_import(spark, _tables(spark, tables_dir), run_folder(spark, label), params, feeds).import_summary


def import_premium_feed(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _run_import(spark, tables_dir, params, (intake.PREMIUM,), "import-premium").drop("feed")


def import_national_feed(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _run_import(spark, tables_dir, params, (intake.NATIONAL,), "import-national").drop("feed")


def import_third_party_feed(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _run_import(spark, tables_dir, params, (intake.THIRD_PARTY,), "import-third-party").drop("feed")


def import_all_feeds(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _run_import(spark, tables_dir, params, intake.FEEDS, "import-all")
