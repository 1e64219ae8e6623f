"""Channel onboarding, retention and report jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.config import DEFAULT_PARAMS, GuideParams
from airtime.operators import channels, reports, retention
from airtime.operators.showings import repeat_showings
from airtime.session import run_folder
from airtime.sources.store import Run, changed
from airtime.sources.tables import DAY_PARTITIONS, TableSet


def _tables(spark, tables_dir) -> TableSet:
    return TableSet(spark, tables_dir)


def _expired(spark: SparkSession, tables_dir: str, params: GuideParams, name: str, expire_rows) -> DataFrame:
    """Write the table without its expired rows, and return it with the columns it had."""
    tables = _tables(spark, tables_dir)
    rows = expire_rows(tables.read(name), params.as_of)
    return changed(spark, tables, run_folder(spark, f"expire-{name}"), lambda run: run.write(name, rows)).read(name).select(*rows.columns)


def onboard_channel_requests(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return channels.onboard_channel_requests(t.channel_request, t.channel_service).select(
        "request_id", "channel_name", "accepted", "reason", "channelid", "serviceid", "source", "satenabled",
        "sendingupdated", "logourl", "group_sendingott")


def expand_channel_languages(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return channels.expand_channel_languages(channels.onboard_channel_requests(t.channel_request, t.channel_service))


def allocate_zap_numbers(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    decisions = channels.onboard_channel_requests(t.channel_request, t.channel_service)
    return channels.allocate_zap_numbers(decisions, t.channel_zap)


def onboard(run: Run) -> None:
    """Add channel, language, service and zap rows for accepted requests; ``onboarding_report`` tells each one's fate."""
    tables = run.tables
    decisions = run.work(channels.onboard_channel_requests(tables.channel_request, tables.channel_service), "decisions")
    run.append("channel", channels.new_channel_rows(decisions))
    run.append("channel_lng", channels.expand_channel_languages(decisions))
    run.append("channel_service", channels.new_service_rows(decisions))
    run.append("channel_zap", channels.allocate_zap_numbers(decisions, tables.channel_zap))
    run.write("onboarding_report", decisions.select("request_id", "accepted", "reason", "channelid", "serviceid"))


def onboard_channels(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return changed(spark, _tables(spark, tables_dir), run_folder(spark, "onboard"), onboard).onboarding_report


def expire_records(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _expired(spark, tables_dir, params, "epg_record", retention.expire_records)


def expire_export(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _expired(spark, tables_dir, params, "epg_export_data", retention.expire_export)


def expire_history(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _expired(spark, tables_dir, params, "broadcast_history", retention.expire_history)


def expire_logs(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    """Rewrite the process log without rows that are thirty days old or older, and return it."""
    return _expired(spark, tables_dir, params, "debug_log", retention.expire_logs)


def expire(run: Run, params: GuideParams) -> None:
    """Rewrite feed, export and history tables without expired rows; ``retention_counts`` tells how many went.

    Of dated tables only the days that hold expired rows are written. Both counts are taken from the tables as they
    stand before and after, so they hold even if parts of the write were repeated.
    """
    counts = []
    for name, expired in [("epg_record", retention.record_expired), ("epg_export_data", retention.export_expired),
                          ("broadcast_history", retention.history_expired)]:
        table, gone = run.tables.read(name), expired(params.as_of)
        if name in DAY_PARTITIONS:
            run.rewrite_days(name, gone, lambda old, gone=gone: old.where(~gone))
        else:
            run.write(name, table.where(~gone))
        before, after = table.count(), run.tables.read(name).count()
        counts.append((name, before, before - after, after))
    run.write("retention_counts", run.spark.createDataFrame(
        counts, "table_name string, rows_before long, rows_dropped long, rows_after long"))


def expire_old_data(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return changed(spark, _tables(spark, tables_dir), run_folder(spark, "retention"),
                   lambda run: expire(run, params)).retention_counts


def unresolved_channel_names(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.unresolved_channel_names(t.epg_record, t.channel_service)


def resent_feed_versions(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return reports.resent_feed_versions(_tables(spark, tables_dir).epg_record)


def premium_gap_report(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.premium_gap_report(t.epg_export_data, t.channel_service)


def schedule_overlaps(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return reports.schedule_overlaps(_tables(spark, tables_dir).epg_export_data)


def channel_day_coverage(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return reports.channel_day_coverage(_tables(spark, tables_dir).epg_export_data)


def link_repeat_showings(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return repeat_showings(_tables(spark, tables_dir).epg_export_data)


def programme_airing_stats(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return reports.programme_airing_stats(_tables(spark, tables_dir).epg_export_data)



def duplicate_programme_codes(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return reports.duplicate_programme_codes(_tables(spark, tables_dir).program)


def unknown_genre_ids(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.unknown_genre_ids(t.epg_record, t.genre)
