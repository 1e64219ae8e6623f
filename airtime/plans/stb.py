"""Set-top-box (XML) jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtime.config import DEFAULT_PARAMS, GuideParams
from airtime.operators import stb
from airtime.session import run_folder
from airtime.sources.store import Run, changed
from airtime.sources.tables import TableSet


def _tables(spark, tables_dir) -> TableSet:
    return TableSet(spark, tables_dir)


def select_stb_channels(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return stb.select_stb_channels(_tables(spark, tables_dir).channel_service, params.source, params.channel_name)


def slice_stb_schedule(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    channels = stb.select_stb_channels(t.channel_service, params.source, params.channel_name)
    return stb.slice_stb_schedule(t.epg_export_data, channels, params.as_of, params.days)


def publish_lists(run: Run) -> None:
    """Replace the channel list of each set-top-box type; ``channel_list`` has the same rows as a table."""
    tables = run.tables
    run.write("channel_list", stb.channel_list(tables.channel_zap, tables.channel_service, tables.channel_lng))
    run.write("channel_list_json", stb.list_documents(run.tables.channel_list), by=("stbtype",), files="text")


def publish_channel_list(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return changed(spark, _tables(spark, tables_dir), run_folder(spark, "channel-list"), publish_lists).channel_list


def write_xml_files(run: Run, documents: DataFrame) -> None:
    """One XML file per channel. They replace all earlier files, so a channel without airings has none from now on."""
    run.write("stb_xml", documents.select("channelid", "document"), by=("channelid",), files="text")


def publish_stb(run: Run, params: GuideParams = DEFAULT_PARAMS) -> None:
    """Write one XML file per satellite channel; ``stb_report`` lists them, ``stb_airings`` the airings in them.

    Unless file export is switched on, no file is written or withdrawn, and none is reported.
    """
    tables = run.tables
    channels = stb.select_stb_channels(tables.channel_service, params.source, params.channel_name)
    schedule = stb.slice_stb_schedule(tables.epg_export_data, channels, params.as_of, params.days)
    published = params.export_enabled == "Y"
    run.write("stb_airings", stb.fill_stb_holes(schedule if published else schedule.limit(0), tables.channel_service))
    run.write("stb_report", stb.render_xml(run.tables.stb_airings, channels))
    if published:
        write_xml_files(run, run.tables.stb_report)


def _published(spark, tables_dir, params: GuideParams) -> DataFrame:
    return changed(spark, _tables(spark, tables_dir), run_folder(spark, "publish-stb"), lambda run: publish_stb(run, params)).stb_report


def render_xml(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _published(spark, tables_dir, params.with_(export_enabled="Y")).select("channelid", "xml_name", "n_events", "document")


def publish_stb_xml(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _published(spark, tables_dir, params).select("channelid", "xml_name", "n_events", "first_start_utc", "last_end_utc")
