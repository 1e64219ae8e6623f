"""Website jobs over a table folder.

``publish_web`` rebuilds both website tables for every enabled site and
replaces them entirely, so nothing of an earlier run survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtime.config import DEFAULT_PARAMS, GuideParams
from airtime.operators import web
from airtime.session import run_folder
from airtime.sources.store import Run, changed
from airtime.sources.tables import TableSet


def _tables(spark, tables_dir) -> TableSet:
    return TableSet(spark, tables_dir)


def select_web_programs(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return web.select_web_programs(t.epg_export_data, t.channel_service, params.source, params.as_of)


def _web_programs(t: TableSet, params: GuideParams) -> DataFrame:
    selected = web.select_web_programs(t.epg_export_data, t.channel_service, params.source, params.as_of)
    return web.build_web_programs(selected, t.program, t.genre, web.enabled_sites(t.web_channel_mapping))


def build_web_programs(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _web_programs(_tables(spark, tables_dir), params)


def select_web_airings(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return web.select_web_airings(t.epg_export_data, t.channel_service, params.source, params.as_of,
                                  params.export_days).select("channel_id", "broadcast_id", "unix_start_time")


def map_web_channels(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return web.map_web_channels(t.web_channel_mapping, t.web_document)


def _web_schedule(t: TableSet, params: GuideParams, programs: DataFrame) -> DataFrame:
    airings = web.select_web_airings(t.epg_export_data, t.channel_service, params.source, params.as_of,
                                     params.export_days)
    pages = web.map_web_channels(t.web_channel_mapping, t.web_document)
    return web.build_web_schedule(airings, pages, programs, t.broadcast)


def build_web_schedule(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return _web_schedule(t, params, _web_programs(t, params))


def rewrite_web_images(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return web.rewrite_web_images(_web_programs(t, params), params.image_host).select(
        "siteid", "program_code", "images")


def publish_web(run: Run, params: GuideParams = DEFAULT_PARAMS) -> None:
    """Replace ``web_program`` and ``web_schedule``."""
    run.write("web_program", web.rewrite_web_images(_web_programs(run.tables, params), params.image_host))
    run.write("web_schedule", _web_schedule(run.tables, params, run.tables.web_program))


def publish_web_tables(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return changed(spark, _tables(spark, tables_dir), run_folder(spark, "publish-web"), lambda run: publish_web(run, params)).web_schedule
