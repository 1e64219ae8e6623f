"""Streaming-partner (JSON) jobs and reports over a table folder.

``publish_ott`` is the delivery job: it gates every (service, partner) pair,
builds each sent file's schedule, withholds services with blank titles, writes
one JSON file per service and partner, appends trace rows (a master row per
file and a detail row per airing) and marks sent export rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.config import DEFAULT_PARAMS, GuideParams, normalize_days
from airtime.functions.text import fold_code
from airtime.operators import ott
from airtime.session import run_folder
from airtime.sources.store import Run, changed
from airtime.sources.tables import EXPORT_COLUMNS, TableSet

# The airings in each delivered file, beside the trace row of the file.
DETAIL = "epg_export_to_ott_trace_all"


def _tables(spark, tables_dir) -> TableSet:
    return TableSet(spark, tables_dir)


def _ott_services(t: TableSet, params: GuideParams, filtered: bool = False) -> DataFrame:
    if filtered:
        return ott.select_ott_channels(t.channel_service, params.source, params.group,
                                       params.channel_name, params.service_type)
    return ott.select_ott_channels(t.channel_service)


def select_ott_channels(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _ott_services(_tables(spark, tables_dir), params, filtered=True)


def max_trace_ids(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return ott.max_trace_ids(_ott_services(t, params), t.epg_export_to_ott_trace, params.partners)


def latest_deliveries(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return ott.latest_deliveries(_tables(spark, tables_dir).epg_export_to_ott_trace)


def detect_changes(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return ott.detect_changes(_tables(spark, tables_dir).epg_export_data, params.as_of, params.days)


def gate_deliveries(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return ott.gate_deliveries(_ott_services(t, params), t.epg_export_data, t.epg_export_to_ott_trace,
                               params.force, params.days, params.partners, params.as_of,
                               params.now)


def slice_ott_schedule(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    return ott.slice_ott_schedule(t.epg_export_data, _ott_services(t, params), params.as_of, params.days).select(
        "servicename", "broadcast_id", "channel_id", "stb_start_time", "stb_end_time", "changetypeex")


def fill_holes(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    services = _ott_services(t, params)
    sliced = ott.slice_ott_schedule(t.epg_export_data, services, params.as_of, params.days)
    filled = ott.fill_holes(sliced.select("servicename", "broadcast_id", "stb_start_time", "stb_end_time",
                                          "changetypeex"),
                            ott.premium_services(services, t.channel_service), "servicename")
    return filled.select("servicename", "broadcast_id", "stb_start_time", "stb_end_time", "duration")


def enrich_ott(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    window = ott.export_window(t.epg_export_data, params.as_of, params.days)
    return ott.enrich_texts(window, t.genre, params.image_host).select(
        "broadcast_id", "title_en", "title_vi", "subtitle_en", "subtitle_vi", "short_summary_en",
        "short_summary_vi", "genre_en", "genre_vi", "image_url")


def backdate_deleted(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    window = ott.export_window(t.epg_export_data, params.as_of, params.days)
    return ott.backdate_deleted(window, params.as_of, params.offset_seconds).select(
        "broadcast_id", "stb_start_time", "stb_end_time")


def apply_ott_rights(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    window = ott.export_window(t.epg_export_data, params.as_of, params.days)
    return ott.apply_ott_rights(window, t.channel_service, t.ott_rights_restrictions).select(
        "broadcast_id", "channel_id", "program_id", "is_premium", "ott_enabled_in", "ott_enabled", "withdrawn")


def drop_deleted(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    window = ott.export_window(t.epg_export_data, params.as_of, params.days)
    return ott.drop_deleted(window).select("broadcast_id", "changetypeex")


def check_titles(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    t = _tables(spark, tables_dir)
    sliced = ott.slice_ott_schedule(t.epg_export_data, _ott_services(t, params), params.as_of, params.days)
    return ott.check_titles(sliced)


def _schedule(t: TableSet, params: GuideParams, services: DataFrame, days: int | None) -> DataFrame:
    return ott.delivery_schedule(t.epg_export_data, services, t.channel_service, t.genre, params.as_of, days,
                                 params.offset_seconds, params.image_host,
                                 remove_deleted=params.remove_deleted == "Y")


def render_json(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS, partner: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    partner = partner or params.partners[0]
    services = _ott_services(t, params)
    sliced = ott.slice_ott_schedule(t.epg_export_data, services, params.as_of, params.days)
    if params.remove_deleted == "Y":
        sliced = ott.drop_deleted(sliced)
    withheld = ott.check_titles(sliced).filter(F.col("withheld")).select("servicename")
    schedule = _schedule(t, params, services, params.days).join(withheld, "servicename", "left_anti")
    days = normalize_days(params.days)
    docs = ott.render_documents(schedule, ["servicename"], params.as_of - dt.timedelta(days=1),
                                F.lit(days), params.purge)

    def job(run: Run) -> None:
        run.write("ott_documents", docs.select("servicename", F.lit(partner).alias("partner"), "n_airings", "document"))
        write_json_files(run, run.tables.ott_documents)

    return changed(spark, t, run_folder(spark, "render-json"), job).ott_documents


class OttDelivery:
    """Frames of one delivery run, before anything is written."""

    def __init__(self, t: TableSet, params: GuideParams):
        services = _ott_services(t, params, filtered=True)
        trace = t.epg_export_to_ott_trace
        gate = ott.gate_deliveries(services, t.epg_export_data, trace, params.force, params.days, params.partners, params.as_of, params.now)
        # A delivery is known by its time: what it has already recorded is not sent or recorded again.
        done = trace.where(F.col("created") == F.lit(params.now).cast("timestamp_ntz")).select(
            fold_code(F.col("channel_name")).alias("_name"), fold_code(F.col("partner")).alias("_partner"))
        sent = gate.filter(F.col("send")).join(done, (fold_code(F.col("servicename")) == F.col("_name"))
                                               & (fold_code(F.col("partner")) == F.col("_partner")), "left_anti")
        # A file covers the given days, or one day for a timed-out retry: at most two windows.
        checks, schedules = [], []
        for days in sorted({normalize_days(params.days), 1}):
            sliced = ott.slice_ott_schedule(t.epg_export_data, services, params.as_of, days)
            if params.remove_deleted == "Y":
                sliced = ott.drop_deleted(sliced)
            checks.append(ott.check_titles(sliced).withColumn("days", F.lit(days)))
            schedules.append(_schedule(t, params, services, days).withColumn("days", F.lit(days)))
        withheld = reduce(DataFrame.unionByName, checks).filter(F.col("withheld")).select("servicename", "days")
        highest = ott.max_trace_ids(_ott_services(t, params), trace, params.partners)
        self.files = (sent.select("servicename", "partner", "days").join(withheld, ["servicename", "days"], "left_anti")
                      .join(highest, ["servicename", "partner"], "left")
                      .select("servicename", "partner", "days", (F.coalesce("max_traceid", F.lit(0)) + 1).cast("long").alias("traceid")))
        self.schedule = reduce(DataFrame.unionByName, schedules)


def write_json_files(run: Run, documents: DataFrame) -> None:
    """One JSON file per service and partner; files of services that this run does not send stay."""
    run.write("ott_json", documents.select("partner", "servicename", "document"), set(), ("partner", "servicename"), "text")


def record_sent(run: Run, params: GuideParams, files: DataFrame, airings: DataFrame) -> None:
    """Add a trace row per file and a detail row per airing in it, and mark airings that every partner of the run has."""
    run.append("epg_export_to_ott_trace", files.select(
        "traceid", F.col("servicename").alias("channel_name"), "partner",
        F.lit(params.now).cast("timestamp_ntz").alias("created"), F.lit("I").alias("ack")))
    detail = airings.select("traceid", F.col("servicename").alias("channel_name"), "partner", "broadcast_id",
                            F.lit(params.now).cast("timestamp_ntz").alias("created"))
    if DETAIL in run.entries:
        run.append(DETAIL, detail)
    else:
        run.write(DETAIL, detail)
    served = airings.groupBy("broadcast_id").agg(F.count_distinct(fold_code(F.col("partner"))).alias("_partners"))
    fully = run.work(served.filter(F.col("_partners") >= len({p.lower() for p in params.partners}))
                     .select("broadcast_id", F.lit(True).alias("_sent")), "served")
    run.rewrite_days("epg_export_data", fully.select("broadcast_id"), lambda old: (
        old.join(fully, "broadcast_id", "left")
        .withColumn("generate_json_status", F.when(F.col("_sent"), F.lit("1")).otherwise(F.col("generate_json_status")))
        .select(*EXPORT_COLUMNS)))


def publish_ott(run: Run, params: GuideParams = DEFAULT_PARAMS) -> None:
    """Deliver JSON guide files; ``ott_report`` has one row per file, ``ott_airings`` one per airing in each.

    Unless file export is switched on, nothing is written, traced or marked. A delivery that is repeated with the same
    time adds nothing.
    """
    delivery = OttDelivery(run.tables, params)
    from_date = params.as_of - dt.timedelta(days=1)
    files = delivery.files if params.export_enabled == "Y" else delivery.files.limit(0)
    run.write("ott_airings", delivery.schedule.join(run.work(files, "files"), ["servicename", "days"]))
    airings = run.tables.ott_airings
    documents = run.work(ott.render_documents(airings, ["servicename", "partner", "days", "traceid"], from_date, F.col("days"),
                                              params.purge), "documents")
    run.write("ott_report", documents.select("servicename", "partner", "traceid", F.lit(from_date).alias("from_date"),
                                             F.col("days").cast("int").alias("days"), "n_airings"))
    if not documents.isEmpty():
        write_json_files(run, documents)
        record_sent(run, params, documents, airings)


def _delivered(spark, tables_dir, params: GuideParams) -> TableSet:
    return changed(spark, _tables(spark, tables_dir), run_folder(spark, "publish-ott"), lambda run: publish_ott(run, params))


def publish_ott_json(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _delivered(spark, tables_dir, params).ott_report


def publish_ott_trace_detail(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    """Which airings each file of this delivery holds."""
    return _delivered(spark, tables_dir, params).ott_airings.select(
        "traceid", F.col("servicename").alias("channel_name"), "partner", "broadcast_id")


def record_deliveries(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    """Record a delivery whose files were made elsewhere: the new trace rows, also of files without airings."""
    tables = _tables(spark, tables_dir)

    def job(run: Run) -> None:
        delivery = OttDelivery(tables, params)
        files = run.work(delivery.files, "files")
        record_sent(run, params, files, run.work(delivery.schedule.select("servicename", "days", "broadcast_id")
                                                 .join(files, ["servicename", "days"]), "airings"))

    return changed(spark, tables, run_folder(spark, "record"), job).epg_export_to_ott_trace.where(
        F.col("created") == F.lit(params.now).cast("timestamp_ntz")).select("traceid", "channel_name", "partner", "created", "ack")


def ott_delivery_status(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    """Per OTT service and partner: last delivery, its age and acknowledgement, unsent rows waiting."""
    t = _tables(spark, tables_dir)
    services = _ott_services(t, params)
    status = ott.delivery_status(services, t.epg_export_to_ott_trace, params.partners)
    window = ott.export_window(t.epg_export_data, params.as_of, params.days)
    unsent_by_channel = window.filter(F.col("generate_json_status") == "0").groupBy(
        F.col("channel_id").alias("channelid")).agg(F.count(F.lit(1)).alias("_unsent"))
    unsent = (services.select("servicename", "channelid").distinct().join(unsent_by_channel, "channelid")
              .groupBy("servicename").agg(F.sum("_unsent").alias("unsent_rows")))
    return status.join(unsent, "servicename", "left").select(
        "servicename", "partner", "last_traceid", "last_created", "last_ack",
        ott.hours_since(F.col("last_created"), params.now).cast("long").alias("age_hours"),
        F.coalesce("unsent_rows", F.lit(0)).cast("long").alias("unsent_rows"))
