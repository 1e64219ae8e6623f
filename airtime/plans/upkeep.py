"""Jobs that keep the guide's tables right, and the daily run that chains import, publishing and retention.

Each job is a step of a run on a store, and each query runs its job over a table folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.config import DEFAULT_PARAMS, GuideParams
from airtime.operators import catalogue, integrity, merge, retention
from airtime.plans.importing import cleaned_batch, import_feeds
from airtime.plans.maintenance import expire
from airtime.plans.ott import publish_ott
from airtime.plans.stb import publish_stb
from airtime.plans.web import publish_web
from airtime.session import run_folder
from airtime.sources.store import Run, changed
from airtime.sources.tables import DAY_PARTITIONS, TableSet


def _after(spark: SparkSession, tables_dir: str, name: str, job: Callable[[Run], None]) -> DataFrame:
    return changed(spark, TableSet(spark, tables_dir), run_folder(spark, name), job).read(name)


def _replace(run: Run, name: str, keys: DataFrame, rebuild: Callable[[DataFrame], DataFrame]) -> None:
    """Rebuild the rows of a table that hold one of ``keys``; of dated tables only those days are written."""
    if name in DAY_PARTITIONS:
        run.rewrite_days(name, keys, rebuild)
    else:
        run.write(name, rebuild(run.tables.read(name)))


def relink(run: Run) -> None:
    """Give airings without a programme the one with their titles and genre, in the export and the airing table."""
    run.write("relink_report", catalogue.matching_programmes(run.tables.epg_export_data, run.tables.program))
    found = run.tables.relink_report.where("program_id != 0").select("broadcast_id", "program_id")
    for name, key, column in [("epg_export_data", "broadcast_id", "program_id"), ("broadcast", "id", "programid")]:
        _replace(run, name, found.select(F.col("broadcast_id").alias(key)), lambda old, key=key, column=column: (
            catalogue.with_replaced(old, found, [key], column, F.col(column) == 0)))


def relink_airings(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _after(spark, tables_dir, "relink_report", relink)


def merge_duplicates(run: Run) -> None:
    """Keep the smallest programme of each code; whatever named another one names it from now on."""
    removed = run.work(catalogue.duplicate_programmes(run.tables.program), "removed")
    report = removed
    for name, column, count in catalogue.REFERRING:
        naming = run.tables.read(name).groupBy(F.col(column).alias("programid")).agg(F.count(F.lit(1)).alias(count))
        report = report.join(naming, "programid", "left").withColumn(count, F.coalesce(count, F.lit(0)))
    run.write("merge_report", report)
    for name, column, _ in catalogue.REFERRING:
        _replace(run, name, removed.select(F.col("programid").alias(column)), lambda old, column=column: (
            catalogue.with_replaced(old, removed, [column], column)))
    run.write("program", run.tables.program.join(removed, "programid", "left_anti"))


def merge_programmes(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _after(spark, tables_dir, "merge_report", merge_duplicates)


def refresh_texts(run: Run, params: GuideParams) -> None:
    """Carry changed catalogue texts into coming airings and have these sent again."""
    new = run.work(catalogue.refreshed_texts(run.tables.epg_export_data, run.tables.program, params.as_of), "texts")
    run.write("text_report", new.select("broadcast_id", "changed_columns", "title_en", "title_vi"))
    texts = new.select("broadcast_id", F.struct(*catalogue.TEXTS).alias("_texts"))

    def rebuild(old: DataFrame) -> DataFrame:
        hit = F.col("_texts").isNotNull()
        values = {name: F.when(hit, F.col(f"_texts.{name}")).otherwise(F.col(name)) for name in catalogue.TEXTS}
        values["generate_json_status"] = F.when(hit, F.lit("0")).otherwise(F.col("generate_json_status"))
        return old.join(texts, "broadcast_id", "left").withColumns(values).select(*old.columns)

    _replace(run, "epg_export_data", new.select("broadcast_id"), rebuild)


def refresh_airing_texts(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _after(spark, tables_dir, "text_report", lambda run: refresh_texts(run, params))


def close_missed(run: Run, params: GuideParams) -> None:
    """Mark feed rows processed that no import takes any more, so that retention can drop them."""
    run.write("missed_report", integrity.missed_airings(run.tables.epg_record, run.tables.broadcast, params.as_of))
    closed = F.when(integrity.is_missed(params.as_of), F.lit("1")).otherwise(F.col("status"))
    _replace(run, "epg_record", run.tables.missed_report.select("broadcast_id"), lambda old: old.withColumn("status", closed))


def close_missed_airings(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _after(spark, tables_dir, "missed_report", lambda run: close_missed(run, params)).select(
        "broadcast_id", "n_rows", "start_date", "first_received", "imported")


def broken_references(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return integrity.broken_references(TableSet(spark, tables_dir))


def explain_missing_airings(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return integrity.missing_airings(TableSet(spark, tables_dir), params.as_of, params.days)


def refresh(run: Run, params: GuideParams) -> None:
    """The daily update: import, publish from the fresh tables, then delete old data; all of it takes effect at once.

    ``refresh_report`` has one row per airing that an output holds, with the files and website rows that hold it.
    """
    params = params.with_(force="N", remove_deleted="N", source=None, group=None, channel_name=None, service_type=None)
    import_feeds(run, params)
    publish_ott(run, params)
    publish_stb(run, params)
    publish_web(run, params)
    tables = run.tables
    held = {"n_ott": tables.ott_airings.select("broadcast_id"), "n_stb": tables.stb_airings.select("broadcast_id"),
            # The website's airing ids are a service type, an underscore and the airing's own id.
            "n_web": tables.web_schedule.select(F.regexp_replace("epgbroadcastid", "^[^_]*_", "").alias("broadcast_id"))}
    counts = None
    for name, rows in held.items():
        part = rows.select("broadcast_id", *[F.lit(int(name == other)).alias(other) for other in held])
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("broadcast_id").agg(*[F.sum(name).alias(name) for name in held])
    imported = tables.import_summary.select("broadcast_id", F.lit(True).alias("imported"))
    run.write("refresh_report", counts.join(imported, "broadcast_id", "left").select(
        "broadcast_id", F.coalesce("imported", F.lit(False)).alias("imported"), *held))
    expire(run, params)
    run.write("debug_log", retention.expire_logs(run.tables.debug_log, params.as_of))


def refresh_guide(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    return _after(spark, tables_dir, "refresh_report", lambda run: refresh(run, params))


def restore_genres(spark, tables_dir, params: GuideParams = DEFAULT_PARAMS) -> DataFrame:
    """Classify programmes that the import left unclassified by what the feed says of the same titles."""
    def job(run: Run) -> None:
        batch = run.work(cleaned_batch(run.tables, params).drop("feed_rank"), "batch")
        run.write("program", merge.upsert_programs(run.tables.program, batch, params.now))
        run.write("genre_report", catalogue.restored_genres(run.tables.program, run.tables.epg_record, run.tables.genre))
        found = run.tables.genre_report.where("n_witnesses > 0").select("programid", "genreid")
        run.write("program", catalogue.with_replaced(run.tables.program, found, ["programid"], "genreid"))

    return _after(spark, tables_dir, "genre_report", job)
