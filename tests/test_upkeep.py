"""Upkeep jobs on whole tables: what they write, and that a second run finds nothing left to do."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airtime.config import DEFAULT_PARAMS
from airtime.plans import upkeep
from airtime.sources.store import GuideStore
from airtime.sources.tables import TableSet

DAY = dt.date(2025, 5, 10)
PARAMS = DEFAULT_PARAMS.with_(as_of=DAY, now=dt.datetime.combine(DAY, dt.time(12)), days=2)


@pytest.fixture
def store(spark, tables_root, tmp_path) -> GuideStore:
    return GuideStore(spark, str(tmp_path), TableSet(spark, os.path.join(tables_root, "odd")))


def done(store: GuideStore, job, *args) -> TableSet:
    with store.run() as run:
        job(run, *args)
    return store.tables()


def differences(before, after, *dropped: str) -> int:
    """Rows in only one of two tables, copies counted, apart from the ``dropped`` columns."""
    columns = [name for name in before.columns if name not in dropped]
    return before.select(columns).exceptAll(after.select(columns)).count() + after.select(columns).exceptAll(before.select(columns)).count()


def test_airings_get_their_programme(store):
    given = store.tables()
    tables = done(store, upkeep.relink)
    found = tables.relink_report.where("program_id != 0")
    assert found.count() > 0 and differences(given.epg_export_data, tables.epg_export_data, "program_id") == 0
    assert tables.epg_export_data.where("program_id = 0").count() == tables.relink_report.count() - found.count()
    airings = tables.broadcast.join(found, F.col("id") == F.col("broadcast_id"))
    assert airings.where("programid = 0").count() == 0
    assert done(store, upkeep.relink).relink_report.where("program_id != 0 or n_matches != 0").count() == 0


def test_duplicate_programmes_are_merged(store):
    given = store.tables()
    tables = done(store, upkeep.merge_duplicates)
    removed = tables.merge_report.select(F.col("programid").alias("gone"))
    assert removed.count() == given.program.count() - tables.program.count() > 0
    for name, column, count in upkeep.catalogue.REFERRING:
        assert differences(given.read(name), tables.read(name), column) == 0
        assert tables.read(name).join(removed, F.col(column) == F.col("gone")).count() == 0
        assert given.read(name).join(removed, F.col(column) == F.col("gone")).count() == tables.merge_report.agg(F.sum(count)).first()[0]
    assert done(store, upkeep.merge_duplicates).merge_report.count() == 0


def test_changed_texts_are_sent_again(store):
    given = store.tables()
    tables = done(store, upkeep.refresh_texts, PARAMS)
    changed = tables.text_report
    assert changed.count() > 0
    kept = lambda rows: rows.join(changed, "broadcast_id", "left_anti")
    assert differences(kept(given.epg_export_data), kept(tables.epg_export_data)) == 0
    assert tables.epg_export_data.join(changed, "broadcast_id", "left_semi").where("generate_json_status != '0'").count() == 0
    assert done(store, upkeep.refresh_texts, PARAMS).text_report.count() == 0


def test_missed_feed_rows_are_closed(store):
    given = store.tables()
    tables = done(store, upkeep.close_missed, PARAMS)
    assert differences(given.epg_record, tables.epg_record, "status") == 0
    closed = given.epg_record.where("status = '0'").count() - tables.epg_record.where("status = '0'").count()
    assert closed == tables.missed_report.agg(F.sum("n_rows")).first()[0] > 0
    assert done(store, upkeep.close_missed, PARAMS).missed_report.count() == 0


def test_daily_run(store):
    """Reported airings add up to what the publishing jobs wrote, and a second run imports and sends nothing."""
    sums = lambda tables: tuple(tables.refresh_report.agg(*[F.sum(name) for name in ("n_ott", "n_stb", "n_web")]).first())
    first = done(store, upkeep.refresh, PARAMS)
    n_ott, n_stb, n_web = sums(first)
    assert n_ott == first.ott_report.agg(F.sum("n_airings")).first()[0] == first.epg_export_to_ott_trace_all.count() > 0
    assert n_stb == first.stb_report.agg(F.sum("n_events")).first()[0] > 0
    assert n_web == first.web_schedule.count() > 0
    assert first.refresh_report.where("imported").count() > 0
    assert first.epg_export_data.where("broadcast_day < '2025-05-07'").count() == 0
    second = done(store, upkeep.refresh, PARAMS)
    assert second.import_summary.count() == second.ott_report.count() == second.refresh_report.where("imported").count() == 0
    assert sums(second) == (0, n_stb, n_web)
    assert second.epg_export_to_ott_trace.count() == first.epg_export_to_ott_trace.count()
    assert first.retention_counts.count() == 3 and second.retention_counts.where("rows_dropped > 0").count() == 0
