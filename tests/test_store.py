"""Jobs on the store: all tables change at once, only touched days are written, and repeated runs add nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import GENRE_SCHEMA, TRACE_SCHEMA, export, feed, service, services
from pyspark.sql import functions as F
from test_clean_merge import NOW, _tables

from airtime.config import GuideParams
from airtime.plans import importing
from airtime.plans.importing import import_feeds
from airtime.plans.maintenance import expire, onboard
from airtime.plans.ott import publish_ott
from airtime.plans.stb import publish_stb
from airtime.sources.store import GuideStore
from airtime.sources.tables import FEED_COLUMNS, TableSet, write_table

CHANGED = ["epg_record", "broadcast", "program", "epg_export_data"]


def airing(key: str, day: int, **more) -> dict:
    return {"broadcast_id": key, "start_date": f"{day}/01/2024", "end_date": f"{day}/01/2024", "broadcast_date": f"{day}/01/2024", **more}


def rows_of(tables: TableSet, name: str) -> list:
    return sorted(map(tuple, tables.read(name).collect()), key=repr)


def guide(spark, folder: str, *rows: dict) -> GuideStore:
    return GuideStore(spark, os.path.join(folder, "store"), _tables(spark, os.path.join(folder, "in"), feed(spark, *rows)))


def test_a_stopped_import_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch):
    store = guide(spark, str(tmp_path), airing("a", 10), airing("b", 11))
    params = GuideParams(as_of=dt.date(2024, 1, 10), now=NOW)
    before = {name: rows_of(store.tables(), name) for name in CHANGED}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(importing.merge, "mark_processed", stop)  # the last table, after all others are written
        with pytest.raises(KeyboardInterrupt), store.run() as run:
            import_feeds(run, params)
    assert store.record()["version"] == 0
    assert {name: rows_of(store.tables(), name) for name in CHANGED} == before
    with store.run() as run:
        import_feeds(run, params)
    assert {row.broadcast_id for row in store.tables().import_summary.collect()} == {"a", "b"}
    assert store.tables().broadcast.count() == store.tables().epg_export_data.count() == 2
    assert not os.listdir(os.path.join(store.root, "work", os.listdir(os.path.join(store.root, "work"))[0]))


def test_an_import_writes_the_days_it_touches(spark, tmp_path):
    store = guide(spark, str(tmp_path), *[airing(f"first{day}", day) for day in range(10, 16)], airing("no day", 10, start_date="soon"))
    params = GuideParams(as_of=dt.date(2024, 1, 10), now=NOW)
    with store.run() as run:
        import_feeds(run, params)
    before = store.record()["tables"]
    assert len(before["epg_record"]["pieces"]) == 7
    with store.run() as run:
        run.append("epg_record", feed(spark, airing("new", 12), airing("first14", 13, title_vi="moved to another day")))
        import_feeds(run, params)
    after = store.record()["tables"]
    for name, days in {"broadcast": {12, 13, 14}, "epg_export_data": {12, 13, 14}, "epg_record": {12, 13, 14}}.items():
        new = {piece.partition("=2024-01-")[2] for piece in after[name]["pieces"] if piece not in before[name]["pieces"]}
        assert new == {str(day) for day in days} - ({"14"} if name != "epg_record" else set()), name
    tables = store.tables()
    assert {(row.id, row.startdate) for row in tables.broadcast.collect()} == {
        *((f"first{day}", f"{day}/01/2024") for day in (10, 11, 12, 13, 15)), ("first14", "13/01/2024"), ("new", "12/01/2024")}
    assert tables.epg_record.count() == 9
    assert tables.epg_record.select(*FEED_COLUMNS).where("status = '0'").count() == 1


def test_a_first_import_leaves_other_days_where_they_are(spark, tmp_path):
    done = [airing(f"done{day}", day, status="1") for day in range(1, 10)]
    store = guide(spark, str(tmp_path), *done, airing("new", 10), airing("done9", 11))
    params = GuideParams(as_of=dt.date(2024, 1, 10), now=NOW)
    with store.run() as run:
        import_feeds(run, params)
    days = lambda: {piece.partition("=")[2].partition("=")[2] for piece in store.record()["tables"]["epg_record"]["pieces"]}
    assert days() == {"2024-01-09", "2024-01-10", "2024-01-11"}
    status = {(row.broadcast_id, row.start_date): row.status for row in store.tables().epg_record.collect()}
    assert len(status) == store.tables().epg_record.count() == 11 and set(status.values()) == {"1"}
    with store.run() as run:
        run.append("epg_record", feed(spark, airing("late", 3)))
        run.rewrite_days("epg_record", F.col("broadcast_id") == "done3", lambda old: old.where("broadcast_id != 'done3'"))
    assert {row.broadcast_id for row in store.tables().epg_record.where("start_date = '3/01/2024'").collect()} == {"late"}
    assert store.tables().epg_record.count() == 11 and "2024-01-03" in days() and "2024-01-04" not in days()


def test_superseded_days_and_commits_are_deleted(spark, tmp_path):
    store = GuideStore(spark, str(tmp_path / "store"), TableSet(spark, str(tmp_path)))
    for number in range(6):
        with store.run(number) as run:
            run.write("genre", spark.createDataFrame([(number,)], "genreid int"))
    assert store.tables().genre.first()[0] == 5 and store.record()["epoch"] == 5
    assert len(os.listdir(tmp_path / "store" / "tables" / "genre")) == 3
    assert len([name for name in os.listdir(tmp_path / "store" / "commits") if name.endswith("json") and name[0] != "."]) == 3


def test_two_runs_at_once_cannot_both_commit(spark, tmp_path):
    store = GuideStore(spark, str(tmp_path / "store"), TableSet(spark, str(tmp_path)))
    rows = spark.createDataFrame([(1,)], "genreid int")
    with pytest.raises(RuntimeError, match="meanwhile"), store.run() as slow:
        slow.write("genre", rows)
        with GuideStore(spark, store.root, store.base).run() as fast:
            fast.write("genre", rows.limit(0))
    assert store.tables().genre.count() == 0 and store.record()["version"] == 1


def test_appended_rows_join_the_earlier_ones(spark, tmp_path):
    store = guide(spark, str(tmp_path), airing("a", 10))
    for key in ("b", "c"):
        with store.run() as run:
            run.append("epg_record", feed(spark, airing(key, 10)))
    assert {row.broadcast_id for row in store.tables().epg_record.collect()} == {"a", "b", "c"}


@pytest.mark.parametrize(("name", "channel"), [
    ("national", "VTV1"),
    ("third_party", "Test One"),
])
def test_an_import_of_one_feed_writes_only_its_days(spark, tmp_path, name, channel):
    rows = [airing("done", 8, status="1", channel_name=channel), airing("new", 10, channel_name=channel)]
    store = guide(spark, str(tmp_path), *rows)
    with store.run() as run:
        import_feeds(run, GuideParams(as_of=dt.date(2024, 1, 10), now=NOW), (name,))
    assert [row.broadcast_id for row in store.tables().import_summary.collect()] == ["new"]
    pieces = store.record()["tables"]["epg_record"]["pieces"]
    assert {piece.rpartition("=")[2] for piece in pieces} == {"2024-01-10"} and store.tables().epg_record.count() == 2


def test_first_rows_are_added_as_they_come_and_parted_when_they_change(spark, tmp_path):
    store = guide(spark, str(tmp_path))
    rows = [airing(f"day{day}", day) for day in range(1, 10)] + [airing("no day", 3, start_date="soon")]
    with store.run() as run:
        run.append("epg_record", feed(spark, *rows))
    assert store.record()["tables"]["epg_record"]["pieces"] == [] and store.tables().epg_record.count() == 10
    for day in (4, 5, 4):  # versions enough for superseded folders to be deleted
        with store.run() as run:
            run.rewrite_days("epg_record", F.col("broadcast_id") == f"day{day}", lambda old: old.withColumn("status", F.lit("1")))
    assert len(store.record()["tables"]["epg_record"]["pieces"]) == 3
    assert {row.broadcast_id: row.status for row in store.tables().epg_record.collect()} == {
        row["broadcast_id"]: "1" if row["broadcast_id"] in ("day4", "day5", "no day") else "0" for row in rows}


@pytest.fixture
def delivery(spark, tmp_path) -> tuple[GuideStore, GuideParams]:
    root = str(tmp_path / "in")
    write_table(services(spark, service(1, "Chan A"), service(2, "Chan B")), root, "channel_service")
    write_table(export(spark, {"broadcast_id": "a1", "channel_id": 1}, {"broadcast_id": "b1", "channel_id": 2},
                       {"broadcast_id": "old", "channel_id": 2, "broadcast_date": "20/05/2025"}), root, "epg_export_data")
    write_table(spark.createDataFrame([], TRACE_SCHEMA), root, "epg_export_to_ott_trace")
    write_table(spark.createDataFrame([("0x1_0x1_0", "Phim", "Drama")], GENRE_SCHEMA), root, "genre")
    write_table(feed(spark), root, "epg_record")
    write_table(spark.createDataFrame([], "id string, start_date string"), root, "broadcast_history")
    day = dt.date(2025, 6, 1)
    return (GuideStore(spark, str(tmp_path / "store"), TableSet(spark, root)),
            GuideParams(as_of=day, now=dt.datetime(2025, 6, 1, 12), partners=("p1", "p2"), force="Y"))


def test_a_repeated_delivery_adds_nothing_and_a_later_one_keeps_the_details(delivery):
    store, params = delivery
    seen = []
    for now in (params.now, params.now, params.now + dt.timedelta(hours=1)):
        with store.run() as run:
            publish_ott(run, params.with_(now=now))
        tables = store.tables()
        seen.append((tables.ott_report.count(), tables.epg_export_to_ott_trace.count(), tables.epg_export_to_ott_trace_all.count()))
    assert seen == [(4, 4, 4), (0, 4, 4), (4, 8, 8)]
    assert {row.traceid for row in tables.epg_export_to_ott_trace.collect()} == {1, 2}
    assert {row.broadcast_id: row.generate_json_status for row in tables.epg_export_data.collect()} == {"a1": "1", "b1": "1", "old": "0"}
    assert len(store.files("ott_json")) == 4


def test_a_channel_without_airings_loses_its_file(spark, delivery):
    store, params = delivery
    with store.run() as run:
        publish_stb(run, params)
    assert set(store.files("stb_xml")) == {"channelid=1", "channelid=2"}
    with store.run() as run:
        run.write("epg_export_data", run.tables.epg_export_data.where("broadcast_id != 'b1'"))
        publish_stb(run, params.with_(export_enabled="N"))
    assert len(store.files("stb_xml")) == 2 and store.tables().stb_report.count() == 0
    with store.run() as run:
        publish_stb(run, params)
    assert set(store.files("stb_xml")) == {"channelid=1"}
    assert "a1" in spark.read.text(store.files("stb_xml")["channelid=1"], wholetext=True).first()[0]


def test_retention_counts_follow_the_written_tables(delivery):
    store, params = delivery
    for expected in ((3, 1, 2), (2, 0, 2)):
        with store.run() as run:
            expire(run, params)
        counts = {row.table_name: tuple(row)[1:] for row in store.tables().retention_counts.collect()}
        assert counts == {"epg_export_data": expected, "epg_record": (0, 0, 0), "broadcast_history": (0, 0, 0)}


def test_onboarding_keeps_existing_channels_and_rejects_a_repeated_run(spark, tmp_path):
    root = str(tmp_path / "in")
    write_table(services(spark, service(7, "Old")), root, "channel_service")
    write_table(spark.createDataFrame([(7, "Y")], "id long, homemade string"), root, "channel")
    write_table(spark.createDataFrame([(7, "vi", "Old", None, "text")],
                                      "channelid long, language string, title string, shortsummary string, fullsummary string"), root, "channel_lng")
    write_table(spark.createDataFrame([("Old", "SD1", 3, 7, "SD")],
                                      "servicename string, stbtype string, zapnumber long, channelid long, servicetype string"), root, "channel_zap")
    write_table(spark.createDataFrame([(1, "New one", "en", "vi", "HD", "Y", "N", NOW), (2, "old ", "en", "vi", "HD", "Y", "N", NOW)],
                                      "request_id long, channel_name string, summary_en string, summary_vi string, srv_type string, "
                                      "ott string, web string, requested_at timestamp"), root, "channel_request")
    store = GuideStore(spark, str(tmp_path / "store"), TableSet(spark, root))
    for accepted in (1, 0):
        with store.run() as run:
            onboard(run)
        tables = store.tables()
        assert tables.onboarding_report.where("accepted").count() == accepted
        assert {row.id for row in tables.channel.collect()} == {7, 8}
        assert sorted((row.channelid, row.language) for row in tables.channel_lng.collect()) == [(7, "vi"), (8, "en"), (8, "vi")]
        assert tables.channel_service.count() == tables.channel_zap.where(F.col("zapnumber") > 2).count() == 2
