"""OTT gate and documents, set-top-box XML, website tables, onboarding and retention on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json
import xml.etree.ElementTree as ET

from builders import TRACE_SCHEMA, export, genres, hours, service, services
from pyspark.sql import functions as F

from airtime.operators import channels, ott, retention, stb, web

AS_OF = dt.date(2025, 6, 1)
NOW = dt.datetime(2025, 6, 1, 0, 30)


def test_gate_retries_unacknowledged_files_after_three_hours(spark):
    names = ["S3", "S4", "SM", "SP", "SN", "SU"]
    svc = services(spark, *[service(i + 1, n, source="3RD", ott="Y") for i, n in enumerate(names)])
    # Every channel except SU's has an unsent row in the window.
    rows = export(spark, *[{"broadcast_id": f"E{i}", "channel_id": i + 1, "generate_json_status": "0"}
                           for i in range(5)],
                  {"broadcast_id": "E5", "channel_id": 6, "generate_json_status": "1"})
    trace = spark.createDataFrame([
        (1, "S3", "p1", NOW - dt.timedelta(hours=3), "I"),
        (1, "S4", "p1", NOW - dt.timedelta(hours=4), "I"),
        (1, "SM", "p1", dt.datetime(2025, 5, 31, 23, 45), "I"),
        (1, "SP", "p1", NOW - dt.timedelta(hours=1), "P"),
        (1, "SU", "p1", NOW - dt.timedelta(hours=9), "P"),
    ], TRACE_SCHEMA)
    gate = ott.gate_deliveries(ott.select_ott_channels(svc), rows, trace, "N", 3, ["p1"], AS_OF, NOW)
    got = {r["servicename"]: (r["send"], r["days"]) for r in gate.collect()}
    assert got == {"S3": (False, None), "S4": (True, 1), "SM": (False, None), "SP": (True, 3),
                   "SN": (True, 3), "SU": (False, None)}
    forced = ott.gate_deliveries(ott.select_ott_channels(svc), rows, trace, "Y", None, ["p1"], AS_OF, NOW)
    assert {r["days"] for r in forced.collect()} == {1}
    other = ott.gate_deliveries(ott.select_ott_channels(svc), rows, trace, "X", 2, ["p1"], AS_OF, NOW)
    assert not any(r["send"] for r in other.collect())


def test_json_documents_round_trip_and_blank_titles_withhold(spark):
    # Titles made up for the test, with quotes, markup characters and Vietnamese letters.
    tricky = 'Đêm "nhạc" <b> & bạn'
    svc = services(spark, service(1, "Chan A", source="HDVN"), service(2, "Chan B"))
    rows = export(spark,
                  {"broadcast_id": "a2", "channel_id": 1, "title_en": tricky, "title_vi": None,
                   "stb_start_time": hours(5), "stb_end_time": hours(6), "image_url": "/x.jpg"},
                  {"broadcast_id": "a1", "channel_id": 1, "title_en": "  First   show ", "stb_start_time": hours(1),
                   "stb_end_time": hours(2)},
                  {"broadcast_id": "b1", "channel_id": 2, "title_en": " ", "title_vi": None})
    services_ott = ott.select_ott_channels(svc)
    sliced = ott.slice_ott_schedule(rows, services_ott, AS_OF, 1)
    checks = {r["servicename"]: r["withheld"] for r in ott.check_titles(sliced).collect()}
    assert checks == {"Chan A": False, "Chan B": True}
    schedule = ott.delivery_schedule(rows, services_ott, svc, genres(spark), AS_OF, 1, 25200, "https://h")
    schedule = schedule.join(spark.createDataFrame([("Chan B",)], "servicename string"), "servicename", "left_anti")
    docs = ott.render_documents(schedule, ["servicename"], AS_OF - dt.timedelta(days=1), F.lit(1), "N").collect()
    assert [d["servicename"] for d in docs] == ["Chan A"]
    parsed = json.loads(docs[0]["document"])
    assert parsed["channel"] == "Chan A" and parsed["from_date"] == "2025-05-31" and parsed["days"] == 1
    airings = parsed["airings"]
    assert [a["broadcast_id"] for a in airings] == ["a1", "a2"]
    assert airings[0]["title_en"] == "First show"
    assert airings[1]["title_en"] == tricky and airings[1]["title_vi"] == tricky
    assert airings[1]["image_url"] == "https://h/x.jpg" and airings[1]["genre_en"] == "Drama"
    # Premium channel: the gap between a1 and a2 is closed.
    assert airings[0]["end_utc"] == "2025-06-01T05:00:00Z"


def test_backdate_deleted_keeps_time_of_day_and_length(spark):
    rows = export(spark, {"broadcast_id": "d", "changetypeex": "D", "stb_start_time": dt.datetime(2025, 6, 1, 20),
                          "stb_end_time": dt.datetime(2025, 6, 1, 21, 30)},
                  {"broadcast_id": "c", "changetypeex": "C"})
    got = {r["broadcast_id"]: (r["stb_start_time"], r["stb_end_time"])
           for r in ott.backdate_deleted(rows, AS_OF, 25200).collect()}
    # 20:00 UTC is 03:00 local on 2 June; it moves to 03:00 local on 30 May.
    assert got["d"] == (dt.datetime(2025, 5, 29, 20), dt.datetime(2025, 5, 29, 21, 30))
    assert got["c"] == (hours(3), hours(4))


def test_xml_documents_round_trip(spark):
    tricky = 'A "quoted" <tag> & Đêm'
    svc = services(spark, service(1, "Zeta", sat="Y"), service(1, "Alpha", sat="Y"), service(2, "Off", sat="N"))
    rows = export(spark, {"broadcast_id": "x1", "channel_id": 1, "title_en": tricky, "title_vi": "  "},
                  {"broadcast_id": "x2", "channel_id": 1, "changetypeex": "D"},
                  {"broadcast_id": "x3", "channel_id": 2})
    channels_ = stb.select_stb_channels(svc)
    docs = stb.render_xml(stb.slice_stb_schedule(rows, channels_, AS_OF, 1), channels_).collect()
    assert len(docs) == 1 and docs[0]["xml_name"] == "Alpha" and docs[0]["n_events"] == 1
    root = ET.fromstring(docs[0]["document"])
    assert root.tag == "channel" and root.attrib["name"] == "Alpha"
    event = root.find("event")
    assert event.find("broadcast_id").text == "x1"
    assert event.find("title_en").text == tricky and event.find("title_vi").text == tricky


def test_web_schedule_boundary_and_two_pages(spark):
    svc = services(spark, service(1, "Web One", web="Y"))
    rows = export(spark, {"broadcast_id": "in", "channel_id": 1, "program_id": 7},
                  {"broadcast_id": "edge", "channel_id": 1, "program_id": 8, "broadcast_date": "02/06/2025"})
    selected = web.select_web_programs(rows, svc, None, AS_OF)
    assert {(r["program_id"], r["epgid"]) for r in selected.collect()} == {(7, 70001), (8, 70002)}
    airings = web.select_web_airings(rows, svc, None, AS_OF, 1)
    assert [r["broadcast_id"] for r in airings.collect()] == ["in"]
    mapping = spark.createDataFrame([(1, 1, "EPG1", "HD", "Y")],
                                    "siteid long, channelid long, channel_code string, servicetype string, "
                                    "web_enabled string")
    documents = spark.createDataFrame([(301, "EPG1", 1), (302, "EPG1", 1)], "id long, epgid string, siteid long")
    pages = web.map_web_channels(mapping, documents)
    programs = spark.createDataFrame([(1, 7, 70001)], "siteid long, program_code long, epgid long")
    broadcast = spark.createDataFrame([("in", dt.datetime(2025, 5, 1), None)],
                                      "id string, datecreated timestamp_ntz, dateupdated timestamp_ntz")
    schedule = web.build_web_schedule(airings, pages, programs, broadcast).collect()
    assert sorted((r["channelid"], r["epgbroadcastid"], r["programid"]) for r in schedule) == \
        [(301, "HD_in", 70001), (302, "HD_in", 70001)]
    assert all(r["updatedon"] == dt.datetime(2025, 5, 1) for r in schedule)
    assert schedule[0]["showingtime"] == dt.datetime(2025, 6, 1, 10, 0)


def test_onboarding_rejects_existing_and_repeated_names(spark):
    svc = services(spark, service(100, "Old Channel", serviceid=500))
    requests = spark.createDataFrame([
        (1, "old channel ", "en", "vi", "HD", "Y", "N", dt.datetime(2025, 5, 1)),
        (2, "Kênh Mới", None, "mới", "SD", "N", "Y", dt.datetime(2025, 5, 1)),
        (3, "kenh moi", "again", "lại", "SD", "N", "Y", dt.datetime(2025, 5, 1)),
        (4, "Third", "t", "t", "OTT", "N", "N", dt.datetime(2025, 5, 1)),
    ], "request_id long, channel_name string, summary_en string, summary_vi string, srv_type string, "
       "ott string, web string, requested_at timestamp_ntz")
    decisions = channels.onboard_channel_requests(requests, svc)
    got = {r["request_id"]: (r["accepted"], r["reason"], r["channelid"], r["serviceid"]) for r in decisions.collect()}
    assert got == {1: (False, "exists", None, None), 2: (True, None, 101, 501), 3: (False, "repeated", None, None),
                   4: (True, None, 102, 502)}
    zap = spark.createDataFrame([("x", "SD1", 10, 1, "SD"), ("y", "HD2", 40, 2, "HD"), ("z", "UHD", 5, 3, "HD")],
                                "servicename string, stbtype string, zapnumber long, channelid long, "
                                "servicetype string")
    zaps = {(r["channelid"], r["stbtype"]): r["zapnumber"] for r in channels.allocate_zap_numbers(decisions, zap).collect()}
    assert zaps == {(101, "SD1"): 11, (101, "HD2"): 41, (101, "UHD"): 6,
                    (102, "SD1"): 12, (102, "HD2"): 42, (102, "UHD"): 7}
    langs = {(r["channelid"], r["language"]): r["shortsummary"] for r in
             channels.expand_channel_languages(decisions).collect()}
    assert langs == {(101, "vi"): "mới", (101, "en"): None, (102, "vi"): "t", (102, "en"): "t"}


def test_retention_limits(spark):
    as_of = dt.date(2025, 6, 1)
    records = spark.createDataFrame([("old", "1", "01/05/2025"), ("limit", "1", "02/05/2025"),
                                     ("pending", "0", "01/05/2025"), ("nodate", "1", None), ("bad", "1", "2025-05-01")],
                                    "broadcast_id string, status string, broadcast_date string")
    kept = [r["broadcast_id"] for r in retention.expire_records(records, as_of).collect()]
    assert sorted(kept) == ["bad", "limit", "nodate", "pending"]
    logs = spark.createDataFrame([(dt.datetime(2025, 5, 2),), (dt.datetime(2025, 5, 2, 0, 0, 1),)],
                                 "created timestamp_ntz")
    assert [r["created"] for r in retention.expire_logs(logs, as_of).collect()] == [dt.datetime(2025, 5, 2, 0, 0, 1)]
    counts = retention.retention_counts("epg_record", records, retention.record_expired(as_of)).first()
    assert (counts["rows_before"], counts["rows_dropped"], counts["rows_after"]) == (5, 1, 4)


def test_publish_writes_files_traces_and_marks_rows_sent(spark, tmp_path):
    from builders import GENRE_SCHEMA

    from airtime.config import GuideParams
    from airtime.plans.ott import publish_ott
    from airtime.sources.store import GuideStore
    from airtime.sources.tables import TableSet, write_table

    root = str(tmp_path / "in")
    write_table(services(spark, service(1, "Chan A"), service(2, "Chan B")), root, "channel_service")
    write_table(export(spark, {"broadcast_id": "a1", "channel_id": 1}, {"broadcast_id": "b1", "channel_id": 2},
                       {"broadcast_id": "b2", "channel_id": 2, "title_en": None, "title_vi": " "}), root,
                "epg_export_data")
    write_table(spark.createDataFrame([(4, "chan a ", "p1", NOW - dt.timedelta(hours=9), "P")], TRACE_SCHEMA), root,
                "epg_export_to_ott_trace")
    write_table(spark.createDataFrame([("0x1_0x1_0", "Phim", "Drama")], GENRE_SCHEMA), root, "genre")
    params = GuideParams(as_of=AS_OF, now=NOW, partners=("p1", "p2"))
    store = GuideStore(spark, str(tmp_path / "out"), TableSet(spark, root))
    with store.run() as run:
        publish_ott(run, params)
    written = store.tables()
    files = {(r["servicename"], r["partner"]): (r["traceid"], r["n_airings"]) for r in written.ott_report.collect()}
    # Chan B has an airing without any title, so its file is withheld.
    assert files == {("Chan A", "p1"): (5, 1), ("Chan A", "p2"): (1, 1)}
    docs = spark.read.text(list(store.files("ott_json").values())).collect()
    assert len(docs) == 2 and all(json.loads(d["value"])["channel"] == "Chan A" for d in docs)
    sent = {r["broadcast_id"]: r["generate_json_status"]
            for r in written.epg_export_data.collect()}
    assert sent == {"a1": "1", "b1": "0", "b2": "0"}
    trace = written.epg_export_to_ott_trace
    assert trace.count() == 3 and trace.filter(F.col("ack") == "I").count() == 2


def test_restricted_programmes_lose_streaming_rights_off_premium(spark):
    svc = services(spark, service(1, "Own", source="HDVN"), service(2, "Other"))
    rows = export(spark, {"broadcast_id": "a", "channel_id": 1, "program_id": 9, "ott_enabled": "Y"},
                  {"broadcast_id": "b", "channel_id": 2, "program_id": 9, "ott_enabled": "Y"},
                  {"broadcast_id": "c", "channel_id": 2, "program_id": 8, "ott_enabled": "Y"})
    listed = spark.createDataFrame([(1, 9), (2, 9), (2, 9)], "channel_id long, program_id long")
    got = {r["broadcast_id"]: (r["ott_enabled"], r["withdrawn"]) for r in ott.apply_ott_rights(rows, svc, listed).collect()}
    assert got == {"a": ("Y", False), "b": ("N", True), "c": ("Y", False)}
