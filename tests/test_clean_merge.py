"""Cleaning steps and merges on hand-built rows, and the laws of a full import."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from builders import feed, genres, service, services
from pyspark.sql import functions as F

from airtime.config import GuideParams
from airtime.operators import clean, merge
from airtime.plans import importing
from airtime.sources.tables import BROADCAST_COLUMNS, PROGRAM_COLUMNS, TableSet, write_table

NOW = dt.datetime(2024, 1, 10, 12)


def test_resolve_channels(spark):
    svc = services(spark, service(1001, "VTV1"), service(1002, "VTV1 SD"), service(7, "Shared"), service(5, "Shared"))
    rows = feed(spark, {"broadcast_id": "a", "channel_id": 0, "channel_name": "vtv1 "},
                {"broadcast_id": "b", "channel_id": 0, "channel_name": "nowhere"},
                {"broadcast_id": "c", "channel_id": None, "channel_name": "nowhere"},
                {"broadcast_id": "d", "channel_id": None, "channel_name": "SHARED"},
                {"broadcast_id": "e", "channel_id": 42, "channel_name": "VTV1"})
    got = {r["broadcast_id"]: r["channel_id"] for r in clean.resolve_channels(rows, svc).collect()}
    assert got == {"a": 1001, "b": 0, "c": None, "d": 5, "e": 42}


def test_generated_code_uses_repaired_genre(spark):
    rows = feed(spark, {"broadcast_id": "a", "title_en": "Đêm Nhạc", "genre_id": "GX", "program_id": "0"},
                {"broadcast_id": "b", "genre_id": "0X1_0x1_0 ", "program_id": " P9"},
                {"broadcast_id": "c", "title_en": None, "program_id": None})
    coded = clean.assign_program_codes(clean.repair_genres(rows, genres(spark)))
    got = {r["broadcast_id"]: (r["genre_id"], r["program_code"]) for r in coded.collect()}
    assert got == {"a": ("0x0_0x0_0", "Dem Nhac_0x0_0x0_0"), "b": ("0X1_0x1_0 ", " P9"), "c": ("0x1_0x1_0", None)}


def test_spillover_only_off_premium(spark):
    svc = services(spark, service(1, "Prem", source="HDVN "), service(2, "Other"))
    rows = feed(spark, {"broadcast_id": "p", "channel_id": 1, "broadcast_date": "04/01/2024"},
                {"broadcast_id": "o", "channel_id": 2, "broadcast_date": "04/01/2024"},
                {"broadcast_id": "same", "channel_id": 2},
                {"broadcast_id": "unknown", "channel_id": 0, "broadcast_date": "4/1/2024"})
    got = {r["broadcast_id"]: r["change_type"] for r in clean.flag_spillover(rows, svc).collect()}
    assert got == {"p": "C", "o": "D", "same": "C", "unknown": "D"}


def _batch(spark, *rows):
    return clean.derive_times(clean.assign_program_codes(feed(spark, *rows)), 25200)


def test_upsert_broadcasts_overwrites_with_nulls_and_keeps_creator(spark):
    old = spark.createDataFrame(
        [("B1", "0", 11, "05/01/2024", "05/01/2024", "09:00:00", "05/01/2024", "10:00:00", 7, "/old.jpg",
          NOW, NOW, "VTV", "C"),
         ("B9", "0", 11, "05/01/2024", "05/01/2024", "09:00:00", "05/01/2024", "10:00:00", 8, "/keep.jpg",
          NOW, NOW, "VTV", "C")],
        ", ".join(f"{c} {t}" for c, t in zip(BROADCAST_COLUMNS, [
            "string", "string", "long", "string", "string", "string", "string", "string", "long", "string",
            "timestamp_ntz", "timestamp_ntz", "string", "string"])))
    batch = _batch(spark, {"broadcast_id": "B1", "image_url": None, "from_source": "3RD"},
                   {"broadcast_id": "B2", "from_source": "3RD"})
    got = {r["id"]: r for r in merge.upsert_broadcasts(old, batch).collect()}
    assert set(got) == {"B1", "B2", "B9"}
    assert got["B1"]["imageurl"] is None and got["B1"]["usercreated"] == "VTV" and got["B1"]["programid"] == 0
    assert got["B2"]["usercreated"] == "3RD"
    assert got["B9"]["imageurl"] == "/keep.jpg" and got["B9"]["programid"] == 8


def _program_table(spark, rows):
    types = ["long"] + ["string"] * 16 + ["timestamp_ntz", "timestamp_ntz", "long"]
    schema = ", ".join(f"{c} {t}" for c, t in zip(PROGRAM_COLUMNS, types))
    return spark.createDataFrame(rows, schema)


def test_upsert_programs_latest_airing_wins_and_ids_continue(spark):
    catalogue = _program_table(spark, [
        (5, "KNOWN", "0x1_0x1_0", "old", "cũ", None, None, None, None, None, None, None, None, None, None,
         "Y", "VTV", NOW, None, 60)])
    batch = _batch(spark,
                   {"broadcast_id": "x1", "program_id": "NEW", "title_en": "early", "start_time": "08:00:00"},
                   {"broadcast_id": "x2", "program_id": "new ", "title_en": "late", "start_time": "20:00:00",
                    "end_time": "21:00:00"},
                   {"broadcast_id": "x3", "program_id": "known ", "title_en": "fresh"},
                   {"broadcast_id": "x4", "program_id": "ANOTHER"})
    got = {r["program_code"]: r for r in merge.upsert_programs(catalogue, batch, NOW).collect()}
    assert got["KNOWN"]["programid"] == 5 and got["KNOWN"]["title_en"] == "fresh"
    assert got["KNOWN"]["user_created"] == "VTV" and got["KNOWN"]["date_updated"] == NOW
    assert got["ANOTHER"]["programid"] == 6
    new_code = [c for c in got if c.lower().strip() == "new"]
    assert len(new_code) == 1 and got[new_code[0]]["programid"] == 7
    assert got[new_code[0]]["title_en"] == "late"


def test_feeds_merge_in_their_order_only_when_ranked(spark):
    """One batch takes the latest airing of a code; feeds imported one after another leave the last feed's row."""
    catalogue = _program_table(spark, [])
    batch = _batch(spark, {"broadcast_id": "p", "program_id": "SHARED", "title_en": "premium", "start_time": "20:00:00"},
                   {"broadcast_id": "t", "program_id": "shared", "title_en": "third", "start_time": "08:00:00"},
                   {"broadcast_id": "q", "program_id": "ZED"}, {"broadcast_id": "u", "program_id": "ALPHA"})
    ids = lambda rows: {r["program_code"].upper(): (r["programid"], r["title_en"]) for r in rows.collect()}
    one = ids(merge.upsert_programs(catalogue, batch, NOW))
    assert one["SHARED"][1] == "premium" and (one["ALPHA"][0], one["SHARED"][0], one["ZED"][0]) == (1, 2, 3)
    ranked = batch.withColumn("feed_rank", F.when(F.col("broadcast_id").isin("p", "q"), 0).otherwise(2))
    in_order = ids(merge.upsert_programs(catalogue, ranked, NOW))
    assert in_order["SHARED"][1] == "third" and (in_order["SHARED"][0], in_order["ZED"][0], in_order["ALPHA"][0]) == (1, 2, 3)


def test_suppress_short_airings(spark):
    rows = spark.createDataFrame(
        [("a", True, 179, "C"), ("b", True, 180, "C"), ("c", False, 60, "C"), ("d", False, 61, "C"),
         ("e", False, None, "C")], "broadcast_id string, is_premium boolean, duration long, changetypeex string")
    got = {r["broadcast_id"]: r["changetypeex"] for r in merge.suppress_short_airings(rows, 180).collect()}
    assert got == {"a": "D", "b": "C", "c": "D", "d": "C", "e": "C"}


def _tables(spark, root, records):
    write_table(records, root, "epg_record")
    write_table(services(spark, service(11, "Test One"), service(12, "VTV1", source="VTV"),
                         service(13, "Prem", source="HDVN")), root, "channel_service")
    write_table(genres(spark), root, "genre")
    write_table(_program_table(spark, []), root, "program")
    empty_batch = _batch(spark, {}).filter(F.lit(False))
    write_table(merge.upsert_broadcasts(spark.createDataFrame([], ", ".join(
        f"{c} {t}" for c, t in zip(BROADCAST_COLUMNS, ["string", "string", "long", "string", "string", "string",
                                                       "string", "string", "long", "string", "timestamp_ntz",
                                                       "timestamp_ntz", "string", "string"]))), empty_batch),
                root, "broadcast")
    write_table(merge.build_export_rows(empty_batch, spark.createDataFrame([], "id string, programid long"), NOW),
                root, "epg_export_data")
    return TableSet(spark, root)


def test_import_is_idempotent_and_marks_processed(spark):
    root = tempfile.mkdtemp(prefix="import-test-")
    records = feed(
        spark,
        {"broadcast_id": "p1", "channel_name": "Prem", "channel_id": 0, "from_source": "HDVN",
         "start_date": "10/01/2024", "end_date": "10/01/2024", "program_id": "0", "title_en": "Đêm"},
        {"broadcast_id": "n1", "channel_name": "VTV1", "channel_id": None, "from_source": "VTV",
         "start_date": "11/01/2024", "end_date": "11/01/2024", "end_time": "10:01:00", "program_id": "PX"},
        {"broadcast_id": "t1", "start_date": "12/01/2024", "end_date": "12/01/2024", "program_id": "PX"},
        {"broadcast_id": "t1", "start_date": "12/01/2024", "end_date": "12/01/2024", "program_id": "PX"},
        {"broadcast_id": "late", "start_date": "01/01/2024", "end_date": "01/01/2024"},
    )
    tables = _tables(spark, os.path.join(root, "in"), records)
    params = GuideParams(as_of=dt.date(2024, 1, 10), now=NOW)
    first = importing.run_import(spark, tables, os.path.join(root, "run1"), params)
    summary = {r["broadcast_id"]: r for r in first.import_summary.collect()}
    assert set(summary) == {"p1", "n1", "t1"}
    assert summary["p1"]["feed"] == "premium" and summary["p1"]["channel_id"] == 13
    assert summary["p1"]["program_code"] == "Dem_0x1_0x1_0"
    assert summary["n1"]["channel_id"] == 12 and summary["n1"]["changetypeex"] == "D"
    assert summary["n1"]["program_id"] == summary["t1"]["program_id"] != 0
    marked = {(r["broadcast_id"], r["status"]) for r in first.epg_record.collect()}
    assert ("late", "0") in marked and ("t1", "1") in marked
    assert first.epg_record.count() == records.count()

    second = importing.run_import(spark, first, os.path.join(root, "run2"), params)
    assert second.import_summary.count() == 0
    for name in ["broadcast", "program", "epg_export_data", "epg_record"]:
        assert sorted(map(tuple, second.read(name).collect()), key=repr) == \
            sorted(map(tuple, first.read(name).collect()), key=repr)


def test_one_pass_import_equals_feeds_in_order(spark):
    root = tempfile.mkdtemp(prefix="order-test-")
    records = feed(
        spark,
        {"broadcast_id": "p1", "channel_name": "Prem", "from_source": "HDVN", "start_date": "10/01/2024",
         "end_date": "10/01/2024", "program_id": "ZED", "title_en": "premium title"},
        {"broadcast_id": "n1", "channel_name": "VTV1", "from_source": "VTV", "start_date": "10/01/2024",
         "end_date": "10/01/2024", "program_id": "zed", "title_en": "national title", "start_time": "05:00:00"},
        {"broadcast_id": "t1", "start_date": "10/01/2024", "end_date": "10/01/2024", "program_id": "ALPHA"},
        {"broadcast_id": "n2", "channel_name": "VTV1", "from_source": "VTV", "start_date": "10/01/2024",
         "end_date": "10/01/2024", "program_id": "BETA"},
    )
    tables = _tables(spark, os.path.join(root, "in"), records)
    params = GuideParams(as_of=dt.date(2024, 1, 10), now=NOW)
    together = importing.run_import(spark, tables, os.path.join(root, "all"), params)
    step = tables
    for i, name in enumerate(["premium", "national", "third_party"]):
        step = importing.run_import(spark, step, os.path.join(root, f"step{i}"), params, (name,))
    for name in ["program", "broadcast", "epg_export_data", "epg_record"]:
        assert sorted(map(tuple, together.read(name).collect()), key=repr) == \
            sorted(map(tuple, step.read(name).collect()), key=repr), name
    codes = {r["program_code"]: (r["programid"], r["title_en"]) for r in together.program.collect()}
    assert codes == {"ZED": (1, "national title"), "BETA": (2, "Morning Show"), "ALPHA": (3, "Morning Show")}
