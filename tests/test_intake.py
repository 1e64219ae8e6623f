"""Feed selection, validation and batching on hand-built feed rows."""

from __future__ import annotations

import datetime as dt

from builders import feed

from airtime.operators import intake

AS_OF = dt.date(2024, 1, 10)


def _ids(df):
    return sorted(r["broadcast_id"] for r in df.select("broadcast_id").collect())


def test_premium_selection_duration_and_horizon(spark):
    rows = feed(
        spark,
        {"broadcast_id": "short", "from_source": "HDVN", "start_date": "10/01/2024", "end_date": "10/01/2024",
         "start_time": "10:00:00", "end_time": "10:02:59"},
        {"broadcast_id": "exact", "from_source": "hdvn ", "start_date": "10/01/2024", "end_date": "10/01/2024",
         "start_time": "10:00:00", "end_time": "10:03:00"},
        {"broadcast_id": "yesterday", "from_source": "HDVN", "start_date": "9/1/2024", "end_date": "9/1/2024"},
        {"broadcast_id": "last_day", "from_source": "HDVN", "start_date": "18/01/2024", "end_date": "18/01/2024"},
        {"broadcast_id": "too_far", "from_source": "HDVN", "start_date": "19/01/2024", "end_date": "19/01/2024"},
        {"broadcast_id": "no_end", "from_source": "HDVN", "start_date": "10/01/2024", "end_date": None},
        {"broadcast_id": "processed", "from_source": "HDVN", "start_date": "10/01/2024", "status": "1"},
        {"broadcast_id": "null_status", "from_source": "HDVN", "start_date": "10/01/2024", "status": None},
    )
    assert _ids(intake.select_premium_feed(rows, AS_OF)) == ["exact", "last_day"]


def test_national_and_third_party_split(spark):
    rows = feed(
        spark,
        {"broadcast_id": "n1", "channel_name": "VTV1 ", "from_source": "HDVN", "start_date": "10/01/2024"},
        {"broadcast_id": "n2", "channel_name": "vtv9", "from_source": "VTV", "start_date": "10/01/2024"},
        {"broadcast_id": "t1", "channel_name": "Other", "from_source": "3RD", "start_date": "10/01/2024"},
        {"broadcast_id": "t_null", "channel_name": None, "from_source": "3RD", "start_date": "10/01/2024"},
        {"broadcast_id": "p1", "channel_name": "Other", "from_source": "HDVN", "start_date": "10/01/2024"},
        {"broadcast_id": "vtv10", "channel_name": "VTV10", "from_source": "VTV", "start_date": "10/01/2024"},
    )
    assert _ids(intake.select_national_feed(rows, AS_OF)) == ["n1", "n2"]
    assert _ids(intake.select_third_party_feed(rows, AS_OF)) == ["t1", "vtv10"]


def test_validation_reasons(spark):
    rows = feed(
        spark,
        {"broadcast_id": "bad_date", "start_date": "31/02/2024"},
        {"broadcast_id": "bad_time", "start_time": "24:00:00"},
        {"broadcast_id": "long_title", "title_en": "x" * 125},
        {"broadcast_id": "dup", "title_vi": "một"},
        {"broadcast_id": "dup", "title_vi": "hai"},
        {"broadcast_id": "copy"}, {"broadcast_id": "copy"},
        {"broadcast_id": "premium_nulls", "from_source": "HDVN", "channel_name": None, "program_id": None},
        {"broadcast_id": "third_nulls", "channel_name": None, "program_id": None},
    )
    got = {(r["broadcast_id"], tuple(r["reasons"])) for r in intake.validate_feed(rows).collect()}
    assert got == {
        ("bad_date", ("bad_date:start_date",)),
        ("bad_time", ("bad_time:start_time",)),
        ("long_title", ("long:title_en",)),
        ("dup", ("repeated_id",)),
        ("copy", ()),
        ("premium_nulls", ()),
        ("third_nulls", ("null:channel_name", "null:program_id")),
    }


def test_take_batch_orders_by_real_date(spark):
    rows = feed(
        spark,
        {"broadcast_id": "feb", "from_source": "HDVN", "start_date": "01/02/2024", "end_date": "01/02/2024"},
        {"broadcast_id": "jan", "from_source": "HDVN", "start_date": "30/01/2024", "end_date": "30/01/2024"},
    )
    got = intake.take_batch(rows, dt.date(2024, 1, 29), n=1).collect()
    assert [(r["broadcast_id"], r["rank"]) for r in got] == [("jan", 1)]


def test_import_counts_lists_every_feed(spark):
    rows = feed(spark, {"broadcast_id": "n1", "channel_name": "VTV2", "from_source": "VTV",
                        "start_date": "10/01/2024"})
    got = {r["feed"]: r["n_rows"] for r in intake.import_counts(rows, AS_OF).collect()}
    assert got == {"premium": 0, "national": 1, "third_party": 0}
