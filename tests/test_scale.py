"""Mechanics that keep the jobs distributed: numbering, size guards and pushed-down filters."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from airtime.config import DEFAULT_PARAMS
from airtime.functions.feedtime import date_spellings, in_date_range
from airtime.operators.ranking import number_rows
from airtime.plans import feed, ott


def test_number_rows_is_a_global_order_over_many_partitions(spark):
    rng = random.Random(5)
    keys = [(rng.randint(0, 50), f"k{i:04d}") for i in range(600)]
    df = spark.createDataFrame(keys, "a int, b string").repartition(13)
    got = {r["b"]: r["rank"] for r in number_rows(df, [F.col("a"), F.col("b")], "rank", 16).collect()}
    expected = {b: i + 1 for i, (a, b) in enumerate(sorted(keys))}
    assert got == expected


def test_number_rows_gives_copies_consecutive_distinct_ranks(spark):
    df = spark.createDataFrame([("x",)] * 5 + [("a",)] * 3, "v string")
    got = sorted((r["v"], r["rank"]) for r in number_rows(df, [F.col("v")], "rank", 4).collect())
    assert [r for _, r in got] == list(range(1, 9))
    assert {r for v, r in got if v == "a"} == {1, 2, 3}


def test_number_rows_is_exact_when_borders_are_sampled(spark, tmp_path):
    """Enough rows for Spark to sample borders, from files, with a column besides the key."""
    path = str(tmp_path / "keys")
    spark.range(600_000).select(F.sha1(F.col("id").cast("string")).alias("key"), F.rand(1).alias("other")).write.parquet(path)
    for parts in (8, 21):
        got = number_rows(spark.read.parquet(path), [F.col("key")], "rank", parts)
        total = got.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank"), F.count("other")).first()
        assert tuple(total) == (600_000, 1, 600_000, 600_000)


def test_date_spellings_cover_padding_variants():
    assert date_spellings(dt.date(2025, 6, 1), dt.date(2025, 6, 1)) == ["01/06/2025", "01/6/2025", "1/06/2025",
                                                                       "1/6/2025"]
    # Two-digit days have two spellings (month padded or not), one-digit days four: 2 + 2 + 9 * 4 + 2.
    assert len(date_spellings(dt.date(2025, 5, 30), dt.date(2025, 6, 10))) == 42


def test_date_range_filter_keeps_exact_semantics(spark):
    values = ["31/05/2025", "1/6/2025", "01/06/2025 ", "02/06/2025", None, "2025-06-01"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r["d"] for r in df.filter(in_date_range(F.col("d"), dt.date(2025, 5, 31), dt.date(2025, 6, 1))).collect()]
    assert got == ["31/05/2025", "1/6/2025"]


def _scan_filters(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "FileScan" in line)


def test_feed_selection_and_export_window_reach_the_parquet_scan(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    scan = _scan_filters(feed.select_premium_feed(spark, folder))
    assert "EqualTo(status,0)" in scan and "In(start_date" in scan
    scan = _scan_filters(ott.detect_changes(spark, folder, DEFAULT_PARAMS))
    assert "In(broadcast_date" in scan
    assert "ReadSchema: struct<broadcast_date:string,channel_id:bigint,generate_json_status:string>" in scan


def test_written_tables_are_day_partitioned_and_windows_prune(spark, tmp_path):
    from builders import export

    from airtime.operators import ott as ott_ops
    from airtime.sources.tables import write_table

    rows = export(spark, {"broadcast_id": "a", "broadcast_date": "01/06/2025"},
                  {"broadcast_id": "b", "broadcast_date": "2/6/2025"},
                  {"broadcast_id": "c", "broadcast_date": ""},
                  {"broadcast_id": "d", "broadcast_date": "20/05/2025"})
    root = str(tmp_path)
    write_table(rows, root, "epg_export_data")
    parts = sorted(p for p in os.listdir(os.path.join(root, "epg_export_data.parquet")) if p.startswith("broadcast_day="))
    assert parts == ["broadcast_day=2025-05-20", "broadcast_day=2025-06-01", "broadcast_day=2025-06-02",
                     "broadcast_day=__HIVE_DEFAULT_PARTITION__"]
    back = spark.read.parquet(os.path.join(root, "epg_export_data.parquet"))
    # The date text is kept as written, the empty one included.
    assert sorted(r["broadcast_date"] for r in back.collect()) == ["", "01/06/2025", "2/6/2025", "20/05/2025"]
    window = ott_ops.export_window(back, dt.date(2025, 6, 1), 2)
    assert sorted(r["broadcast_id"] for r in window.collect()) == ["a", "b"]
    assert "PartitionFilters: [isnotnull(broadcast_day" in _scan_filters(window)
