"""Timeline operators against brute-force versions on generated timelines."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from airtime.operators import timeline

BASE = dt.datetime(2025, 6, 1)
SCHEMA = "channel_id long, broadcast_id string, stb_start_time timestamp_ntz, stb_end_time timestamp_ntz, " \
         "changetypeex string"


def _random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # Channel 1 is hot (most rows) and spans several days; odd rows overlap, nest, touch or are empty.
        channel = 1 if rng.random() < 0.6 else rng.randint(2, 4)
        start = BASE + dt.timedelta(minutes=rng.randint(0, 4 * 24 * 60))
        length = rng.choice([0, 5, 30, 60, 90, 240, 600, 1500, 3000])
        end = start + dt.timedelta(minutes=length)
        flag = rng.choice(["C", "C", "C", "D", None])
        rows.append((channel, f"B{i:04d}", start, end, flag))
    rows.append((9, "Z1", BASE, BASE + dt.timedelta(days=3), "C"))
    rows.append((9, "Z2", BASE + dt.timedelta(days=1), BASE + dt.timedelta(days=1, minutes=5), "C"))
    return rows


def _brute_scan(rows):
    """Per channel, in (start, id) order: running max end (inclusive) and next start."""
    out = {}
    by_channel = {}
    for r in rows:
        by_channel.setdefault(r[0], []).append(r)
    for ch, items in by_channel.items():
        items.sort(key=lambda r: (r[2], r[1]))
        run = None
        for i, r in enumerate(items):
            prev = run
            run = r[3] if run is None else max(run, r[3])
            nxt = items[i + 1][2] if i + 1 < len(items) else None
            out[r[1]] = (run, prev, nxt)
    return out


def test_two_level_scan_matches_single_pass(spark):
    rows = _random_rows(7)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["broadcast_id"]: (r["run_end"], r["prev_run_end"], r["next_start"])
           for r in timeline.timeline_scan(df, ["channel_id"], "stb_start_time", "stb_end_time",
                                           "broadcast_id").collect()}
    assert got == _brute_scan(rows)


def test_fill_holes_closes_only_true_gaps(spark):
    def t(h):
        return BASE + dt.timedelta(hours=h)

    rows = [(1, "a", t(0), t(1), "C"),      # gap to b: stretched to 2
            (1, "b", t(2), t(5), "C"),      # long airing holding c
            (1, "c", t(3), t(4), "C"),      # nested: next start 4.5 is before the running end 5
            (1, "d", t(4.5), t(6), "C"),    # overlaps b; gap to e: stretched to 7
            (1, "x", t(6.5), t(6.6), "D"),  # deleted: ignored and unchanged
            (1, "e", t(7), t(8), "C"),      # last row keeps its end
            (2, "o", t(0), t(1), "C"), (2, "p", t(3), t(4), "C")]  # not premium
    df = spark.createDataFrame(rows, SCHEMA)
    premium = spark.createDataFrame([(1,)], "channel_id long")
    got = {r["broadcast_id"]: r["stb_end_time"] for r in timeline.fill_holes(df, premium, "channel_id").collect()}
    assert got == {"a": t(2), "b": t(5), "c": t(4), "d": t(7), "x": t(6.6), "e": t(8), "o": t(1), "p": t(4)}


def test_gaps_and_coverage_match_brute_force(spark):
    rows = _random_rows(11)
    kept = [r for r in rows if r[4] != "D"]
    df = spark.createDataFrame(rows, SCHEMA)
    scan = _brute_scan(kept)
    expected_gaps = {r[1]: (scan[r[1]][2] - scan[r[1]][0]).total_seconds()
                     for r in kept if scan[r[1]][2] is not None and scan[r[1]][2] > scan[r[1]][0]}
    got_gaps = {r["broadcast_id"]: r["gap_seconds"] for r in timeline.timeline_gaps(df, "channel_id").collect()}
    assert got_gaps == expected_gaps

    def union_length(intervals):
        total, cur_s, cur_e = 0, None, None
        for s, e in sorted((s, e) for s, e in intervals if e > s):
            if cur_e is None or s > cur_e:
                if cur_e is not None:
                    total += (cur_e - cur_s).total_seconds()
                cur_s, cur_e = s, e
            else:
                cur_e = max(cur_e, e)
        if cur_e is not None:
            total += (cur_e - cur_s).total_seconds()
        return int(total)

    groups = {}
    for r in kept:
        groups.setdefault((r[0], r[2].date()), []).append((r[2], r[3]))
    keyed = df.filter(timeline.is_kept(F.col("changetypeex"))).withColumn("day", F.to_date("stb_start_time"))
    got = {(r["channel_id"], r["day"]): (r["n_airings"], r["covered_seconds"])
           for r in timeline.covered_seconds(keyed, ["channel_id", "day"]).collect()}
    assert got == {k: (len(v), union_length(v)) for k, v in groups.items()}


def test_overlapping_pairs_match_brute_force(spark):
    rows = [r for r in _random_rows(3, 250) if r[4] != "D"]
    df = spark.createDataFrame(rows, SCHEMA)
    expected = set()
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1]:
                overlap = (min(a[3], b[3]) - max(a[2], b[2])).total_seconds()
                if overlap > 0:
                    expected.add((a[0], a[1], b[1], int(overlap)))
    got = {(r["channel_id"], r["first_id"], r["second_id"], r["overlap_seconds"])
           for r in timeline.overlapping_pairs(df, "channel_id").collect()}
    assert got == expected


def test_scan_keeps_groups_with_null_keys(spark):
    rows = [(None, "n1", BASE, BASE + dt.timedelta(hours=1), "C"),
            (None, "n2", BASE + dt.timedelta(hours=2), BASE + dt.timedelta(hours=3), "C"),
            (1, "c1", BASE, BASE + dt.timedelta(hours=1), "C")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["broadcast_id"]: r["next_start"] for r in
           timeline.timeline_scan(df, ["channel_id"], "stb_start_time", "stb_end_time", "broadcast_id").collect()}
    assert got == {"n1": BASE + dt.timedelta(hours=2), "n2": None, "c1": None}
    covered = {r["channel_id"]: r["covered_seconds"] for r in timeline.covered_seconds(df, ["channel_id"]).collect()}
    assert covered == {None: 7200, 1: 3600}
