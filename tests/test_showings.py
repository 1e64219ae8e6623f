"""Other showings of a programme against a search through all airings. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from airtime.operators.showings import repeat_showings
from builders import export

BASE = dt.datetime(2025, 5, 30, 22)


def expected(rows: list[dict]) -> dict:
    kept = [r for r in rows if r["changetypeex"] != "D" and r["program_id"]]
    out = {}
    for own in kept:
        found = []
        for sign in (1, -1):
            others = [r for r in kept if r["program_id"] == own["program_id"] and r["stb_start_time"] and own["stb_start_time"]
                      and sign * (r["stb_start_time"] - own["stb_start_time"]) > dt.timedelta(0)]
            best = min(others, default=None, key=lambda r: (sign * (r["stb_start_time"] - BASE), r["channel_id"] != own["channel_id"],
                                                            r["broadcast_id"]))
            found += [best["broadcast_id"], best["channel_id"], best["stb_start_time"]] if best else [None] * 3
        out[own["broadcast_id"]] = tuple(found)
    return out


def test_showings_around_each_airing(spark):
    """A programme shown most of the time over several months, ties on several channels, deleted and undated airings."""
    draw = random.Random(5)
    rows = [{"broadcast_id": f"S{i:03d}", "program_id": draw.choice([0, 1, 1, 1, 2, 3, None]), "channel_id": draw.randint(1, 3),
             "stb_start_time": BASE + dt.timedelta(hours=6 * draw.randint(0, 40), days=45 * draw.randint(0, 3)),
             "changetypeex": draw.choice(["C", "C", "C", "D", None])} for i in range(400)]
    rows += [{"broadcast_id": "ONCE", "program_id": 9, "channel_id": 1, "stb_start_time": BASE, "changetypeex": "C"},
             {"broadcast_id": "UNDATED", "program_id": 1, "channel_id": 1, "stb_start_time": None, "changetypeex": "C"}]
    got = {r[0]: tuple(r[1:]) for r in repeat_showings(export(spark, *rows)).collect()}
    assert got == expected(rows)
    assert got["ONCE"] == got["UNDATED"] == (None,) * 6


def test_no_airings(spark):
    assert repeat_showings(export(spark).limit(0)).count() == 0
