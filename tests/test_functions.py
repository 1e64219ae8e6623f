"""Column expressions: feed dates and times, accents, folding and text clean-up."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from airtime.functions import feedtime, text


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_feed_date_accepts_padding_and_rejects_other_spellings(spark):
    values = ["05/01/2024", "5/1/2024", "31/02/2025", "2025-05-04", "5/1/25", "", None, "05/01/2024 "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["d"] for r in df.select(feedtime.feed_date(F.col("v")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None, None, None, None, None]


def test_feed_time_range(spark):
    values = ["0:00:00", "23:59:59", "24:00:00", "25:61:00", "12:00", "7:05:09", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r["s"] for r in df.select(feedtime.feed_time_seconds(F.col("v")).alias("s")).collect()]
    assert got == [0, 86399, None, None, None, 7 * 3600 + 5 * 60 + 9, None]


def test_local_time_to_utc_and_epoch(spark):
    df = spark.createDataFrame([("05/01/2024", "06:30:00")], "d string, t string")
    row = df.select(
        feedtime.shift_seconds(feedtime.local_timestamp(F.col("d"), F.col("t")), -25200).alias("utc"),
        feedtime.local_epoch(F.col("d"), F.col("t"), 25200).alias("epoch")).first()
    assert row["utc"] == dt.datetime(2024, 1, 4, 23, 30)
    assert row["epoch"] == 1704411000


def test_unaccent_composed_and_decomposed(spark):
    assert _one(spark, text.unaccent, "Đêm Nhạc ước") == "Dem Nhac uoc"
    assert _one(spark, text.unaccent, unicodedata.normalize("NFD", "Đêm Nhạc ước")) == "Dem Nhac uoc"
    assert _one(spark, text.unaccent, "Plain ASCII  Text ") == "Plain ASCII  Text "
    assert _one(spark, text.unaccent, None) is None


def test_fold_name_ignores_case_accents_and_trailing_spaces(spark):
    assert _one(spark, text.fold_name, "VTV1  ") == "vtv1"
    assert _one(spark, text.fold_name, "Đài Hà Nội ") == "dai ha noi"
    assert _one(spark, text.fold_name, " lead") == " lead"
    assert _one(spark, text.fold_name_both, "  Lead Space ") == "lead space"


def test_clean_text(spark):
    assert _one(spark, text.clean_text, "  a \t  b  ") == "a b"
    assert _one(spark, text.clean_text, "   ") is None
    assert _one(spark, text.clean_text, " x ") == "x"
    assert _one(spark, text.clean_text, None) is None


def test_absolute_url(spark):
    host = "https://img.test"
    assert _one(spark, lambda c: text.absolute_url(c, host), "/p/1.jpg") == "https://img.test/p/1.jpg"
    assert _one(spark, lambda c: text.absolute_url(c, host), "HTTP://x/1.jpg") == "HTTP://x/1.jpg"
    assert _one(spark, lambda c: text.absolute_url(c, host), "") is None


def _python_date(text):
    import re
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    day, month, year = (int(p) for p in text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def _python_seconds(text):
    import re
    match = re.fullmatch(r"([0-9]{1,2}):([0-9]{2}):([0-9]{2})", text or "")
    if not match:
        return None
    h, m, s = (int(g) for g in match.groups())
    return h * 3600 + m * 60 + s if h <= 23 and m <= 59 and s <= 59 else None


def test_parsing_matches_a_plain_parser_on_generated_spellings(spark):
    import random
    rng = random.Random(17)
    dates, times = [], []
    for _ in range(3000):
        d, m, y = rng.randint(0, 32), rng.randint(0, 13), rng.choice([2024, 2025, 25, 1999, 12025])
        pad_d, pad_m = rng.random() < 0.5, rng.random() < 0.5
        text = f"{d:02d}" if pad_d else str(d)
        text += "/" + (f"{m:02d}" if pad_m else str(m)) + f"/{y}"
        dates.append(rng.choice([text, text, text, f" {text}", text.replace("/", "-")]))
        h, mi, s = rng.randint(0, 26), rng.randint(0, 61), rng.randint(0, 61)
        times.append(rng.choice([f"{h}:{mi:02d}:{s:02d}", f"{h:02d}:{mi:02d}:{s:02d}", f"{h}:{mi}:{s}", f"{h}:{mi:02d}"]))
    df = spark.createDataFrame(list(zip(dates, times)), "d string, t string")
    got = df.select("d", "t", feedtime.feed_date(F.col("d")).alias("pd"),
                    feedtime.feed_time_seconds(F.col("t")).alias("pt")).collect()
    assert all(r["pd"] == _python_date(r["d"]) for r in got)
    assert all(r["pt"] == _python_seconds(r["t"]) for r in got)
    assert sum(r["pd"] is not None for r in got) > 500 and sum(r["pt"] is not None for r in got) > 500


def test_times_do_not_depend_on_the_session_zone(spark):
    """02:30 on this day doesn't exist in New York."""
    from airtime.functions.feedtime import seconds_between, truncated, utc_text

    text = "2025-03-09 02:30:45"
    row = spark.range(1).select(F.lit(text).cast("timestamp_ntz").alias("t"), F.lit("2025-03-09 00:30:45").cast("timestamp_ntz").alias("s"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        result = row.select(utc_text(F.col("t")).alias("text"), truncated(F.col("t"), "HOUR").alias("hour"),
                            seconds_between(F.col("s"), F.col("t")).alias("seconds"))
        assert result.schema["hour"].dataType.typeName() == "timestamp_ntz"
        assert tuple(result.select("text", F.col("hour").cast("string"), "seconds").first()) == (
            "2025-03-09T02:30:45Z", "2025-03-09 02:00:00", 7200)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
