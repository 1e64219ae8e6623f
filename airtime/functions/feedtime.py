"""Date and time expressions for feed text.

Feed dates are ``d/m/yyyy`` text with optional zero padding; times are
``H:MM:SS`` from 0:00:00 to 23:59:59. Anything else is unparsable and yields
NULL rather than an error. Epoch seconds are computed arithmetically from the
parsed date and the fixed offset, so results never depend on the session time
zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"


def feed_date(col: Column) -> Column:
    """Parse day/month/year text; NULL when the spelling or the date is invalid."""
    return F.when(col.rlike(DATE_PATTERN), F.try_to_date(col, "d/M/yyyy"))


def feed_time_seconds(col: Column) -> Column:
    """Seconds since midnight of H:MM:SS text; NULL outside 0:00:00..23:59:59."""
    hours = F.regexp_extract(col, TIME_PATTERN, 1).cast("int")
    minutes = F.regexp_extract(col, TIME_PATTERN, 2).cast("int")
    seconds = F.regexp_extract(col, TIME_PATTERN, 3).cast("int")
    valid = col.rlike(TIME_PATTERN) & (hours <= 23) & (minutes <= 59) & (seconds <= 59)
    return F.when(valid, hours * 3600 + minutes * 60 + seconds)


def local_timestamp(date_col: Column, time_col: Column) -> Column:
    """Wall-clock timestamp (without zone) of a feed date and time."""
    day = feed_date(date_col)
    secs = feed_time_seconds(time_col)
    return F.timestamp_add("SECOND", secs, day.cast("timestamp_ntz"))


def local_epoch(date_col: Column, time_col: Column, offset_secs: int) -> Column:
    """Epoch seconds of a wall-clock feed date and time at a fixed offset."""
    day = feed_date(date_col)
    secs = feed_time_seconds(time_col)
    return F.unix_date(day).cast("long") * 86400 + secs - F.lit(offset_secs)


def shift_seconds(ts: Column, seconds) -> Column:
    return F.timestamp_add("SECOND", seconds if isinstance(seconds, Column) else F.lit(seconds), ts)


def clock_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 on the clock that a timestamp without zone shows, whatever the session's zone."""
    return F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def seconds_between(start: Column, end: Column) -> Column:
    return clock_seconds(end) - clock_seconds(start)


def truncated(ts: Column, unit: str) -> Column:
    """The start of the DAY, HOUR or MINUTE; unlike ``date_trunc`` it keeps a timestamp without zone as it is."""
    length = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60}[unit]
    day = ts.cast("date").cast("timestamp_ntz")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.timestamp_add("SECOND", (seconds - seconds % length).cast("int"), day)


def utc_text(ts: Column) -> Column:
    """A UTC time without zone as ISO 8601 text."""
    text = ts.cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("Z"))


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def date_spellings(first: dt.date, last: dt.date) -> list[str]:
    """Every day/month/year spelling (with and without zero padding) of the days in [first, last]."""
    spellings = []
    day = first
    while day <= last:
        for d in {f"{day.day:02d}", str(day.day)}:
            for m in {f"{day.month:02d}", str(day.month)}:
                spellings.append(f"{d}/{m}/{day.year}")
        day += dt.timedelta(days=1)
    return sorted(spellings)


def in_date_range(date_text: Column, first: dt.date, last: dt.date) -> Column:
    """Feed date text within [first, last].

    The text cannot be compared as a date inside the Parquet reader, but a day has
    few spellings, so an IN list on the raw text is pushed down to the scan
    (row-group statistics and dictionary filtering) ahead of the exact test.
    """
    day = feed_date(date_text)
    exact = day.between(date_lit(first), date_lit(last))
    return date_text.isin(date_spellings(first, last)) & exact


def in_export_window(date_text: Column, as_of: dt.date, days: int) -> Column:
    """Broadcast date within [as_of - 1, as_of + days)."""
    return in_date_range(date_text, as_of - dt.timedelta(days=1), as_of + dt.timedelta(days=days - 1))


def in_horizon(date_text: Column, as_of: dt.date, horizon_days: int) -> Column:
    """Start date within [as_of, as_of + horizon], both ends included."""
    return in_date_range(date_text, as_of, as_of + dt.timedelta(days=horizon_days))
