"""Run parameters shared by the guide jobs.

Every job takes its clock (``as_of`` and ``now``) and its knobs as explicit
parameters instead of reading the wall clock, so a run can be replayed and
tested. ``GuideParams`` bundles them; the defaults describe one fixed,
reproducible run day and are meant to be overridden by a scheduler.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class GuideParams:
    # Day the run treats as "today" (replaces CURDATE()).
    as_of: dt.date = dt.date(2025, 6, 1)
    # Timestamp written into audit columns (replaces CURRENT_TIMESTAMP()).
    now: dt.datetime = dt.datetime(2025, 6, 1, 12, 0, 0)
    # Feed times are wall-clock at this UTC offset.
    offset: str = "+07:00"
    # Import horizon: start dates from as_of to as_of + horizon_days, inclusive.
    horizon_days: int = 8
    # Premium airings shorter than this many seconds are hidden from exports.
    short_threshold: int = 180
    # Export length in days; None or 0 means one day.
    days: int | None = 1
    # Streaming partners that receive guide files.
    partners: tuple[str, ...] = ("ott_alpha", "ott_beta", "ott_gamma")
    # Host prefixed to relative image paths.
    image_host: str = "https://img.epg.example"
    # JSON delivery switches.
    force: str = "N"
    purge: str = "N"
    remove_deleted: str = "N"
    # Optional service filters (None means "no filter").
    source: str | None = None
    group: str | None = None
    channel_name: str | None = None
    service_type: str | None = None
    # Global switch for file exports: nothing is published unless it is 'Y'.
    export_enabled: str = "Y"
    extra: dict = field(default_factory=dict)

    def with_(self, **changes) -> "GuideParams":
        return replace(self, **changes)

    @property
    def export_days(self) -> int:
        return normalize_days(self.days)

    @property
    def offset_seconds(self) -> int:
        return offset_seconds(self.offset)


def normalize_days(days: int | None) -> int:
    """NULL or 0 days means one day."""
    return 1 if not days else int(days)


def offset_seconds(offset: str) -> int:
    """Parse a ``+HH:MM`` / ``-HH:MM`` offset into seconds east of UTC."""
    text = offset.strip()
    sign = -1 if text.startswith("-") else 1
    body = text.lstrip("+-")
    hours, _, minutes = body.partition(":")
    return sign * (int(hours) * 3600 + int(minutes or 0) * 60)


DEFAULT_PARAMS = GuideParams()
