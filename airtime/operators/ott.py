"""Streaming-partner (OTT) delivery: which services get a guide file, and what is in it.

The set of services and partners is small (a row per service and partner);
the export window is the large side. The gate is decided on the small side
first, so the window is only sliced, filled and rendered for services that
will actually be sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.config import normalize_days
from airtime.functions.feedtime import clock_seconds, in_export_window, seconds_between, shift_seconds, truncated, utc_text
from airtime.functions.text import absolute_url, clean_text, fold_code, fold_name, is_blank
from airtime.operators.clean import classify_channels
from airtime.operators.timeline import fill_holes
from airtime.sources.tables import prune_days

# Text columns cleaned for delivery, each paired with its other-language column.
TEXT_PAIRS = [("title_en", "title_vi"), ("subtitle_en", "subtitle_vi"),
              ("short_summary_en", "short_summary_vi")]
# Services whose name contains this marker are never delivered to partners.
EXCLUDED_NAME_MARKER = "usp"
# An unacknowledged ('I') delivery is retried after this many hours.
ACK_TIMEOUT_HOURS = 3


def _filter_eq(col: Column, value: str | None) -> Column:
    """Optional equality filter (case and trailing spaces ignored); no value means non-NULL."""
    if value is None:
        return col.isNotNull()
    return fold_code(col) == fold_code(F.lit(value))


def select_ott_channels(services: DataFrame, source: str | None = None, group: str | None = None,
                        channel_name: str | None = None, service_type: str | None = None) -> DataFrame:
    """Streaming-enabled services without the excluded marker, under four optional filters."""
    cond = ((F.col("ottenabled") == "Y")
            & ~F.lower(F.col("servicename")).contains(EXCLUDED_NAME_MARKER)
            & _filter_eq(F.col("source"), source)
            & _filter_eq(F.col("group_sendingott"), group)
            & _filter_eq(F.col("servicename"), channel_name)
            & _filter_eq(F.col("servicetype"), service_type))
    return services.filter(F.coalesce(cond, F.lit(False))).select(
        "serviceid", "channelid", "servicename", "servicetype", "source", "group_sendingott").distinct()


def with_partners(services: DataFrame, partners) -> DataFrame:
    """One row per service and partner; partners is a short run parameter, not data."""
    return services.withColumn("partner", F.explode(F.array(*[F.lit(p) for p in partners])))


def max_trace_ids(ott_services: DataFrame, trace: DataFrame, partners) -> DataFrame:
    """Highest trace id per (service name, partner), 0 when nothing was delivered."""
    highest = trace.groupBy(fold_code(F.col("channel_name")).alias("_name_key"),
                            fold_code(F.col("partner")).alias("_partner_key")).agg(
        F.max("traceid").alias("max_traceid"))
    pairs = with_partners(ott_services.select("servicename").distinct(), partners)
    keyed = pairs.withColumn("_name_key", fold_code(F.col("servicename"))) \
        .withColumn("_partner_key", fold_code(F.col("partner")))
    return keyed.join(highest, ["_name_key", "_partner_key"], "left").select(
        "servicename", "partner", F.coalesce("max_traceid", F.lit(0)).cast("long").alias("max_traceid"))


def _ack_rank(ack: Column) -> Column:
    return F.when(ack == "I", 2).when(ack == "P", 1).otherwise(0)


def latest_deliveries(trace: DataFrame) -> DataFrame:
    """Last delivery per (channel name, partner) as read: highest trace id, then latest, then ack."""
    rows = trace.select("channel_name", "partner", "traceid", "created", "ack").distinct()
    best = F.max_by(F.struct("traceid", "created", "ack"),
                    F.struct("traceid", "created", _ack_rank(F.col("ack"))))
    return (rows.groupBy("channel_name", "partner").agg(best.alias("_last"))
            .select("channel_name", "partner", "_last.traceid", "_last.created", "_last.ack"))


def latest_by_folded_name(trace: DataFrame) -> DataFrame:
    """Last delivery per folded channel name and partner."""
    rows = trace.select("channel_name", "partner", "traceid", "created", "ack").distinct()
    best = F.max_by(F.struct("traceid", "created", "ack"),
                    F.struct("traceid", "created", _ack_rank(F.col("ack"))))
    return (rows.groupBy(fold_name(F.col("channel_name")).alias("_name_key"),
                         fold_code(F.col("partner")).alias("_partner_key"))
            .agg(best.alias("_last"))
            .select("_name_key", "_partner_key",
                    F.col("_last.traceid").alias("last_traceid"),
                    F.col("_last.created").alias("last_created"),
                    F.col("_last.ack").alias("last_ack")))


def export_window(export: DataFrame, as_of: dt.date, days: int | None) -> DataFrame:
    """Export rows with broadcast date in [as_of - 1, as_of + days)."""
    days = normalize_days(days)
    pruned = prune_days(export, "broadcast_day", as_of - dt.timedelta(days=1), as_of + dt.timedelta(days=days - 1))
    return pruned.filter(in_export_window(F.col("broadcast_date"), as_of, days))


def detect_changes(export: DataFrame, as_of: dt.date, days: int | None) -> DataFrame:
    """Channels with window rows not yet sent."""
    return (export_window(export, as_of, days)
            .filter(F.col("generate_json_status") == "0")
            .select("channel_id").distinct())


def hours_since(created: Column, now: dt.datetime) -> Column:
    """Whole hours between the hour-truncated times."""
    hour = lambda ts: F.floor(clock_seconds(ts) / 3600)
    return hour(F.lit(now).cast("timestamp_ntz")) - hour(created)


def delivery_status(ott_services: DataFrame, trace: DataFrame, partners) -> DataFrame:
    """Pairs of (service name, partner) with the last delivery of each."""
    pairs = with_partners(ott_services.select("servicename").distinct(), partners)
    keyed = pairs.withColumn("_name_key", fold_name(F.col("servicename"))) \
        .withColumn("_partner_key", fold_code(F.col("partner")))
    return keyed.join(latest_by_folded_name(trace), ["_name_key", "_partner_key"], "left") \
        .drop("_name_key", "_partner_key")


def changed_services(ott_services: DataFrame, export: DataFrame, as_of: dt.date, days: int | None) -> DataFrame:
    """Service names whose channel (any, when a name serves several) has unsent window rows."""
    changes = detect_changes(export, as_of, days).select(F.col("channel_id").alias("channelid"))
    return (ott_services.select("servicename", "channelid").join(changes, "channelid")
            .select("servicename").distinct().withColumn("_changed", F.lit(True)))


def gate_deliveries(ott_services: DataFrame, export: DataFrame, trace: DataFrame, force: str,
                    days: int | None, partners, as_of: dt.date, now: dt.datetime) -> DataFrame:
    """Per (service, partner): send now or hold, and how many days the file covers."""
    status = delivery_status(ott_services, trace, partners)
    rows = status.join(changed_services(ott_services, export, as_of, days), "servicename", "left")
    given = normalize_days(days)
    changed = F.coalesce(F.col("_changed"), F.lit(False))
    no_history = F.col("last_traceid").isNull()
    timed_out = (F.col("last_ack") == "I") & (hours_since(F.col("last_created"), now) > ACK_TIMEOUT_HOURS)
    if force == "Y":
        send, out_days = F.lit(True), F.lit(given)
    elif force == "N":
        send = changed & F.coalesce(no_history | (F.col("last_ack") == "P") | timed_out, F.lit(False))
        out_days = F.when(send, F.when(~no_history & F.coalesce(timed_out, F.lit(False)), F.lit(1))
                          .otherwise(F.lit(given)))
    else:
        send, out_days = F.lit(False), F.lit(None)
    return rows.select("servicename", "partner", send.alias("send"), out_days.cast("int").alias("days"))


def slice_ott_schedule(export: DataFrame, ott_services: DataFrame, as_of: dt.date,
                       days: int | None) -> DataFrame:
    """Each OTT service's window rows (a channel with two services yields each row twice)."""
    window = export_window(export, as_of, days)
    services = ott_services.select("servicename", "channelid").distinct()
    return window.join(services, window["channel_id"] == services["channelid"]).drop("channelid")


def premium_services(ott_services: DataFrame, services: DataFrame) -> DataFrame:
    """Service names of premium channels."""
    premium = classify_channels(services).filter(F.col("is_premium")).select("channelid")
    return ott_services.join(premium, "channelid").select("servicename").distinct()


def enrich_texts(rows: DataFrame, genres: DataFrame, image_host: str) -> DataFrame:
    """Cleaned texts with language fall-back, genre labels and absolute image URLs."""
    out = rows
    for en, vi in TEXT_PAIRS:
        out = out.withColumn(f"_{en}", clean_text(F.col(en))).withColumn(f"_{vi}", clean_text(F.col(vi)))
    for en, vi in TEXT_PAIRS:
        out = (out.withColumn(en, F.coalesce(F.col(f"_{en}"), F.col(f"_{vi}")))
               .withColumn(vi, F.coalesce(F.col(f"_{vi}"), F.col(f"_{en}")))
               .drop(f"_{en}", f"_{vi}"))
    labels = genres.groupBy(fold_code(F.col("genreid")).alias("_genre_key")).agg(
        F.min("label_en").alias("genre_en"), F.min("label_vi").alias("genre_vi"))
    out = out.withColumn("_genre_key", fold_code(F.col("genre_id"))).join(labels, "_genre_key", "left") \
        .drop("_genre_key")
    return out.withColumn("image_url", absolute_url(F.col("image_url"), image_host))


def backdate_deleted(rows: DataFrame, as_of: dt.date, offset_secs: int) -> DataFrame:
    """Deleted airings move to local date as_of - 2, same local time of day and duration."""
    deleted = F.col("changetypeex") == "D"
    local_start = shift_seconds(F.col("stb_start_time"), offset_secs)
    time_of_day = seconds_between(truncated(local_start, "DAY"), local_start)
    new_local = F.timestamp_add("SECOND", time_of_day, F.lit(as_of - dt.timedelta(days=2)).cast("timestamp_ntz"))
    new_start = shift_seconds(new_local, -offset_secs)
    length = seconds_between(F.col("stb_start_time"), F.col("stb_end_time"))
    return (rows.withColumn("_new_start", new_start)
            .withColumn("stb_end_time", F.when(deleted, F.timestamp_add("SECOND", length, F.col("_new_start")))
                        .otherwise(F.col("stb_end_time")))
            .withColumn("stb_start_time", F.when(deleted, F.col("_new_start")).otherwise(F.col("stb_start_time")))
            .drop("_new_start"))


def apply_ott_rights(rows: DataFrame, services: DataFrame, restrictions: DataFrame | None = None) -> DataFrame:
    """Withdraw streaming rights of third-party programmes without a streaming licence.

    On channels that are not premium, an airing keeps ``ott_enabled = 'Y'`` only
    when its row grants it; any other value (NULL, 'N', blanks) becomes 'N'.
    An optional ``restrictions`` table (channel_id, program_id) withdraws rights
    for listed programmes on non-premium channels as well. Premium channels
    are licensed by the operator and keep their rights.
    """
    flags = classify_channels(services).withColumnRenamed("channelid", "channel_id")
    out = rows.join(flags, "channel_id", "left").withColumn(
        "is_premium", F.coalesce(F.col("is_premium"), F.lit(False)))
    restricted = F.lit(False)
    if restrictions is not None:
        marks = restrictions.select("channel_id", "program_id").distinct().withColumn("_restricted", F.lit(True))
        out = out.join(marks, ["channel_id", "program_id"], "left")
        restricted = F.coalesce(F.col("_restricted"), F.lit(False))
    granted = F.coalesce(F.upper(F.trim(F.col("ott_enabled"))) == "Y", F.lit(False))
    withdraw = ~F.col("is_premium") & (~granted | restricted)
    out = out.withColumns({"ott_enabled_in": F.col("ott_enabled"), "withdrawn": withdraw & granted,
                           "ott_enabled": F.when(withdraw, F.lit("N")).otherwise(F.col("ott_enabled"))})
    return out.drop("_restricted")


def drop_deleted(rows: DataFrame) -> DataFrame:
    """Keep rows not flagged deleted (NULL kept)."""
    return rows.filter(~F.col("changetypeex").eqNullSafe("D"))


def check_titles(sliced: DataFrame) -> DataFrame:
    """Rows with no usable title per service; a service with any is withheld."""
    blank = is_blank(F.col("title_en")) & is_blank(F.col("title_vi"))
    return sliced.groupBy("servicename").agg(F.count_if(blank).alias("n_blank")) \
        .withColumn("withheld", F.col("n_blank") > 0)


def delivery_schedule(export: DataFrame, ott_services: DataFrame, services: DataFrame, genres: DataFrame,
                      as_of: dt.date, days: int | None, offset_secs: int, image_host: str,
                      remove_deleted: bool = False) -> DataFrame:
    """Window rows per OTT service, holes filled, texts enriched, deleted rows backdated."""
    sliced = slice_ott_schedule(export, ott_services, as_of, days)
    filled = fill_holes(sliced.select("servicename", "broadcast_id", "stb_start_time", "stb_end_time",
                                      "changetypeex"),
                        premium_services(ott_services, services), "servicename")
    times = filled.select("servicename", "broadcast_id", "stb_start_time", "stb_end_time")
    rest = sliced.drop("stb_start_time", "stb_end_time")
    rows = rest.join(times, ["servicename", "broadcast_id"])
    rows = enrich_texts(rows, genres, image_host)
    rows = backdate_deleted(rows, as_of, offset_secs)
    if remove_deleted:
        rows = drop_deleted(rows)
    return rows.withColumn("duration", seconds_between(F.col("stb_start_time"), F.col("stb_end_time")))


def render_documents(schedule: DataFrame, keys: list[str], from_date: dt.date, days_col: Column,
                     purge: str) -> DataFrame:
    """One JSON document per ``keys`` group, airings ordered by start then broadcast id.

    A document covers one service over a bounded window of days, so its size is
    bounded by the channel's airings in that window.
    """
    airing = F.struct(
        F.col("stb_start_time").alias("_order_start"),
        F.col("broadcast_id"),
        utc_text(F.col("stb_start_time")).alias("start_utc"),
        utc_text(F.col("stb_end_time")).alias("end_utc"),
        F.col("duration"),
        F.col("title_en"), F.col("title_vi"),
        F.col("subtitle_en"), F.col("subtitle_vi"),
        F.col("short_summary_en"), F.col("short_summary_vi"),
        F.col("genre_en"), F.col("genre_vi"),
        F.col("image_url"),
        F.col("parental_rating").alias("rating"),
        F.col("changetypeex").eqNullSafe("D").alias("deleted"))
    grouped = schedule.groupBy(*keys).agg(F.sort_array(F.collect_list(airing)).alias("_airings"),
                                          F.first(days_col).alias("_days"))
    airings = F.transform("_airings", lambda a: a.dropFields("_order_start"))
    doc = F.struct(F.col("servicename").alias("channel"), F.lit(from_date.isoformat()).alias("from_date"),
                   F.col("_days").alias("days"), F.lit(purge).alias("purge"), airings.alias("airings"))
    return grouped.select(*keys, F.size("_airings").cast("long").alias("n_airings"),
                          F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))
