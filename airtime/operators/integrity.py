"""Checks of what the tables say about each other: broken references, missed feed rows, airings that reach no viewer."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.feedtime import feed_date
from airtime.functions.text import fold_code
from airtime.operators import ott, stb, web
from airtime.sources.tables import TableSet

CHANNEL, PROGRAMME, GENRE, AIRING = "channel", "programme", "genre", "airing"
# What each column must name.
REFERENCES = {
    "channel_lng": {"channelid": CHANNEL}, "channel_service": {"channelid": CHANNEL}, "channel_zap": {"channelid": CHANNEL},
    "web_channel_mapping": {"channelid": CHANNEL}, "program": {"genreid": GENRE},
    "broadcast": {"channelid": CHANNEL, "programid": PROGRAMME}, "broadcast_history": {"channelid": CHANNEL, "programid": PROGRAMME},
    "epg_export_data": {"channel_id": CHANNEL, "program_id": PROGRAMME, "genre_id": GENRE, "broadcast_id": AIRING},
    "ott_rights_restrictions": {"channel_id": CHANNEL, "program_id": PROGRAMME},
}


def _key(kind: str, value: Column) -> Column:
    """NULL where the value means "none"."""
    if kind in (CHANNEL, PROGRAMME):
        return F.when(value != 0, value.cast("string"))
    return fold_code(value) if kind == GENRE else value


def _page(code: str) -> Column:
    """A web page's code within its site."""
    return F.when(F.col(code).isNotNull(), F.concat_ws("/", "siteid", code))


def broken_references(tables: TableSet) -> DataFrame:
    """Values that name no row, with the number of rows that hold them. NULL and channel or programme 0 mean "none".

    Each table is read once, and its values are counted before they are looked up, so a common id is one row there.
    """
    found = [tables.read(name).select(F.lit(name).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), _key(kind, F.col(column)).alias("key"),
                 F.col(column).cast("string").alias("value")) for column, kind in columns.items()])))
        for name, columns in REFERENCES.items()]
    pages = [("web_document", "epgid", "mapping"), ("web_channel_mapping", "channel_code", "page")]
    found += [tables.read(name).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("kind"),
                                       _page(column).alias("key"), F.col(column).alias("value")) for name, column, kind in pages]
    known = [tables.read(name).select(F.lit(kind).alias("kind"), key.alias("key")) for name, kind, key in [
        ("channel", CHANNEL, F.col("id").cast("string")), ("program", PROGRAMME, F.col("programid").cast("string")),
        ("genre", GENRE, fold_code(F.col("genreid"))), ("broadcast", AIRING, F.col("id")),
        ("web_document", "page", _page("epgid")), ("web_channel_mapping", "mapping", _page("channel_code"))]]
    counted = (reduce(DataFrame.unionByName, found).where("key is not null")
               .groupBy("table_name", "column_name", "kind", "key", "value").agg(F.count(F.lit(1)).alias("_n")))
    return (counted.join(reduce(DataFrame.unionByName, known), ["kind", "key"], "left_anti")
            .groupBy("table_name", "column_name", "value").agg(F.sum("_n").alias("n_rows")))


def is_missed(as_of: dt.date) -> Column:
    """A pending feed row that no import takes any more."""
    return F.coalesce((F.col("status") == "0") & (feed_date(F.col("start_date")) < F.lit(as_of)), F.lit(False))


def missed_airings(records: DataFrame, broadcast: DataFrame, as_of: dt.date) -> DataFrame:
    missed = records.where(is_missed(as_of)).groupBy("broadcast_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(feed_date(F.col("start_date"))).alias("start_date"),
        F.min("date_created").alias("first_received"))
    known = broadcast.select(F.col("id").alias("broadcast_id"), F.lit(True).alias("imported"))
    return missed.join(known, "broadcast_id", "left").withColumn("imported", F.coalesce("imported", F.lit(False)))


def missing_airings(tables: TableSet, as_of: dt.date, days: int | None) -> DataFrame:
    """Publishable airings that an output leaves out although it is filled completely, and the first reason why."""
    services = tables.channel_service
    streamed = ott.select_ott_channels(services)
    withheld = ott.check_titles(ott.slice_ott_schedule(tables.epg_export_data, streamed, as_of, days)).where("withheld").select("servicename", "withheld")
    by_channel = [
        streamed.join(withheld, "servicename", "left").groupBy(F.col("channelid").alias("channel_id")).agg(
            F.lit(True).alias("_ott"), F.bool_and(F.coalesce("withheld", F.lit(False))).alias("_withheld")),
        stb.select_stb_channels(services).select(F.col("channelid").alias("channel_id"), F.lit(True).alias("_stb")),
        web.web_channels(services, None).select("channel_id", F.lit(True).alias("_web")).distinct(),
        web.map_web_channels(tables.web_channel_mapping, tables.web_document).select(
            F.col("channelid").alias("channel_id"), F.lit(True).alias("_page")).distinct()]
    rows = ott.export_window(tables.epg_export_data, as_of, days).where("changetypeex = 'C'").select("broadcast_id", "channel_id", "program_id")
    rows = reduce(lambda left, right: left.join(right, "channel_id", "left"), by_channel, rows)
    programmes = tables.program.select(F.col("programid").alias("program_id"), F.lit(True).alias("_programme")).distinct()
    rows = rows.join(programmes, "program_id", "left")
    nowhere = F.when(F.col("channel_id") == 0, "no_channel")
    causes = {"ott": nowhere.when(F.col("_ott").isNull(), "no_service").when(F.col("_withheld"), "withheld"),
              "stb": nowhere.when(F.col("_stb").isNull(), "no_service"),
              "web": nowhere.when(F.col("_web").isNull(), "no_service").when(F.col("_page").isNull(), "no_page")
              .when(F.col("_programme").isNull(), "no_programme")}
    each = F.inline(F.array(*[F.struct(F.lit(target).alias("target"), cause.alias("cause")) for target, cause in causes.items()]))
    return rows.select("broadcast_id", "channel_id", each).where("cause is not null").select("broadcast_id", "target", "channel_id", "cause")
