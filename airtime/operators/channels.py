"""Bulk channel onboarding from a table of requests.

Requests are handled in request-id order: a name that already names a service
is rejected as 'exists', a later request for a name already requested as
'repeated'. Accepted requests get channel and service ids, two language
texts and a remote-control number on every set-top-box type, each numbered
after the current maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.text import fold_name_both
from airtime.operators.ranking import number_rows

# Defaults of a new channel's service row.
NEW_SERVICE_DEFAULTS = {"source": "3RD", "satenabled": "N", "sendingupdated": "N",
                        "logourl": "", "group_sendingott": ""}
# A new channel row is not produced in-house.
NEW_CHANNEL_HOMEMADE = "N"


def onboard_channel_requests(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Accept or reject each request and give accepted ones new channel and service ids."""
    keyed = requests.withColumn("_name_key", fold_name_both(F.col("channel_name")))
    existing = services.select(fold_name_both(F.col("servicename")).alias("_name_key")).distinct() \
        .withColumn("_exists", F.lit(True))
    first = keyed.groupBy("_name_key").agg(F.min("request_id").alias("_first_request"))
    decided = (keyed.join(existing, "_name_key", "left").join(first, "_name_key", "left")
               .withColumn("reason", F.when(F.col("_exists").eqNullSafe(True), F.lit("exists"))
                           .when(F.col("request_id") > F.col("_first_request"), F.lit("repeated")))
               .withColumn("accepted", F.col("reason").isNull()))
    accepted = number_rows(decided.filter(F.col("accepted")).select("request_id"), [F.col("request_id")], "_rank")
    max_channel = services.agg(F.coalesce(F.max("channelid"), F.lit(0)).cast("long")).scalar()
    max_service = services.agg(F.coalesce(F.max("serviceid"), F.lit(0)).cast("long")).scalar()
    out = decided.join(accepted, "request_id", "left")
    ok = F.col("accepted")
    cols = [F.col("request_id"), F.col("channel_name"), ok.alias("accepted"), F.col("reason"),
            F.when(ok, max_channel + F.col("_rank")).alias("channelid"),
            F.when(ok, max_service + F.col("_rank")).alias("serviceid")]
    cols += [F.when(ok, F.lit(v)).alias(k) for k, v in NEW_SERVICE_DEFAULTS.items()]
    return out.select(*cols, "summary_en", "summary_vi", "srv_type", "ott", "web", "_rank")


def expand_channel_languages(decisions: DataFrame) -> DataFrame:
    """A Vietnamese and an English text row per accepted channel."""
    accepted = decisions.filter(F.col("accepted"))
    langs = F.explode(F.array(
        F.struct(F.lit("vi").alias("language"), F.col("summary_vi").alias("shortsummary")),
        F.struct(F.lit("en").alias("language"), F.col("summary_en").alias("shortsummary"))))
    return accepted.select("channelid", "channel_name", langs.alias("_l")).select(
        "channelid", "_l.language", F.col("channel_name").alias("title"), "_l.shortsummary",
        F.lit("").alias("fullsummary"))


def allocate_zap_numbers(decisions: DataFrame, zap: DataFrame) -> DataFrame:
    """Next remote number on every box type for each accepted channel, in request order."""
    tops = zap.groupBy("stbtype").agg(F.max("zapnumber").cast("long").alias("top"))
    types = tops.agg(F.collect_list(F.struct("stbtype", "top"))).scalar()
    accepted = decisions.filter(F.col("accepted")).withColumn("_types", types)
    return accepted.select("channel_name", "channelid", "srv_type", "_rank", F.explode("_types").alias("_t")).select(
        F.col("channel_name").alias("servicename"), F.col("_t.stbtype").alias("stbtype"),
        (F.col("_t.top") + F.col("_rank")).cast("long").alias("zapnumber"),
        "channelid", F.col("srv_type").alias("servicetype"))


def new_service_rows(decisions: DataFrame) -> DataFrame:
    """channel_service rows of accepted channels."""
    accepted = decisions.filter(F.col("accepted"))
    return accepted.select(
        "channelid", F.col("channel_name").alias("servicename"), F.col("srv_type").alias("servicetype"),
        "serviceid", "logourl", F.col("ott").alias("ottenabled"), "satenabled", F.col("web").alias("webenabled"),
        "source", "sendingupdated", "group_sendingott")


def new_channel_rows(decisions: DataFrame) -> DataFrame:
    return decisions.filter(F.col("accepted")).select(F.col("channelid").alias("id"),
                                                      F.lit(NEW_CHANNEL_HOMEMADE).alias("homemade"))
