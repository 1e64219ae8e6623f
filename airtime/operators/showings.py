"""When else a programme is shown: the showings before and after each airing, on any channel.

Airings of one programme are first reduced to one row per start. Their order is
found in two levels, as for timelines: within each month, and then over one row
per month. So a programme that is on all the time is never sorted as a whole,
and every join is on a programme and a moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtime.operators.timeline import is_kept

SIDES = ("next", "previous")


def neighbouring_starts(moments: DataFrame) -> DataFrame:
    """Add to ``moments`` (unique program_id and start, with ``first``) the moments ``next`` and ``previous`` of the programme."""
    moments = moments.withColumn("_month", F.trunc("start", "MONTH")).withColumn("_moment", F.struct("start", "first"))
    within = Window.partitionBy("program_id", "_month").orderBy("start")
    across = Window.partitionBy("program_id").orderBy("_month")
    months = (moments.groupBy("program_id", "_month").agg(F.min("_moment").alias("_opens"), F.max("_moment").alias("_closes"))
              .select("program_id", "_month", F.lead("_opens").over(across).alias("_after"), F.lag("_closes").over(across).alias("_before")))
    return (moments.withColumns({"next": F.lead("_moment").over(within), "previous": F.lag("_moment").over(within)})
            .join(months, ["program_id", "_month"])
            .select("program_id", "start", F.coalesce("next", "_after").alias("next"), F.coalesce("previous", "_before").alias("previous")))


def repeat_showings(export: DataFrame) -> DataFrame:
    """The next and the previous showing of each kept airing's programme: id, channel and start, or nulls.

    Of showings that start together, one on the airing's own channel comes first, then the smallest id. Showings that
    start with the airing itself are neither next nor previous. Airings without a programme are left out; one without a
    start has no other showings and is none.
    """
    airings = export.where(is_kept(F.col("changetypeex")) & (F.col("program_id") != 0)).select(
        "broadcast_id", "program_id", "channel_id", F.col("stb_start_time").alias("start"))
    showings = airings.where("start is not null").groupBy("program_id", "start", "channel_id").agg(F.min("broadcast_id").alias("id"))
    moments = showings.groupBy("program_id", "start").agg(F.min(F.struct("id", "channel_id")).alias("first"))
    linked = airings.join(neighbouring_starts(moments), ["program_id", "start"], "left")
    for side in SIDES:
        own = showings.select("program_id", "channel_id", F.col("start").alias(f"{side}_start"), F.col("id").alias(f"_own_{side}"))
        linked = linked.withColumn(f"{side}_start", F.col(f"{side}.start")).join(own, ["program_id", "channel_id", f"{side}_start"], "left")
    columns = ["broadcast_id"]
    for side in SIDES:
        own = F.col(f"_own_{side}")
        columns += [F.coalesce(own, f"{side}.first.id").alias(f"{side}_id"),
                    F.when(own.isNotNull(), F.col("channel_id")).otherwise(F.col(f"{side}.first.channel_id")).alias(f"{side}_channel_id"),
                    f"{side}_start"]
    return linked.select(*columns)
