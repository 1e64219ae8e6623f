"""Feed intake: pending-row selection per feed, validation and batching.

Three feeds share one feed table. Premium rows come from the operator's own
source (``HDVN``); national rows are on channels VTV1 to VTV9 from any source;
everything else is third-party. A row can suit the premium and the national
selection at once (an ``HDVN`` row on a national channel); imports run premium
first, so such a row belongs to the premium feed when both would take it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.feedtime import feed_date, feed_time_seconds, in_horizon, local_epoch
from airtime.functions.text import fold_name
from airtime.session import run_folder
from airtime.sources.tables import FEED_COLUMNS, prune_days

PREMIUM, NATIONAL, THIRD_PARTY = "premium", "national", "third_party"
FEEDS = (PREMIUM, NATIONAL, THIRD_PARTY)

# Folded names of the national channels.
NATIONAL_CHANNELS = ["vtv1", "vtv2", "vtv3", "vtv4", "vtv5", "vtv6", "vtv7", "vtv8", "vtv9"]
# Folded source code of the premium feed.
PREMIUM_SOURCE = "hdvn"
# Premium airings shorter than this are not imported at all.
MIN_PREMIUM_SECONDS = 180

# Longest accepted text per column of the staging rules.
MAX_LENGTHS = {
    "broadcast_id": 100, "channel_name": 100,
    "broadcast_date": 10, "start_date": 10, "end_date": 10,
    "start_time": 8, "end_time": 8,
    "program_id": 255,
    "title_en": 124, "title_vi": 124, "subtitle_en": 124, "subtitle_vi": 124,
    "summary_en": 2000, "summary_vi": 2000,
    "short_summary_en": 1000, "short_summary_vi": 1000,
    "director": 500, "cast": 500,
    "genre_id": 10, "parental_rating": 5, "image_url": 1000, "file_id": 200,
    "from_source": 20,
    "is_rebroadcast": 1, "ott_enabled": 1, "status": 1, "change_type": 1,
}
# The national feed's staging table allows shorter programme codes.
NATIONAL_PROGRAM_ID_LENGTH = 200
# Columns that must be filled in every feed.
REQUIRED_ALWAYS = ["broadcast_id", "broadcast_date", "start_date", "start_time",
                   "title_en", "title_vi", "genre_id", "from_source"]
# Columns that must be filled outside the premium feed.
REQUIRED_UNLESS_PREMIUM = ["channel_name", "program_id", "is_rebroadcast", "date_created"]


def is_premium_source() -> Column:
    return fold_name(F.col("from_source")) == PREMIUM_SOURCE


def is_national_channel() -> Column:
    return fold_name(F.col("channel_name")).isin(NATIONAL_CHANNELS)


def feed_duration(offset_secs: int = 0) -> Column:
    """Seconds from local start to local end; NULL when either end is missing or unparsable."""
    start = local_epoch(F.col("start_date"), F.col("start_time"), offset_secs)
    end = local_epoch(F.col("end_date"), F.col("end_time"), offset_secs)
    return end - start


def _pending_in_horizon(as_of: dt.date, horizon_days: int) -> Column:
    return (F.col("status") == "0") & in_horizon(F.col("start_date"), as_of, horizon_days)


# The predicates may be NULL for dirty rows; filters and CASE WHEN read NULL as false.
# They are left without an outer coalesce so the status and date parts reach the Parquet scan.
def premium_predicate(as_of: dt.date, horizon_days: int = 8) -> Column:
    return (_pending_in_horizon(as_of, horizon_days) & is_premium_source()
            & (feed_duration() >= MIN_PREMIUM_SECONDS))


def national_predicate(as_of: dt.date, horizon_days: int = 8) -> Column:
    return _pending_in_horizon(as_of, horizon_days) & is_national_channel()


def third_party_predicate(as_of: dt.date, horizon_days: int = 8) -> Column:
    return (_pending_in_horizon(as_of, horizon_days) & ~is_premium_source()
            & F.col("channel_name").isNotNull() & ~is_national_channel())


def _in_horizon_days(records: DataFrame, as_of: dt.date, horizon_days: int) -> DataFrame:
    """Prune a day-partitioned feed table to the horizon's start days before the exact tests."""
    return prune_days(records, "start_day", as_of, as_of + dt.timedelta(days=horizon_days))


def select_premium_feed(records: DataFrame, as_of: dt.date, horizon_days: int = 8) -> DataFrame:
    """Pending premium rows of at least 180 s starting in [as_of, as_of + 8]."""
    return _in_horizon_days(records, as_of, horizon_days).filter(premium_predicate(as_of, horizon_days)).select(*FEED_COLUMNS)


def select_national_feed(records: DataFrame, as_of: dt.date, horizon_days: int = 8) -> DataFrame:
    """Pending rows on national channels, any source, starting in [as_of, as_of + 8]."""
    return _in_horizon_days(records, as_of, horizon_days).filter(national_predicate(as_of, horizon_days)).select(*FEED_COLUMNS)


def select_third_party_feed(records: DataFrame, as_of: dt.date, horizon_days: int = 8) -> DataFrame:
    """Pending rows neither premium-sourced nor national, starting in [as_of, as_of + 8]."""
    return _in_horizon_days(records, as_of, horizon_days).filter(third_party_predicate(as_of, horizon_days)).select(*FEED_COLUMNS)


def selection_feed(as_of: dt.date, horizon_days: int = 8, feeds=FEEDS) -> Column:
    """First of ``feeds`` (in import order) whose selection takes the row; NULL if none."""
    predicates = {PREMIUM: premium_predicate, NATIONAL: national_predicate,
                  THIRD_PARTY: third_party_predicate}
    result = None
    for feed in FEEDS:
        if feed not in feeds:
            continue
        cond = predicates[feed](as_of, horizon_days)
        result = F.when(cond, F.lit(feed)) if result is None else result.when(cond, F.lit(feed))
    return result


def validation_feed() -> Column:
    """Feed whose staging rules apply: by source first, then by channel."""
    return (F.when(is_premium_source(), F.lit(PREMIUM))
            .when(is_national_channel(), F.lit(NATIONAL))
            .otherwise(F.lit(THIRD_PARTY)))


def _reason(condition: Column, label: str) -> Column:
    return F.when(condition, F.lit(label))


def row_reasons() -> Column:
    """Reasons a distinct pending row breaks the staging rules (without repeats).

    Reads the ``feed`` column and the parsed ``_bd``, ``_sd``, ``_ed``, ``_st``, ``_et``
    columns that ``validate_rows`` adds, so each parse runs once per row.
    """
    feed = F.col("feed")
    premium = feed == PREMIUM
    checks = [_reason(F.col(c).isNull(), f"null:{c}") for c in REQUIRED_ALWAYS]
    checks += [_reason(F.col(c).isNull() & ~premium, f"null:{c}") for c in REQUIRED_UNLESS_PREMIUM]
    for column, limit in MAX_LENGTHS.items():
        if column == "program_id":
            limit_col = F.when(feed == NATIONAL, NATIONAL_PROGRAM_ID_LENGTH).otherwise(limit)
            checks.append(_reason(F.char_length(F.col(column)) > limit_col, f"long:{column}"))
        else:
            checks.append(_reason(F.char_length(F.col(column)) > limit, f"long:{column}"))
    parsed = {"broadcast_date": "_bd", "start_date": "_sd", "end_date": "_ed",
              "start_time": "_st", "end_time": "_et"}
    for column in ["broadcast_date", "start_date", "end_date"]:
        checks.append(_reason(F.col(column).isNotNull() & F.col(parsed[column]).isNull(), f"bad_date:{column}"))
    for column in ["start_time", "end_time"]:
        checks.append(_reason(F.col(column).isNotNull() & F.col(parsed[column]).isNull(), f"bad_time:{column}"))
    checks.append(_reason(F.col("_versions") > 1, "repeated_id"))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def _distinct_with_versions(rows: DataFrame) -> DataFrame:
    """Distinct rows with ``_versions``, the number of distinct rows that share their broadcast id.

    An id is mostly given once. So ids are counted first, and whole rows are shuffled only for the ids that come
    again: these are written, which tells Spark their size, and sent to all tasks while they are few.
    """
    spark = rows.sparkSession
    again = rows.groupBy(F.col("broadcast_id").alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id")
    path = run_folder(spark, "repeated-ids")
    again.write.parquet(path)
    again = spark.read.schema(again.schema).parquet(path)
    same = F.col("broadcast_id").eqNullSafe(F.col("_id"))
    once = rows.join(again, same, "left_anti").withColumn("_versions", F.lit(1).cast("long"))
    several = rows.join(again, same, "left_semi").distinct()
    versions = several.groupBy(F.col("broadcast_id").alias("_id")).agg(F.count(F.lit(1)).alias("_versions"))
    return once.unionByName(several.join(versions, same).drop("_id"))


def validate_rows(records: DataFrame) -> DataFrame:
    """Distinct pending rows with ``feed``, ``reasons`` and ``is_valid`` added.

    Exact copies count once. ``repeated_id`` marks every distinct row whose
    broadcast id is shared with another distinct pending row.
    """
    joined = _distinct_with_versions(records.filter(F.col("status") == "0").select(*FEED_COLUMNS))
    parsed = joined.withColumns({
        "feed": validation_feed(),
        "_bd": feed_date(F.col("broadcast_date")),
        "_sd": feed_date(F.col("start_date")),
        "_ed": feed_date(F.col("end_date")),
        "_st": feed_time_seconds(F.col("start_time")),
        "_et": feed_time_seconds(F.col("end_time")),
    })
    checked = parsed.withColumn("reasons", row_reasons())
    return (checked.withColumn("is_valid", F.size("reasons") == 0)
            .drop("_versions", "_bd", "_sd", "_ed", "_st", "_et"))


def validate_feed(records: DataFrame) -> DataFrame:
    """One row per distinct pending row: broadcast_id, feed, reasons, is_valid."""
    return validate_rows(records).select("broadcast_id", "feed", "reasons", "is_valid")


def quarantine(records: DataFrame) -> DataFrame:
    """Rejected distinct pending rows with all feed columns and their reasons."""
    return validate_rows(records).filter(~F.col("is_valid")).drop("is_valid")


def accepted_selection(records: DataFrame, as_of: dt.date, feeds=FEEDS, horizon_days: int = 8,
                       validated: DataFrame | None = None) -> DataFrame:
    """Valid distinct pending rows that one of ``feeds`` would import now, tagged by feed.

    A row suiting two selections belongs to the earlier feed in import order.
    ``validated`` (the output of ``validate_rows``) is reused when given.
    """
    checked = validated if validated is not None else validate_rows(records)
    validated = checked.filter(F.col("is_valid")).drop("reasons", "is_valid", "feed")
    tagged = validated.withColumn("feed", selection_feed(as_of, horizon_days, feeds))
    return tagged.filter(F.col("feed").isNotNull())


def take_batch(records: DataFrame, as_of: dt.date, n: int = 200, horizon_days: int = 8) -> DataFrame:
    """First ``n`` premium rows by real start date, start time, then broadcast id (a top-n)."""
    selected = select_premium_feed(records, as_of, horizon_days)
    keyed = selected.select(
        "broadcast_id",
        feed_date(F.col("start_date")).alias("start_date"),
        feed_time_seconds(F.col("start_time")).alias("_start_secs"))
    top = keyed.orderBy("start_date", "_start_secs", "broadcast_id").limit(n)
    order = Window.orderBy("start_date", "_start_secs", "broadcast_id")
    return top.select("broadcast_id", "start_date", F.row_number().over(order).cast("int").alias("rank"))


def feed_labels(spark) -> DataFrame:
    """The three feed names as a one-column frame."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))


def import_counts(records: DataFrame, as_of: dt.date, horizon_days: int = 8) -> DataFrame:
    """Rows each feed would import now (valid, copies once); zero rows still listed."""
    taken = accepted_selection(records, as_of, FEEDS, horizon_days).groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_rows"))
    labels = feed_labels(records.sparkSession)
    return (labels.join(taken, "feed", "left")
            .select("feed", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))


def feed_quarantine_summary(records: DataFrame) -> DataFrame:
    """Rejected pending rows per feed and reason."""
    rejected = validate_feed(records).filter(~F.col("is_valid"))
    exploded = rejected.select("feed", "broadcast_id", F.explode("reasons").alias("reason"))
    return exploded.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("broadcast_id").alias("n_ids"),
        F.min("broadcast_id").alias("example_id"))


def pending_backlog(records: DataFrame, as_of: dt.date, horizon_days: int = 8) -> DataFrame:
    """Why pending rows still wait: first applicable cause per distinct row, counted per feed."""
    rows = validate_rows(records)
    start = feed_date(F.col("start_date"))
    cause = (F.when(~F.col("is_valid"), F.lit("rejected"))
             .when(start < F.lit(as_of), F.lit("past"))
             .when(start > F.lit(as_of + dt.timedelta(days=horizon_days)), F.lit("beyond_horizon"))
             .when((F.col("feed") == PREMIUM)
                   & F.coalesce(feed_duration() < MIN_PREMIUM_SECONDS, F.lit(True)), F.lit("short_premium"))
             .otherwise(F.lit("ready")))
    return (rows.withColumn("cause", cause).withColumn("_start", start)
            .groupBy("feed", "cause")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("_start").alias("oldest_start")))
