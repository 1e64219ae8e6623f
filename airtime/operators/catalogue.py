"""Upkeep of the programme catalogue and of the airings that refer to it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.feedtime import feed_date
from airtime.functions.text import clean_text, fold_code, is_blank, unaccent
from airtime.operators.clean import UNCLASSIFIED_GENRE

# Tables that name a programme, the column that does, and the name of their count in a report.
REFERRING = [("broadcast", "programid", "n_broadcast"), ("epg_export_data", "program_id", "n_export"),
             ("broadcast_history", "programid", "n_history"), ("ott_rights_restrictions", "program_id", "n_restrictions")]
# Export columns that carry a programme's texts: export column -> catalogue column.
TEXTS = {"title_en": "title_en", "title_vi": "title_vi", "subtitle_en": "subtitle_en", "subtitle_vi": "subtitle_vi",
         "short_summary_en": "shortsummary_en", "short_summary_vi": "shortsummary_vi", "summary_en": "summary_en",
         "summary_vi": "summary_vi", "director": "director", "cast": "cast", "genre_id": "genreid",
         "parental_rating": "prcode", "image_url": "imageurl"}
TITLES = ["_title_en", "_title_vi"]


def title_key(title: Column) -> Column:
    """What titles are compared by: case, accents and the length of white space don't count. NULL for a blank title."""
    return F.lower(unaccent(clean_text(title)))


def _with_title_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"_title_en": title_key(F.col("title_en")), "_title_vi": title_key(F.col("title_vi"))})


def matching_programmes(export: DataFrame, program: DataFrame) -> DataFrame:
    """For each airing without a programme: the smallest programme with its titles and genre (0 if none), and how many fit."""
    keys = [*TITLES, "_genre"]
    fitting = (_with_title_keys(program).withColumn("_genre", fold_code(F.col("genreid"))).groupBy(*keys)
               .agg(F.min("programid").alias("_first"), F.count(F.lit(1)).alias("_n")))
    rows = _with_title_keys(export.where("program_id = 0")).withColumn("_genre", fold_code(F.col("genre_id")))
    return rows.select("broadcast_id", *keys).join(fitting, keys, "left").select(
        "broadcast_id", F.coalesce("_first", F.lit(0)).cast("long").alias("program_id"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_matches"))


def with_replaced(rows: DataFrame, changes: DataFrame, keys: list[str], column: str, only: Column | None = None) -> DataFrame:
    """``rows`` with ``column`` taken from ``changes`` (its ``keys``, then the new value) where the keys match."""
    new = changes.toDF(*[f"_{key}" for key in keys], "_new")
    hit = F.col("_new").isNotNull() if only is None else F.col("_new").isNotNull() & only
    return (rows.join(new, [F.col(key) == F.col(f"_{key}") for key in keys], "left")
            .withColumn(column, F.when(hit, F.col("_new")).otherwise(F.col(column))).select(*rows.columns))


def duplicate_programmes(program: DataFrame) -> DataFrame:
    """Programmes whose code another one with a smaller id has too, apart from case and trailing spaces: id and the kept id."""
    coded = program.select("programid", fold_code(F.col("program_code")).alias("_code")).where("_code not in ('', '0')")
    kept = coded.groupBy("_code").agg(F.min("programid").alias("kept_programid"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return coded.join(kept, "_code").where("programid != kept_programid").select("programid", "kept_programid")


def refreshed_texts(export: DataFrame, program: DataFrame, as_of: dt.date) -> DataFrame:
    """Airings from yesterday on whose texts differ from the catalogue's: ``broadcast_id``, ``changed_columns`` and new texts.

    A catalogue value that is missing or says nothing changes no airing.
    """
    coming = export.where(feed_date(F.col("broadcast_date")) >= F.lit(as_of - dt.timedelta(days=1)))
    catalogue = program.select(F.col("programid").alias("program_id"), *[F.col(source).alias(f"_{name}") for name, source in TEXTS.items()])
    joined = coming.select("broadcast_id", "program_id", *TEXTS).join(catalogue, "program_id")
    new = {name: F.when(is_blank(F.col(f"_{name}")) | (F.lit(name == "genre_id") & (fold_code(F.col(f"_{name}")) == UNCLASSIFIED_GENRE)),
                        F.col(name)).otherwise(F.col(f"_{name}")) for name in TEXTS}
    differs = [F.when(~value.eqNullSafe(F.col(name)), F.lit(name)) for name, value in new.items()]
    return (joined.select("broadcast_id", F.array_sort(F.array_compact(F.array(*differs))).alias("changed_columns"),
                          *[value.alias(name) for name, value in new.items()])
            .where(F.size("changed_columns") > 0))


def restored_genres(program: DataFrame, records: DataFrame, genres: DataFrame) -> DataFrame:
    """For each unclassified programme the genre that most feed rows with its titles name, and how many do.

    Feed rows are counted by titles and genre before they meet the catalogue, so a title that airs all day costs one row.
    """
    known = genres.groupBy(fold_code(F.col("genreid")).alias("_genre")).agg(F.min("genreid").alias("_spelled"))
    unclassified = fold_code(F.lit(UNCLASSIFIED_GENRE))
    without = (program.withColumn("_genre", fold_code(F.col("genreid"))).join(known, "_genre", "left")
               .where((F.col("_genre") == unclassified) | F.col("_spelled").isNull()).drop("_genre", "_spelled"))
    named = (_with_title_keys(records.distinct()).withColumn("_genre", fold_code(F.col("genre_id"))).where(F.col("_genre") != unclassified)
             .groupBy(*TITLES, "_genre").agg(F.count(F.lit(1)).alias("_n")).join(known, "_genre"))
    best = named.groupBy(*TITLES).agg(F.max("_n").alias("_most"), F.min_by("_spelled", F.struct(-F.col("_n"), F.col("_spelled"))).alias("_best"))
    return _with_title_keys(without).join(best, TITLES, "left").select(
        "programid", F.coalesce("_best", F.lit(UNCLASSIFIED_GENRE)).alias("genreid"),
        F.coalesce("_most", F.lit(0)).cast("long").alias("n_witnesses"))
