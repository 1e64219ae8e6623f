"""From raw documents to training sequences, in stages that each work on what the stage before kept.

Every stage takes the session, the documents and the folder with the other
tables. Its result is written as Parquet and read back for the next one, so a
lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.benchmark_leaks import benchmark_leaks
from airtime.llm.near_duplicates import near_duplicate_classes
from airtime.llm.packing import pack_best_fit
from airtime.llm.personal_data import personal_data, redacted
from airtime.llm.queries import scored_documents, table, tokenizer_file
from airtime.llm.stored import stored
from airtime.llm.tokens import token_counts

KEY = "row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a probability of toxicity under one half; all if there are no labels to learn from."""
    scored, toxic = scored_documents(docs, table(spark, sf_dir, "labels"))
    return scored.where(~toxic).select(*docs.columns)


def with_keys(docs: DataFrame) -> DataFrame:
    """The documents with a key for each row: a doc_id may be null or stand in several rows.

    A row of a stored table is known by its file and its place there, so texts need not be written again to keep keys.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("row_file"), F.col("_metadata.row_index").alias("row_place"))
    except AnalysisException:  # not a stored table
        return stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "documents")
    files = stored(placed.select(F.col("row_file").alias("file")).distinct()
                   .withColumn("number", F.row_number().over(Window.orderBy("file"))), "files")
    key = F.shiftleft(F.col("number").cast("long"), 40) + F.col("row_place")
    return placed.join(files, F.col("row_file") == F.col("file")).select(*docs.columns, key.alias(KEY))


def texts_by_key(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(KEY).alias("doc_id"), "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates; one without doc_id only if all are."""
    rows = with_keys(docs)
    groups = near_duplicate_classes(texts_by_key(rows)).withColumnRenamed("doc_id", KEY).join(rows.select(KEY, "doc_id"), KEY)
    first = groups.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY)).alias("first"))
    return rows.join(first.select(f"first.{KEY}"), KEY, "left_semi").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows = with_keys(docs)
    leaks = benchmark_leaks(texts_by_key(rows), table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias(KEY)).distinct()
    return rows.join(leaks, KEY, "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the new text."""
    rows = with_keys(docs)
    found = stored(personal_data(texts_by_key(rows)).where(F.size("spans") > 0).select(F.col("doc_id").alias(KEY), "spans"), "redactions")
    joined = (rows.join(found, KEY, "left")
              .withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(redacted(F.col("text"), F.col("spans")))))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars"))
                                   .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document goes in the training sequences; near duplicates are gone, texts that became equal are kept apart."""
    return pack_best_fit(token_counts(docs.select("doc_id", "source", "text", F.xxhash64("text").alias("cluster")), tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
