"""The operators applied to whole tables of a folder. Each function takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.benchmark_leaks import benchmark_leaks
from airtime.llm.byte_repeats import without_repeated_bytes
from airtime.llm.fingerprints import fingerprint_groups as groups_by_fingerprint
from airtime.llm.language_model import cross_entropy_difference
from airtime.llm.near_duplicates import near_duplicate_classes
from airtime.llm.nearest import nearest
from airtime.llm.packing import pack_best_fit
from airtime.llm.passages import without_repeated_passages
from airtime.llm.personal_data import KINDS, personal_data, written
from airtime.llm.tokens import read_tokens, token_counts, write_tokens
from airtime.llm.toxicity import fit_chain, toxicity_scores
from airtime.session import run_folder

TOKENIZER = "word_bpe_49k.json"
CATEGORIES = ["low_quality", "toxic"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest doc_id of its group of near duplicates."""
    return near_duplicate_classes(table(spark, folder, "documents"))


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored against the documents labelled as good, from counts over all documents."""
    good = table(spark, folder, "labels").where("quality = 1")
    return cross_entropy_difference(table(spark, folder, "documents"), good)


def scored_documents(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, Column]:
    """The documents with their probabilities of low quality and of toxicity, and which of them are toxic.

    None is if no document has labels to learn from.
    """
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = fit_chain(documents, labels, CATEGORIES)
    return toxicity_scores(documents, chain), F.col("p_toxic") >= 0.5 if chain.learned else F.lit(False)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of low quality and toxicity, and whether it is rejected as toxic."""
    scored, toxic = scored_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", "p_low_quality", "p_toxic", toxic.alias("rejected"))


def tokenizer_file() -> str:
    """The tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document placed in training sequences of 4,096 tokens, near copies by fingerprint in different ones."""
    documents = table(spark, folder, "documents")
    groups = groups_by_fingerprint(documents).groupBy("doc_id").agg(F.min("component_id").alias("cluster"))
    counts = token_counts(documents.select("doc_id", "source", "text"), tokenizer_file())
    return pack_best_fit(counts.join(groups, "doc_id", "left"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words after passages of earlier documents are removed, as counts and a hash."""
    return (without_repeated_passages(table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes after strings of earlier documents are removed, as counts and a hash."""
    return (without_repeated_bytes(table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as the written token files give it back: place, number and checksum of its ids."""
    blocks = write_tokens(table(spark, folder, "documents"), f"{run_folder(spark, 'tokens')}/blocks", tokenizer_file())
    return read_tokens(blocks)


def leaked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it that the document holds."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def found_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a hash of the spans found by pattern, and all spans."""
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return personal_data(table(spark, folder, "documents")).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal digits, and the smallest doc_id of its group."""
    return groups_by_fingerprint(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
