"""Benchmark items that occur inside training documents.

An item counts as leaked when a document contains at least four fifths of its
word shingles, however long the document is. Items are grouped by size, and
each group has its own signature length: one more shingle than may be missing
from a document that contains enough of the group's largest item. So a leaking
document holds at least one shingle of the signature, and looking signatures up
in the documents misses nothing. An item's signature takes those of its
shingles that the fewest documents have, and of equally rare ones the smallest
hashes; a stock phrase thus brings no item together with every document that
has it. The shingles of item and document are then compared in full.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.stored import stored


def shingle_hashes(text: Column, length: int) -> Column:
    """Distinct hashes of every ``length`` consecutive words, in lower case and without punctuation."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda word: word != "")
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= length, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(w) - length + 1), lambda at: F.xxhash64(F.slice(w, at, length))))))[0]


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, length: int = 5, threshold: float = 0.8) -> DataFrame:
    """Leaks: ``doc_id``, ``item_id``, ``containment`` (share of the item's shingles in the document), ``n_shingles``.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text. Texts that are null or under ``length`` words
    have no shingles: such items are never found. Items with equal shingles are each reported. Repeated rows count
    once, documents without doc_id are not reported, and an empty table gives an empty result.
    """
    items = (benchmark.select("item_id", F.array_sort(shingle_hashes(F.col("text"), length)).alias("shingles"))
             .where("shingles is not null").withColumn("item", F.xxhash64("shingles")).distinct())
    items = stored(items.withColumn("n_shingles", F.size("shingles")), "benchmark_items")
    parts = stored(items.select("item", "n_shingles", F.explode("shingles").alias("shingle")).distinct(), "item_shingles")
    # Tables made of the benchmark alone are as small as it is; Spark broadcasts them if their files are under its limit.
    known = stored(documents.select("doc_id", F.explode(shingle_hashes(F.col("text"), length)).alias("shingle"))
                   .join(parts.select("shingle").distinct(), "shingle"), "known_shingles")
    rarity = F.struct(F.coalesce("found", F.lit(0)).alias("found"), "shingle")
    largest = F.pow(2, F.floor(F.log2("n_shingles")) + 1) - 1  # of the items in the same size group
    signatures = (parts.join(known.groupBy("shingle").agg(F.count("*").alias("found")), "shingle", "left")
                  .groupBy("item", "n_shingles").agg(F.array_sort(F.collect_list(rarity)).alias("rarest"))
                  .select("item", F.explode(F.slice("rarest", 1, (F.floor(largest * (1 - threshold) + 1e-9) + 1).cast("int"))["shingle"])
                          .alias("shingle")))
    candidates = stored(known.join(stored(signatures, "signatures"), "shingle").select("doc_id", "item").distinct(), "leak_candidates")
    shared = F.size(F.array_intersect("shingles", "document"))
    return (documents.select("doc_id", "text").join(candidates, "doc_id")
            .select("doc_id", "item", shingle_hashes(F.col("text"), length).alias("document"))
            .join(items, "item").withColumn("containment", shared / F.col("n_shingles"))
            .where(F.col("containment") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"), F.max("n_shingles").alias("n_shingles")))
