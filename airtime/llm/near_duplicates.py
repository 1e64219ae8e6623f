"""Near duplicates by weighted similarity of word shingles, found with bagged MinHash signatures.

A text is a bag of five-word shingles with counts. Its signature comes from
Poisson processes over the discretised counts: each shingle owns blocks of
count levels (0-1, 1-2, 2-4, 4-8, ...), each block a stream of points in
ascending time, and each point is placed in one level of its block by halving
the block. Points in levels the text reaches compete for a random slot of the
signature, and the earliest stays. Two texts agree in a slot with a
probability equal to their weighted Jaccard similarity. Since points come in
ascending order, a large text stops after few points for each shingle.

Signatures are cut into bands. Texts that share a band are candidates, and the
bags of both texts are compared before they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.components import smallest_reachable
from airtime.llm.stored import stored
from airtime.llm.text_arrays import mixed, shingles, slices, words_of

BANDS, ROWS = 24, 4
SLOTS = BANDS * ROWS
PRUNINGS = 2
LOW_BITS = np.uint64((1 << 44) - 1)


def bags(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, shingle and count of every distinct shingle of every text, by text."""
    text, value = shingles(words_of(column), length)
    keys = np.sort((text.astype(np.uint64) << np.uint64(44)) | (value & LOW_BITS))
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return (keys[at] >> np.uint64(44)).astype(np.int64), keys[at] & LOW_BITS, np.diff(at, append=len(keys))


def signatures(text: np.ndarray, value: np.ndarray, count: np.ndarray, texts: int, slots: int = SLOTS) -> np.ndarray:
    """The earliest point in each slot for each text (infinite for a text without shingles)."""
    times = np.full(texts * slots, np.inf)
    weight = np.bincount(text, count, texts)
    limit = slots * (np.log(slots) + 5) / np.maximum(weight, 1)
    while len(text):
        start, width, block = 0, 1, 0
        while (reached := np.flatnonzero(count > start)).size:
            seed = mixed(value[reached] + np.uint64((block + 1) * 0xA24BAED4963EE407 % 2**64))
            owner, reach = text[reached], count[reached]
            now, latest = np.zeros(len(seed)), limit[text[reached]]
            while len(seed):
                seed = mixed(seed + np.uint64(0x9FB21C651E98DF25))
                now = now - np.log(((seed >> np.uint64(11)) + 0.5) * 2.0**-53) / width
                on = np.flatnonzero(now < latest)
                seed, owner, reach, now, latest = seed[on], owner[on], reach[on], now[on], latest[on]
                place = mixed(seed ^ np.uint64(0x5851F42D4C957F2D))
                slot = owner * slots + (place >> np.uint64(40)).astype(np.int64) % slots
                if width == 1:
                    np.minimum.at(times, slot, now)
                else:  # the level within the block, from as many bits as the block can be halved
                    level = start + (place & np.uint64(width - 1)).astype(np.int64)
                    np.minimum.at(times, slot[level < reach], now[level < reach])
            start, width, block = start + width, start + width, block + 1
        # A slot that is still empty has its first point later: look further, for those texts only.
        again = np.isinf(times.reshape(texts, slots)).any(axis=1)[text]
        text, value, count = text[again], value[again], count[again]
        limit = limit * 2
    return times.reshape(texts, slots)


def _signed(length: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, value, count = bags(batch.column("text"), length)
            rows = np.unique(text)
            if not len(rows):
                continue
            text = np.searchsorted(rows, text)
            bits = signatures(text, value, count, len(rows)).view(np.uint64).reshape(len(rows), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), BANDS)).copy()
            for row in range(ROWS):
                keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, row])
            first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
            content = np.add.reduceat(mixed(value ^ (count.astype(np.uint64) << np.uint64(44))), first)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(rows)).cast(pa.int64()),
                "content": pa.array(content.view(np.int64)),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()),
                                                  pa.array(keys.ravel().view(np.int64)))})
    return signed


def _overlaps(length: int):
    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            sides, totals = [], []
            for name in ("text_a", "text_b"):
                text, value, count = bags(batch.column(name), length)
                sides.append(((text.astype(np.uint64) << np.uint64(44)) | value, count))
                totals.append(np.bincount(text, count, batch.num_rows))
            both, left, right = np.intersect1d(sides[0][0], sides[1][0], assume_unique=True, return_indices=True)
            shared = np.bincount((both >> np.uint64(44)).astype(np.int64),
                                 np.minimum(sides[0][1][left], sides[1][1][right]), batch.num_rows)
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"),
                                   "similarity": shared / np.maximum(totals[0] + totals[1] - shared, 1)})
    return overlaps


def compared(pairs: DataFrame, texts: DataFrame, length: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least ``threshold`` alike, with their weighted Jaccard similarity."""
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.mapInArrow(_overlaps(length), "a long, b long, similarity double").where(F.col("similarity") >= threshold)


def _with_several_roots(placed: DataFrame) -> DataFrame:
    """Rows of the bands whose texts are not all in one group yet."""
    bands = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return placed.join(bands.select("band"), "band", "left_semi")


def _bags_of(ids: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """Shingles of the texts ``b`` with their counts."""
    def bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, value, count = bags(batch.column("text"), length)
            yield pa.record_batch({"b": batch.column("b").take(pa.array(text)), "shingle": value.view(np.int64), "n": count})

    return (documents.withColumnRenamed("doc_id", "b").join(ids, "b", "left_semi").select("b", "text").distinct()
            .mapInArrow(bagged, "b long, shingle long, n long"))


def _own_shingles(ids: DataFrame, documents: DataFrame, length: int) -> DataFrame:
    """For the texts ``b``: their number of shingles, and of those that another of these texts has too."""
    bag = _bags_of(ids, documents, length)
    totals = bag.groupBy("b").agg(F.sum("n").alias("total"))
    own = (bag.groupBy("shingle").agg(F.min("b").alias("b"), F.max("b").alias("last"), F.sum("n").alias("n"))
           .where("b = last").groupBy("b").agg(F.sum("n").alias("own")))
    return totals.join(own, "b", "left").select("b", "total", (F.col("total") - F.coalesce("own", F.lit(0))).alias("common"))


def _rarest_shingles(texts: DataFrame, documents: DataFrame, length: int, threshold: float) -> DataFrame:
    """The rarest shingles of each text, as many as another text may lack and still be alike, and one more.

    In an order that is the same for all texts, two alike texts have their first common shingle among these. ``left`` is
    the number of shingles from there on.
    """
    bag = _bags_of(texts.select("b"), documents, length)
    counts = bag.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    # A shingle of one text only meets nothing, but takes up a place; all of a text's own shingles come first.
    ranked = bag.join(counts, "shingle").join(texts, "b")
    order = Window.partitionBy("b").orderBy("texts", "shingle")
    left = F.col("common") - F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (ranked.select("b", "root", "total", "shingle", left.alias("left"))
            .where(F.col("left") >= threshold * F.col("total") - 1e-6))


def _may_be_alike(common: Column, totals: Column, threshold: float) -> Column:
    """Whether texts with ``totals`` shingles together can be alike if they share ``common``; rounding rules out none."""
    return common * (1 + threshold) >= threshold * totals - 1e-6


def near_duplicate_classes(documents: DataFrame, length: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row for each document: ``doc_id`` and ``class_id``, the smallest doc_id of its group of near duplicates.

    Documents are linked when the bags of their word shingles are at least ``threshold`` alike, and links chain.
    Texts under ``length`` words have one shingle of all their words. A null text, or one without words, is a
    class of its own. Rows without doc_id take no part; a doc_id given twice is one document if its texts agree.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signed = stored(documents.mapInArrow(_signed(length), "doc_id long, content long, bands array<long>"), "signatures")
    # Documents with equal bags are one text from here on, under their smallest id.
    copies = signed.groupBy("content", F.col("bands")[0].alias("band")).agg(F.min("doc_id").alias("text_id"))
    known = stored(signed.withColumn("band", F.col("bands")[0]).join(copies, ["content", "band"])
                   .select("doc_id", "text_id", F.when(F.col("doc_id") == F.col("text_id"), F.col("bands")).alias("bands")),
                   "copies")
    texts = known.where("bands is not null").select(F.col("text_id").alias("b"), F.explode("bands").alias("band"))

    # Every text is compared with the centre of each of its bands: the text whose bands hold most others. Copies of
    # one original all lie near it, though not always near each other.
    sizes = texts.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = texts.join(sizes, "band")
    shared = stored(shared.join(shared.groupBy("b").agg(F.sum("size").alias("reach")), "b").select("b", "band", "reach"), "bands")
    centres = shared.groupBy("band").agg(F.max(F.struct("reach", (-F.col("b")).alias("a"))).alias("top")).select(
        "band", (-F.col("top.a")).alias("centre"))
    pairs = stored(shared.join(centres, "band").where("b != centre")
                   .select(F.least("b", "centre").alias("a"), F.greatest("b", "centre").alias("b")).distinct(), "pairs")
    links = stored(compared(pairs, documents, length, threshold), "links")
    groups = smallest_reachable(links.select("a", "b"))

    # Texts that share a band but are in different groups still have to be compared with each other, unless they
    # hold so many shingles of their own that no other text can be alike.
    placed = (shared.join(groups.withColumnRenamed("node", "b"), "b", "left")
              .select("b", "band", F.coalesce("root", "b").alias("root")))
    rest = stored(_with_several_roots(placed), "open")
    for _ in range(PRUNINGS):  # texts that drop out leave others with more shingles of their own
        rest = (rest.select("b", "band", "root")
                .join(_own_shingles(rest.select("b").distinct(), documents, length), "b"))
        least = rest.groupBy("band").agg(F.min("total").alias("least"))
        rest = stored(_with_several_roots(rest.join(least, "band")
                                          .where(_may_be_alike(F.col("common"), F.col("total") + F.col("least"), threshold)).drop("least")), "still_open")
    # Many of them are just not alike. They meet over the rarest shingles that alike texts must share, not over their bands.
    texts = rest.select("b", "root").distinct()
    texts = stored(texts.join(_own_shingles(texts.select("b"), documents, length), "b"), "open_texts")
    rare = stored(_rarest_shingles(texts, documents, length, threshold), "rarest_shingles")
    more = (rare.select("shingle", *[F.col(name).alias(f"{name}_a") for name in ("b", "root", "total", "left")]).join(rare, "shingle")
            .where((F.col("root_a") != F.col("root")) & (F.col("b_a") < F.col("b"))
                   & _may_be_alike(F.least("left", "left_a"), F.col("total") + F.col("total_a"), threshold))
            .select(F.col("b_a").alias("a"), "b").distinct().join(pairs, ["a", "b"], "left_anti"))
    more_links = stored(compared(stored(more, "more_pairs"), documents, length, threshold), "more_links")
    if not more_links.isEmpty():
        groups = smallest_reachable(links.select("a", "b").union(more_links.select("a", "b")))

    classes = (known.select("doc_id", "text_id").join(groups.withColumnRenamed("node", "text_id"), "text_id", "left")
               .groupBy("doc_id").agg(F.min(F.coalesce("root", "text_id")).alias("class_id")))
    return (documents.select("doc_id").distinct().join(classes, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
