"""Finding the passages that documents share, without comparing all documents.

A window is a fixed number of consecutive units (words or bytes). Every window
gets an anchor: the smallest hash among the short runs of units inside it.
Equal windows have equal anchors, and neighbouring windows mostly share theirs,
so a text has several times fewer anchors than windows. A stretch of
consecutive windows with one anchor is a piece.

1. The first and last document of every anchor are found. Only anchors of several documents go on.
2. Pieces under those anchors are known by a hash of all their units. Every document after the first with a piece
   has all its windows from an earlier one.
3. Different pieces under one anchor may still share some windows. Only these are cut out of the texts. A matcher
   compares them, and finds the windows that the first document of a piece has in common with pieces of earlier
   documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.stored import stored
from airtime.llm.text_arrays import joined, lowest, mixed, rolled, slices, utf8

# Gives a text column's hashed units, the index of each text's first unit, and byte starts and ends of units.
Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | None]]
# ``span`` holds the first window and the end of windows within a text; ``version`` tells texts with one doc_id apart.
PIECE = "anchor long, key long, doc_id long, version long, span long"
WINDOWS = "doc_id long, version long, span long"


def span(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    return start.astype(np.int64) << 32 | stop


def pieces(hashes: np.ndarray, first: np.ndarray, window: int, run: int) -> tuple[np.ndarray, ...]:
    """Anchor, text index, first window and end of windows (places in ``hashes``) of every piece."""
    anchors = lowest(mixed(rolled(hashes, run)), window - run + 1)
    if not len(anchors):
        return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    ends = np.maximum(first[1:] - window + 1, first[:-1])  # where the windows of each text end
    cuts = np.unique(np.concatenate([np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, first[:-1], ends, [0]]))
    cuts = cuts[cuts < len(anchors)]
    text = np.searchsorted(first, cuts, "right") - 1
    stops = np.append(cuts[1:], len(anchors))
    inside = cuts < ends[np.minimum(text, len(ends) - 1)]
    return anchors[cuts[inside]], text[inside], cuts[inside], stops[inside]


def repeated_windows(documents: DataFrame, units: Units, window: int, run: int,
                     matcher: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """``documents`` (doc_id, text) with ``found``: its windows that also start in a document with a smaller doc_id.

    ``found`` lists spans of windows, or is null. ``matcher`` gets pieces (anchor, doc_id, version, start, piece) by
    anchor and in ascending doc_id, and returns the windows that earlier documents have too.
    """
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first, _, _ = units(batch.column("text"))
            anchor, text, _, _ = pieces(hashes, first, window, run)
            order = np.argsort(anchor)
            anchor, doc = anchor[order], np.asarray(batch.column("doc_id"))[text[order]]
            if len(anchor):
                each = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                yield pa.record_batch({"anchor": anchor[each].view(np.int64), "low": np.minimum.reduceat(doc, each),
                                       "high": np.maximum.reduceat(doc, each)})

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, first, _, _ = units(batch.column("text"))
            anchor, text, start, stop = pieces(hashes, first, window, run)
            yield pa.record_batch({"anchor": anchor.view(np.int64), "key": joined(hashes, start, stop + window - 1).view(np.int64),
                                   "doc_id": np.asarray(batch.column("doc_id"))[text],
                                   "version": np.asarray(batch.column("version"))[text],
                                   "span": span(start - first[text], stop - first[text])})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, first, opens, closes = units(batch.column("text"))
            row, wanted = listed(batch.column("wanted"))
            start, stop = np.asarray(wanted.field("span")) >> 32, np.asarray(wanted.field("span")) & 0xFFFFFFFF
            begin, end = first[row] + start, first[row] + stop + window - 2
            begin, end = (begin, end + 1) if opens is None else (opens[begin], closes[end])
            data = utf8(batch.column("text"))[0].tobytes()
            yield pa.record_batch({"anchor": wanted.field("anchor"), "doc_id": np.asarray(batch.column("doc_id"))[row],
                                   "version": np.asarray(batch.column("version"))[row], "start": start,
                                   "piece": pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)],
                                                     pa.binary())})

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return matcher(_several(batches))

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    texts = documents.where("doc_id is not null and text is not null")
    shared = stored(texts.mapInArrow(anchored, "anchor long, low long, high long")
                    .groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                    .where("low < high").select("anchor"), "shared_anchors")
    found = stored(texts.mapInArrow(located, PIECE).join(shared, "anchor"), "pieces")
    firsts = stored(found.groupBy("anchor", "key").agg(F.min("doc_id").alias("first")), "first_documents")
    placed = stored(found.join(firsts, ["anchor", "key"])
                    .select("anchor", "doc_id", "version", "span", (F.col("doc_id") > F.col("first")).alias("again")), "placed")

    several = firsts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = (placed.where("not again").join(several, "anchor")
              .groupBy("doc_id", "version").agg(F.collect_list(F.struct("anchor", "span")).alias("wanted")))
    partly = stored(texts.dropDuplicates(["doc_id", "version"]).join(wanted, ["doc_id", "version"])
                    .mapInArrow(cut, "anchor long, doc_id long, version long, start long, piece binary")
                    .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(matched, WINDOWS), "matches")
    spans = placed.where("again").select("doc_id", "version", "span").union(partly).groupBy("doc_id", "version").agg(F.collect_list("span").alias("found"))
    return documents.join(spans, ["doc_id", "version"], "left")


def _several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor without those that are alone with theirs."""
    held = before = None  # the last row while it is alone so far, else its anchor
    for batch in batches:
        if not batch.num_rows:
            continue
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        anchor = np.asarray(batch.column("anchor"))
        same = anchor[1:] == anchor[:-1]
        keep = np.append(same, False)
        keep[1:] |= same
        keep[0] |= before is not None and anchor[0] == before
        held, before = (None, anchor[-1]) if keep[-1] else (batch.slice(batch.num_rows - 1), None)
        yield batch.filter(pa.array(keep))


def listed(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All values of a column of lists, and the row of each."""
    return np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0))), lists.flatten()


def covered(found: pa.Array, first: np.ndarray, window: int) -> np.ndarray:
    """For each unit whether a found window covers it."""
    row, spans = listed(found)
    spans = np.asarray(spans, np.int64)
    steps = np.zeros(first[-1] + 1, np.int64)
    np.add.at(steps, first[row] + (spans >> 32), 1)
    np.add.at(steps, first[row] + (spans & 0xFFFFFFFF) + window - 1, -1)
    return np.cumsum(steps[:-1]) > 0
