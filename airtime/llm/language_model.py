"""Documents scored by how much more likely a target language model finds them than a background model.

Two bigram models share one vocabulary and one way of smoothing. The background
model counts every document, the target model the documents of the wanted kind.
A document's score is the mean over its words of the target model's loss less
the background model's: the lower, the more the text is like the target.

Every word and every pair of words has counts of its own, so the models grow
with the corpus and no machine holds them whole. Texts are cut into blocks of
numbered words. Each block adds up its own words and pairs, these are totalled
over all blocks in ranges of their hashes, and each block gets back the totals
of what it holds. However common a pair is, it is moved once for a block.

Spark hands a task thousands of rows at once, here all blocks of its part of a
file. So a block's words are stored compressed: what a task holds is then no
larger than what it reads from disk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.stored import stored
from airtime.llm.text_arrays import mixed, slices, words_of

BLOCK = "doc_ids array<long>, sizes array<int>, wanted array<boolean>, known binary, words binary"
RANGE_WORDS = 1 << 21  # words of the corpus for each range of hashes
BROADCAST_IDS = 1 << 22  # target documents whose ids every machine can hold, 32 MB of them


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for some megabytes of text: its documents, and their words as places in the list ``known`` of hashes."""
    for batch in slices(batches):
        words = words_of(batch.column("text"), lower=True)
        known, places = np.unique(words.hashes(), return_inverse=True)
        columns = {"doc_ids": batch.column("doc_id"), "sizes": pa.array(words.counts, pa.int32()),
                   "wanted": batch.column("is_target").fill_null(False)}
        lists = {name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for name, x in columns.items()}
        steps = np.diff(known, prepend=np.uint64(0))  # smaller than the hashes
        yield pa.record_batch({**lists, "known": pa.array(packed(steps, [len(steps)]), pa.binary()),
                               "words": pa.array(packed(places, [len(places)]), pa.binary())})


@dataclass
class Block:
    """A block's words and pairs. Both have places in ``keys``; a word that opens a text has no pair (-1).

    Keys are hashes whose last bit tells words (1) from pairs (0).
    """

    text: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    keys: np.ndarray
    counts: np.ndarray  # within the block: background and target (rows) for each key

    @classmethod
    def read(cls, rows: pa.RecordBatch | pa.Table, at: int) -> Block:
        sizes = np.asarray(rows.column("sizes")[at].values)
        wanted = np.asarray(rows.column("wanted")[at].values.cast(pa.int8()), bool)
        steps, word = (unpacked(rows.column(name).slice(at, 1))[0] for name in ("known", "words"))
        text, word, known = np.repeat(np.arange(len(sizes)), sizes), word.astype(np.int64), np.cumsum(steps, dtype=np.uint64)
        inner = np.flatnonzero(text[1:] == text[:-1]) + 1
        before, pair = np.full(len(word), -1), np.full(len(word), -1)
        before[inner] = word[inner - 1]
        both, places = np.unique(before[inner] * len(known) + word[inner], return_inverse=True)
        pair[inner] = places + len(known)
        first, second = np.divmod(both, max(len(known), 1))
        pairs = mixed(known[first] * np.uint64(0x9E3779B97F4A7C15) + known[second])
        keys = np.concatenate([known | np.uint64(1), pairs & ~np.uint64(1)])
        count = lambda on: np.bincount(np.concatenate([word[on], pair[on & (pair >= 0)]]), minlength=len(keys))
        return cls(text, word, before, pair, keys, np.stack([count(np.ones(len(text), bool)), count(wanted[text])]))


def packed(values: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The whole numbers up to each end, compressed: first how many and of how many bytes, then all lowest bytes, and so on."""
    out = []
    for start, end in zip([0, *ends[:-1]], ends, strict=True):
        part = values[start:end].astype("<u8")
        size = max(1, (int(part.max(initial=0)).bit_length() + 7) // 8)
        planes = np.ascontiguousarray(part.view(np.uint8).reshape(-1, 8)[:, :size].T)
        out.append(np.array([len(part), size], "<u4").tobytes() + pa.compress(planes, "zstd", asbytes=True))
    return out


def unpacked(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The numbers of each row."""
    out = []
    for row in column.to_pylist():
        count, size = np.frombuffer(row, "<u4", 2).tolist()
        numbers = np.zeros((count, 8), np.uint8)
        numbers[:, :size] = np.frombuffer(pa.decompress(row[8:], count * size, "zstd"), np.uint8).reshape(size, count).T
        out.append(numbers.view("<u8")[:, 0])
    return out


def _counted(bits: int):
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words and pairs of each block with their counts there, in ascending order: a row for each range of hashes."""
        for batch in batches:
            for at in range(batch.num_rows):
                block = Block.read(batch, at)
                order = np.argsort(block.keys)
                keys = block.keys[order]
                ranges, starts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
                ends = np.append(starts, len(keys))[1:]
                steps = np.diff(keys, prepend=np.uint64(0))  # smaller than the keys
                steps[starts] = keys[starts]
                yield pa.record_batch({"range": ranges.view(np.int64), "block": np.full(len(ranges), batch.column("block")[at].as_py()),
                                       "steps": pa.array(packed(steps, ends), pa.binary()),
                                       "background": pa.array(packed(block.counts[0][order], ends), pa.binary()),
                                       "target": pa.array(packed(block.counts[1][order], ends), pa.binary())})
    return counted


def totalled(rows: pa.Table) -> pa.Table:
    """For one range of hashes: each block's counts replaced by those of all blocks, and the number of different words."""
    keys = [np.cumsum(steps, dtype=np.uint64) for steps in unpacked(rows.column("steps"))]
    ends = np.cumsum([len(part) for part in keys])
    different, places = np.unique(np.concatenate(keys), return_inverse=True)
    out = {"range": rows.column("range"), "block": rows.column("block"), "words": np.zeros(rows.num_rows, np.int64)}
    out["words"][0] = (different & np.uint64(1)).sum()
    for name in ("background", "target"):
        total = np.bincount(places, np.concatenate(unpacked(rows.column(name))), len(different)).astype(np.int64)
        out[name] = pa.array(packed(total[places], ends), pa.binary())
    return pa.table(out)


def loss(counts: np.ndarray, block: Block, total: float, vocabulary: int, trust: float = 5.0) -> np.ndarray:
    """Negative log probability of each word of the block after the word before it."""
    alone = (counts[block.word] + 0.1) / (total + 0.1 * vocabulary)
    after = np.where(block.before < 0, 0, counts[block.before])
    seen = np.where(block.pair < 0, 0, counts[block.pair])
    return -np.log((seen + trust * alone) / (after + trust))


def cross_entropy_difference(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``n_words``, ``target_loss``, ``background_loss``, ``score`` (their difference).

    ``targets`` lists the doc_id of target documents; ids that no document has do nothing. Losses are means over
    words. A text that is null or has no words scores null. Repeated rows are scored and counted as they come.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = stored(targets.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "targets")
    few = wanted.count() <= BROADCAST_IDS
    wanted = wanted.withColumn("is_target", F.lit(True))
    wanted = F.broadcast(wanted) if few else wanted  # else the join shuffles all texts
    blocks = stored(texts.join(wanted, "doc_id", "left").select("doc_id", "text", "is_target").mapInArrow(blocks_of, BLOCK)
                    .withColumn("block", F.monotonically_increasing_id()), "word_blocks")
    add = lambda sizes: F.sum(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b))
    of_targets = F.transform(F.arrays_zip("sizes", "wanted"), lambda x: F.when(x["wanted"], x["sizes"]).otherwise(0))
    n_all, n_target = (n or 0 for n in blocks.agg(add(F.col("sizes")), add(of_targets)).first())
    # Background counts are scaled to the target's total, so that smoothing weighs the same in both models.
    scale = n_target / n_all if n_target else 1.0

    bits = max(8, (n_all // RANGE_WORDS).bit_length())
    totals = stored(blocks.mapInArrow(_counted(bits), "range long, block long, steps binary, background binary, target binary")
                    .groupBy("range").applyInArrow(totalled, "range long, block long, words long, background binary, target binary"),
                    "word_totals")
    vocabulary = totals.agg(F.sum("words")).first()[0] or 0

    def scored(rows: pa.Table, found: pa.Table) -> pa.Table:
        block, found = Block.read(rows, 0), found.sort_by("range")
        counts = np.zeros(block.counts.shape)
        for at, name in enumerate(("background", "target")):
            counts[at, np.argsort(block.keys)] = np.concatenate([np.empty(0), *unpacked(found.column(name))])
        doc_ids, n = rows.column("doc_ids")[0].values, np.asarray(rows.column("sizes")[0].values, np.int64)
        background, target = (np.bincount(block.text, loss(of, block, total, vocabulary), len(n)) / np.maximum(n, 1)
                              for of, total in ((counts[0] * scale, n_all * scale), (counts[1], n_target)))
        return pa.table({"doc_id": doc_ids, "n_words": n, "target_loss": pa.array(target, mask=n == 0),
                         "background_loss": pa.array(background, mask=n == 0), "score": pa.array(target - background, mask=n == 0)})

    return blocks.groupBy("block").cogroup(totals.drop("words").groupBy("block")).applyInArrow(
        scored, "doc_id long, n_words long, target_loss double, background_loss double, score double")
