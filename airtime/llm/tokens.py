"""Token ids of all documents in compressed files, with every document readable on its own.

Documents are sorted by doc_id and encoded in blocks. Each block is one row of
a Parquet table: its ids after grammar compression, the rules of that grammar,
and where each document begins. Pairs of ids that are frequent in a block are
replaced by a new symbol, and so are pairs of symbols, until none is frequent. No
symbol goes beyond the end of a document, so a document is decoded from its own
symbols and the rules alone; the rules' expansion lengths tell where any token
of it is without expanding the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from airtime.llm.stored import stored
from airtime.llm.text_arrays import NOT_SPACE, Words, slices, words_of

END_ID = 2
FIRST_SYMBOL = 1 << 17  # above all token ids
LEAST = 16  # how often a pair occurs in a block to get a rule
BLOCK = 8 << 20  # bytes of text
KNOWN_WORDS = 2_000_000  # words a task process remembers
TOGETHER = 300  # new words encoded at once

# The tokenizer never joins ASCII letters or digits with these marks, so they can be encoded apart.
KINDS = NOT_SPACE * 3
KINDS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
KINDS[[ord(mark) for mark in r'.,;:!?"#$%&()*+-/=@[\]^_`{}~']] = 2


class WordIds:
    """Ids of words that were encoded before, by the hash of the word. White space doesn't change a word's ids."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_file(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.sizes, self.ids = (np.empty(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int32))

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each word."""
        each, hashes = pd.factorize(words.hashes())
        first = np.empty(len(hashes), np.int64)
        first[each[::-1]] = np.arange(len(each))[::-1]
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        place = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[place] != hashes
        new |= place == len(self.hashes)
        if new.any():
            self._learn(words, hashes[new], first[new])
            place = np.searchsorted(self.hashes, hashes)
        place = place[each]
        sizes = self.sizes[place]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.ids[np.repeat(self.starts[place], sizes) + within], sizes

    def encode_texts(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the batch's texts in order, and the number of ids of each text."""
        words = words_of(batch.column("text"), KINDS)
        ids, sizes = self.encode(words)
        return ids, np.diff(np.concatenate([[0], np.cumsum(sizes)])[words.first])

    def _learn(self, words: Words, hashes: np.ndarray, at: np.ndarray) -> None:
        data = words.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
        ids, sizes = [], []
        for start in range(0, len(texts), TOGETHER):
            # One text of many words takes half the time of as many single words. Where a token begins tells its word.
            part = texts[start:start + TOGETHER]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids.append(np.array(found.ids, np.int32))
            ends = np.cumsum([len(text) + 1 for text in part])
            begins = np.fromiter((begin for begin, _ in found.offsets), np.int64, len(found.ids))
            sizes.append(np.bincount(np.searchsorted(ends, begins, side="right"), minlength=len(part)))
        sizes = np.concatenate(sizes)
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, *ids])
        order = np.argsort(both := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes, self.starts, self.sizes = (both[order], np.concatenate([self.starts, starts])[order],
                                                np.concatenate([self.sizes, sizes])[order])


@cache
def word_ids(tokenizer: str) -> WordIds:
    """One for each task process, which several tasks use in turn."""
    return WordIds(tokenizer)


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """The rows with ``n_tokens`` in place of their text: its ids and the one that ends it, or 0 for a text without ids."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = word_ids(tokenizer).encode_texts(batch)[1]
            yield batch.select(kept.names).append_column("n_tokens", pa.array(ids + (ids > 0), pa.int64()))

    kept = documents.drop("text", "n_tokens").schema
    return documents.drop("n_tokens").mapInArrow(counted, StructType(kept.fields).add("n_tokens", "long"))


def compress(ids: np.ndarray, least: int = LEAST, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
    """Symbols for ``ids``, and the rules: the pair of symbols that each new symbol stands for.

    Goes on until no pair occurs ``least`` times. The end of a document is in no pair.
    """
    symbols, rules, count = ids.astype(np.int64), [], 0
    open_ = np.ones(len(symbols), bool)  # where a pair starts that may be frequent: it was before, or has a new symbol
    while True:
        inner = symbols != end_id
        places = np.flatnonzero(open_[:-1] & inner[:-1] & inner[1:])
        pairs = symbols[places] << 32 | symbols[places + 1]
        slots = (pairs * 0x9E3779B97F4A7C1 >> 20) & ((1 << 20) - 1)
        some = (np.bincount(slots, minlength=1 << 20) >= least)[slots]
        likely = places[some]
        each, found = pd.factorize(pairs[some])
        often = np.bincount(each, minlength=len(found))
        on = often[each] >= least
        likely, each = likely[on], each[on]
        if not len(likely):
            break
        # Of pairs that overlap, the more frequent one wins. Of a stretch of equally frequent ones, every other one does.
        weight = often[each]
        joined = np.diff(likely) == 1
        before = np.concatenate([[0], np.where(joined, weight[:-1], 0)])
        after = np.append(np.where(joined, weight[1:], 0), 0)
        place = np.arange(len(likely))
        opens = np.maximum.accumulate(np.where(before != weight, place, 0))
        wins = ((place - opens) % 2 == (before[opens] > weight)) & (after <= weight)
        at, each = likely[wins], each[wins]
        used = np.bincount(each, minlength=len(found)) >= least // 2
        at, each = at[used[each]], each[used[each]]
        number = np.cumsum(used) - 1
        symbols[at] = FIRST_SYMBOL + count + number[each]
        open_[:] = False
        open_[likely] = open_[at] = open_[np.maximum(at - 1, 0)] = True
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, open_ = symbols[kept], open_[kept]
        rules.append(np.stack([found[used] >> 32, found[used] & 0xFFFFFFFF], axis=1))
        count += len(rules[-1])
    return symbols.astype(np.int32), np.concatenate(rules).astype(np.int32) if rules else np.empty((0, 2), np.int32)


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """Number of ids that each rule stands for; a rule only uses earlier rules."""
    lengths = np.zeros(len(rules), np.int64)
    while (open_ := np.flatnonzero(lengths == 0)).size:
        sides = rules[open_]
        known = np.where(sides < FIRST_SYMBOL, 1, np.append(lengths, 0)[np.maximum(sides - FIRST_SYMBOL, 0)])
        lengths[open_] = np.where((known > 0).all(axis=1), known.sum(axis=1), 0)
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray | None = None) -> np.ndarray:
    """The ids that ``symbols`` stand for. ``lengths`` are the rules' expansion lengths, if known."""
    lengths = expansion_lengths(rules) if lengths is None else lengths
    # The rules that the symbols use are expanded once each, step by step, and then copied to their places.
    used, places = np.unique(symbols[symbols >= FIRST_SYMBOL], return_inverse=True)
    parts = used
    while (long := parts >= FIRST_SYMBOL).any():
        sizes = long + 1
        ends = np.cumsum(sizes)
        out = np.repeat(parts, sizes)
        pair = rules[parts[long] - FIRST_SYMBOL]
        out[ends[long] - 2], out[ends[long] - 1] = pair[:, 0], pair[:, 1]
        parts = out
    sizes = symbol_lengths(symbols, lengths)
    ids = np.repeat(symbols, sizes)
    own = lengths[used - FIRST_SYMBOL]
    long = symbols >= FIRST_SYMBOL
    begins = (np.cumsum(own) - own)[places] - (np.cumsum(sizes) - sizes)[long]
    at = np.flatnonzero(ids >= FIRST_SYMBOL)
    ids[at] = parts[at + np.repeat(begins, sizes[long])]
    return ids


def symbol_lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Number of ids that each symbol stands for."""
    sizes, long = np.ones(len(symbols), np.int64), symbols >= FIRST_SYMBOL
    sizes[long] = lengths[symbols[long] - FIRST_SYMBOL]
    return sizes


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``documents`` (doc_id, text) into token files at ``path``, in ascending doc_id, and return their blocks.

    Each document ends with ``end_id``; a null text has that id alone. Rows without doc_id come first.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, limit=BLOCK)):
            # A block is encoded in parts, which take less memory than the whole.
            ids, sizes = map(np.concatenate, zip(*map(word_ids(tokenizer).encode_texts, slices([batch])), strict=True))
            ends = np.cumsum(sizes)
            ids = np.insert(ids, ends, end_id)
            ends += np.arange(1, len(ends) + 1)
            symbols, rules = compress(ids, end_id=end_id)
            named = pc.min_max(batch.column("doc_id"))
            whole = pa.array([0, batch.num_rows], pa.int32())
            yield pa.record_batch({
                "block": [TaskContext.get().partitionId() << 32 | number],
                "first_id": pa.array([named["min"].as_py()], pa.int64()), "last_id": pa.array([named["max"].as_py()], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays(whole, batch.column("doc_id")),
                "ends": pa.ListArray.from_arrays(whole, pa.array(ends, pa.int64())),
                "n_tokens": [len(ids)], "rules": [rules.tobytes()],
                "lengths": [expansion_lengths(rules).astype(np.int32).tobytes()],
                # Symbols fit in three bytes.
                "symbols": [np.ascontiguousarray(symbols.astype("<i4").view(np.uint8).reshape(-1, 4)[:, :3]).tobytes()]})

    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(encoded, "block long, first_id long, last_id long, doc_ids array<long>, ends array<long>, n_tokens long, "
                          "rules binary, lengths binary, symbols binary")
     .write.option("compression", "zstd").parquet(path))
    return documents.sparkSession.read.parquet(path)


def read_tokens(blocks: DataFrame) -> DataFrame:
    """The documents in token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``.

    The checksum is that of the document's ids as little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each block
    before = stored(blocks.select("block", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before")), "before")
    return (blocks.join(before, "block").select("doc_ids", "ends", "rules", "lengths", "symbols", "before")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def _grammar(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's symbols, its rules and their expansion lengths."""
    symbols = np.pad(np.frombuffer(row["symbols"], np.uint8).reshape(-1, 3), ((0, 0), (0, 1))).view("<i4")[:, 0]
    return symbols, np.frombuffer(row["rules"], np.int32).reshape(-1, 2), np.frombuffer(row["lengths"], np.int32)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = expand(*_grammar(row)).astype("<u4")
            ends = np.array(row["ends"])
            starts = np.concatenate([[0], ends[:-1]])
            data = ids.tobytes()
            yield pa.record_batch({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["before"] + starts, "n_tokens": ends - starts,
                "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]})


def read_ids(blocks: DataFrame, doc_ids: list[int], start: int = 0, count: int | None = None) -> DataFrame:
    """Token ids of a few documents: ``doc_id``, ``ids``. Only the symbols that hold them are expanded.

    ``start`` and ``count`` pick a range of each document's tokens; what lies beyond its end is left out. A doc_id that
    several rows had gives as many rows, one that no row had gives none.
    """
    asked = set(doc_ids)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, rules, lengths = _grammar(row)
                sizes = symbol_lengths(symbols, lengths)
                ends = np.cumsum(sizes)
                for doc_id, first, end in zip(row["doc_ids"], [0, *row["ends"][:-1]], row["ends"], strict=True):
                    if doc_id in asked:
                        first = min(first + start, end)
                        end = end if count is None else min(first + count, end)
                        low, high = np.searchsorted(ends, [first, end - 1], side="right")
                        ids = expand(symbols[low:high + 1], rules, lengths)[first - (ends[low] - sizes[low]):] if first < end else symbols[:0]
                        yield pa.record_batch({"doc_id": [doc_id], "ids": pa.array([ids[:end - first]], pa.list_(pa.int32()))})

    near = F.lit(False)
    if asked:
        near = ((F.col("first_id") <= max(asked)) & (F.col("last_id") >= min(asked))
                & F.arrays_overlap("doc_ids", F.array(*[F.lit(key).cast("long") for key in sorted(asked)])))
    return blocks.where(near).select("doc_ids", "ends", "rules", "lengths", "symbols").mapInArrow(found, "doc_id long, ids array<int>")
