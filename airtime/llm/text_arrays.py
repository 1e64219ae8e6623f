"""Texts of an Arrow column as numpy arrays of bytes, words and rolling hashes.

Tasks get their rows in Arrow batches. These helpers look at a whole batch of
texts at once, so work per word or byte stays inside numpy. Hashes depend on
the text alone: every task and every run computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
BYTE_VALUES = np.random.default_rng(2025).integers(1, 2**63, 256, dtype=np.uint64)

# What a word is: two neighbouring bytes are in one word if their kinds have a bit in common.
NOT_SPACE = np.ones(256, np.uint8)  # everything but ASCII white space
NOT_SPACE[[32, *range(9, 14)]] = 0
LETTERS = np.zeros(256, np.uint8)  # letters and digits
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text, so memory does not follow the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64))
        cuts = np.flatnonzero(np.diff(sizes // limit)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column, one text after another, and where each text starts (with the end); null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None and raw.size else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit value."""
    out = values ^ (values >> np.uint64(32))
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def powers(count: int, base: np.uint64 = BASE) -> np.ndarray:
    out = np.full(max(count, 1), base)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a batch. ``first[d]`` is the index of text d's first word; ``starts`` and ``ends`` are byte positions."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    sums: np.ndarray  # running sums of byte values weighted by their place in the word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, length: int | None = None) -> np.ndarray:
        """The hash of each word, or of its first ``length`` bytes."""
        sizes = self.ends - self.starts
        begin = np.cumsum(sizes) - sizes
        return mixed(self.sums[begin + (sizes if length is None else np.minimum(sizes, length))] - self.sums[begin])


def words_of(column: pa.Array, kinds: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Split texts by the ``kinds`` of their bytes; bytes of kind 0 are in no word, and no word crosses texts."""
    data, offsets = utf8(column)
    kind = kinds[data]
    inside = kind > 0
    opens, closes = inside.copy(), inside.copy()
    apart = (kind[1:] & kind[:-1]) == 0
    opens[1:] &= apart
    closes[:-1] &= apart
    borders = offsets[1:-1]
    after, before = borders[borders < len(data)], borders[borders > 0] - 1
    opens[after], closes[before] = inside[after], inside[before]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sizes = ends - starts
    letters = data[inside]
    place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    weighted = BYTE_VALUES[LOWER[letters] if lower else letters] * powers(int(sizes.max(initial=1)))[place]
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(weighted, out=sums[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), sums)


def rolled(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, by joining runs of doubled lengths."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    total, out, done, part, size = len(values) - length + 1, None, 0, values, 1
    while True:
        if length & size:
            out = part if out is None else out[:len(part) - done] + part[done:] * BASE ** np.uint64(done)
            done += size
        if done == length:
            return out[:total]
        part = part[:-size] + part[size:] * BASE ** np.uint64(size)
        size *= 2


def joined(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the values from each ``start`` up to its ``end``, runs of any length."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[:len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * powers(len(values), BASE_INVERSE)[start])


def lowest(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of every run of ``length`` consecutive values."""
    if len(values) < length:
        return values[:0]
    out, size = values, 1
    while size * 2 <= length:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    return np.minimum(out[:len(values) - length + 1], out[length - size:]) if size < length else out


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of ``length`` words; a shorter text has one run of all its words."""
    hashes, counts = words.hashes(), words.counts
    runs = np.maximum(counts - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    place = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    out = [(text, rolled(hashes, length)[words.first[text] + place])]
    for size in range(1, length):
        short = np.flatnonzero(counts == size)
        if len(short):
            out.append((short, rolled(hashes, size)[words.first[short]]))
    return np.concatenate([x for x, _ in out]), mixed(np.concatenate([x for _, x in out]))
