"""Removing byte strings that an earlier document has, with suffix arrays built by induced sorting.

Pieces of text that may repeat are dealt out by anchor (see ``repeats``). Each
task joins the pieces of many anchors to one block, sorts the block's suffixes
and compares neighbours: equal strings are next to each other, whichever
documents they come from.

Suffixes are classified as larger or smaller than the one that follows them.
The leftmost smaller suffixes are sorted first: their substrings get ranks,
which are joined in pairs until no two suffixes tie. The order of all others
is induced from them, one first byte after another, in time linear in the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtime.llm.repeats import covered, repeated_windows, span
from airtime.llm.text_arrays import BYTE_VALUES, slices, utf8

WINDOW, RUN = 50, 20
BLOCK = 2 << 20  # bytes; a block ends with the anchor that reaches them


def _settled(rank: np.ndarray, rows: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Order the tied ``rows`` by ``part`` (under 2**30) and return those that are still tied.

    A rank is the number of rows in front of the first one that it ties with.
    """
    key = rank[rows] << 30 | part
    order = np.argsort(key)
    key, rows, at = key[order], rows[order], np.arange(len(rows))
    group = np.append(True, key[1:] != key[:-1])
    before = np.append(True, (key[1:] >> 30) != (key[:-1] >> 30))
    rank[rows] = (key >> 30) + np.maximum.accumulate(at * group) - np.maximum.accumulate(at * before)
    return rows[~(group & np.append(group[1:], True))]


def _sorted_leftmost(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The leftmost smaller suffixes in their order."""
    if len(leftmost) < 2:
        return leftmost
    # Rank the substrings from one leftmost suffix to the next, three symbols at a time; 0 is past the end.
    symbols = np.append(text.astype(np.int64) * 2 + smaller + 1, 0)
    ends = np.append(leftmost[1:] + 1, len(text))
    rank, rows, done = np.zeros(len(leftmost), np.int64), np.arange(len(leftmost)), 0
    while (leftmost[rows] + done < ends[rows]).any():
        part = np.zeros(len(rows), np.int64)
        for place in range(done, done + 3):
            at = leftmost[rows] + place
            part = part << 10 | np.where(at < ends[rows], symbols[np.minimum(at, len(text))], 0)
        rows, done = _settled(rank, rows, part), done + 3
    # A suffix is its own substring and then the suffix one substring later: join them until no two tie.
    step = 1
    while len(rows):
        rows = _settled(rank, rows, np.append(rank + 1, 0)[np.minimum(rows + step, len(rank))])
        step *= 2
    order = np.empty(len(rank), np.int64)
    order[rank] = leftmost
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of the bytes ``text`` in ascending order; the end counts as smaller than any byte."""
    size = len(text)
    if not size:
        return np.empty(0, np.int64)
    steps = np.sign(np.diff(text.astype(np.int16), append=-1))
    changes = np.flatnonzero(steps)
    smaller = steps[changes[np.searchsorted(changes, np.arange(size))]] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    seeds = _sorted_leftmost(text, smaller, leftmost)
    ends = np.searchsorted(text[seeds], np.arange(257))

    def induced(byte_order: range, want: np.ndarray, first: list[np.ndarray], then: list[np.ndarray]) -> list[np.ndarray]:
        """Suffixes marked in ``want`` by first byte, each found from the suffix after it."""
        waiting: list[list[np.ndarray]] = [[part] if len(part) else [] for part in first]
        done = [first[0][:0]] * 256
        for byte in byte_order:
            wave, found = np.concatenate([*waiting[byte], first[0][:0]]), []
            while len(wave):  # runs of one byte follow from themselves
                found.append(wave)
                before = wave[wave > 0] - 1
                wave = before[want[before] & (text[before] == byte)]
            done[byte] = np.concatenate([*found, first[0][:0]])
            before = np.concatenate([done[byte], then[byte]])
            before = before[before > 0] - 1
            before = before[want[before] & (text[before] != byte)]
            heads = text[before]
            order = np.argsort(heads, kind="stable")
            cuts = np.flatnonzero(np.diff(heads[order])) + 1
            for part in np.split(before[order], cuts):
                if len(part):
                    waiting[text[part[0]]].append(part)
        return done

    none = np.empty(0, np.int64)
    last = [np.array([size - 1]) if byte == text[-1] else none for byte in range(256)]
    larger = induced(range(256), ~smaller, last, [seeds[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)])
    less = induced(range(255, -1, -1), smaller, [none] * 256, [part[::-1] for part in larger])
    return np.concatenate([x for byte in range(256) for x in (larger[byte], less[byte][::-1])])


def same_as_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """In text order: whether the suffix has a common prefix of ``length`` or more with the one sorted before it."""
    words = np.lib.stride_tricks.sliding_window_view(np.append(text, np.zeros(7, np.uint8)), 8).copy().view(np.uint64)[:, 0]
    same = np.ones(max(len(order) - 1, 0), bool)
    for place in [*range(0, length - 8, 8), length - 8]:
        same &= words[order[1:] + place] == words[order[:-1] + place]
    out = np.zeros(len(text), bool)
    out[order[1:]] = same
    return out


def _repeats(doc: np.ndarray, version: np.ndarray, start: np.ndarray, parts: list[bytes]) -> pa.RecordBatch:
    """Windows of the pieces that a piece with a smaller doc has as well."""
    text = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(part) for part in parts])
    opens = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(parts)), sizes)
    whole = np.arange(len(text)) + WINDOW <= (opens + sizes)[piece]
    order = suffix_array(text)
    order = order[whole[order]]
    first = np.flatnonzero(~same_as_previous(text, order, WINDOW)[order])
    earliest = np.repeat(np.minimum.reduceat(doc[piece[order]], first), np.diff(first, append=len(order)))
    again = np.zeros(len(text) + 1, bool)
    again[order] = doc[piece[order]] > earliest
    # Consecutive windows of one piece become one row.
    edge = np.append(again[:-1], False)
    edge[1:] &= ~again[:-1] | np.append(piece[1:] != piece[:-1], True)
    begin = np.flatnonzero(edge)
    edge = again[:-1].copy()
    edge[:-1] &= ~again[1:-1] | (piece[1:] != piece[:-1])
    end = np.flatnonzero(edge) + 1
    row = piece[begin]
    shift = start[row] - opens[row]
    return pa.record_batch({"doc_id": doc[row], "version": version[row], "span": span(begin + shift, end + shift)})


def match_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the pieces in blocks of whole anchors."""
    held: list[pa.RecordBatch] = []
    size = 0

    def block() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        return _repeats(*(np.asarray(table[name]) for name in ("doc_id", "version", "start")), table["piece"].to_pylist())

    for batch in slices(batches, "piece", BLOCK):
        if size >= BLOCK:
            anchor = np.asarray(batch.column("anchor"))
            other = np.flatnonzero(anchor != held[-1].column("anchor")[-1].as_py())
            cut = int(other[0]) if len(other) else batch.num_rows
            if cut:
                held.append(batch.slice(0, cut))
            if cut == batch.num_rows:
                continue
            yield block()
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.column("piece").nbytes
    if held:
        yield block()


def _units(column: pa.Array):
    data, offsets = utf8(column)
    return BYTE_VALUES[data], offsets, None, None


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        gone = covered(batch.column("found"), offsets, WINDOW)
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        borders = offsets[1:-1][offsets[1:-1] < len(data)]
        opens[borders] = gone[borders]
        ends = np.concatenate([[0], np.cumsum(~gone)])[offsets]
        text = data[~gone].tobytes()
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets),
                               "n_removed": np.diff(offsets) - np.diff(ends),
                               "n_spans": np.diff(np.concatenate([[0], np.cumsum(opens)])[offsets]),
                               "kept": pa.array([text[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())})


def without_repeated_bytes(documents: DataFrame) -> DataFrame:
    """Each document without the bytes of any 50-byte string that also starts in a document with a smaller doc_id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining UTF-8 bytes,
    which may end within a character. A null text is empty. A row without doc_id keeps all its bytes and is no earlier
    document to others; rows with one doc_id are not repeats of each other.
    """
    found = repeated_windows(documents, _units, WINDOW, RUN, match_pieces)
    return found.mapInArrow(_kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
