"""Removing word passages that an earlier document has, by matching against suffix automata.

Pieces of text that may repeat are dealt out by anchor (see ``repeats``), so
each anchor's pieces are one small reference. Its suffix automaton grows in the
order of doc_id: a document's pieces stream through the automaton of all
earlier ones, which gives the longest match that ends at each word, and join it
afterwards. An automaton never holds more than the different pieces of one
anchor, and none is sent to all tasks, since together they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtime.llm.repeats import covered, repeated_windows
from airtime.llm.text_arrays import slices, words_of

WINDOW, RUN = 13, 5


class SuffixAutomaton:
    """All word sequences of the texts added so far."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, words: list) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _extend(self, last: int, word) -> int:
        nexts, link, length = self.next, self.link, self.length
        if word in nexts[last]:  # an earlier text has this sequence
            known = nexts[last][word]
            return known if length[known] == length[last] + 1 else self._split(last, word, known)
        new = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in nexts[at]:
            nexts[at][word] = new
            at = link[at]
        if at >= 0:
            known = nexts[at][word]
            link[new] = known if length[known] == length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word, known: int) -> int:
        """A state of its own for the shorter sequences of ``known``."""
        copy = len(self.next)
        self.next.append(self.next[known].copy())
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def matches(self, words: list) -> Iterator[int]:
        """For each word the length of the longest known sequence that ends there."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield size


def match_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each piece that a piece of the same anchor from an earlier document has."""
    anchor = doc = automaton = None
    waiting: list[list[bytes]] = []
    for batch in batches:
        out: list[tuple[int, int, int]] = []
        columns = (batch.column(name).to_pylist() for name in ("anchor", "doc_id", "version", "start", "piece"))
        for key, doc_id, version, start, piece in zip(*columns, strict=True):
            if key != anchor:
                anchor, doc, automaton, waiting = key, doc_id, SuffixAutomaton(), []
            elif doc_id != doc:
                for words in waiting:
                    automaton.add(words)
                doc, waiting = doc_id, []
            words = piece.split()
            waiting.append(words)
            if len(automaton.next) > 1:
                out += [(doc_id, version, (start + end - WINDOW << 32) + start + end - WINDOW + 1)
                        for end, size in enumerate(automaton.matches(words), 1) if size >= WINDOW]
        yield pa.record_batch([pa.array(x, pa.int64()) for x in (zip(*out, strict=True) if out else ([], [], []))],
                              names=["doc_id", "version", "span"])


def _units(column: pa.Array):
    words = words_of(column)
    return words.hashes(), words.first, words.starts, words.ends


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        rest = np.flatnonzero(~covered(batch.column("found"), words.first, WINDOW))
        ends = np.searchsorted(rest, words.first)
        data = words.data.tobytes()
        left = [data[a:b] for a, b in zip(words.starts[rest].tolist(), words.ends[rest].tolist(), strict=True)]
        kept = [b" ".join(left[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": words.counts,
                               "n_removed": words.counts - np.diff(ends), "kept": pa.array(kept, pa.binary()).cast(pa.string())})


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each document without the words of any 13-word passage that also starts in a document with a smaller doc_id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space. Words end at
    ASCII white space. A null text has no words. A row without doc_id keeps all its words and is no earlier document to
    others; rows with one doc_id are not repeats of each other.
    """
    found = repeated_windows(documents, _units, WINDOW, RUN, match_pieces)
    return found.mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept string")
