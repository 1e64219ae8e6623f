"""Runs: stretches of a text that repeat themselves at once, such as a line pasted ten times in a row.

A run is found from its Lyndon root. The longest Lyndon word that starts at a
word is a candidate, both in the order of the words and in the reversed order,
and one of the two is a root of every run there. A candidate is extended to
both sides as far as the period holds. How far that is, is a longest common
extension: the depth of the lowest common ancestor of two leaves in the suffix
tree of the text, or of the reversed text for the left side. The trees are
built word by word by Ukkonen's algorithm, and a table over the Euler tour
gives each ancestor in constant time.

Only the parts of a text that can hold a run get trees. Every word of a run
lies in six words that the run holds twice, so all other words are left out
first, a whole batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airtime.llm.text_arrays import Words, mixed, rolled, slices, words_of

SHORTEST = 12  # words in a run, which also holds its period twice
GRAM = SHORTEST // 2
NARROWINGS = 3


class SuffixTree:
    """The suffix tree of a text of positive numbers; an end mark 0 makes every suffix a leaf."""

    def __init__(self, text: list[int]) -> None:
        text = [*text, 0]
        self.size = total = len(text)
        self.start, self.end, self.link, self.next = start, end, link, nexts = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for at, word in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                child = nexts[node].get(text[edge])
                if child is None:
                    nexts[node][word] = len(start)
                    self._add(at, total, None)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    begin = start[child]
                    if length >= end[child] - begin:
                        edge += end[child] - begin
                        length -= end[child] - begin
                        node = child
                        continue
                    if text[begin + length] == word:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = len(start)
                    nexts[node][text[edge]] = middle
                    self._add(begin, begin + length, {text[begin + length]: child, word: middle + 1})
                    self._add(at, total, None)
                    start[child] = begin + length
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1

    def _add(self, start: int, end: int, children: dict | None) -> None:
        self.start.append(start)
        self.end.append(end)
        self.link.append(0)
        self.next.append(children)

    def tour(self) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in ascending order, and the least depth that the Euler tour reaches just before each of them."""
        suffixes, depths = [], []
        stack, lowest = [(0, 0, 0)], 0
        while stack:
            node, parent_depth, depth = stack.pop()
            lowest = min(lowest, parent_depth)
            children = self.next[node]
            if children is None:
                suffixes.append(self.size - depth)
                depths.append(lowest)
                lowest = depth
            else:
                for word in sorted(children, reverse=True):
                    child = children[word]
                    stack.append((child, depth, depth + self.end[child] - self.start[child]))
        return np.array(suffixes), np.array(depths, np.int32)


class Extensions:
    """How far a text goes on alike from two places, in constant time for each pair."""

    def __init__(self, text: list[int]) -> None:
        suffixes, depths = SuffixTree(text).tour()
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.table = [depths]
        while 2 ** len(self.table) <= len(depths):
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for at in np.unique(level):
            here = np.flatnonzero(level == at)
            row = self.table[at]
            out[here] = np.minimum(row[low[here]], row[high[here] - 2**at])
        return out


def lyndon_ends(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the longest Lyndon word from each place ends, in the order of the words and in the reversed order."""
    ranks, size = rank.tolist(), len(rank)
    smaller, greater = [size] * size, [size] * size
    falling: list[int] = []
    rising: list[int] = []
    for at, value in enumerate(ranks):
        while falling and ranks[falling[-1]] > value:
            smaller[falling.pop()] = at
        while rising and ranks[rising[-1]] < value:
            greater[rising.pop()] = at
        falling.append(at)
        rising.append(at)
    return np.array(smaller), np.array(greater)


def runs_of(text: list[int]) -> np.ndarray:
    """All runs of a text of positive numbers as rows of start, length and smallest period, in that order."""
    size = len(text)
    forward, backward = Extensions(text), Extensions(text[::-1])
    found = []
    for ends in lyndon_ends(forward.rank):  # the end mark is the last place, and no root holds it
        start = np.flatnonzero(ends[:size] <= size)
        end = ends[start]
        right = forward.common(start, end)
        left = backward.common(size - start, size - end)
        period = end - start
        kept = left + right >= period
        found.append(np.stack([start - left, left + period + right, period], axis=1)[kept])
    return np.unique(np.concatenate(found), axis=0)


def repeating_parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of the parts of texts that can hold runs; each run lies in one of them."""
    grams = rolled(words.hashes(), GRAM)
    part = np.repeat(np.arange(len(words.counts)), words.counts)
    at = np.flatnonzero(part[:len(grams)] == part[GRAM - 1:]) if len(grams) else np.empty(0, np.int64)
    text, part = part, part[at]
    for _ in range(NARROWINGS):  # six words must come twice in one part, and parts get shorter
        if not len(at):
            break
        key = mixed(grams[at] ^ mixed(part.astype(np.uint64)))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        twice = np.zeros(len(at), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        at = at[twice]
        part = np.cumsum(np.concatenate([[0], (np.diff(at) > GRAM) | (np.diff(text[at]) > 0)])[:len(at)])
    if not len(at):
        return at, at
    first = np.flatnonzero(np.concatenate([[True], np.diff(part) > 0]))
    starts, ends = at[first], at[np.append(first[1:], len(at)) - 1] + GRAM
    long = ends - starts >= SHORTEST
    return starts[long], ends[long]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = words_of(batch.column("text"))
        data = words.data.tobytes()
        runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        dropped = np.zeros(len(words.starts) + 1, np.int64)
        starts, ends = repeating_parts(words)
        texts = np.searchsorted(words.first, starts, "right") - 1
        for start, end, text in zip(starts.tolist(), ends.tolist(), texts.tolist(), strict=True):
            numbers: dict[bytes, int] = {}
            part = [numbers.setdefault(data[a:b], len(numbers) + 1)
                    for a, b in zip(words.starts[start:end].tolist(), words.ends[start:end].tolist(), strict=True)]
            for at, length, period in runs_of(part).tolist():
                if length >= SHORTEST:
                    runs[text].append({"start": start + at - int(words.first[text]), "length": length, "period": period})
                    dropped[start + at + period] += 1
                    dropped[start + at + length] -= 1
        kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
        bounds = np.searchsorted(kept, words.first).tolist()
        left = [data[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)]
        collapsed = [b" ".join(left[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_words": words.counts,
            "runs": pa.array(runs, pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))),
            "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Each document's runs, and its text with each run cut down to one period.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0, ``length`` and smallest ``period`` in
    words, by start, then period) and ``collapsed``, the words that are left joined by one space. A run has at least
    twelve words and two periods, and no neighbouring word goes on with its period. A word goes if any run holds it
    after its first period. Words end at ASCII white space. A null text has no words. Rows are treated one by one:
    repeated rows, null ids and further columns change nothing, and an empty table gives an empty result.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _found, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
