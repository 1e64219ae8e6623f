"""Toxicity scores from a chain of linear classifiers.

A chain predicts categories one after another: each classifier sees the words
of a text and the probabilities of the categories before it. While training,
those probabilities come from models that did not see the row (out-of-fold),
as they will not have seen new texts either.

Features are words and word beginnings, so that inflected forms of a known
word count too. The chain is fitted on a bounded sample of labelled texts
(``SAMPLE_ROWS``) and applied to whole texts of every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from airtime.llm.stored import stored
from airtime.llm.text_arrays import LETTERS, slices, words_of

SAMPLE_ROWS = 8_000
FEATURES = 400  # of each category
STEMS = (4, 5, 6, None)  # bytes of a word that make a feature; None is the whole word


def presence(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text index and feature; with ``known`` (sorted hashes) only those, as places in ``known``."""
    words = words_of(column, LETTERS, lower=True)
    text = np.repeat(np.arange(len(column)), words.counts)
    if known is None:
        both = np.concatenate([np.stack([text.astype(np.uint64), words.hashes(size)]) for size in STEMS], axis=1)
        order = np.lexsort(both)
        both = both[:, order]
        new = np.concatenate([[True], (both[:, 1:] != both[:, :-1]).any(axis=0)]) if both.size else np.empty(0, bool)
        return both[0, new].astype(np.int64), both[1, new]
    likely = np.zeros(1 << 20, bool)
    likely[known >> np.uint64(44)] = True
    found = []
    for size in STEMS:
        hashes = words.hashes(size)
        at = np.flatnonzero(likely[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(known, hashes[at]), max(len(known) - 1, 0))
        right = known[place] == hashes[at] if len(known) else np.empty(0, bool)
        found.append(text[at][right] * len(known) + place[right])
    pairs = np.unique(np.concatenate(found))
    return pairs // max(len(known), 1), pairs % max(len(known), 1)


def fitted(x: np.ndarray, y: np.ndarray, steps: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression, by accelerated gradient steps.

    Rows of the rarer class weigh more, by the root of how much rarer it is, so it isn't predicted too rarely.
    """
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    share = min(max(float(y.mean()), 1 / len(y)), 1 - 1 / len(y)) if len(y) > 1 else 0.5
    balance = np.where(y > 0.5, 0.5 / share, 0.5 / (1 - share)) ** 0.5
    balance = (balance / balance.mean()).astype(x.dtype)
    vector = np.ones(x.shape[1], x.dtype)
    for _ in range(15):  # the largest curvature, for the length of a step
        vector = x.T @ (balance * (x @ vector))
        vector /= np.linalg.norm(vector) or 1
    rate = 1 / (balance @ (x @ vector) ** 2 / 4 / len(x) + ridge)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        slope = x.T @ (balance * (probability(x @ ahead) - y)) / len(x) + ridge * ahead
        moved = ahead - rate * slope
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class Chain:
    """Categories in their order, the known features and for each category its weights."""

    categories: list[str]
    known: np.ndarray
    weights: list[np.ndarray]
    learned: bool = True  # False if there were no labelled texts, so that the probabilities say nothing

    def predict(self, column: pa.Array) -> np.ndarray:
        """Probability of every category (columns) for every text (rows)."""
        text, feature = presence(column, self.known)
        earlier = np.zeros((len(column), 0))
        for weights in self.weights:
            score = np.bincount(text, weights[feature], len(column)) + weights[-1]
            score += earlier @ weights[len(self.known):-1]
            earlier = np.column_stack([earlier, probability(score)])
        return earlier


def fit_chain(documents: DataFrame, labels: DataFrame, categories: list[str], sample_rows: int = SAMPLE_ROWS,
              folds: int = 4) -> Chain:
    """Fit the chain on labelled texts; ``labels`` has doc_id and a 0/1 column for each category.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of doc_id. Rows with a null label or text are
    left out. Without labelled rows every probability is 0.5.
    """
    chosen = (labels.dropna(subset=["doc_id", *categories]).dropDuplicates(["doc_id"])
              .select("doc_id", *[F.col(name).cast("double").alias(f"label_{at}") for at, name in enumerate(categories)])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    names = [f"label_{at}" for at in range(len(categories))]
    rows = stored(documents.select("doc_id", "text").dropna().join(chosen, "doc_id"), "labelled")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, feature = presence(batch.column("text"))
            yield pa.record_batch({"feature": feature.view(np.int64),
                                   **{name: batch.column(name).take(pa.array(text)) for name in names}})

    totals = rows.agg(F.count("*").alias("n"), *[F.sum(name).alias(name) for name in names]).first()
    if not totals.n:
        return Chain(categories, np.empty(0, np.uint64), [np.zeros(at + 1) for at in range(len(categories))], learned=False)
    counts = stored(rows.mapInArrow(found, ", ".join(["feature long", *(f"{name} double" for name in names)]))
                    .groupBy("feature").agg(F.count("*").alias("n"), *[F.sum(name).alias(name) for name in names])
                    .where("n >= 4"), "features")
    best = []
    for name in names:  # by how far the feature's rows differ from what chance would give
        share = totals[name] / totals.n
        surprise = (F.col(name) - F.col("n") * share) ** 2 / (F.col("n") * max(share * (1 - share), 1e-9))
        best.append(counts.orderBy(surprise.desc(), "feature").limit(FEATURES).select("feature"))
    known = np.sort(np.array([row.feature for row in reduce(DataFrame.union, best).distinct().collect()], np.int64)
                    .view(np.uint64))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, feature = presence(batch.column("text"), known)
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=batch.num_rows))])
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()),
                                   "has": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(feature, pa.int32())),
                                   **{name: batch.column(name) for name in names}})

    sample = rows.mapInArrow(vectors, ", ".join(["doc_id long", "has array<int>", *(f"{name} double" for name in names)]))
    sample = sample.orderBy("doc_id").toArrow()
    x = np.zeros((sample.num_rows, len(known)), np.float32)
    has = sample.column("has").combine_chunks()
    x[np.repeat(np.arange(len(x)), np.asarray(has.value_lengths())), np.asarray(has.flatten())] = 1
    fold, weights = np.arange(len(x)) % folds, []
    for name in names:
        y = np.asarray(sample.column(name), np.float32)
        weights.append(fitted(x, y).astype(float))
        unseen = np.zeros(len(x), np.float32)
        for part in range(folds):
            if (rest := fold != part).any() and name != names[-1]:
                own = fitted(x[rest], y[rest])
                unseen[~rest] = probability(x[~rest] @ own[:-1] + own[-1])
        x = np.column_stack([x, unseen])
    return Chain(categories, known, weights)


def toxicity_scores(documents: DataFrame, chain: Chain) -> DataFrame:
    """All columns of ``documents`` and ``p_<category>`` for each category; a null text scores as an empty one.

    A column that already has such a name is replaced.
    """
    new = [f"p_{name}" for name in chain.categories]
    documents = documents.drop(*new)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = chain.predict(batch.column("text"))
            for at, name in enumerate(new):
                batch = batch.append_column(name, pa.array(found[:, at]))
            yield batch

    return documents.mapInArrow(scored, StructType(documents.schema.fields + [StructField(name, DoubleType()) for name in new]))
