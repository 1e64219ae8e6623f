"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors are grouped into lists of similar size around centroids. A vector near
a border is kept in several lists. The centroids form a graph of neighbours in
memory: a query walks it from the middle towards ever closer centroids, and
takes the lists whose centroid is not much farther than the closest one. Only
those lists are scanned, with exact scores.

Inner products become distances by one more dimension, which gives all vectors
the same norm. Centroids are fitted on a bounded sample (``SAMPLE``); every
vector is indexed. Long lists are scanned in parts, so no task depends on how
many vectors are alike.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.llm.stored import stored

SAMPLE = 20_000
PER_LIST = 100  # sampled vectors for each list
COPIES, NEAR_BORDER = 4, 1.25  # lists that keep a vector, and how much farther than the closest they may be
SELECT = 1.18  # how much farther than the closest centroid a list may be to be scanned
PART = 4_000  # vectors scanned at once
NEIGHBOURS = 16


def rows_of(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(len(column), -1)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(-1)[:, None] + (y**2).sum(-1) - 2 * x @ y.T, 0))


@dataclass
class Lists:
    """Centroids, for each the others it is linked to, and the largest norm of a vector."""

    centroids: np.ndarray
    neighbours: np.ndarray
    norm: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(1), 0))])

    def keep(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and list of each copy of the vectors."""
        far = distances(self.lifted(vectors), self.centroids)
        closest = np.argsort(far, axis=1, kind="stable")[:, :COPIES]
        far = np.take_along_axis(far, closest, 1)
        row, copy = np.nonzero(far <= NEAR_BORDER * far[:, :1])
        return row, closest[row, copy]

    def select(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and list for each list to scan, by a walk through the graph of centroids."""
        queries = np.column_stack([queries, np.zeros(len(queries))])
        rows = np.arange(len(queries))
        far = np.full((len(queries), len(self.centroids)), np.inf)
        open_ = np.zeros(far.shape, bool)
        far[:, 0] = np.linalg.norm(queries - self.centroids[0], axis=1)
        open_[:, 0] = True
        while len(rows):
            waiting = np.where(open_[rows], far[rows], np.inf)
            best = waiting.argmin(axis=1)
            # Go on while the closest open centroid could still lead to a list worth scanning.
            going = waiting[np.arange(len(rows)), best] <= SELECT * far[rows].min(axis=1)
            rows, best = rows[going], best[going]
            open_[rows, best] = False
            near = self.neighbours[best]
            new = np.isinf(far[rows[:, None], near])
            row, column = rows[np.nonzero(new)[0]], near[new]
            far[row, column] = np.linalg.norm(queries[row] - self.centroids[column], axis=1)
            open_[row, column] = True
        return np.nonzero(far <= SELECT * far.min(axis=1, keepdims=True))


def balanced_centroids(vectors: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` (a power of two) equal groups, by halving groups between two means again and again."""
    groups, random = [vectors], np.random.default_rng(0)
    while len(groups) < count:
        halves = []
        for group in groups:
            ends = group[random.choice(len(group), 2, replace=False)]
            for _ in range(5):
                order = np.argsort(group @ (ends[0] - ends[1]), kind="stable")
                low, high = group[order[:len(group) // 2]], group[order[len(group) // 2:]]
                ends = np.array([high.mean(0), low.mean(0)])
            halves += [low, high]
        groups = halves
    return np.array([group.mean(0) for group in groups])


def fit_lists(vectors: DataFrame, sample: int = SAMPLE) -> Lists:
    """Fit centroids on at most ``sample`` vectors (vec_id, vector), chosen by a hash of vec_id."""
    norm = vectors.agg(F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()[0] or 0.0
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    lists = Lists(np.zeros((1, 1)), np.zeros((1, 1), int), norm)
    if len(chosen):
        different = np.unique(rows_of(chosen), axis=0)  # else copies of one vector would take up lists
        count = 1 << max(0, int(np.log2(max(len(different) / PER_LIST, 1))))
        lists.centroids = balanced_centroids(lists.lifted(different), count)
        close = np.argsort(distances(lists.centroids, lists.centroids), axis=1)[:, :NEIGHBOURS + 1]
        # Links across each halving lead into groups whose centroids are all closest to each other.
        across = np.arange(count)[:, None] ^ (1 << np.arange(count.bit_length() - 1))
        lists.neighbours = np.column_stack([close, across])
    return lists


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest(embeddings: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner product to each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``embeddings`` has vec_id and embedding; ``is_query`` picks the rows that are queries, and all other rows are
    candidates for them. Equal scores are ranked by vec_id. Vectors that are null, zero, not finite or not of the most
    common length take no part. Repeated rows count once.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                                is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    common = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    vectors = vectors.where(F.size("vector") == (common.size if common else 0))
    lists = fit_lists(vectors)

    def listed(choose):
        def rows(batches):
            for batch in batches:
                if batch.num_rows:
                    row, place = choose(rows_of(batch.column("vector")))
                    yield pa.record_batch({"list": pa.array(place, pa.int32()), "vec_id": batch.column("vec_id").take(pa.array(row)),
                                           "vector": batch.column("vector").take(pa.array(row))})
        return rows

    kept = vectors.select("vec_id", "vector").mapInArrow(listed(lists.keep), "list int, vec_id long, vector array<double>")
    parts = stored(kept.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")), "lists")
    kept = kept.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts")
    asked = (vectors.where("is_query").select("vec_id", "vector")
             .mapInArrow(listed(lists.select), "list int, vec_id long, vector array<double>").join(F.broadcast(parts), "list")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))

    def scan(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            x, y = (rows_of(side["vector"].combine_chunks()) for side in (queries, candidates))
            ids = np.asarray(candidates["vec_id"])
            for query, own in zip(x, queries["vec_id"].to_pylist(), strict=True):
                rough = np.where(ids == own, -np.inf, y @ query)
                least = np.partition(rough, -min(count, len(rough)))[-min(count, len(rough))]
                at = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least))) & (ids != own))
                score = (y[at] * query).sum(axis=1)  # added up alike for equal vectors, wherever they are
                best = np.lexsort((ids[at], -score))[:count]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[at[best]], "score": score[best]}))
        if not found:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.Table.from_pandas(pd.concat(found), preserve_index=False)

    scanned = asked.groupBy("list", "part").cogroup(kept.groupBy("list", "part")).applyInArrow(
        scan, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scanned.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
