"""Training sequences packed from whole documents, best fit first, without related documents side by side.

Documents go to shards of similar size by a hash, and each shard is packed on
its own. Within a shard the longest piece comes first. It joins
the bin with the least room left that still holds it, has none of its
duplicates yet and not too many documents of its source; when the tightest bin
conflicts, the search goes on to the next roomier one, and to a new bin at last.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.stored import stored

CAPACITY = 4096
PER_SOURCE = 4  # documents of one source in a bin
SHARD_PIECES = 4_000


class Bins:
    """Open bins by the room they have left, and for the same room by what they hold."""

    def __init__(self, capacity: int):
        self.count = 0
        self.capacity = capacity
        self.rooms = 0  # bit r is set while a bin has room r
        self.by_room: dict[int, dict[int, list[tuple[int, int]]]] = {}

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """The bin for a piece and its place there. Both others are bitmaps, 0 for none: ``source`` has a bit for
        each document that a bin may hold of the source, ``cluster`` the one bit of the duplicate cluster."""
        rooms = self.rooms >> size << size
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            groups = self.by_room[room]
            for sources, bins in groups.items():
                free = source & ~sources
                if source and not free:
                    continue
                for at, (number, clusters) in enumerate(bins):
                    if not clusters & cluster:
                        del bins[at]
                        if not bins:
                            del groups[sources]
                            if not groups:
                                del self.by_room[room]
                                self.rooms ^= 1 << room
                        self._keep(room - size, sources | free & -free, number, clusters | cluster)
                        return number, self.capacity - room
            rooms &= rooms - 1
        self.count += 1
        self._keep(self.capacity - size, source & -source, self.count - 1, cluster)
        return self.count - 1, 0

    def _keep(self, room: int, sources: int, number: int, clusters: int) -> None:
        if room:
            self.rooms |= 1 << room
            self.by_room.setdefault(room, {}).setdefault(sources, []).append((number, clusters))


def packed(shard: pd.DataFrame, capacity: int, per_source: int) -> pd.DataFrame:
    """Bin and place of every row (n_tokens up to ``capacity``, source, cluster), the longest rows first."""
    shard = shard.sort_values(["n_tokens", "doc_id", "piece", "source", "cluster"], ascending=[False, *[True] * 4], kind="stable")
    sources = pd.factorize(shard["source"])[0]
    clusters, names = pd.factorize(shard["cluster"])
    # Only a cluster with several rows in the shard can conflict and needs a bit.
    several = np.bincount(clusters[clusters >= 0], minlength=len(names)) > 1
    bit = np.where(several, np.cumsum(several) - 1, -1)
    bins, found, full = Bins(capacity), [], (1 << per_source) - 1
    for size, source, cluster in zip(shard["n_tokens"].tolist(), sources.tolist(), clusters.tolist(), strict=True):
        own = int(bit[cluster]) if cluster >= 0 else -1
        found.append(bins.place(size, full << source * per_source if source >= 0 else 0, 1 << own if own >= 0 else 0))
    return shard.assign(bin=[x for x, _ in found], start=[x for _, x in found])


def pack_best_fit(documents: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE,
                  shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Place every document: ``shard``, ``bin``, ``start``, ``doc_id``, ``piece``, ``n_tokens``, ``source``.

    ``documents`` has doc_id, n_tokens, source and cluster (equal for duplicates); null source or cluster never
    conflicts. A document over ``capacity`` is cut into full pieces, each a sequence of its own, and a last piece that
    is packed like a short document. Documents without tokens (or with a null count) take no room and get no row.
    Repeated rows are packed as often as they come, and rows without doc_id like any other.
    """
    rows = documents.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), "source", "cluster").where("n_tokens > 0")
    # Equal rows are numbered, so that no shard gets all of them.
    numbered = (rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
                .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies"))
    pieces = stored(numbered.withColumn("pieces", F.ceil(F.col("n_tokens") / capacity))
                    .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
                    .withColumn("place", F.xxhash64(*numbered.columns, "piece"))
                    .withColumn("n_tokens", F.least(F.col("n_tokens") - F.col("piece") * capacity, F.lit(capacity)))
                    .drop("pieces", "copy"), "pieces")
    shards = max(1, round(pieces.count() / shard_pieces))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        return packed(shard, capacity, per_source)[["shard", "bin", "start", "doc_id", "piece", "n_tokens", "source"]]

    kind = dict(documents.dtypes)
    return pieces.withColumn("shard", F.pmod("place", F.lit(shards)).cast("int")).drop("place").groupBy("shard").applyInPandas(
        pack, f"shard int, bin long, start long, doc_id {kind['doc_id']}, piece long, n_tokens long, source {kind['source']}")
