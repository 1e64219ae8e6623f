"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are the leaves of one tree per group, and the groups' roots are the leaves
of the tree above them. Every sixteen neighbours have one parent. The trees are
computed by time-forward processing. Nodes are labelled so that children come
before their parent, and a digest is a message to the parent's label in a
priority queue. The sweep takes nodes off the queue in the order of their
labels, so a node's messages are there when its turn comes. A second sweep in
reversed order hands each node's proof down to its children.

The queue is larger than any machine, so it is cut into blocks of three levels,
4,096 nodes each. Within a block it is a heap; between blocks it is a shuffle
sorted by label. A group of any size is thus spread over many tasks, and the
number of steps grows with the logarithm of the largest group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.stored import stored
from airtime.operators.ranking import number_rows

FANOUT, LEVELS = 16, 3
BLOCK = FANOUT**LEVELS
NODE = "tree long, place long, size long, digest string"
PROOF = "array<struct<before: string, after: string>>"
PROOF_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
OUTPUT_ROWS = 512


def row_digest(columns: list[Column]) -> Column:
    """The digest of a row: each value's size in bytes, a colon and the value, or ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def height(size: int) -> int:
    """Levels above the nodes of a block, for a tree of ``size`` nodes: up to its root, or to the next block."""
    if size > BLOCK:
        return LEVELS
    levels = 0
    while FANOUT**levels < size:
        levels += 1
    return levels


def rise(digests: list[str], levels: int) -> tuple[dict, str]:
    """Digests travel up to the top of the block: the joined digests of each node's children by label, and the top's own."""
    if not levels:
        return {}, digests[0]
    queue = [((1, at // FANOUT), at, digest) for at, digest in enumerate(digests)]  # ascending, so already a heap
    children: dict[tuple[int, int], str] = {}
    while True:
        label, parts = queue[0][0], []
        while queue and queue[0][0] == label:
            parts.append(heappop(queue)[2])
        children[label] = "".join(parts)
        digest = hashlib.sha256(children[label].encode()).hexdigest()
        level, at = label
        if level == levels:
            return children, digest
        heappush(queue, ((level + 1, at // FANOUT), at, digest))


def descend(children: dict, levels: int, count: int, above: list) -> list[list]:
    """The reversed sweep: each node adds its children's siblings to its own proof and hands it on to them."""
    proofs = {(levels, 0): above}
    for (level, at), joined in reversed(children.items()):
        proof = proofs.pop((level, at))
        for child in range(len(joined) // 64):
            proofs[level - 1, at * FANOUT + child] = [
                {"before": joined[:64 * child], "after": joined[64 * (child + 1):]}, *proof]
    return [proofs[0, at] for at in range(count)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, which lie one after another but may be spread over batches."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        tree, block = np.asarray(batch.column("tree")), np.asarray(batch.column("block"))
        cuts = np.flatnonzero((np.diff(tree) != 0) | (np.diff(block) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            if waiting and last != (tree[start], block[start]):
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = tree[start], block[start]
    if waiting:
        yield pa.Table.from_batches(waiting)


def _risen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        size = block["size"][0].as_py()
        _, top = rise(block["digest"].to_pylist(), height(size))
        yield pa.record_batch({"tree": block["tree"][:1].combine_chunks(), "place": block["block"][:1].combine_chunks(),
                               "size": pa.array([-(-size // BLOCK)]), "digest": pa.array([top])})


def _proven(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each block is the message from above: the proof of the block's top."""
    for block in _blocks(batches):
        above, nodes = block["above"][0].as_py(), block.slice(1)
        levels = height(nodes["size"][0].as_py())
        digests = nodes["digest"].to_pylist()
        proofs = descend(rise(digests, levels)[0], levels, len(digests), above)
        for at in range(0, len(digests), OUTPUT_ROWS):
            part = nodes.slice(at, OUTPUT_ROWS).drop_columns(["block", "above"])
            yield from part.append_column("proof", pa.array(proofs[at:at + OUTPUT_ROWS], PROOF_TYPE)).combine_chunks().to_batches()


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Block tops upon block tops, from ``nodes`` up to one node for each tree."""
    steps = [nodes]
    while not steps[-1].where("size > 1").isEmpty():
        steps.append(stored(_in_blocks(_with_block(steps[-1])).mapInArrow(_risen, NODE), "tops"))
    return steps


def hand_down(steps: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The lowest nodes with their ``proof``, from the proofs (``tree``, ``place``, ``proof``) of each tree's root."""
    if len(steps) == 1:
        return steps[0].join(proofs, ["tree", "place"])
    for at, nodes in enumerate(reversed(steps[:-1])):
        messages = proofs.select("tree", F.lit(-1).cast("long").alias("place"), F.col("proof").alias("above"), F.col("place").alias("block"))
        rows = _with_block(nodes).withColumn("above", F.lit(None).cast(PROOF))
        schema = nodes.withColumn("proof", F.lit(None).cast(PROOF)).schema
        proofs = _in_blocks(rows.unionByName(messages, allowMissingColumns=True)).mapInArrow(_proven, schema)
        if at < len(steps) - 2:
            proofs = stored(proofs, "proofs")
    return proofs


def manifest(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """The rows with ``subroot`` (of their group), ``root`` (of all) and ``proof``.

    ``digest`` names a column of digests in lower-case hex. Leaves of a group ascend by ``order``, groups by ``group``,
    null first; rows that tie are ordered by their digest. A group of one row has that row's digest as its root. A
    proof lists, level by level up to the root, the digests before and after the node, and ``folded`` recomputes the
    root from it. The proof of a leaf grows with the logarithm of the table. An empty table gives an empty result.
    """
    named = rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"))
    numbered = number_rows(stored(named, "leaves"), [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("digest")], "number")
    trees = stored(numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("size")), "groups")
    leaves = stored(numbered.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
                    .select("tree", (F.col("number") - F.col("tree")).alias("place"), "size", "digest", "row"), "numbered_leaves")
    in_groups = climb(leaves.drop("row"))
    subroots = stored(number_rows(in_groups[-1].select(F.col("tree").alias("of"), "digest"), [F.col("of")], "number"), "subroots")
    above = climb(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("place"),
                                  F.lit(subroots.count()).cast("long").alias("size"), "digest"))
    root = above[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"))
    of_groups = stored(hand_down(above, root).select((F.col("place") + 1).alias("number"), "proof").join(subroots, "number")
                       .select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot")), "group_proofs")
    lowest = leaves.join(of_groups.select("tree", "subroot"), "tree")
    proven = hand_down([lowest, *in_groups[1:]], of_groups.select("tree", "place", "proof"))
    return proven.select("row.*", "subroot", above[-1].select("digest").scalar().alias("root"), "proof")


def siblings(proof: Column) -> Column:
    """All digests of a proof, joined from the leaf's siblings up to the root's children."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf with ``digest`` has by this proof."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))
