"""Groups of texts whose SimHash fingerprints differ in a few bits, found by an equality join on segments with one wildcard.

A fingerprint is cut into two segments of 32 bits. If two fingerprints differ
in at most three bits, one of their segments differs in at most one. So each
segment is stored 32 times, each time without another of its bits, and two such
fingerprints share one of these keys. Whoever shares a key is compared in full.

A very common text in many slight versions makes keys that a large part of all
fingerprints share. These keys are told from the number of fingerprints on each
segment. Under such a key the other segment is cut in two again, and again one
half differs in at most one bit, so its keys with a wildcard split the group.
Under one of those keys only one half of a segment and two wildcards are free:
no such group can ever exceed 2**18 fingerprints, however large the table is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.components import smallest_reachable
from airtime.llm.stored import stored
from airtime.llm.text_arrays import slices

SHINGLE, SEED = 3, 42
DISTANCE = 3
LARGE = 2048  # fingerprints on one segment beyond which its keys are split
SMALL = 12  # fingerprints under one key up to which each is compared with each
CHUNK = 1 << 16
SPLIT = 64


def fingerprint(text: bytes) -> int:
    """A bit is set if it is in over half the hashes of the lower-cased text's three-word shingles."""
    words = text.lower().split()
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words], dtype=np.int64)
    starts = np.concatenate([[0], ends])[:max(len(words) - SHINGLE + 1, min(len(words), 1))].tolist()
    ends = ((ends[SHINGLE - 1:] if len(words) >= SHINGLE else ends[-1:]) - 1).tolist()
    hashed, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = b"".join([hashed(joined[a:b], SEED) for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK], strict=True)])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(starts)).tobytes(), "big")


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values = [fingerprint(text or b"") for text in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": np.array(values, np.uint64).view(np.int64)})


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number)


def _without(value: Column, bit: Column) -> Column:
    return value.bitwiseAND(F.bitwise_not(_bit(bit)))


def _halves(value: Column, width: int, name: str, rest: str) -> Column:
    """Both halves of ``value`` in turn: ``part`` 0 or 1, that half as ``name`` and the other one as ``rest``."""
    low, high = value.bitwiseAND(2**width - 1), F.shiftrightunsigned(value, width).bitwiseAND(2**width - 1)
    return F.inline(F.array(F.struct(F.lit(0).alias(f"{name}_part"), low.alias(name), high.alias(rest)),
                            F.struct(F.lit(1).alias(f"{name}_part"), high.alias(name), low.alias(rest))))


def _places(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def keyed(fingerprints: DataFrame, large: int = LARGE) -> DataFrame:
    """Each fingerprint under its keys: ``key`` and ``fingerprint``. Fingerprints that differ in up to three bits share one.

    The lowest seven bits of a key tell its segment and wildcard, or that it was split.
    """
    segments = fingerprints.select("fingerprint", _halves(F.col("fingerprint"), 32, "segment", "other"))
    # A key joins two values of a segment, so it is split if either of them is common.
    common = segments.groupBy("segment_part", "segment").count().where(F.col("count") > large)
    both = common.select("segment_part", "segment", _places(32).alias("bit")).select(
        "segment_part", "bit", F.explode(F.array("segment", F.col("segment").bitwiseXOR(_bit(F.col("bit"))))).alias("segment"))
    crowded = stored(both.groupBy("segment_part", "segment").agg(F.bit_or(_bit(F.col("bit"))).alias("crowded")), "crowded")
    variants = (segments.join(crowded, ["segment_part", "segment"], "left").select("*", _places(32).alias("bit"))
                .withColumn("split", F.coalesce(F.col("crowded").bitwiseAND(_bit(F.col("bit"))) != 0, F.lit(False)))
                .withColumn("masked", _without(F.col("segment"), F.col("bit"))))
    whole = variants.where("not split").select((F.col("masked") * 128 + F.col("segment_part") * 32 + F.col("bit")).alias("key"), "fingerprint")
    quarters = (variants.where("split").select("*", _halves(F.col("other"), 16, "quarter", "free"))
                .select("*", _places(16).alias("second")))
    hashed = F.xxhash64("segment_part", "bit", "masked", "quarter_part", "second", _without(F.col("quarter"), F.col("second")))
    return whole.union(quarters.select(hashed.bitwiseAND(-128).bitwiseOR(SPLIT).alias("key"), "fingerprint"))


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The lowest seven bits of the first unsplit key that two linked fingerprints share."""
    apart = a ^ b
    low, high = apart & np.uint64(2**32 - 1), apart >> np.uint64(32)
    on_low = np.bitwise_count(low) <= 1
    bit = np.frexp(np.where(on_low, low, high).astype(np.float64))[1] - 1
    return np.maximum(bit, 0) + np.where(on_low, 0, 32)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _chained(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together whatever is linked among ``values``, one less than there are values at most."""
    rest, left, right = values, [], []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            centre = reached.pop()
            near = _distance(rest, centre) <= DISTANCE
            if near.any():
                found = rest[near]
                left.append(np.full(len(found), centre))
                right.append(found)
                reached.extend(found)
                rest = rest[~near]
    none = values[:0]
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each key; rows come sorted by key, and a key may go on in the next batch."""
    keys, values = np.empty(0, np.int64), np.empty(0, np.uint64)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(first, append=len(keys))
        out = [_chained(values[at:at + size]) for at, size in zip(first[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist(), strict=True)]
        few = np.repeat((sizes > 1) & (sizes <= SMALL), sizes)
        keys, values = keys[few], values[few]
        for step in range(1, SMALL):
            near = np.flatnonzero((keys[step:] == keys[:-step]) & (_distance(values[step:], values[:-step]) <= DISTANCE))
            kind, a, b = keys[near] & 127, values[near], values[near + step]
            new = (kind == SPLIT) | (kind == _first_shared(a, b))  # a link under many keys is given once
            out.append((a[new], b[new]))
        a, b = (np.concatenate([pair[side] for pair in out]).view(np.int64) for side in (0, 1))
        return pa.record_batch({"a": a, "b": b})

    for batch in batches:
        keys = np.concatenate([keys, np.asarray(batch.column("key"))])
        values = np.concatenate([values, np.asarray(batch.column("fingerprint")).view(np.uint64)])
        whole = int(np.searchsorted(-(keys != keys[-1]).astype(np.int8), 0)) if len(keys) else 0
        if whole:
            yield links(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
    yield links(keys, values)


def fingerprint_groups(documents: DataFrame, large: int = LARGE) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its group.

    Returns ``doc_id``, ``fingerprint`` (a 64-bit number, as a signed long) and ``component_id``. Fingerprints are
    linked at three or fewer differing bits, and links chain. Copies have one fingerprint, which is compared once. A
    text of one or two words has one shingle; a null text or one without words has fingerprint zero, linked like any
    other. A row without doc_id gets the group of its fingerprint, null if no row there has an id. Repeated rows stay
    repeated; an empty table gives an empty result.
    """
    signed = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(_signed, "doc_id long, fingerprint long"), "fingerprints")
    different = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "different")
    links = stored(keyed(different, large).repartition("key").sortWithinPartitions("key").mapInArrow(_linked, "a long, b long"), "links")
    roots = smallest_reachable(links)
    rooted = (different.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (signed.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
