"""Runs, fingerprint groups and the manifest against plain versions. All texts and rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from airtime.llm.fingerprints import fingerprint, fingerprint_groups, keyed
from airtime.llm.manifest import folded, manifest, row_digest, siblings
from airtime.llm.periodic_runs import periodic_runs, runs_of


def plain_runs(text: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(text) // 2 + 1):
        start = 0
        while start + period < len(text):
            end = start
            while end + period < len(text) and text[end] == text[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_short_texts():
    pick = random.Random(5)
    for _ in range(1500):
        text = [pick.randint(1, pick.choice([1, 2, 3])) for _ in range(pick.randint(1, 40))]
        assert [tuple(run) for run in runs_of(text).tolist()] == plain_runs(text), text


def test_runs_in_documents(spark):
    pick = random.Random(6)
    words = lambda count: [f"w{pick.randint(0, 400)}" for _ in range(count)]
    line, page = words(5), words(90)
    texts = {1: None, 2: "", 3: "one", 4: " \t".join(["ha"] * 12), 5: " ".join(["ha"] * 11), 6: " ".join(words(40) + line * 6 + words(30)),
             7: "\n".join(page * 2), 8: " ".join(page + words(7) + page), 9: " ".join(words(3000) + page * 30 + line * 3 + page[:50]),
             10: " ".join((words(2) * 4 + words(1)) * 5), 11: " ".join(["é", " x"] * 9), 12: " ".join(words(20000))}
    rows = [*texts.items(), (4, texts[4]), (None, texts[4])]
    frame = spark.createDataFrame([(key, text, 0, "x") for key, text in rows], "doc_id long, text string, start int, runs string")
    got = periodic_runs(frame.repartition(3)).collect()
    assert len(got) == len(rows)
    for row in got:
        split = (texts[row.doc_id or 4] or "").encode().split()
        expected = [run for run in plain_runs(split) if run[1] >= 12] if len(split) < 10000 else []
        assert [tuple(run) for run in row.runs] == expected, row.doc_id
        gone = {place for start, length, period in expected for place in range(start + period, start + length)}
        assert row.n_words == len(split)
        assert row.collapsed.encode() == b" ".join(word for at, word in enumerate(split) if at not in gone)
    assert periodic_runs(frame.limit(0)).count() == 0


def test_fingerprint_of_a_text():
    for text in ("One two THREE four two three four", "a b", "É lone"):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[at:at + 3]) for at in range(max(len(words) - 2, 1))]
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        assert fingerprint(text.encode()) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint(b" \n") == fingerprint(b"") == 0


@pytest.mark.parametrize("large", [2048, 1])
def test_fingerprints_within_three_bits_share_a_key(spark, large):
    pick = random.Random(large)
    values = set()
    for _ in range(12):
        centre = pick.getrandbits(64)
        values |= {centre ^ sum(1 << bit for bit in pick.sample(range(64), pick.randint(0, 3))) for _ in range(8)}
    values = np.array(sorted(values), np.uint64)
    frame = spark.createDataFrame([(value,) for value in values.view(np.int64).tolist()], "fingerprint long")
    keys: dict[int, set] = {}
    for row in keyed(frame, large).collect():
        keys.setdefault(row.fingerprint % 2**64, set()).add(row.key)
    pairs = [(int(a), int(b)) for at, a in enumerate(values) for b in values[at + 1:] if (int(a) ^ int(b)).bit_count() <= 3]
    assert len(pairs) > 50
    assert all(keys[a] & keys[b] for a, b in pairs)


@pytest.mark.parametrize("large", [2048, 3])
def test_groups_by_fingerprint(spark, large):
    pick = random.Random(9)
    texts: list = [None, "", "\t", "short one", "short one"]
    for _ in range(4):
        original = [f"w{pick.randint(0, 99)}" for _ in range(400)]
        for _ in range(25):
            copy = list(original)
            copy[pick.randrange(400)] = "new"
            texts.append(" ".join(copy))
    rows = [*enumerate(texts, 10), (12, "\t"), (None, "short one"), (None, "alone here")]
    frame = spark.createDataFrame([(key, text, "x", 1) for key, text in rows], "doc_id long, text string, root string, first int")
    values = {text: fingerprint((text or "").encode()) for _, text in rows}
    group = {value: value for value in values.values()}
    for _ in group:
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    smallest: dict[int, int] = {}
    for key, text in rows:
        if key is not None:
            smallest[group[values[text]]] = min(key, smallest.get(group[values[text]], key))
    got = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in fingerprint_groups(frame.repartition(3), large).collect()]
    assert sorted(got, key=str) == sorted(((key, values[text], smallest.get(group[values[text]])) for key, text in rows), key=str)
    assert len(set(group.values())) < len(group)
    assert fingerprint_groups(frame.limit(0)).count() == 0


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[at:at + 16])) for at in range(0, len(nodes), 16)]
    return nodes[0]


def test_manifest_of_groups_of_all_sizes(spark):
    sizes = {None: 3, "": 1, "a": 4097, "b": 16, "c": 17, "é": 300}
    rows = [(place, group, digest(f"{group}{place}"), "x", 7) for group, size in sizes.items() for place in range(size)]
    rows += [(5, "c", digest("again"), "x", 7), (5, "c", digest("c5"), "x", 7), (None, "c", digest("no key"), "x", 7)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, leaf string, tree string, place int").repartition(5)
    groups: dict = {}
    for key, group, leaf, *_ in sorted(rows, key=lambda row: (row[0] is not None, row[0], row[2])):
        groups.setdefault(group, []).append(leaf)
    roots = {group: plain_root(leaves) for group, leaves in groups.items()}
    root = plain_root([roots[group] for group in sorted(roots, key=lambda name: (name is not None, (name or "").encode()))])
    got = (manifest(frame, "source", "doc_id", "leaf")
           .withColumn("own", folded(F.col("leaf"), F.col("proof")))
           .withColumn("other", folded(F.lit(digest("tampered")), F.col("proof")))
           .withColumn("n_siblings", F.length(siblings(F.col("proof"))) / 64).drop("proof").collect())
    assert len(got) == len(rows)
    assert {row.root for row in got} == {root} == {row.own for row in got}
    assert all(row.subroot == roots[row.source] and row.other != root and row.tree == "x" and row.place == 7 for row in got)
    assert {int(row.n_siblings) for row in got if row.source == ""} == {len(sizes) - 1}
    assert manifest(frame.limit(0), "source", "doc_id", "leaf").count() == 0


def test_digest_of_a_row(spark):
    frame = spark.createDataFrame([(12, "é", None)], "a long, b string, c string")
    assert frame.select(row_digest([F.col("a"), F.col("b"), F.col("c")])).first()[0] == digest("2:122:é-")
