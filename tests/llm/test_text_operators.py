"""Operators on texts against plain brute-force versions, on small made-up documents with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtime.llm import near_duplicates
from airtime.llm.benchmark_leaks import benchmark_leaks
from airtime.llm.byte_repeats import suffix_array, without_repeated_bytes
from airtime.llm.near_duplicates import bags, near_duplicate_classes, signatures
from airtime.llm.passages import SuffixAutomaton, without_repeated_passages
from airtime.llm.personal_data import personal_data, redacted, written

WORDS = ["river", "stone", "Über", "green", "of", "the", "and", "seven", "lamp", "é", "walk", "tree.", "mind", "cloud"]
SCHEMA = "doc_id long, text string, lang string, start int"  # with a column whose name the operators use themselves


def sentence(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randint(0, 30)) for _ in range(count))


def documents(spark, texts: dict):
    return spark.createDataFrame([(key, text, "en", 1) for key, text in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def shared_texts() -> dict:
    """Made up: texts that share passages, copies, white space of all kinds, empty and null texts."""
    passage, other = sentence(1, 40), sentence(2, 30)
    return {
        0: sentence(3, 50) + " " + passage + " " + sentence(4, 20), 1: None, 2: "", 3: " \t\n ",
        4: passage.replace(" ", "\n", 3) + " " + sentence(5, 30), 5: sentence(6, 10) + " " + passage[20:], 6: other, 7: other,
        8: other + " " + passage, 9: "a " * 300, 10: "a " * 200 + "b", 11: "x" * 5000, 12: "y" + "x" * 300, 13: "short one",
        14: sentence(3, 50) + " " + other, 15: sentence(7, 3000) + passage, 16: "short one",
        17: " ".join([*other.split()[3:18], "new", "end"] * 3)}  # the same part of an earlier text, several times


def test_passages_of_earlier_documents_go(spark, shared_texts):
    first, expected = {}, {}
    split = {key: (text or "").encode().split() for key, text in shared_texts.items()}
    for key, words in split.items():
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at:at + 13]), key)
    for key, words in split.items():
        gone = {place for at in range(len(words) - 12) if first[tuple(words[at:at + 13])] < key for place in range(at, at + 13)}
        expected[key] = (len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode())
    got = without_repeated_passages(documents(spark, shared_texts)).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept) for row in got} == expected
    assert sum(row.n_removed for row in got) > 100


def test_bytes_of_earlier_documents_go(spark, shared_texts):
    first, expected = {}, {}
    raw = {key: (text or "").encode() for key, text in shared_texts.items()}
    for key, text in raw.items():
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], key)
    for key, text in raw.items():
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < key:
                gone[at:at + 50] = b"\1" * 50
        kept = bytes(byte for byte, out in zip(text, gone, strict=True) if not out)
        expected[key] = (len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept)
    got = without_repeated_bytes(documents(spark, shared_texts)).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in got} == expected


def test_repeat_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert without_repeated_passages(none).count() == without_repeated_bytes(none).count() == 0
    assert near_duplicate_classes(none).count() == personal_data(none).count() == 0


def test_suffix_array_sorts_all_suffixes():
    for seed in range(200):
        pick = random.Random(seed)
        text = bytes(pick.choice(b"ab" if seed % 2 else b"abcz") for _ in range(pick.randint(0, 80)))
        assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda at: text[at:])


def test_automaton_gives_longest_matches():
    known = ["a b c a b d", "b c b", "a a a a"]
    automaton = SuffixAutomaton()
    for text in known:
        automaton.add(text.split())
    query = "c a b c b a a a a a d".split()
    inside = lambda words: any(f" {' '.join(words)} " in f" {text} " for text in known)
    longest = [max(size for size in range(end + 1) if not size or inside(query[end - size:end])) for end in range(1, len(query) + 1)]
    assert list(automaton.matches(query)) == longest


def weighted_jaccard(a: str, b: str) -> float:
    left, right = (Counter(tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))) for words in (a.split(), b.split()))
    shared = sum((left & right).values())
    return shared / (sum(left.values()) + sum(right.values()) - shared)


def test_texts_that_are_just_not_alike_are_not_all_compared(spark, monkeypatch):
    """Made up: 200 versions of one text, each with a sixth of its words changed, and a few true pairs among them."""
    original = [f"w{at}" for at in range(300)]
    texts = {}
    for key in range(200):
        pick = random.Random(key)
        start, words = pick.randrange(240), list(original)
        words[start:start + 34] = [f"n{key}-{at}" for at in range(34)]
        texts[key] = " ".join(words)
    for key in range(5):
        texts[1000 + key] = texts[20 + key].replace("w299", "end").replace("w0 ", "begin ")
    compared, seen = near_duplicates.compared, []
    monkeypatch.setattr(near_duplicates, "compared", lambda pairs, *rest: (seen.append(pairs.count()), compared(pairs, *rest))[1])
    got = {row.doc_id: row.class_id for row in near_duplicate_classes(documents(spark, texts)).collect()}
    parent = {key: key for key in texts}
    for a in texts:
        for b in texts:
            if a < b and weighted_jaccard(texts[a], texts[b]) >= 0.8:
                low, high = sorted((parent[a], parent[b]))
                parent = {key: low if root == high else root for key, root in parent.items()}
    assert got == parent and all(got[1000 + key] == got[20 + key] for key in range(5))
    assert sum(seen) < 2500, seen


def test_signatures_estimate_weighted_similarity():
    a = sentence(1, 200) + " x" * 40
    b = sentence(1, 180) + " x" * 90
    text, value, count = bags(pa.array([a, b]), 5)
    found = signatures(text, value, count, 2, 4096)
    assert abs((found[0] == found[1]).mean() - weighted_jaccard(a, b)) < 0.04


def test_near_duplicates_are_all_links_of_similar_texts(spark):
    texts, pick = {0: None, 1: "", 2: None, 3: "two words", 4: "two  words"}, random.Random(3)
    for group in range(4):
        base = sentence(50 + group, 150).split()
        for copy in range(12):  # made-up copies with up to six changed words, some alike and some not
            words = base.copy()
            for _ in range(copy % 7):
                words[pick.randrange(150)] = f"new{pick.random()}"
            texts[len(texts)] = " ".join(words)
    root = {key: key for key in texts}

    def top(key):
        return key if root[key] == key else top(root[key])

    for a in texts:
        for b in range(a):
            if (texts[a] or "").split() and (texts[b] or "").split() and weighted_jaccard(texts[a], texts[b]) >= 0.8:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    got = {row.doc_id: row.class_id for row in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == {key: top(key) for key in texts}


def test_links_between_texts_that_are_no_centres_stay(spark, monkeypatch):
    """All texts meet in one band. Its centre, the smallest id, is like none of the others."""
    monkeypatch.setattr(near_duplicates, "signatures", lambda text, value, count, texts, slots=near_duplicates.SLOTS: np.ones((texts, slots)))
    long, other = sentence(1, 39), sentence(2, 32)
    short = " ".join(long.split()[:32])  # 28 of 35 shingles: exactly 0.8
    assert weighted_jaccard(long, short) == 0.8
    rows = [(0, sentence(3, 32)), (1, long), (2, short), (3, other), (3, other), (4, f"{other} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {row.doc_id: row.class_id for row in near_duplicate_classes(docs).collect()} == {0: 0, 1: 1, 2: 1, 3: 3, 4: 3}


def test_benchmark_items_are_found_inside_long_documents(spark):
    items = {0: sentence(1, 20), 1: sentence(2, 55), 2: None, 3: "too short", 4: sentence(3, 30)}
    part = " ".join(items[4].split()[:15])
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = benchmark_leaks(documents(spark, {
        0: sentence(9, 5000) + " " + items[0].upper(), 1: items[1], 2: None, 3: sentence(8, 100) + " " + part, 4: "too short"}), benchmark)
    assert {(row.doc_id, row.item_id, row.containment) for row in found.collect()} == {(0, 0, 1.0), (1, 1, 1.0)}


def test_leaks_are_those_of_a_full_comparison(spark):
    pick = random.Random(7)
    stock = sentence(20, 12)  # a phrase that every document and most items have
    items = {at: " ".join([sentence(100 + at, pick.randint(0, 60)), stock if at % 4 else ""]) for at in range(40)} | {40: None, 41: "", 42: "four words only here"}
    texts = {at: f"{sentence(500 + at, 80)} {stock}" for at in range(60)} | {60: None, 61: ""}
    for at in range(0, 60, 2):  # with most of an item, some words changed or cut off
        words = (items[pick.randrange(40)] or "").split()
        if len(words) > 12:
            words[pick.randrange(len(words))] = "changed"
        texts[at] += " " + " ".join(words[pick.randint(0, 4):])

    def shingles(text):
        words = re.findall(r"\w+", (text or "").lower())
        return {tuple(words[at:at + 5]) for at in range(len(words) - 4)}

    expected = {}
    for key, item in items.items():
        for doc_id, text in texts.items():
            if (own := shingles(item)) and (share := len(own & shingles(text)) / len(own)) >= 0.8:
                expected[doc_id, key] = share
    benchmark = spark.createDataFrame([*items.items(), (3, items[3]), (None, None)], "item_id long, text string")
    docs = documents(spark, texts)
    found = benchmark_leaks(docs.union(docs.limit(20)).union(documents(spark, {None: items[1]})), benchmark).collect()
    assert len(expected) >= 20 and len(found) == len(expected)
    assert {(row.doc_id, row.item_id): row.containment for row in found} == pytest.approx(expected)
    assert benchmark_leaks(docs.limit(0), benchmark).count() == benchmark_leaks(docs, benchmark.limit(0)).count() == 0


# Made-up personal data: addresses, card and phone numbers that belong to nobody.
PERSONAL = {
    0: "a@b.c_d@e.f and x@y.z-w@q.r", 1: "1.2.3.4.5.6.7.8 999.1.1.1 0000001.1.1.1", 2: "é😀 4111 1111 1111 1111, 4111 1111 1111 1112",
    3: "+1 (216) 555-5983. +49-30-12345678901234567 +1 4111-1111-1111-1111", 4: None, 5: "", 6: "9" * 20000 + "@" + "x" * 20000}


def test_personal_data_by_pattern(spark):
    digits = lambda value: re.sub("[^0-9]", "", value)
    luhn = lambda value: sum(sum(divmod(int(d) * (1 + at % 2), 10)) for at, d in enumerate(reversed(digits(value)))) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda value: all(int(part) <= 255 for part in value.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda value: 12 <= len(digits(value)) <= 19 and luhn(value)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15)]
    texts = {key: text for key, text in PERSONAL.items() if key != 6}
    expected = {key: ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(
        (m.start(), at, m.end(), kind) for at, (kind, pattern, valid) in enumerate(rules)
        for m in re.finditer(pattern, text or "") if valid(m.group()))) for key, text in texts.items()} | {6: ""}
    got = personal_data(documents(spark, PERSONAL)).select("doc_id", written(F.col("base")).alias("base")).collect()
    assert {row.doc_id: row.base for row in got} == expected


def test_personal_data_in_very_long_texts(spark):
    """Made-up texts: one address with a domain of 100,000 letters, one text with 200,000 addresses and phone numbers."""
    texts = {1: "to me@" + "a." * 50000 + "b now", 2: "to x1@y.zz or +1 216 555 5983 " * 100000, 3: "code ab-12345 " * 30000}
    docs = documents(spark, texts)
    found = personal_data(docs).join(docs.select("doc_id", "text"), "doc_id")
    got = {row.doc_id: row for row in found.select("doc_id", F.size("base").alias("n"), redacted(F.col("text"), F.col("spans")).alias("text")).collect()}
    assert got[1].text == "to [email] now"
    assert got[2].n == 200000 and got[2].text == "to [email] or [phone] " * 100000
    assert got[3].n == 0 and got[3].text == texts[3]


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    texts = {at: f"please write to me{at}@mail.example today" for at in range(8)} | {
        8: "please write to desk-4711-b today", 9: "they sold item desk-4711-c today"}  # made up
    docs = documents(spark, texts)
    found = personal_data(docs).join(docs.select("doc_id", "text"), "doc_id")
    got = {row[0]: row[1] for row in found.select("doc_id", redacted(F.col("text"), F.col("spans"))).collect()}
    assert got[8] == "please write to [identifier] today" and got[9] == texts[9] and got[0] == "please write to [email] today"


def test_all_kinds_of_known_data_teach_their_contexts(spark):
    names = ["anna", "bert", "cleo", "dora", "emil", "finn"]
    cards = ["4111 1111 1111 1111", "5500 0000 0000 0004", "3400 0000 0000 009", "3000 0000 0000 04", "6011 0000 0000 0004", "4012 8888 8888 1881"]
    texts = [f"please write to {name}@mail.example today" for name in names]  # made up, as are the numbers
    texts += [f"he paid with card {card} today" for card in cards]
    texts += [f"you can call me +1 (017) 555-77{at}3 today" for at in range(10, 16)]
    hidden = ["please write to desk-4711-b today", "he paid with card gift-2207-x today", "you can call me skype-5512 today"]
    docs = documents(spark, dict(enumerate(texts + hidden))).withColumn("doc_id", F.when(F.col("doc_id") != len(texts), F.col("doc_id")))
    got = {row.doc_id: row.spans for row in personal_data(docs).select("doc_id", written(F.col("spans")).alias("spans")).collect()}
    assert [got[key] for key in (None, len(texts) + 1, len(texts) + 2)] == ["identifier:16:27", "identifier:18:29", "identifier:16:26"]


def test_token_files_round_trip(spark, tmp_path):
    import os

    from tokenizers import Tokenizer

    from airtime.llm.tokens import compress, expand, expansion_lengths, read_ids, read_tokens, write_tokens

    ids = np.random.default_rng(1).integers(0, 30, 20_000).astype(np.int32)
    symbols, rules = compress(ids)
    assert len(symbols) < len(ids) and np.array_equal(expand(symbols, rules), ids)
    lengths = np.append(expansion_lengths(rules), 1)
    assert lengths[np.where(symbols < 1 << 17, -1, symbols - (1 << 17))].sum() == len(ids)

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {0: "Don't stop, it's 12.5!", 1: None, 2: "", 3: "a<|endoftext|>.b \u3000 ΟΔΟΣ É", 4: sentence(1, 4000), 7: "x" * 3000, 9: "end"}
    blocks = write_tokens(documents(spark, texts), str(tmp_path / "tokens"), path)
    got = {row.doc_id: row for row in read_tokens(blocks).collect()}
    alone = {key: {row.doc_id: row.ids for row in read_ids(blocks, [key]).collect()} for key in [*texts, 5]}
    parts = {row.doc_id: row.ids for row in read_ids(blocks, [4, 7, 9], 3, 500).collect()}
    assert alone[5] == {} and parts.keys() == {4, 7, 9} and read_ids(blocks, []).count() == 0
    start = 0
    for key, text in texts.items():
        own = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        assert alone[key] == {key: own.tolist()} and parts.get(key, own[3:503].tolist()) == own[3:503].tolist()
        start += len(own)


def test_pairs_are_replaced_until_none_is_frequent():
    """Runs, repeated phrases and noise; no symbol holds the end of a document."""
    from airtime.llm.tokens import END_ID, compress, expand

    draw = np.random.default_rng(3)
    phrases = np.concatenate([np.tile(draw.integers(3, 9, draw.integers(1, 9)), draw.integers(1, 40)) for _ in range(200)])
    for ids in (np.full(1000, 7), np.tile([5, 6, 7], 300), phrases, np.where(draw.random(len(phrases)) < 0.05, END_ID, phrases), phrases[:0]):
        symbols, rules = compress(ids)
        assert np.array_equal(expand(symbols, rules), ids) and not (rules == END_ID).any()
        pairs = [pair for pair in zip(symbols[:-1].tolist(), symbols[1:].tolist(), strict=True) if END_ID not in pair]
        assert not pairs or np.unique(pairs, axis=0, return_counts=True)[1].max() < 16


def test_hashes_of_kept_text_are_of_its_bytes(spark):
    kept = without_repeated_passages(documents(spark, {0: "é  a"})).select(F.sha2("kept", 256)).first()[0]
    assert kept == hashlib.sha256("é a".encode()).hexdigest()
