"""Search, scoring, toxicity, packing and the pipeline: recall, held-out accuracy and laws of their results."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtime.llm.language_model import blocks_of, cross_entropy_difference
from airtime.llm.nearest import nearest
from airtime.llm.packing import pack_best_fit, packed
from airtime.llm.queries import tokenizer_file
from airtime.llm.tokens import WordIds, token_counts
from airtime.llm.toxicity import fit_chain, toxicity_scores


def test_nearest_vectors_are_found_and_odd_ones_left_out(spark):
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(3000, 16)) * random_.uniform(0.5, 2, (3000, 1))
    vectors[100:900] = vectors[100]  # many copies of one vector
    rows = [(at, vector.tolist()) for at, vector in enumerate(vectors)]
    odd = [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16), (3080, [1.0]), (3100, [])]
    got = nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).toPandas()
    assert set(got.query_id) == set(range(0, 3000, 20)) and (got.groupby("query_id").size() == 20).all()
    hits = 0
    for query, found in got.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        order = [at for at in np.lexsort((np.arange(3000), -scores)) if at != query][:20]
        hits += len(set(order) & set(found.vec_id))
        assert np.allclose(found.score, scores[found.vec_id]) and (np.diff(found.score) <= 0).all()
    assert hits >= 0.9 * len(got)
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest(few, F.col("vec_id") == 0).count() == 2 and nearest(few.limit(0), F.lit(True)).count() == 0


def test_target_like_texts_score_lower(spark):
    pick = random.Random(1)
    words = {0: ["alpha", "beta", "gamma"], 1: ["delta", "eps", "zeta"]}
    rows = [(at, " ".join(pick.choice(words[at % 2]) for _ in range(80))) for at in range(200)] + [(200, None), (201, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: row for row in cross_entropy_difference(docs, docs.where("doc_id % 2 = 0 and doc_id < 100")).collect()}
    assert max(got[at].score for at in range(100, 200, 2)) < min(got[at].score for at in range(101, 200, 2))
    assert got[200].score is None and got[201].n_words == 0
    assert cross_entropy_difference(docs.limit(0), docs).count() == 0


def test_blocks_of_words_are_much_smaller_than_their_texts():
    pick = random.Random(6)
    texts = [" ".join(f"w{int(pick.paretovariate(0.8)) % 50_000}" for _ in range(1000)) for _ in range(300)]
    rows = pa.record_batch({"doc_id": range(300), "text": texts, "is_target": [True] * 300})
    assert sum(block.nbytes for block in blocks_of([rows])) < 0.5 * sum(map(len, texts))
    nothing = pa.record_batch({"doc_id": [1], "text": [" "], "is_target": pa.array([None], pa.bool_())})
    assert [block.num_rows for block in blocks_of([nothing])] == [1]


def test_likeness_counts_every_word_and_pair_on_its_own(spark):
    pick = random.Random(4)
    texts = [" ".join(f"w{int(pick.paretovariate(0.3)) % 400_000}" for _ in range(3000)) for _ in range(200)] + ["one", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    split = [(text or "").split() for text in texts]
    models = []
    for chosen in (split, split[:50]):
        models.append((Counter(word for words in chosen for word in words), Counter(pair for words in chosen for pair in pairwise(words))))
    (words, pairs), (target_words, target_pairs) = models
    scale = target_words.total() / words.total()

    def loss(alone, both, by, text):
        share = lambda word: (alone[word] * by + 0.1) / (target_words.total() + 0.1 * len(words))
        odds = [share(text[0])] + [(both[a, b] * by + 5 * share(b)) / (alone[a] * by + 5) for a, b in pairwise(text)]
        return -np.log(odds).mean()

    got = {row.doc_id: row for row in cross_entropy_difference(docs, docs.where("doc_id < 50")).collect()}
    assert len(got) == len(texts) and got[201].score is None
    for key in (0, 49, 50, 199, 200):
        assert np.isclose(got[key].background_loss, loss(words, pairs, scale, split[key]))
        assert np.isclose(got[key].target_loss, loss(target_words, target_pairs, 1, split[key]))


def test_chain_finds_unseen_toxic_texts(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("p_toxic", F.lit("old"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (1 - F.col("quality")).alias("bad"), "toxic")
    seen = F.xxhash64("doc_id") % 2 == 0
    chain = fit_chain(docs, labels.where(seen), ["bad", "toxic"])
    got = toxicity_scores(docs, chain).join(labels.where(~seen), "doc_id").select("toxic", (F.col("p_toxic") >= 0.5).alias("found")).toPandas()
    assert got.found[got.toxic == 1].mean() > 0.8 and got.found[got.toxic == 0].mean() < 0.01
    empty = toxicity_scores(docs.limit(2), fit_chain(docs, labels.limit(0), ["toxic"]))
    assert [row.p_toxic for row in empty.collect()] == [0.5, 0.5]


def test_nothing_is_toxic_without_labels(spark, tmp_path):
    import corpus_pipeline
    from airtime.llm.queries import toxic_documents

    docs = spark.createDataFrame([(0, "one text"), (1, "another"), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 3
    assert [row.rejected for row in toxic_documents(spark, str(tmp_path)).collect()] == [False] * 3


def test_bins_hold_no_duplicates_and_all_tokens(spark):
    pick = random.Random(2)
    rows = [(at, pick.choice([None, 0, 5, 40, 90, 250]), "hot" if at % 3 else None, at % 7 if at % 2 else None) for at in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, cluster long")
    got = pack_best_fit(docs, capacity=100, per_source=2, shard_pieces=300).toPandas()
    assert got.groupby("doc_id").n_tokens.sum().to_dict() == {key: size for key, size, _, _ in rows if size}
    cluster = {key: name for key, _, _, name in rows}
    for _, bin_ in got.sort_values("start").groupby(["shard", "bin"]):
        assert (bin_.start.to_numpy() == np.cumsum(bin_.n_tokens) - bin_.n_tokens).all() and bin_.n_tokens.sum() <= 100
        known = [cluster[key] for key in bin_.doc_id if cluster[key] is not None]
        assert len(known) == len(set(known)) and bin_.source.notna().sum() <= 2
    assert pack_best_fit(docs.limit(0)).count() == 0


def test_every_piece_takes_the_tightest_bin_that_fits():
    pick = random.Random(6)
    rows = pd.DataFrame({"doc_id": range(400), "piece": 0, "n_tokens": [pick.randint(1, 100) for _ in range(400)],
                         "source": [pick.choice(["a", "b", None]) for _ in range(400)], "cluster": [pick.choice([None, 1.0, 2.0, 3.0]) for _ in range(400)]})
    room, inside = {}, {}
    for row in packed(rows, 100, 2).itertuples():
        fits = lambda held: (pd.isna(row.cluster) or all(row.cluster != other.cluster for other in held)) and (
            row.source is None or sum(row.source == other.source for other in held) < 2)
        possible = {name: left for name, left in room.items() if left >= row.n_tokens and fits(inside[name])}
        assert (row.bin in possible and room[row.bin] == min(possible.values())) if possible else row.bin not in room
        assert row.start == 100 - room.get(row.bin, 100)
        room[row.bin] = room.get(row.bin, 100) - row.n_tokens
        inside.setdefault(row.bin, []).append(row)


def test_rows_without_doc_id_and_repeated_rows_fill_all_shards(spark):
    docs = spark.createDataFrame([(None, 10, "a", 5)] * 900 + [(None, 60, None, None)] * 300 + [(1, 2500, "b", None)],
                                 "doc_id long, n_tokens long, source string, cluster long")
    got = pack_best_fit(docs, capacity=100, shard_pieces=100).toPandas()
    assert len(got) == 1225 and got.n_tokens.sum() == 900 * 10 + 300 * 60 + 2500
    assert got.groupby("shard").size().between(50, 160).all() and got.shard.nunique() == 12


def test_token_counts_are_those_of_the_tokenizer(spark):
    texts = ["Some words, 12 of them.", None, "", " \n", "naïve café — 東京 " * 50, "x" * 5000]
    docs = spark.createDataFrame([(at, text, 7) for at, text in enumerate(texts)], "doc_id long, text string, n_tokens int")
    ids = [len(Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids) for text in texts]
    got = {row.doc_id: row.n_tokens for row in token_counts(docs, tokenizer_file()).collect()}
    assert got == {at: count + 1 if count else 0 for at, count in enumerate(ids)}


def test_each_word_is_encoded_once_whatever_marks_follow_it():
    texts = ["tree $$$ ### (", "tree$$$ (tree### tree", "", "it's <|endoftext|>.b \u3000 =\u0338 \u039f\u03a3 e\u0301#1", None]
    plain, known = Tokenizer.from_file(tokenizer_file()), WordIds(tokenizer_file())
    seen = []
    for text in texts:
        ids, sizes = known.encode_texts(pa.record_batch({"text": pa.array([text], pa.string())}))
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids and sizes.tolist() == [len(ids)]
        seen.append(len(known.hashes))
    assert seen[:3] == [4, 4, 4]


@pytest.mark.parametrize("table", ["odd"])
def test_pipeline_stages_keep_columns_and_clean_documents(spark, tables_root, table):
    import corpus_pipeline

    folder = os.path.join(tables_root, table)
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).persist()
        assert docs.schema == first.schema and 0.8 * before.count() < docs.count() <= before.count(), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.where(F.regexp_like("text", F.lit(r"\S"))).select("doc_id").distinct().count()


def test_pipeline_cleans_documents_without_doc_id(spark, tmp_path):
    import corpus_pipeline

    text = lambda seed: " ".join(f"word{random.Random(seed * 1000 + at).randint(0, 999)}" for at in range(60))
    item = text(9)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    # Made up: copies, a benchmark item and an address that belongs to nobody.
    rows = [(7, text(1)), (None, text(1)), (None, text(2)), (None, text(2)), (None, f"{text(3)} {item}"), (None, f"{text(4)} a1@mail.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted(map(tuple, docs.collect()), key=str) == sorted([(7, text(1)), (None, text(2)), (None, f"{text(4)} [email]")], key=str)
