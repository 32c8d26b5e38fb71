"""Tokens, archives and models: round trips, brute force and held-out accuracy on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import struct
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from larder.llm import byte_bpe, language_model, quality_model, token_counts, warc
from larder.llm.common import stored, tokenizer_file

TEXTS = [None, "", "   ", "Hello, world! they'll don't 12345 ", "日本語 🎉🎉 é é ΑΣ ΑΣ.", "a" * 3000, "<|endoftext|> x", "\n\n  x\t", "thhewh onourly's \x1c b", "the house " * 2000]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i or None, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3])]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in ("word", "n", "row", "ids", "base")})


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark, odd):
    tokens = byte_bpe.read_ranks(tokenizer_file(byte_bpe.VOCABULARY))
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKEN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    coder = byte_bpe.ByteBpe(tokens)
    for text, ids in zip(TEXTS, coder.encode([t or "" for t in TEXTS])):
        want = expected.encode_ordinary(text or "")
        assert ids == struct.pack(f"<{len(want)}I", *want)
        assert coder.decode(ids) == (text or "").encode()
    assert byte_bpe.encode_texts(odd, tokens, decoded=True).count() == odd.count()
    assert byte_bpe.encode_texts(odd.limit(0), tokens).count() == 0


def test_last_stage_gives_ids_and_what_they_decode_to(spark, odd):
    found = corpus_pipeline.encode(spark, odd, "")
    assert sorted(bytes(r.decoded) for r in found.collect()) == sorted((r.text or "").encode() for r in odd.collect())


def test_prefix_counts_equal_the_library(spark, odd):
    path = tokenizer_file(token_counts.VOCABULARY)
    library = Tokenizer.from_file(path)
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    with open(path, encoding="utf-8") as file:
        config = file.read()
    counter = token_counts.PrefixCounter(config)
    for text in TEXTS:
        assert (counter.text(text or "")[-1:].tolist() or [0]) == [size(text or "")]
    for text in ("they'll we're ananananana, x12!?'s", "straße éclair ΑΣ."):
        seen = library.normalizer.normalize_str(text)
        assert counter.text(text).tolist() == [size(seen[:i + 1]) for i in range(len(seen))]
    table = F.col("prefix_tokens")
    found = token_counts.count_prefixes(odd, config).select(
        "doc_id", token_counts.tokens_of_prefix(table).alias("n"), token_counts.longest_prefix(table, 100).alias("cut"),
        token_counts.tokens_of_prefix(table, token_counts.longest_prefix(table, 100)).alias("at_cut")).where("doc_id = 9").first()
    assert (found.n, found.at_cut, found.cut) == (4000, 100, 500)
    assert token_counts.count_prefixes(odd.limit(0), config).count() == 0


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages: equal payloads, nulls, a repeated row, an address with a line break.
    pages = [(1, "http://a/", "<p>same</p>"), (7, "http://b/\r\nx: y", "<p>same</p>"), (7, "http://b/\r\nx: y", "<p>same</p>"), (3, None, None), (4, "http://c/é", ""), (None, "http://d/", "<p>é</p>"), (8, "http://e/", "x" * 300_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", F.lit(1)).repartition(3)
    found = warc.read_archives(warc.write_archives(frame, f"{tmp_path}/archives")).collect()
    assert len(found) == len(pages)
    kinds = {(r.page_id, r.record_type, r.refers_to) for r in found}
    assert kinds == {(1, "revisit", 7), (7, "response", None), (3, "revisit", 4), (4, "response", None), (None, "response", None), (8, "response", None)}
    payloads = {i: (html or "").encode() for i, _, html in pages}
    for r in found:
        assert r.payload_bytes == len(payloads[r.page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payloads[r.page_id]).digest()).decode()
        assert r.record_type == "revisit" or bytes(r.payload) == payloads[r.page_id]
    every = warc.read_archives(warc.write_archives(frame, f"{tmp_path}/all", min_bytes=1)).where("page_id = 3").first()
    assert every.record_type == "response"
    assert warc.read_archives(warc.write_archives(frame.limit(0), f"{tmp_path}/none")).count() == 0
    assert all(name.endswith(".warc.zst") for name in os.listdir(tmp_path / "archives"))


def sentences(n: int, seed: int) -> list[str]:
    """Made-up texts in which each word depends on the one before it."""
    r, out = random.Random(seed), []
    for _ in range(n):
        at, words = r.randrange(20), []
        for _ in range(r.randrange(5, 60)):
            words.append(f"Word{at}" if r.random() < 0.9 else f"rare{r.randrange(10 ** 6)}")
            at = (at * 3 + r.randrange(2)) % 20
        out.append(" ".join(words))
    return out


def test_language_model_learns_order_and_counts_exactly(spark, odd):
    texts = sentences(300, 1) + [None]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = stored(language_model.count_words(training), "counts")
    expected = Counter(w for t in texts for w in [*(t or "").lower().encode().split(), b""])
    assert {bytes(r.word): r.n for r in counts.collect()} == dict(expected)
    total, distinct = sum(expected.values()), len(expected)
    for head in (100, 1_000_000):  # most words joined, or none
        vocabulary = language_model.frequent_words(counts, head)
        weights = language_model.train_classes(language_model.count_histories(training, vocabulary, rounds=10))
        fresh = sentences(50, 2) + [None, "Word1 unseen-word"]
        found = language_model.score_texts(spark.createDataFrame(list(enumerate(fresh)), "doc_id long, text string"), counts, vocabulary, weights).orderBy("doc_id").collect()
        for r, text in zip(found, fresh):
            words = [*(text or "").lower().encode().split(), b""]
            assert (r.n_tokens, r.n_known) == (len(words), sum(w in expected for w in words))
            assert math.isclose(r.base_score, sum(math.log10((expected[w] + 1) / (total + distinct + 1)) for w in words))
        assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)
    assert language_model.score_texts(odd, counts, vocabulary, weights).count() == odd.count()
    nothing = stored(language_model.count_words(training.limit(0)), "counts")
    vocabulary = language_model.frequent_words(nothing)
    weights = language_model.train_classes(language_model.count_histories(training.limit(0), vocabulary))
    assert all(r.n_known == 0 and r.score < 0 for r in language_model.score_texts(odd, nothing, vocabulary, weights).collect())


def test_language_model_knows_phrases_of_ordinary_words(spark):
    # Made-up words, all with the same ending and none of them frequent.
    r = random.Random(5)
    phrases = [(f"a{i}ing", f"b{i}ing", f"c{i}ing") for i in range(500)]
    texts = [" ".join(w for p in r.sample(phrases, 20) for w in p) for _ in range(600)]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    counts = stored(language_model.count_words(training), "counts")
    usual = [" ".join(p) for p in phrases]
    mixed = [" ".join((phrases[i][0], phrases[i - 7][1], phrases[i - 3][2])) for i in range(500)]
    for head in (100, 1_000_000):
        vocabulary = language_model.frequent_words(counts, head)
        weights = language_model.train_classes(language_model.count_histories(training, vocabulary))
        found = language_model.score_texts(spark.createDataFrame(list(enumerate(usual + mixed)), "doc_id long, text string"), counts, vocabulary, weights)
        score = {x.doc_id: x.score for x in found.collect()}
        assert sum(score[i] > score[i + 500] + 1 for i in range(500)) > 475


def test_language_model_is_sent_without_copies_on_the_driver(spark):
    docs = spark.createDataFrame([(1, "a few made-up words"), (2, None)], "doc_id long, text string")
    counts = stored(language_model.count_words(docs), "counts")
    vocabulary = language_model.frequent_words(counts)
    weights = np.zeros(1 << 22, np.float32)
    tracemalloc.start()
    try:
        found = language_model.score_texts(docs, counts, vocabulary, weights)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < weights.nbytes / 2
    assert found.count() == 2


def test_language_model_sends_weights_once_however_many_updates(spark, monkeypatch):
    training = spark.createDataFrame([(t,) for t in sentences(900, 1)], "text string").repartition(3)
    counts = stored(language_model.count_words(training), "counts")
    vocabulary = language_model.frequent_words(counts)
    monkeypatch.setattr(language_model, "TASK_TOKENS", vocabulary.tokens // 3)
    histories, tables, frame = language_model.count_histories(training, vocabulary, rounds=10), [], type(training)
    monkeypatch.setattr(frame, "toArrow", lambda self, get=frame.toArrow: tables.append(get(self)) or tables[-1])
    weights = language_model.train_classes(histories)
    assert len(tables) == 1
    fresh = spark.createDataFrame(list(enumerate(sentences(50, 2))), "doc_id long, text string")
    found = language_model.score_texts(fresh, counts, vocabulary, weights).collect()
    assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)


def test_language_model_gives_all_leaves_a_chance_of_one_together():
    r = np.random.default_rng(1)
    tree, leaves = language_model.Tree(r.integers(1, 1000, 3000) ** 2), np.arange(3000)
    histories = np.repeat(r.integers(0, 1 << 32, (3, 1), dtype=np.uint32), 3000, axis=1)
    chances = tree.chances(leaves, histories, r.normal(size=1 << 16).astype(np.float32))
    assert math.isclose(chances.sum(), 1, rel_tol=1e-5)
    assert np.allclose(tree.chances(leaves[::-1], histories, np.zeros(1 << 16, np.float32))[::-1], tree.chances(leaves, histories, np.zeros(1 << 16, np.float32)))


def test_language_model_averages_weights_over_tasks_that_learned_them():
    parts = [np.array(x, np.float32).tobytes() for x in ([1, 0, 0, 2], [3, 0, 5, 0])]
    assert language_model.average(iter(parts)).tolist() == [2, 0, 5, 2]


def test_quality_model_on_held_out_texts(spark, odd):
    r = random.Random(3)
    good = lambda: " ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(40)) + "."
    poor = lambda: " | ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(40))
    rows = [((good if i % 4 else poor)(), int(i % 4 > 0)) for i in range(400)] + [(None, 1), ("x", None), ("y", 7)]
    labelled = spark.createDataFrame(rows, "text string, quality int")
    model = quality_model.train_quality(labelled)
    fresh = spark.createDataFrame([(i, (good if i % 2 else poor)()) for i in range(100)], "doc_id long, text string")
    assert all(x.predicted == x.doc_id % 2 for x in quality_model.score_quality(fresh, model).collect())
    for labels in (labelled.where("quality = 1"), labelled.limit(0), labelled):
        scores = quality_model.score_quality(odd, quality_model.train_quality(labels)).collect()
        assert len(scores) == odd.count() and all(0 <= x.score <= 1 for x in scores)


def test_labelled_texts_are_found_without_moving_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(400)] + [(None, "no id"), (1, "again")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 400)] + [(2, 0), (None, 1), (3, None), (4, 7)], "doc_id long, quality int")
    every = quality_model.labelled_texts(docs, labels)
    assert sorted(r["text"] for r in every.collect()) == sorted([f"text {i}" for i in range(400)] + ["again"])
    assert 50 < quality_model.labelled_texts(docs, labels, limit=100).count() < 150
    assert quality_model.labelled_texts(docs, labels.limit(0)).collect() == []
