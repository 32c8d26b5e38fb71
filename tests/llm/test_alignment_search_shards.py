"""Tokenizer alignment, ranked search and sharding against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm import lexical_search, sharding, tokenizer_alignment
from larder.llm.common import read, tokenizer_file

EXTRA = ["node", "links", "digest", "m", "n", "terms", "rank", "shard", "item_id", "copies"]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, long, repeated and non-Latin texts, and white space of all kinds."""
    r = random.Random(4)
    spaced = ["".join(r.choice(["a", "the", "é", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "1", "'s", "<|endoftext|>", "</s>"]) for _ in range(30)) for _ in range(150)]
    return [None, "", " ", "  \n ", "x" * 20_000, "the house " * 3_000, "Word by word", "Word by word", "▁ is no space", "日本語 🎉 ΑΣ", "\x00", *spaced]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [*enumerate(odd_texts()), (6, "Word by word"), (None, "a house")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit(1) for c in EXTRA})


def aligned_plainly(texts: list[str | None]) -> list[tuple]:
    """Measures of each text, from byte ranges compared one by one."""
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(sorted({*range(256)} - {*printable}))}

    def ranges(parts: list[bytes]) -> list[tuple[int, int]]:
        ends = np.cumsum([len(p) for p in parts]).tolist()
        return list(zip([0, *ends], ends))

    found, held = [], Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        parts_a = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(b.id_to_piece, ids_b)]
        if not text or b"".join(parts_a) != data or b"".join(parts_b) != data:
            found.append(None)
            continue
        ranges_a, ranges_b = ranges(parts_a), ranges(parts_b)
        links, j = [], 0
        for x, (start, end) in zip(ids_a, ranges_a):
            while ranges_b[j][1] <= start:
                j += 1
            k = j
            while k < len(ids_b) and ranges_b[k][0] < end:
                links.append((x, ids_b[k]))
                k += 1
        cuts = sorted({e for _, e in ranges_a} & {e for _, e in ranges_b})
        groups = defaultdict(lambda: ([], []))
        for side, ids, of in ((0, ids_a, ranges_a), (1, ids_b, ranges_b)):
            for i, (_, end) in zip(ids, of):
                groups[int(np.searchsorted(cuts, end))][side].append(str(i))
        found.append((len(ids_a), len(ids_b), links, [",".join(groups[g][0]) + "|" + ",".join(groups[g][1]) for g in range(len(cuts))]))
        held.update(set(links))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[3]), len(f[2]), sum(held[p] == highest[p[0]] for p in f[2]), sum(held[p] for p in f[2]), hashlib.sha256(";".join(f[3]).encode()).hexdigest())
            for f in found]


def test_alignment_of_odd_texts(spark, odd):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as vocabulary, open(tokenizer_file("piece_bpe_32k.model"), "rb") as model:
        files = vocabulary.read(), model.read()
    rows = odd.select("doc_id", "text").collect()
    expected = sorted((str(r.doc_id), *m) for r, m in zip(rows, aligned_plainly([r.text for r in rows])))
    for pairs in (50, 5_000_000):  # looked up in many parts, or in one
        found = tokenizer_alignment.measure_alignment(odd, *files, broadcast_pairs=pairs).collect()
        assert sorted((str(r.doc_id), *r[1:]) for r in found) == expected
    assert tokenizer_alignment.measure_alignment(odd.limit(0), *files).count() == 0


def test_alignment_of_documents(spark, sf001):
    found = {r.doc_id: tuple(r[1:]) for r in tokenizer_alignment.document_alignment(spark, sf001).collect()}
    docs = read(spark, sf001, "documents").select("doc_id", "text").collect()
    assert found == dict(zip([r.doc_id for r in docs], aligned_plainly([r.text for r in docs])))


def searched_plainly(docs: list[tuple], items: list[tuple], best: int = 20) -> set[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, c.total()) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c, n in counted:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score:
                scores.append((-score, i is None, i or 0))
        found |= {(item, rank, None if unnamed else i, -score) for rank, (score, unnamed, i) in enumerate(sorted(scores)[:best], 1)}
    return found


def test_search_of_odd_texts(spark, odd):
    items = [(1, "The house, word by WORD. the"), (2, None), (3, ""), (4, "unheard of"), (5, "xé 日本語 a a a 1"), (None, "house")]
    frame = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumn("terms", F.lit(1))
    expected = searched_plainly([(r.doc_id, r.text) for r in odd.collect()], items)
    for settings in ({}, {"group_characters": 10, "block_postings": 20}):
        found = lexical_search.best_documents(odd, frame, **settings).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert lexical_search.best_documents(odd.limit(0), frame).count() == 0
    assert lexical_search.best_documents(odd, frame.limit(0)).count() == 0


def test_search_of_documents(spark, sf001):
    docs, items = ([tuple(r) for r in read(spark, sf001, t).select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in lexical_search.benchmark_matches(spark, sf001).collect()} == searched_plainly(docs, items)


def test_reading_stops_early_once_the_best_are_known():
    # One list of 100,000 documents, the first three far ahead of the others.
    impacts = np.r_[9_000, 8_000, 7_000, np.full(99_997, 5)].astype(np.int64)

    class Watched(np.ndarray):
        read = 0

        def __getitem__(self, at):
            Watched.read = max(Watched.read, int(np.max(at, initial=0)))
            return np.asarray(super().__getitem__(at))

    found, scores = lexical_search.read_until_exact(np.arange(100_000), impacts.view(Watched), np.array([0]), np.array([100_000]), np.array([2]), 100_000, 3)
    assert found.tolist() == [0, 1, 2] and scores.tolist() == [18_000, 16_000, 14_000]
    assert Watched.read < 1_000


def test_shards_move_only_where_weights_change(spark):
    keys = spark.range(20_000).withColumnRenamed("id", "key")
    tree = {"east": {"a": {0: 1.0, 1: 3.0}, "b": {2: 2.0}}, "west": {"c": {3: 2.0, 4: 0.0}}}
    changed = {"east": {"a": {0: 3.0, 1: 1.0}, "b": {2: 2.0}}, "west": tree["west"]}
    found = keys.select(*[sharding.shard_of(F.col("key"), t).alias(n) for n, t in (("old", tree), ("new", changed), ("grown", sharding.with_new_shard(tree, 8.0)))]).collect()
    share = Counter(r.old for r in found)
    assert {s: round(n / 20_000 * 8) for s, n in share.items()} == {0: 1, 1: 3, 2: 2, 3: 2}
    assert {(r.old, r.new) for r in found if r.old != r.new} == {(1, 0)}
    assert all(r.grown in (r.old, 5) for r in found) and 9_500 < sum(r.grown == 5 for r in found) < 10_500
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("key"), {"east": {"a": {0: 0.0}}})


def test_slots_have_no_gaps(spark, odd):
    placed = odd.drop("shard").unionByName(odd.drop("shard")).repartition(5).withColumn("shard", sharding.shard_of(F.col("doc_id"), sharding.even_tree()))
    found = sharding.with_slots(placed)
    assert found.columns == [*placed.columns, "slot"]
    slots = defaultdict(list)
    for r in found.collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == placed.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.with_slots(placed.limit(0)).count() == 0


def test_document_shards(spark, sf001):
    text = {r.doc_id: (r.text or "").encode() for r in read(spark, sf001, "documents").collect()}
    found = sharding.document_shards(spark, sf001).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in text.items()}
    assert len(found) == len(text) and {r.shard for r in found} == set(range(16))
    assert all(r.law == "key" and r.grown_shard in (r.shard, 16) for r in found) and any(r.grown_shard == 16 for r in found)
