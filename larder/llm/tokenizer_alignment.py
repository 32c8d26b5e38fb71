"""Which tokens of two tokenizers cover the same bytes, over a whole corpus.

Both tokenizers encode every different text once: rows are shuffled by their
full text, and its multiplicity weighs what is counted.  Token byte ranges are
aligned; a group ends where tokens of both end, and a link is a pair of tokens
that overlap.  Pairs are counted over the corpus, by documents that hold them,
and every document is measured by the counts of its links.  The measures are
joined to the documents by the digest of their text.

Neither tokenizer has tokens that go on from the end of a word into the space
after it, so texts are encoded and aligned word by word, and words that return
are looked up.  (A sentencepiece model with such pieces encodes whole texts.)

Texts that are null, empty, or not given back byte for byte by both tokenizers
have no tokens: zeros, and an empty digest.  Repeated rows are documents of
their own.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.common import read, slices, stored, tokenizer_file
from larder.llm.token_counts import byte_characters

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# A space, then everything up to the next space that follows a word.
WORD = re.compile(r" \s*+\S++(?:[^\S ]\s*+\S++)*+(?:\s++\Z)?| \s*+")
CACHED_WORDS = 400_000
LONG_WORD = 200  # longer ones are rarely met twice
# Counted pairs that travel to the tasks at once, about 40 bytes each.
BROADCAST_PAIRS = 5_000_000
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


class Aligned(NamedTuple):
    """What one word adds to a text."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: list[int]


class Tokens:
    """The bytes of each token, and what is looked up for it most: their number, and its own number as text."""

    def __init__(self, data: list[bytes]):
        self.data, self.lengths, self.names = data, [len(d) for d in data], [str(i) for i in range(len(data))]


def align_tokens(a: list[int], b: list[int], of_a: Tokens, of_b: Tokens) -> Aligned:
    """Walks both token lists of one word; both cover the same bytes."""
    length_a, name_a, length_b, name_b = of_a.lengths, of_a.names, of_b.lengths, of_b.names
    pairs, groups = [], []
    i = j = 0
    x, y = a[0], b[0]
    end_a, end_b, names_a, names_b = length_a[x], length_b[y], name_a[x], name_b[y]
    while True:
        pairs.append(x << 32 | y)
        if end_a < end_b:
            i += 1
            x = a[i]
            end_a += length_a[x]
            names_a += "," + name_a[x]
        elif end_b < end_a:
            j += 1
            y = b[j]
            end_b += length_b[y]
            names_b += "," + name_b[y]
        else:
            groups.append(names_a + "|" + names_b)
            i += 1
            j += 1
            if i == len(a):
                return Aligned(len(a), len(b), len(groups), ";".join(groups), pairs)
            x, y = a[i], b[j]
            end_a += length_a[x]
            end_b += length_b[y]
            names_a, names_b = name_a[x], name_b[y]


class Aligner:
    """Both tokenizers, and the words they have met."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.a = Tokenizer.from_str(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        byte = {c: b for b, c in enumerate(byte_characters())}
        tokens = sorted(self.a.get_vocab().items(), key=lambda t: t[1])
        self.tokens_a = Tokens([bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t, _ in tokens])
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.tokens_b = Tokens([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.known: dict[str, Aligned | None] = {}

    def words(self, text: str) -> list[str]:
        return WORD.findall(" " + text) if self.by_word else [" " + text]

    def align(self, words: list[str]) -> list[Aligned | None]:
        """One entry per word; None where a tokenizer doesn't give the word back."""
        found, data_a, data_b = [], self.tokens_a.data, self.tokens_b.data
        for word, a, b in zip(words, self.a.encode_batch_fast(words, add_special_tokens=False), self.b.encode([w[1:] for w in words], num_threads=1)):
            a = a.ids
            same = b"".join([data_a[i] for i in a]) == word.encode("utf-8", "replace") == b"".join([data_b[i] for i in b])
            found.append(align_tokens(a, b, self.tokens_a, self.tokens_b) if same else None)
        return found

    def __call__(self, texts: list[str]) -> list[list[Aligned] | None]:
        """The aligned words of each text; None for texts that aren't given back."""
        split = [self.words(t) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        new = list({w for words in split for w in words}.difference(self.known))
        here = dict(zip(new, self.align(new)))
        self.known.update((w, found) for w, found in here.items() if len(w) <= LONG_WORD)
        aligned = [[here[w] if w in here else self.known[w] for w in words] for words in split]
        return [None if None in words else words for words in aligned]


@lru_cache(maxsize=1)
def aligner(byte_vocabulary: str, piece_model: bytes) -> Aligner:
    """One for all tasks of a Python worker, so that they share the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    return Aligner(byte_vocabulary, piece_model)


def _align_texts(byte_vocabulary: str, piece_model: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_vocabulary, piece_model)
        for batch in slices(batches, 256):
            texts = batch.column("text").to_pylist()
            rows, links = [], []
            for words in tool(texts):
                words = words or []
                links.append(Counter(chain.from_iterable([w.pairs for w in words])))
                groups = ";".join([w.groups for w in words])
                rows.append((sum([w.n_a for w in words]), sum([w.n_b for w in words]), sum([w.n_groups for w in words]), links[-1].total(),
                             hashlib.sha256(groups.encode()).hexdigest() if words else ""))
            ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
            pairs = pa.StructArray.from_arrays([pa.array([p for c in links for p in c], pa.int64()), pa.array([n for c in links for n in c.values()], pa.int64())], ["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([hashlib.md5(t.encode()).digest() for t in texts]), batch.column("copies"),
                 *[pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], pa.array([r[4] for r in rows]), pa.ListArray.from_arrays(ends, pairs)],
                names=["node", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
    return align


def align_texts(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """Every different text once: ``node`` (its MD5), ``copies``, its measures and its linked ``pair``s with their ``times``."""
    different = docs.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    return different.mapInArrow(_align_texts(byte_vocabulary, piece_model), "node binary, copies long, n_a long, n_b long, n_groups long, n_links long, "
                                "groups_sha256 string, links array<struct<pair: long, times: long>>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, count, best``: documents that hold each pair, and whether no pair of its first token is in more."""
    counts = aligned.select("copies", F.inline("links")).groupBy("pair").agg(F.sum("copies").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(F.shiftright("pair", 32))))


def measure_alignment(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``doc_id``, the ``MEASURES`` and ``groups_sha256`` of each row of ``docs``."""
    aligned = stored(align_texts(docs, byte_vocabulary, piece_model), "aligned_texts")
    pairs = stored(count_pairs(aligned), "token_pairs")
    # Pairs are looked up in parts of bounded size; more pairs take more passes over the links.
    parts = math.ceil(pairs.count() / broadcast_pairs)
    links = aligned.select("node", F.inline("links"))
    looked_up = [links.join(F.broadcast(pairs.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part)), "pair") for part in range(parts)]
    measures = aligned.drop("links").withColumns({"n_best": F.lit(0), "count_sum": F.lit(0)})
    if looked_up:
        sums = reduce(DataFrame.unionByName, looked_up).groupBy("node").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
        measures = aligned.drop("links").join(sums, "node", "left")
    measures = stored(measures.select("node", "copies", F.struct(*MEASURES, "groups_sha256").alias("m")), "alignment_measures")

    # A text with over a thousandth of all rows is one of a thousand at most: these are broadcast, so that no task gathers its copies.
    often = F.col("copies") * 1000 > docs.count()
    rows = docs.select("doc_id", F.when(F.col("text") != "", F.md5(F.col("text").cast("binary"))).alias("digest"))
    keyed = (rows.join(F.broadcast(measures.where(often).select(F.lower(F.hex("node")).alias("digest"), F.col("m").alias("frequent"))), "digest", "left")
             # Rows that need no second look are spread by their id.
             .withColumn("digest", F.when(F.col("frequent").isNull() & F.col("digest").isNotNull(), F.col("digest")).otherwise(F.concat(F.lit("row "), F.hash("doc_id")))))
    joined = keyed.join(measures.where(~often).select(F.lower(F.hex("node")).alias("digest"), "m"), "digest", "left").withColumn("m", F.coalesce("frequent", "m"))
    return joined.select("doc_id", *[F.coalesce(F.col("m")[c], F.lit(0)).cast("long").alias(c) for c in MEASURES],
                         F.coalesce(F.col("m")["groups_sha256"], F.lit("")).alias("groups_sha256"))


def document_alignment(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    with open(tokenizer_file(BYTE_VOCABULARY, vocabularies), encoding="utf-8") as vocabulary, open(tokenizer_file(PIECE_VOCABULARY, vocabularies), "rb") as model:
        return measure_alignment(read(spark, folder, "documents"), vocabulary.read(), model.read())
