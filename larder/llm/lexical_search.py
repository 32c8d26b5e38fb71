"""Exact ranked search by reading impact-sorted lists without random access (NRA).

Every document gets a score for every item: the weights of the item's terms
times their impact in the document.  Documents are searched in blocks.  A block
has one list per term, highest impact first.  The lists of an item's terms are
read downwards together.  What was read gives a document's least score; the
last impact read in each list it has not turned up in bounds the rest.  Reading
goes on until no document that may be among the best has an open interval, so
members, ties and scores are exact.  The best of all blocks are ranked at the end.

Items are searched for in groups of bounded length, so that what travels with
the code stays small however many there are; each group reads the documents once.

Null texts have no terms and are never found; an item without terms finds
nothing.  Repeated items count once; different texts under one item_id share a
ranking.  Repeated documents are ranked one by one,
and those without a doc_id come last among equal scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.common import read, slices, stored, texts

BEST = 20
GROUP_CHARACTERS = 8_000_000  # of the items searched for at once
BLOCK_POSTINGS = 4_000_000  # list entries of the documents searched at once
FIRST_READ, DEEPER = 64, 4

# Bytes of terms in lower case; all others become spaces.
_TERMS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, lower-cased for A-Z."""
    return text.encode("utf-8", "replace").translate(_TERMS).split()


class Items:
    """Items as lists of term numbers."""

    def __init__(self, table: pa.Table):
        counted = [Counter(terms(t or "")) for t in table["text"].to_pylist()]
        self.ids = table["item_id"].combine_chunks()
        self.numbers = {t: i for i, t in enumerate(dict.fromkeys(t for c in counted for t in c))}
        self.terms = [np.array([self.numbers[t] for t in c], np.int64) for c in counted]
        self.times = [np.array(list(c.values()), np.int64) for c in counted]


def _count_terms(numbers: dict[bytes, int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lengths, found = [], []
            for text in texts(batch):
                words = terms(text)
                counts = Counter(map(numbers.get, words))
                counts.pop(None, None)
                lengths.append(len(words))
                found.append(counts)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array([t for c in found for t in c], pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array([n for c in found for n in c.values()], pa.int64()))],
                names=["doc_id", "n", "terms", "times"])
    return count


def read_until_exact(documents: np.ndarray, impacts: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray,
                     n_documents: int, best: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the ``best`` with ``least`` or more, and their exact scores.

    List ``i`` holds the entries ``starts[i]`` to ``ends[i]`` of ``documents``
    and ``impacts``, highest impact first.  Documents that tie with the last
    of the best are all returned.
    """
    low = np.zeros(n_documents, np.int64)
    at, depth = starts, FIRST_READ
    while True:
        to = np.minimum(starts + depth, ends)
        new = _runs(at, to)
        np.add.at(low, documents[new], np.repeat(weights, to - at) * impacts[new])
        # What an unread entry of each list can add at most.
        rest = np.where(to < ends, weights * impacts[to - 1], 0)
        high = low + rest.sum()
        if rest.any():
            unfinished = np.flatnonzero(rest)
            met = _runs(starts[unfinished], to[unfinished])
            np.subtract.at(high, documents[met], np.repeat(rest[unfinished], (to - starts)[unfinished]))
        bar = max(least, int(np.partition(low, -best)[-best]) if n_documents >= best else least)
        possible = np.flatnonzero(high >= bar)
        if (high[possible] == low[possible]).all():
            return possible, low[possible]
        at, depth = to, depth * DEEPER


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each start up to its end, one run after the other."""
    n = ends - starts
    return np.repeat(starts - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())


def _blocks(batches: Iterator[pa.RecordBatch], postings: int) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in slices(batches, 4096):
        held.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= postings:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _search(items: Items, weights: np.ndarray, n_documents: int, n_terms: int, best: int, postings: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = [np.zeros(0, np.int64) for _ in items.terms]  # the best of this task so far
        for block in _blocks(batches, postings):
            lists, times = block["terms"].chunk(0), block["times"].chunk(0).flatten().to_numpy()
            documents = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
            of = lists.flatten().to_numpy()
            # Python integers: the product can exceed 64 bits.
            length = np.array([75 + 25 * n * n_documents // n_terms for n in block["n"].to_pylist()], np.int64)
            impacts = 1_000_000_000 * times // (1000 * times + 12 * length[documents])
            order = np.lexsort((-impacts, of))
            documents, impacts, of = documents[order], impacts[order], of[order]
            for i, wanted in enumerate(items.terms):
                starts, ends = np.searchsorted(of, wanted), np.searchsorted(of, wanted, "right")
                some = ends > starts
                if not some.any():
                    continue
                least = int(scores[i][0]) if len(scores[i]) == best else 1
                found, score = read_until_exact(documents, impacts, starts[some], ends[some], (weights[wanted] * items.times[i])[some], len(lists), best, least)
                hits = pa.table({"doc_id": block["doc_id"].take(pa.array(found)), "score": score})
                hits = hits.take(pc.sort_indices(hits, [("score", "descending"), ("doc_id", "ascending")])[:best]).combine_chunks()
                scores[i] = np.sort(np.concatenate((scores[i], hits["score"].to_numpy())))[-best:]
                for batch in hits.to_batches():
                    yield pa.RecordBatch.from_arrays([pa.repeat(items.ids[i], batch.num_rows), *batch.columns], names=["item_id", "doc_id", "score"])
    return search


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, group_characters: int = GROUP_CHARACTERS,
                   block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of each item, equal scores by doc_id."""
    items = stored(items.select("item_id", "text").distinct(), "search_items")
    groups = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / group_characters)
    kinds = {c: df.schema[c].dataType.simpleString() for c, df in (("doc_id", docs), ("item_id", items))}
    columns = f"item_id {kinds['item_id']}, doc_id {kinds['doc_id']}, score long"
    found = docs.sparkSession.createDataFrame([], columns)
    for group in range(groups):
        wanted = Items(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow())
        index = stored(docs.select("doc_id", "text").mapInArrow(_count_terms(wanted.numbers), f"doc_id {kinds['doc_id']}, n long, terms array<int>, times array<long>"), "search_index")
        n_documents, n_terms = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(wanted.numbers), np.int64)
        counted = index.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holding[counted["term"].to_numpy()] = counted["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        found = found.unionByName(index.where(F.size("terms") > 0).mapInArrow(_search(wanted, weights, n_documents, n_terms, best, block_postings), columns))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
