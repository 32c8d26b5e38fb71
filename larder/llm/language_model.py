"""Scoring of texts with a hashed maximum-entropy language model.

The probability of a word is a product of decisions on the way down a binary
tree that has every word as a leaf, so it needs no sum over the vocabulary.
Each decision is a logistic model: the log odds of the word counts on both
sides, plus one weight for the word before, one for the word before that (a
skip), and one for both.  The weight is found by hashing the words and the
decision, so every word has its own say, in histories and as the next word.

Every training text counts.  One pass counts words, one stores the texts as
leaf numbers; then each task learns weights from its own texts by gradient
updates, and Spark averages the weights of all tasks.  Most pairs of preceding
words and next word occur once, so counting them first would hardly shorten
the updates.  The weight table has a weight for each training token, up to
``MOST_WEIGHTS``.

The most frequent ``HEAD`` words are broadcast.  Rarer ones are leaves
by hash, about one word each up to ``MOST_GROUPS`` leaves; words that share one
are told apart by their counts, which are joined to the texts.

A null text is empty: its only token is the end.  Without training rows every
word is unseen and the model is uniform over leaves.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import held_out, read, slices, stored

END = b""
HEAD = 200_000  # words whose counts are sent to the tasks; bounded, about 5 MB
LEAST_GROUPS, MOST_GROUPS = 1 << 10, 1 << 20
TASK_TOKENS = 12_000_000  # tokens that one task learns from before it sends its weights
PORTION = 4_000_000  # tokens that a task holds in memory, to learn from them in ``ROUNDS`` updates
LEAST_WEIGHTS, MOST_WEIGHTS = 1 << 16, 1 << 23
BLOCK = 1 << 14  # weights that are averaged together
ROUNDS, STEP, CAUTION = 8, 0.2, 1.0
NEAR = 3  # decisions in a row whose weights share 8 places
CHUNK = 20_000  # tokens or decisions looked at together, so that their arrays stay in the processor's cache
COUNTER_WORDS = 500_000


def power_of_two(n: float, least: int, most: int) -> int:
    """The next power of two from ``n``, within bounds that are powers themselves."""
    return min(most, max(least, 1 << math.ceil(math.log2(max(n, 1)))))


class Tree:
    """Decisions between the leaves, halving their ``mass`` each time.

    A decision is named after the first leaf of its right side; 0 is none.
    """

    def __init__(self, mass: np.ndarray):
        total = np.concatenate([[0], np.cumsum(mass, dtype=float)])
        self.odds = np.zeros(len(mass), np.float32)
        self.next = np.zeros(2 * len(mass), np.int32)
        self.depth = np.zeros(len(mass), np.uint8)  # decisions on the way to each leaf
        parts = [(1, np.array([0]), np.array([len(mass)]), np.array([0]))]
        while parts:
            depth, low, high, above = parts.pop()
            half = (total[low] + total[high]) / 2
            at = np.searchsorted(total, half)
            at = np.clip(at - (half - total[at - 1] < total[at] - half), low + 1, high - 1)
            self.odds[at] = np.log((total[high] - total[at]) / (total[at] - total[low]))
            self.next[above] = at
            low, high, above = np.concatenate([low, at]), np.concatenate([at, high]), np.concatenate([2 * at, 2 * at + 1])
            self.depth[low[high - low == 1]] = depth
            inner = np.flatnonzero(high - low > 1)
            parts += [(depth + 1, low[i], high[i], above[i]) for i in (inner[k:k + CHUNK] for k in range(0, len(inner), CHUNK))]
        self.first = int(self.next[0])

    def deepest_first(self, leaves: np.ndarray) -> np.ndarray:
        """An order of the tokens in which those still on their way down come first at every level."""
        return np.argsort(~self.depth.take(leaves), kind="stable")

    def decisions(self, leaves: np.ndarray, histories: np.ndarray, weights: np.ndarray) -> Iterator[tuple]:
        """Level by level, for tokens with the deepest first: which ones decide, whether each goes right, the log odds of that, and its weights (lines, and the place in them).

        The weights of ``NEAR`` decisions in a row lie side by side and are fetched at once, as most time goes into reaching for memory.
        """
        lines = weights.reshape(-1, 1 << NEAR)
        shift = np.uint32(33 - len(lines).bit_length())
        for start in range(0, len(leaves), CHUNK):
            leaf, history = leaves[start:start + CHUNK], histories[:, start:start + CHUNK]
            node = np.full(len(leaf), self.first, np.int32)
            for level, n in enumerate(len(leaf) - np.cumsum(np.bincount(self.depth.take(leaf)))[:-1]):
                node = node[:n]
                if level % NEAR == 0:
                    line = (((history[:, :n] ^ node.view(np.uint32) * np.uint32(0x9E3779B1)) * np.uint32(0x2C1B3C6D)) >> shift).astype(np.intp)
                    near = lines.take(line[0], axis=0)
                    near += lines.take(line[1], axis=0)
                    near += lines.take(line[2], axis=0)
                    line <<= NEAR
                    # Each first decision mixes the places in its own way, so that lines shared by chance are filled evenly.
                    own, mix, way = np.arange(n) << NEAR, node.astype(np.intp) & (1 << NEAR) - 1, np.ones(n, np.intp)
                right, way = leaf[:n] >= node, way[:n]
                place = way ^ mix[:n]
                yield slice(start, start + n), right, near.take(own[:n] + place) + self.odds.take(node), (line[:, :n], place)
                node, way = self.next.take(2 * node + right), 2 * way + right

    def chances(self, leaves: np.ndarray, histories: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The probability of each token's leaf."""
        order, found, out = self.deepest_first(leaves), np.ones(len(leaves)), np.empty(len(leaves))
        for tokens, right, odds, _ in self.decisions(leaves.take(order), histories.take(order, axis=1), weights):
            found[tokens] *= chance(odds * (2 * right.astype(np.float32) - 1))
        out[order] = found
        return out


def chance(odds: np.ndarray) -> np.ndarray:
    """The probability with these log odds."""
    return 1 / (1 + np.exp(np.clip(-odds, -40, 40)))


@dataclass
class Words:
    """The most frequent words with their counts; the end of a text comes first.

    The others are grouped by hash; ``rooms`` has each group's tokens, one more
    for each word, and one for all unseen words.
    """
    words: pa.Array
    counts: np.ndarray
    rooms: np.ndarray

    def coded(self) -> dict:
        """The leaf of each word."""
        class Codes(dict):
            def __missing__(self, word: bytes, head=len(self.words), groups=len(self.rooms)) -> int:
                return head + zlib.crc32(word) % groups
        return Codes(zip(self.words.to_pylist(), range(len(self.words))))

    @cached_property
    def tree(self) -> Tree:
        """Built where it is used, once in each Python worker, so that it is never sent."""
        return Tree(np.concatenate([self.counts + 1, self.rooms]))


@dataclass
class Vocabulary:
    """Corpus totals, and the broadcast words, of which Spark's driver keeps no copy in Python."""
    tokens: int
    distinct: int
    words: Broadcast[Words]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, lower-cased for A-Z; the end of a text is the empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.binary()), "n": pa.array(found.values(), pa.int64())})
            found.clear()
            return batch

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                found.update((text or b"").lower().split())
            found[END] += batch.num_rows
            if len(found) > COUNTER_WORDS:
                yield out()
        yield out()

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, head: int = HEAD) -> Vocabulary:
    """The vocabulary of the stored table ``counts``, with ``head`` words at most."""
    by_count = sorted(((r["n"], r["words"]) for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True)
    least, room = math.inf, head
    for n, words in by_count:
        room -= words
        if room < 0:
            break
        least = n
    top = counts.where((F.col("n") >= (least if least < math.inf else 1 << 62)) & (F.col("word") != F.lit(END))).toArrow()
    # By their last letters, so that words of a kind share decisions.
    backwards = [w[::-1] for w in top["word"].to_pylist()]
    order = np.array(sorted(range(len(backwards)), key=backwards.__getitem__), np.int64)
    ends = counts.where(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    distinct = sum(w for _, w in by_count)
    rooms = np.ones(power_of_two(distinct - len(order), LEAST_GROUPS, MOST_GROUPS))
    rare = (counts.where((F.col("n") < (least if least < math.inf else 1 << 62)) & (F.col("word") != F.lit(END)))
            .groupBy((F.crc32("word") % len(rooms)).alias("group")).agg((F.sum("n") + F.count("*")).alias("room")).toArrow())
    rooms[rare["group"].to_numpy()] += rare["room"].to_numpy()
    words = Words(pa.concat_arrays([pa.array([END], pa.binary()), top["word"].take(order).combine_chunks()]),
                  np.concatenate([[ends], top["n"].to_numpy()[order]]).astype(np.int64), rooms)
    return Vocabulary(sum(n * w for n, w in by_count), distinct, counts.sparkSession.sparkContext.broadcast(words))


def _sequence(batch: pa.RecordBatch, codes: dict) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    """Codes of all tokens of a batch, each text followed by its end, the place after each text, and the words."""
    words = [(t or b"").lower().split() for t in batch.column("text").to_pylist()]
    ends = np.cumsum([len(w) + 1 for w in words])
    out = np.zeros(ends[-1] if len(ends) else 0, np.int64)
    out[np.delete(np.arange(len(out)), ends - 1)] = np.fromiter(map(codes.__getitem__, chain.from_iterable(words)), np.int64, len(out) - len(words))
    return out, ends, words


def _histories(leaves: np.ndarray) -> np.ndarray:
    """Hashes of the word before each token, the one before that, and both; nothing reaches over the end of a text."""
    last, skip = np.zeros((2, len(leaves)), np.uint32)
    last[1:], skip[2:] = leaves[:-1], leaves[:-2]
    skip[last == 0] = 0
    last = (last + np.uint32(1)) * np.uint32(0x85EBCA6B)
    last ^= last >> np.uint32(15)
    skip = (skip + np.uint32(1)) * np.uint32(0xC2B2AE35)
    skip ^= skip >> np.uint32(13)
    both = (last * np.uint32(5) + skip) * np.uint32(0x27D4EB2F)
    return np.stack([last, skip * np.uint32(0x165667B1), both ^ both >> np.uint32(16)])


@dataclass
class Histories:
    """Stored texts as leaf numbers (``leaves``), and the vocabulary that numbers them."""
    rows: DataFrame
    vocabulary: Vocabulary
    rounds: int


def count_histories(docs: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Histories:
    """What follows what in all texts, word by word, to be learned from in ``rounds`` updates for each portion."""
    words = vocabulary.words

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = words.value.coded()
        for batch in slices(batches):
            found, ends, _ = _sequence(batch, codes)
            leaves = [x.tobytes() for x in np.split(found.astype(np.int32), ends[:-1])] if len(ends) else []
            yield pa.RecordBatch.from_pydict({"leaves": pa.array(leaves, pa.binary())})

    return Histories(stored(docs.select(F.col("text").cast("binary")).mapInArrow(code, "leaves binary"), "histories"), vocabulary, rounds)


def _shares(batches: Iterator[pa.RecordBatch], rounds: int) -> Iterator[np.ndarray]:
    """The leaves of all texts, ``PORTION`` at a time, each portion dealt to ``rounds`` updates."""
    def dealt() -> Iterator[np.ndarray]:
        return (np.frombuffer(b"".join(texts[n::rounds]), np.int32) for n in range(min(rounds, len(texts))))

    texts, size = [], 0
    for batch in slices(batches):
        texts += batch.column("leaves").to_pylist()
        size += sum(map(len, texts[-batch.num_rows:])) // 4
        if size >= PORTION:
            yield from dealt()
            texts, size = [], 0
    yield from dealt()


class Learner:
    """Weights of the decisions, learned by gradient updates with a step of its own for each weight."""

    def __init__(self, tree: Tree, size: int):
        self.tree, self.weights, self.slope, self.speed = tree, np.zeros(size, np.float32), np.zeros(size, np.float32), np.full(size, CAUTION, np.float32)

    def update(self, leaves: np.ndarray) -> None:
        order = self.tree.deepest_first(leaves)
        for _, right, odds, (lines, place) in self.tree.decisions(leaves.take(order), _histories(leaves).take(order, axis=1), self.weights):
            missing = right - chance(odds)
            for line in lines:
                np.add.at(self.slope, line + place, missing)
        for start in range(0, len(self.slope), BLOCK):  # pieces that stay in the processor's cache
            slope, speed, weights = (x[start:start + BLOCK] for x in (self.slope, self.speed, self.weights))
            speed += slope * slope
            weights += np.float32(STEP) * slope / np.sqrt(speed)
            slope[:] = 0


def average(parts: Iterator[bytes]) -> np.ndarray:
    """The mean of each weight over the tasks that have learned it."""
    total, tasks = 0, 0
    for part in parts:
        weights = np.frombuffer(part, np.float32)
        total, tasks = total + weights, tasks + (weights != 0)
    return (total / np.maximum(tasks, 1)).astype(np.float32)


def train_classes(histories: Histories) -> np.ndarray:
    """Weights of the decisions, learned by each task from its own texts and then averaged.

    A task learns from about ``TASK_TOKENS`` tokens and sends its weights once,
    so what is shuffled stays in proportion to the texts and well below their
    size.  Spark averages the weights in blocks, so its driver gets one table,
    however many tasks there are.
    """
    tokens, words, rounds = histories.vocabulary.tokens, histories.vocabulary.words, histories.rounds
    size = power_of_two(tokens, LEAST_WEIGHTS, MOST_WEIGHTS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(words.value.tree, size)
        for leaves in _shares(batches, rounds):
            learner.update(leaves)
        for block, part in enumerate(learner.weights.reshape(-1, BLOCK)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "weights": pa.array([part.tobytes()], pa.binary())})

    def mean(table: pa.Table) -> pa.Table:
        return pa.table({"block": table["block"][:1], "weights": pa.array([average(x.as_py() for x in table["weights"]).tobytes()], pa.binary())})

    weights = np.zeros(size, np.float32)
    if tokens:
        learned = histories.rows.coalesce(math.ceil(tokens / TASK_TOKENS)).mapInArrow(learn, "block int, weights binary")
        means = learned.groupBy("block").applyInArrow(mean, "block int, weights binary").toArrow()
        for block, part in zip(means["block"], means["weights"]):
            weights[block.as_py() * BLOCK:][:BLOCK] = np.frombuffer(part.as_py(), np.float32)
    return weights


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs``.

    ``base_score`` is the log10 probability under add-one word frequencies.
    """
    frequent, sent = vocabulary.words, docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = frequent.value
        codes, head = own.coded(), len(own.words)
        counted = np.concatenate([np.log10(own.counts + 1), np.zeros(len(own.rooms))])
        within = np.concatenate([np.zeros(head), -np.log10(own.rooms)])
        number = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            found, ends, words = _sequence(batch, codes)
            chances = own.tree.chances(found, _histories(found), sent.value)
            starts = np.concatenate([[0], ends[:-1]])
            add = lambda x: np.add.reduceat(x, starts)
            rare = found >= head
            ids = number + np.arange(batch.num_rows)
            number += batch.num_rows
            # Rare words go out one by one, to meet their counts; each text's own sums under a word that no text has.
            row, word, times = [], [], []
            owner = np.searchsorted(ends, np.flatnonzero(rare), "right")
            place = np.flatnonzero(rare) - starts[owner]
            for (r, w), n in Counter(zip(owner.tolist(), (words[o][p] for o, p in zip(owner.tolist(), place.tolist())))).items():
                row.append(r), word.append(w), times.append(n)
            row, n = np.array(row, np.int64), batch.num_rows
            fill = lambda values, kind: pa.concat_arrays([pa.array(values, kind), pa.nulls(len(row), kind)])
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(np.concatenate([ids, ids[row]])),
                "doc_id": pa.concat_arrays([batch.column("doc_id"), pa.nulls(len(row), batch.column("doc_id").type)]),
                "word": pa.array([b" %d" % i for i in ids.tolist()] + word, pa.binary()),
                "times": pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(times, pa.int64())]),
                "n_tokens": fill(add(np.ones(len(found), np.int64)), pa.int64()),
                "n_known": fill(add((~rare & (counted[found] > 0)).astype(np.int64)), pa.int64()),
                "base": fill(add(counted[found]), pa.float64()),
                "own": fill(add(np.log10(chances) + within[found]), pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        score, f"row long, doc_id {kind}, word binary, times long, n_tokens long, n_known long, base double, own double")
    rare = F.coalesce(F.col("times") * F.log10(F.col("n") + 1.0), F.lit(0.0))
    known = F.when(F.col("n").isNotNull(), F.col("times"))
    sums = (parts.join(counts, "word", "left")
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
                                (F.sum("n_known") + F.coalesce(F.sum(known), F.lit(0))).alias("n_known"),
                                (F.sum("base") + F.sum(rare)).alias("base"), (F.sum("own") + F.sum(rare)).alias("score")))
    size = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return sums.select("doc_id", "n_tokens", "n_known", (F.col("base") - F.col("n_tokens") * size).alias("base_score"), "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six of seven rows."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    training = docs.where(~held_out(F.col("doc_id"), 7, 2))
    counts = stored(count_words(training), "word_counts")
    vocabulary = frequent_words(counts)
    weights = train_classes(count_histories(training, vocabulary))
    return score_texts(docs, counts, vocabulary, weights).select(
        "doc_id", held_out(F.col("doc_id"), 7, 2).alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
