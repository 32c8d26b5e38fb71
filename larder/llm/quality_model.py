"""Quality classifier: naive Bayes features with a linear support vector machine.

A text is the set of its byte n-grams, hashed into a fixed number of buckets.
Each present n-gram counts with the log ratio of its frequency in good and in
poor texts, taken from all rows given for training, and the vector is scaled to
unit length.  The hinge-loss weights are fitted by dual coordinate descent on at
most ``SAMPLE`` different texts drawn by hash; a fifth of them is left out to
turn margins into probabilities.

Null and empty texts have no n-gram; their score is that of the bias alone.
With labels of one class only, or none, every score is the smoothed share of
good labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import held_out, read, slices, stored

BUCKETS = 1 << 16
LENGTHS = (3, 5)
REPEATS = 4
SAMPLE = 6000
# Labelled documents to learn from; their ids and labels go to every task.
LABELLED = 100_000
COST, EPOCHS = 10.0, 20
THRESHOLD = 0.3


def ngrams(text: bytes) -> np.ndarray:
    """Buckets of the byte n-grams that occur in ``text``, white space at both ends included.

    N-grams of one word repeated, of any word, have buckets of their own.
    """
    present = np.zeros(BUCKETS, bool)
    letters = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    for n in LENGTHS if text else ():
        runs = len(letters) - n + 1
        if runs > 0:
            h = np.full(runs, n, np.uint32)
            for i in range(n):
                h = h * np.uint32(0x01000193) ^ letters[i:i + runs]
            present[(h * np.uint32(0x9E3779B1)) >> np.uint32(16)] = True
    words = text.split()
    same = bytes(map(eq, words[1:], words))
    for n in range(1, REPEATS + 1):
        present[n] |= b"\1" * n in same
    return np.flatnonzero(present)


@dataclass
class QualityModel:
    """``ratios`` scale the n-grams, ``weights`` and ``bias`` give the margin, ``slope`` and ``shift`` its log odds."""
    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    shift: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        x = self.ratios[found]
        return float(x @ self.weights[found] / max(np.sqrt(x @ x), 1e-12)) + self.bias

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.shift, -500, 500))))


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int = LABELLED) -> DataFrame:
    """``text, quality`` of the labelled documents, or of about ``limit`` drawn by the hash of their id if there are more.

    The drawn labels are few enough to broadcast, so texts are never shuffled
    to find the labelled ones.  Repeated labels count once; null ids match nothing.
    """
    known = stored(labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct(), "labels")
    share = min(1.0, limit / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.join(F.broadcast(drawn), "doc_id").select("text", "quality")


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's share among good and among poor texts, over all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("quality").to_pylist()):
                total[label, ngrams(text or b"")] += 1
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(at), "poor": pa.array(total[0, at]), "good": pa.array(total[1, at])})

    sums = (labelled.select(F.col("text").cast("binary"), F.col("quality").cast("int"))
            .mapInArrow(count, "bucket long, poor long, good long").groupBy("bucket").agg(F.sum("poor").alias("poor"), F.sum("good").alias("good")).toArrow())
    counts = np.ones((2, BUCKETS))
    counts[:, sums["bucket"].to_numpy()] += np.stack([sums["poor"].to_numpy(), sums["good"].to_numpy()])
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def descend(rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, cost: float = COST, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Hinge-loss weights and bias by dual coordinate descent; labels are 1 and -1."""
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    squares = np.array([v @ v for v in values]) + 1  # the bias is a feature of value 1
    limit = np.where(labels > 0, cost * len(labels) / (2 * max(1, (labels > 0).sum())), cost * len(labels) / (2 * max(1, (labels < 0).sum())))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slope = labels[i] * (values[i] @ weights[rows[i]] + bias) - 1
            new = min(max(alpha[i] - slope / squares[i], 0.0), limit[i])
            step, alpha[i] = (new - alpha[i]) * labels[i], new
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return weights, bias


def _odds(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log odds of ``good`` by margin, with smoothed targets."""
    n = good.sum(), (~good).sum()
    target = np.where(good, (n[0] + 1) / (n[0] + 2), 1 / (n[1] + 2))
    x, at = np.stack([margins, np.ones_like(margins)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        at += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * at)
    return float(at[0]), float(at[1])


def train_quality(labelled: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """A model from the columns ``text`` and ``quality`` (0 or 1; other rows are left out)."""
    labelled = labelled.where(F.col("quality").isin(0, 1)).select("text", "quality")
    n = {r["quality"]: r["n"] for r in labelled.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        good, total = n.get(1, 0), sum(n.values())
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS), shift=float(np.log((good + 1) / (total - good + 1))))
    ratios = log_count_ratios(labelled)
    share = min(1.0, 2 * sample / sum(n.values()))
    h = F.xxhash64(F.coalesce("text", F.lit("")))
    drawn = (labelled.withColumn("h", h).where(F.pmod("h", F.lit(1 << 30)) < int(share * (1 << 30)))
             .groupBy("h").agg(F.first(F.col("text").cast("binary")).alias("text"), F.max("quality").alias("quality")))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_pydict({"h": batch.column("h"), "quality": batch.column("quality"), "found": pa.array(
                [ngrams(t or b"").astype("<u2").tobytes() for t in batch.column("text").to_pylist()], pa.binary())})

    rows = drawn.mapInArrow(features, "h long, quality int, found binary").orderBy("h").limit(sample).collect()
    found = [np.frombuffer(r["found"], "<u2").astype(np.int64) for r in rows]
    values = [ratios[f] / max(np.sqrt(ratios[f] @ ratios[f]), 1e-12) for f in found]
    good = np.array([r["quality"] == 1 for r in rows])
    aside = np.arange(len(rows)) % 5 == 4
    fit = np.flatnonzero(~aside)
    weights, bias = descend([found[i] for i in fit], [values[i] for i in fit], np.where(good[fit], 1.0, -1.0))
    model = QualityModel(ratios, weights, bias)
    check = np.flatnonzero(aside) if len({*good[aside]}) == 2 else np.arange(len(rows))
    model.slope, model.shift = _odds(np.array([model.margin(found[i]) for i in check]), good[check])
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(
                [model.score(ngrams(t or b"")) for t in batch.column("text").to_pylist()], pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(score, f"doc_id {kind}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four of five rows."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id"), 5, 0)).select("doc_id", "quality")
    scores = score_quality(docs, train_quality(labelled_texts(docs, labels)))
    return scores.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")
