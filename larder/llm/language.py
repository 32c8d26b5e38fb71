"""Language identification by compression.

For each language a passage sample becomes the raw-content dictionary of a
zstandard compressor.  A text is encoded with every dictionary; the language
whose dictionary gives the fewest bytes wins.  Long texts are cut into pieces
that are encoded one by one, so that the whole text counts and no piece learns
from the ones before it.

Rows with null or letterless text get ``und``.  A text whose two best
languages are close (``margin`` below ``min_margin``) is marked ``rejected``.
Without any labelled row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import held_out, read, slices, texts

UNDETERMINED = "und"
PIECE = 4096
MIN_MARGIN = 0.01
# Turns relative sizes into a score: a runner-up 5 % larger than the best gets about a twelfth of its weight.
SHARPNESS = 50.0

_LETTER = regex.compile(r"\p{L}")
# ASCII that is no letter says nothing of the language.
_PLAIN = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def compressor(content: bytes):
    """A function that gives the compressed form of a piece after ``content``.

    Words of a language share short syllables, so matches of three bytes count;
    the default settings look for longer ones only.
    """
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=PIECE, dict_size=len(content), min_match=3, strategy=zstandard.STRATEGY_LAZY2, write_content_size=0)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress


def plain(text: str) -> bytes:
    """Lower-case UTF-8 with punctuation and digits as single spaces."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_PLAIN).split())


def language_samples(labelled: DataFrame, passages: int = 400, passage_chars: int = 300) -> dict[str, bytes]:
    """Dictionary content per value of ``lang``, from at most ``passages`` passages each.

    Different texts are drawn by hash, evenly over the table, and one passage
    is cut from each at a place that also depends on the hash.  Equal texts
    count once, so a text with many copies doesn't fill the sample.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    h = F.xxhash64("text")
    sizes = {r["lang"]: max(r["n"], 1) for r in rows.groupBy("lang").agg(F.approx_count_distinct(h).alias("n")).collect()}
    if not sizes:
        return {}
    # Four times the wanted share of the different texts, so that enough different texts remain; the rest is cut below.
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, 4.0 * passages / n))])
    drawn = (rows.withColumn("h", h)
             .where((F.pmod("h", F.lit(1 << 30)) / float(1 << 30)) < share[F.col("lang")])
             .select("lang", "h", F.substr("text", (F.lit(1) + F.pmod(F.shiftright("h", 30), F.greatest(
                 F.length("text") - passage_chars, F.lit(1)))).cast("int"), F.lit(passage_chars)).alias("passage"))
             .dropDuplicates(["lang", "h"]))
    by_language: dict[str, list] = {k: [] for k in sizes}
    for r in drawn.collect():
        by_language[r["lang"]].append((r["h"], r["passage"]))
    out = {k: b" ".join(plain(p) for _, p in sorted(v)[:passages]) for k, v in by_language.items()}
    return {k: v for k, v in sorted(out.items()) if len(v) >= 8}  # zstandard takes no shorter dictionary


class Classifier:
    """Compares texts with the dictionary of each language."""

    def __init__(self, samples: dict[str, bytes]):
        self.names = list(samples)
        self.coders = [compressor(content) for content in samples.values()]

    def __call__(self, text: str) -> tuple[str, float, float]:
        """Language, score from 0 to 1, and by what share the runner-up is larger."""
        if not self.coders or not _LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0
        data = plain(text)
        pieces = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
        size = np.array([sum(len(c(p)) for p in pieces) for c in self.coders], dtype=float)
        best, *rest = np.argsort(size, kind="stable")
        weight = np.exp(-SHARPNESS * (size / size[best] - 1))
        return self.names[best], float(1 / weight.sum()), float(1 - size[best] / size[rest[0]]) if rest else 1.0


def identify_languages(docs: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``doc_id, lang_pred, score, margin, rejected``, one row for each row of ``docs``."""
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(samples)
        for batch in slices(batches):
            names, scores, margins = zip(*map(classifier, texts(batch)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names, pa.string()),
                                              "score": pa.array(scores, pa.float64()), "margin": pa.array(margins, pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text")
            .mapInArrow(classify, f"doc_id {kind}, lang_pred string, score double, margin double")
            .withColumn("rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("margin") < min_margin)))


def keep_identified(docs: DataFrame, samples: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows of ``docs``, with all columns, that have a language and aren't rejected."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(samples)
        for batch in slices(batches):
            found = map(classifier, texts(batch))
            yield batch.filter(pa.array([name != UNDETERMINED and margin >= min_margin for name, _, margin in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of three of four rows."""
    docs = read(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    samples = language_samples(docs.where(~F.col("held_out")))
    found = identify_languages(docs, samples)
    return found.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score", "margin", "rejected")
