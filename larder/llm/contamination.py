"""Benchmark decontamination as a prefix-filtered set join.

A benchmark item is cut into windows of 13 consecutive words (an item of fewer
is one window).  A document is hit where a whole window occurs in it.  Since a
window occurs only where all its words do, its rarest word is enough to look it
up: document words are joined with these rarest words only, and the place of
the word in the item tells where the item would lie in the document.  Bounds on
position and length drop what can't fit, and the rest is compared word by word.

Everything is Spark SQL.  Words are lower-cased for A-Z; null texts have no
words.  An item without words has no window.  Repeated items count once by
their item_id; windows of an item with a null item_id hit words but name no
item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import broadcast_if_small, read, split_words, stored

WINDOW = 13
# Characters between words: ASCII that is neither letter nor digit.
BREAKS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows of a benchmark-sized table (about 20 bytes each) that may be broadcast.
BROADCAST_ROWS = 500_000


def item_words(text: Column) -> Column:
    """The words of a text, lower-cased for A-Z."""
    return split_words(F.translate(text, UPPER, LOWER), BREAKS)


def lookup_text(text: Column) -> Column:
    """``text`` in full lower case, which is much faster than A-Z alone.

    Equal words stay equal, so lookups miss nothing; the two lower-case forms
    of sigma, which depend on what follows, are made one.
    """
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _lookup_words(df: DataFrame, *columns: str) -> DataFrame:
    """``columns``, the position and the hash of each word of ``text``."""
    return df.select(*columns, F.posexplode(split_words(lookup_text(F.col("text")), BREAKS)).alias("at", "word")).select(*columns, "at", F.xxhash64("word").alias("word"))


def window_anchors(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, words, size, word, place, first, last``: where to look up each window.

    The windows that start at ``first`` to ``last`` have their rarest word in
    ``docs`` at ``place``; ``words`` are those from ``first`` on.
    """
    items = items.select("item_id", "text").distinct().withColumn("item", F.xxhash64(F.col("item_id").isNull(), "item_id", "text"))
    placed = stored(_lookup_words(items, "item"), "item_words")
    known = broadcast_if_small(stored(placed.select("word").distinct(), "item_vocabulary"), BROADCAST_ROWS)
    counts = _lookup_words(docs).join(known, "word").groupBy("word").count()
    ranked = placed.join(counts, "word", "left").select("item", "at", "word", F.coalesce("count", F.lit(0)).alias("count"))
    sizes = ranked.groupBy("item").agg((F.max("at") + 1).alias("n"))
    covering = (ranked.join(sizes, "item")
                .withColumn("size", F.least("n", F.lit(window)))
                # Every window that holds this word; the rarest word of a window wins.
                .withColumn("start", F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - F.col("size") + 1), F.least(F.col("at"), F.col("n") - F.col("size"))))))
    rarest = (covering.groupBy("item", "size", "start")
              .agg(F.min(F.struct("count", "at", "word")).alias("r"), F.bit_xor(F.xxhash64(F.col("at") - F.col("start"), "word")).alias("content"))
              # Equal windows of an item are looked up once.
              .groupBy("item", "size", "content").agg(F.min(F.struct("start", "r")).alias("w")).select("item", "size", "w.*"))
    # A word is the rarest of neighbouring windows; they are looked up together.
    anchors = rarest.groupBy("item", "size", F.col("r.at").alias("place"), F.col("r.word").alias("word")).agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    # Only the words of these windows travel with an anchor, 25 at most.
    return (anchors.join(items.select("item", "item_id", item_words(F.col("text")).alias("words")), "item").drop("item")
            .withColumn("words", F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + F.col("size"))))


def mark_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, column: str = "contamination") -> DataFrame:
    """``docs`` with ``column``: ``n_words, n_hit, item_ids`` (sorted, as strings) of each row.

    A column of that name that ``docs`` already has is replaced.
    """
    anchors = stored(window_anchors(docs, items, window), "anchors")
    lookup = broadcast_if_small(anchors, BROADCAST_ROWS // 10)
    meetings = (_lookup_words(docs, "doc_id").join(lookup, "word")
                .withColumn("shift", F.col("at") - F.col("place")).where("shift + first >= 0 or shift + last >= 0")
                .groupBy("doc_id").agg(F.collect_set(F.struct("shift", "first", "last", "size", "item_id", "words")).alias("__meetings"))
                .withColumnRenamed("doc_id", "__id"))
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = [c for c in docs.columns if c != column]
    joined = (docs.join(meetings, F.col("doc_id").eqNullSafe(F.col("__id")), "left")
              # Case matters only where there is something to compare.
              .withColumn("__words", split_words(F.when(F.col("__meetings").isNotNull(), F.translate(text, UPPER, LOWER)).otherwise(text), BREAKS)))

    def starts(m: Column) -> Column:
        """Places in the document where a window of ``m`` lies."""
        whole = F.filter(F.sequence(F.greatest(m["first"], -m["shift"]), m["last"]),
                         lambda s: F.slice("__words", m["shift"] + s + 1, m["size"]) == F.slice(m["words"], s - m["first"] + 1, m["size"]))
        return F.when(m["last"] + m["shift"] >= 0, F.transform(whole, lambda s: m["shift"] + s)).otherwise(F.array().cast("array<int>"))

    found = joined.withColumn("__found", F.filter(
        F.transform("__meetings", lambda m: F.struct(m["item_id"].alias("item_id"), m["size"].alias("size"), starts(m).alias("starts"))),
        lambda f: F.size(f["starts"]) > 0))
    hits = F.array_distinct(F.flatten(F.transform("__found", lambda f: F.flatten(F.transform(f["starts"], lambda s: F.sequence(s, s + f["size"] - 1))))))
    names = F.array_sort(F.array_distinct(F.array_compact(F.transform("__found", lambda f: f["item_id"].cast("string")))))
    return found.select(*columns, F.struct(
        F.size("__words").cast("long").alias("n_words"),
        F.when(F.col("__found").isNull(), 0).otherwise(F.size(hits)).cast("long").alias("n_hit"),
        F.coalesce(names, F.array().cast("array<string>")).alias("item_ids")).alias(column))


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """A twentieth of the words or more lie in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the contaminated rows.

    The marks are written before they are used: Spark would move a filter on
    them below the matching and repeat that for every word.
    """
    c = F.col("__contamination")
    return stored(mark_contamination(docs, items, window, "__contamination"), "contamination").where(~is_contaminated(c["n_words"], c["n_hit"])).drop("__contamination")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in windows of benchmark items."""
    marked = mark_contamination(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    c = F.col("contamination")
    return marked.select("doc_id", c["n_words"].alias("n_words"), c["n_hit"].alias("n_hit"), F.size(c["item_ids"]).cast("long").alias("n_items"),
                         F.sha2(F.array_join(c["item_ids"], ","), 256).alias("items_sha256"), is_contaminated(c["n_words"], c["n_hit"]).alias("contaminated"))
