"""Similarity join of texts on the Jaccard similarity of their word shingles.

Texts are linked when the sets of their five-word shingles overlap by 0.8 or
more.  Candidates come from a MinHash LSH forest: every text has one signature
per tree, a sequence of MinHash values, and texts that share a prefix of it in
any tree are compared exactly.  Long prefixes come first.  A text whose links
then reach the target recall, also counting one that it may have missed at the
threshold, looks no further; the others are matched again by a shorter prefix,
down to one that meets the recall by itself.  So crowded groups of similar
texts meet under long prefixes only, and texts with few links under all.

Exact copies are folded into one node first.  Each text then travels once for
every group of candidates with different members, not once per pair; links are
counted where the texts meet, and never become rows.  Crowded groups are cut
into blocks of bounded text size, and every two blocks meet in a task of
their own.

Texts with fewer than five words have one shingle, all their words.  Null and
blank texts have none and no link; each is a class of its own.  Repeated rows
are copies like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import read, slices, stored

SHINGLE = 5
THRESHOLD = 0.8
TREES = 16
DEEPEST, SHORTENING = 8, 3  # values in the first prefix, and how many fewer the next one has
RECALL = 0.998
# Shingles of one block; a task holds two blocks.
BLOCK_SHINGLES = 500_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def meeting_chance(similarity, length: int, trees: int = TREES):
    """How likely two texts share a prefix of ``length`` values in one of the trees."""
    return 1 - (1 - similarity ** length) ** trees


def prefix_lengths(threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL) -> list[int]:
    """The prefixes to match by, longest first; the last one meets ``recall`` at ``threshold`` by itself."""
    last = DEEPEST
    while last > 1 and meeting_chance(threshold, last, trees) < recall:
        last -= 1
    return [*range(DEEPEST, last, -SHORTENING), last]


def shingles(text: bytes, n: int = SHINGLE) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``n`` words."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(h) - n + 1)
    out = np.zeros(runs, np.uint64)
    for i in range(min(n, len(h))):
        out = (out ^ h[i:i + runs]) * _MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _seeds(n: int) -> tuple[np.ndarray, np.ndarray]:
    r = np.random.default_rng(20)
    return r.integers(0, 2 ** 64, n, np.uint64), r.integers(0, 2 ** 64, n, np.uint64) | np.uint64(1)


def prefix_keys(found: np.ndarray, lengths: list[int], trees: int = TREES) -> np.ndarray:
    """The hashed prefix of each tree's signature, for all trees by the first length, then the next."""
    flips, factors = _seeds(trees * lengths[0])
    least = np.full(trees * lengths[0], np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 256):
        np.minimum(least, ((found[at:at + 256, None] ^ flips) * factors).min(axis=0), out=least)
    key, keys = np.arange(1, trees + 1, dtype=np.uint64) * _MIX, {}
    for length, column in enumerate(least.reshape(trees, -1).T, 1):
        key = (key ^ column) * _MIX
        key ^= key >> np.uint64(31)
        keys[length] = key
    return np.concatenate([keys[n] for n in lengths]).view(np.int64)


def _sketch(lengths: list[int], trees: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, keys = [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text)
                sizes.append(len(found))
                keys.append(prefix_keys(found, lengths, trees) if len(found) else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = pa.array(np.concatenate(keys))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("copies"), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), flat)],
                names=["node", "copies", "size", "keys"])
    return sketch


def _count_links(threshold: float, trees: int, level: int, length: int):
    """Links within a block, or between two, as counts per text and one edge per text.

    ``expected`` is how many such links there should be for each one that prefixes of this length find.
    """
    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes = table["node"].to_pylist()
        sets = [shingles(t) for t in table["text"].to_pylist()]
        keys = np.array(table["keys"].to_pylist(), np.int64).reshape(len(sets), -1)
        copies, side, searching = (table[c].to_numpy() for c in ("copies", "side", "searching"))
        before = level * trees + table["tree"][0].as_py()
        within = table["first"][0].as_py() == table["second"][0].as_py()
        sizes = np.array([len(s) for s in sets])
        # Posting lists over the shingles of this task, so that a text meets only texts it overlaps with.
        flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        root = np.arange(len(sets))
        links, expected = np.zeros(len(sets), np.int64), np.zeros(len(sets))
        for i, own in enumerate(sets):
            if not within and side[i]:
                continue
            lo, hi = np.searchsorted(flat, own, "left"), np.searchsorted(flat, own, "right")
            n = hi - lo
            hits = owner[np.repeat(lo - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())]
            common = np.bincount(hits, minlength=len(sets))
            union = sizes + sizes[i] - common
            near = (common >= threshold * union - 1e-9) & (searching | searching[i])
            near &= (np.arange(len(sets)) > i) if within else side == 1
            near = np.flatnonzero(near)
            if before:  # a longer prefix or an earlier tree that has both texts together has counted them
                near = near[~(keys[near, :before] == keys[i, :before]).any(axis=1)]
            if not len(near):
                continue
            chance = meeting_chance(common[near] / union[near], length, trees)
            links[i] += copies[near].sum()
            links[near] += copies[i]
            expected[i] += (copies[near] / chance).sum()
            expected[near] += copies[i] / chance
            met = np.zeros(len(sets), bool)
            met[root[near]] = met[root[i]] = True
            root[met[root]] = np.flatnonzero(met)[0]
        return pa.table({"node": pa.array(nodes, pa.binary()), "links": pa.array(links), "expected": pa.array(expected),
                         "other": pa.array([nodes[i] for i in root], pa.binary())})
    return count


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for the nodes of ``edges`` (``node, other``): the least node each can reach.

    Large-star and small-star steps in turn: every node hands its neighbours
    the least one it knows, so chains shrink by a constant factor each time.
    """
    def least(e: DataFrame) -> DataFrame:
        return e.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))

    edges, before = edges.where("node != other").distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = (both.join(least(both), "node").where("other > node").select(F.col("other").alias("node"), F.col("m").alias("other"))
                 .where("node != other").distinct())
        down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        low = least(down)
        edges = (down.join(low, "node").select(F.col("other").alias("node"), F.col("m").alias("other"))
                 .unionByName(low.select("node", F.col("m").alias("other"))).where("node != other").distinct())
        edges = stored(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.withColumnRenamed("other", "root")
        before = state


def text_node(text="text"):
    """128-bit identity of a text."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def _matches(worded: DataFrame, sketches: DataFrame, searching: DataFrame, level: int, trees: int, block_shingles: int) -> DataFrame:
    """Texts that share this level's prefix with another, once for each two blocks that meet."""
    keys = lambda n: F.slice("keys", n * trees + 1, trees)
    pairs = F.zip_with(keys(max(level - 1, 0)), keys(level), lambda longer, key: F.struct(longer.alias("longer"), key.alias("key")))
    leaves = searching.select("node", "size", "searching", F.posexplode(pairs).alias("tree", "at")).select("node", "size", "searching", "tree", "at.*")
    groups = leaves.groupBy("tree", "key").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("members"),
        F.max("searching").alias("wanted"), F.min("longer").alias("low"), F.max("longer").alias("high")).where("n > 1 and wanted")
    if level:  # texts that all share the longer prefix have met
        groups = groups.where("low != high")
    # Groups with the same members in several trees are compared once, in the first.
    groups = (groups.groupBy("n", "total", "members").agg(F.min(F.struct("tree", "key")).alias("leaf"))
              .select("leaf.*", F.ceil(F.col("total") / block_shingles).cast("int").alias("blocks")))
    members = stored(leaves.join(groups, ["tree", "key"]).select("tree", "key", "blocks", "node", "searching"), "candidates")

    wanted = members.select("node").distinct()
    # Broadcast while candidates are few, this join would cost much more once they aren't; it always shuffles.
    bodies = worded.join(wanted.hint("shuffle_hash"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    own = F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")).cast("int")
    placed = (members.withColumn("own", own).withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("tree", "key", "node", "searching", F.least("own", "partner").alias("first"), F.greatest("own", "partner").alias("second"),
                      (F.col("own") > F.col("partner")).cast("int").alias("side")))
    return placed.join(bodies.join(sketches.select("node", "copies", "keys"), "node"), "node")


def link_texts(docs: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, recall: float = RECALL,
               block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Every different text with at least one word: ``node, copies, links, root``.

    ``links`` counts the rows with another text at ``threshold`` or above, and
    ``root`` is the node that stands for all texts connected by links.
    """
    lengths = prefix_lengths(threshold, trees, recall)
    worded = docs.where(F.col("text").rlike("[^\\x20\\x09-\\x0D]")).select(text_node().alias("node"), F.col("text").cast("binary").alias("text"))
    # One task may keep several copies of a text, which costs some hashing; the counts are added up below.
    sketches = stored(worded.withColumn("copies", F.lit(1).cast("long"))
                      .mapInArrow(_sketch(lengths, trees), "node binary, copies long, size long, keys array<long>")
                      .groupBy("node").agg(F.sum("copies").alias("copies"), F.first("size").alias("size"), F.first("keys").alias("keys")), "sketches")
    found = None
    for level, length in enumerate(lengths):
        if found is None:
            searching = sketches.withColumn("searching", F.lit(True))
        else:
            missed = 1 - meeting_chance(threshold, lengths[level - 1], trees)
            content = (found.groupBy("node").agg(F.sum("links").alias("links"), F.sum("expected").alias("expected"))
                       .where(F.col("links") >= recall * (F.col("expected") + missed)).select("node", F.lit(False).alias("searching")))
            searching = sketches.join(content, "node", "left").withColumn("searching", F.coalesce("searching", F.lit(True)))
        more = stored(_matches(worded, sketches, searching, level, trees, block_shingles)
                      .groupBy("tree", "key", "first", "second")
                      .applyInArrow(_count_links(threshold, trees, level, length), "node binary, links long, expected double, other binary"), "links")
        found = more if found is None else found.unionByName(more)

    roots = connected(found.select("node", "other"))
    return (sketches.select("node", "copies")
            .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
            .join(roots, "node", "left")
            .select("node", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root")))


def near_duplicate_classes(docs: DataFrame, **settings) -> DataFrame:
    """``doc_id, class_id, n_links, class_size`` for each row of ``docs``.

    ``class_id`` is the least doc_id among the texts that links connect, and
    ``n_links`` the number of other rows with the same or a similar text.
    """
    texts = stored(link_texts(docs, **settings), "texts")
    rows = docs.select("doc_id", F.when(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), text_node()).alias("node"))
    ids = (rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
           .join(texts, "node"))
    classes = ids.groupBy("root").agg(F.min("least").alias("class_id"), F.sum("copies").alias("class_size"))
    labelled = ids.join(classes, "root").select("node", "class_id", "class_size", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return (rows.join(labelled, "node", "left")
            .select("doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_size", F.lit(1)).alias("class_size")))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(read(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row of each class: that with the least doc_id.

    Blank texts form no class, so all their rows stay.
    """
    texts = link_texts(docs, **settings).select("node", "root")
    worded = F.coalesce(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(False))
    marked = docs.where(worded).withColumn("__node", text_node())
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    keep = stored(marked.select("doc_id", F.col("__node").alias("node")).join(texts, "node")
                  .groupBy("root").agg(F.min(first).alias("row")).select(F.col("row.doc_id").alias("__id"), F.col("row.node").alias("__keep")), "kept")
    return (marked.join(keep, (F.col("__node") == F.col("__keep")) & F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
            .dropDuplicates(["__node", "doc_id"]).drop("__node")
            .unionByName(docs.where(~worded)))
