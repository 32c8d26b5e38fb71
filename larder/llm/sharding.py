"""Shards chosen by a hierarchical weighted hash tree.

Shards hang in racks, and racks in regions.  A row descends from the top: at
each level every child draws a number from the hash of the row's key and the
child's name, divided by the child's weight, and the least wins.  A child wins
with the share of its weight.  The draws of a child never change, so only rows
whose winner changed weight, or lost to one that did, move at that level; rows
that stay in an unchanged subtree keep their shard.

A new shard joins as a region of its own.  All other weights stay as they are,
so the only rows that move are those the new shard takes.

Everything is Spark SQL.  Rows with a null key share one shard.  Equal keys
share a shard, repeated rows too.  A null text has no bytes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.common import read, stored

# Region -> rack -> shard number -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def even_tree(regions: int = 4, racks: int = 2, shards: int = 2) -> Tree:
    """Shards of equal weight, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return {f"region{r}": {f"rack{k}": {next(number): 1.0 for _ in range(shards)} for k in range(racks)} for r in range(regions)}


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and the next shard, in a region of its own."""
    number = 1 + max(shard for racks in tree.values() for shards in racks.values() for shard in shards)
    return {**tree, f"region of {number}": {"rack0": {number: weight}}}


def _children(tree: Tree) -> dict[str, list[tuple[str, float]]]:
    """Name and weight of the children below each node; the top is named ''."""
    below: dict[str, list[tuple[str, float]]] = {"": []}
    for region, racks in tree.items():
        below[region] = []
        for rack, shards in racks.items():
            path = f"{region}/{rack}"
            below[path] = [(str(shard), float(weight)) for shard, weight in shards.items() if weight > 0]
            if below[path]:
                below[region].append((path, sum(w for _, w in below[path])))
        if below[region]:
            below[""].append((region, sum(w for _, w in below[region])))
    if not below[""]:
        raise ValueError("no shard has a weight above 0")
    return {name: nodes for name, nodes in below.items() if nodes}


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number of ``key``."""
    below = F.create_map(*[c for name, nodes in _children(tree).items() for c in (
        F.lit(name), F.array(*[F.struct(F.lit(n).alias("name"), F.lit(w).alias("weight")) for n, w in nodes]))])

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 0.5) * F.lit(2.0 ** -53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(below, node), draw))["name"]
    return node.cast("int")


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """``rows`` with ``slot``, their place in their shard, gapless from 0.

    The rows are written first.  A row's place in its file never changes, so
    slots come out the same when a lost task is repeated, and no task sorts
    more than the rows of one file.
    """
    columns = rows.columns
    placed = stored(rows, "shards").select(*columns, F.col("_metadata.file_name").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    earlier = Window.partitionBy(shard).orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = (placed.groupBy(shard, "__file").agg(F.count("*").alias("__n"))
             .select(shard, "__file", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    within = F.row_number().over(Window.partitionBy(shard, "__file").orderBy("__at")) - 1
    return placed.join(files, [shard, "__file"]).select(*columns, (F.col("__before") + within).alias("slot"))


def document_shards(spark: SparkSession, folder: str, tree: Tree | None = None) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    tree = tree or even_tree()
    text = F.coalesce("text", F.lit(""))
    placed = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"), shard_of(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"))
    return with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
