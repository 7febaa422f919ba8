"""Shards by a weighted hash tree of regions, racks and shards.

A document descends the tree. At each level every child draws a number from
the document id, scaled by the child's weight, and the smallest draw wins.
A child whose weight changes wins or loses documents; no document moves
between children whose weights stay. A new shard joins as a region of its own,
so it takes documents from everywhere and no other document moves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import read_corpus_table

# A region is a list of racks, a rack maps shard numbers to weights.
Rack = dict[int, float]
Tree = list[list[Rack]]

EIGHT_SHARDS: Tree = [
    [{0: 1.0, 1: 1.0}, {2: 1.0, 3: 1.0}],
    [{4: 1.0, 5: 1.0}, {6: 1.0, 7: 1.0}],
]

# Rows of a shard are numbered in this many independent parts.
NUMBERING_PARTS = 4096


def add_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return [*tree, [{shard: weight}]]


def _draw(key: Column, place: str, weights: list[float]) -> Column:
    """Index of the child that wins the weighted draw at ``place``."""
    draws = []
    for k, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{place}/{k}")), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(k).alias("k")))
    return F.array_min(F.array(*draws))["k"] if len(draws) > 1 else F.lit(0)


def _descend(picked: Column, children: list[Callable[[], Column]]) -> Column:
    out = children[-1]()
    for k in range(len(children) - 2, -1, -1):
        out = F.when(picked == k, children[k]()).otherwise(out)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key; children with weight 0 or less are not allowed."""

    def in_rack(place: str, rack: Rack) -> Column:
        shards = sorted(rack)
        picked = _draw(key, place, [rack[s] for s in shards])
        return F.element_at(F.array(*map(F.lit, shards)), picked + 1)

    def in_region(place: str, racks: list[Rack]) -> Column:
        picked = _draw(key, place, [sum(r.values()) for r in racks])
        return _descend(
            picked, [lambda k=k, r=r: in_rack(f"{place}/{k}", r) for k, r in enumerate(racks)]
        )

    picked = _draw(key, "", [sum(sum(r.values()) for r in region) for region in tree])
    return _descend(
        picked, [lambda k=k, r=r: in_region(f"/{k}", r) for k, r in enumerate(tree)]
    ).cast("int")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Every document's shard, its slot within the shard, and its shard in the grown tree.

    NULL and empty text have size 1. Rows that repeat a ``doc_id`` share a
    shard and take slots of their own; rows without one share a shard as well.
    Slots are numbered in parts, so no task holds a whole shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(NUMBERING_PARTS)).alias("part"),
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        placed.groupBy("shard", "part")
        .count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return placed.join(firsts, ["shard", "part"]).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("first") + F.row_number().over(within) - 1).alias("slot"),
        "grown_shard",
    )


def corpus_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards, and where a ninth shard would put them.

    The law is ``key``: document id and number of shards alone decide.
    """
    docs = read_corpus_table(spark, folder, "documents")
    shards = assign_shards(docs, EIGHT_SHARDS, add_shard(EIGHT_SHARDS, 8))
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )
