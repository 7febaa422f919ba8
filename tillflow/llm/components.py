"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import stored


def _hang(edges: DataFrame, smaller: bool) -> DataFrame:
    """One pass: the neighbours of each node are tied to the least among them.

    With ``smaller`` only the neighbours below a node are tied, else only those
    above it. Either way components stay as they are and trees grow flatter.
    """
    turned = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = edges.unionAll(turned)
    if smaller:
        sides = sides.where("b < a")
    least = sides.groupBy("a").agg(F.min("b").alias("low"))
    least = least.select("a", F.least("a", "low").alias("low"))
    tied = sides.join(least, "a")
    if smaller:
        own = least.select("a", "low")
        tied = tied.select(F.col("b").alias("a"), "low").unionAll(own)
    else:
        tied = tied.where("b > a").select(F.col("b").alias("a"), "low")
    return tied.where("a > low").select("a", F.col("low").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its least node.

    ``edges`` has two columns of long node ids, in any order and with repeats.
    Passes alternate between tying larger and smaller neighbours until nothing
    changes; their number grows with the logarithm of the longest path, and a
    pass never holds more edges than the first.
    """
    first, second = edges.columns
    edges = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b")
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(edges.select(high.alias("a"), low.alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = stored(_hang(_hang(edges, smaller=False), smaller=True))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def equal_runs(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of the rows of each key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return iter(np.split(order, np.flatnonzero(ordered[1:] != ordered[:-1]) + 1))


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that keep a small graph's components together: each node and its least relative.

    ``linked`` is a symmetric boolean matrix.
    """
    n = len(linked)
    label = np.arange(n)
    while True:
        lower = np.minimum(label, np.where(linked, label, n).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return [(int(a), int(b)) for a, b in enumerate(label) if a != b]
        label = lower
