"""Near-duplicate vectors by NN-descent: a neighbour graph refined through its neighbours.

Vectors are compared only within their label. A first graph joins vectors whose
random projections share their signs; larger labels use more signs, so that few
vectors share them, and more projections, so that near ones still do. In each
round every vector introduces its neighbours, and those it is a neighbour of, to
each other, and all keep the nearest they have met, until few lists change. A
vector whose whole list passes the threshold may have further links, so its list
is enlarged without bound: it is compared with all vectors of its label, block by
block. A sample of the other vectors goes the same way to audit the graph. Since
links may be too rare for a sample, some vectors also get a twin at the threshold
for the time of the search, which must find it. If too many links or twins are
missing, the search starts again with longer lists and more projections, and in
the end all vectors are compared with all of their label.

Vectors that are NULL, zero or hold NULL or non-finite components, or have no
label, link with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components, equal_runs, spanning_links
from tillflow.llm.corpus import read_corpus_table, stored

THRESHOLD = 0.93
NEIGHBOURS = 8
PROJECTIONS = 16
PROJECTION_BITS = 8

# Chance that two vectors at the threshold have the same sign in a projection, and that
# they share no bucket of the first graph.
SAME_SIGN = 1 - math.acos(THRESHOLD) / math.pi
MISSED = 0.01

# Rounds end when fewer than this part of the lists' places changes.
LEAST_CHANGE = 0.01
MOST_ROUNDS = 6

AUDITED = 1000
TWIN_COSINE = THRESHOLD + 0.001
LEAST_RECALL = 0.98
MOST_ATTEMPTS = 3

# Vectors met at once in a bucket of the first graph, and in a block of exact comparison.
MEETING = 128
MEETINGS_AT_ONCE = 256
BLOCK = 1024

EDGES = "a long, b long, cosine double"


def _unit(values) -> bytes | None:
    """The vector at length 1 in double precision, or None if it has no direction."""
    if values is None or not len(values):
        return None
    v = np.asarray(values, dtype=np.float64)
    if not np.isfinite(v).all() or not v.any():
        return None
    v = v / np.abs(v).max()
    return (v / np.sqrt(v @ v)).tobytes()


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, space (label and dimension) and unit (binary) of the vectors that can link."""

    def units(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(_unit, na_action="ignore").astype(object)

    unit = F.pandas_udf(units, "binary")
    rows = vectors.where("label is not null and embedding is not null and vec_id is not null")
    rows = rows.select("vec_id", "label", unit(F.col("embedding").cast("array<double>")).alias("unit"))
    space = F.concat_ws("/", F.col("label").cast("string"), F.octet_length("unit").cast("string"))
    return rows.where("unit is not null").select("vec_id", space.alias("space"), "unit")


def _matrix(units: Iterable[bytes]) -> np.ndarray:
    units = list(units)
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _introduced(guests: pd.DataFrame) -> pd.DataFrame:
    """At every meeting each guest gets its nearest others, if nearer than its worst neighbour."""
    guests = guests.drop_duplicates(["meeting", "vec_id"])
    ids, worst = guests["vec_id"].to_numpy(), guests["worst"].to_numpy()
    units, found = guests["unit"].to_numpy(), []
    for at in equal_runs(guests["meeting"].to_numpy()):
        if len(at) < 2:
            continue
        matrix = _matrix(units[at])
        cosine = matrix @ matrix.T
        np.fill_diagonal(cosine, -2)
        keep = min(len(at) - 1, int(guests["keep"].iloc[0]))
        near = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep]
        nearest = np.take_along_axis(cosine, near, axis=1)
        row, col = np.nonzero(nearest > worst[at][:, None])
        found.append((ids[at][row], ids[at][near[row, col]], nearest[row, col]))
    if not found:
        return pd.DataFrame({"a": [], "b": [], "cosine": []}).astype({"a": "int64", "b": "int64"})
    a, b, cosine = map(np.concatenate, zip(*found))
    return pd.DataFrame({"a": a, "b": b, "cosine": cosine})


def _meet(guests: DataFrame, meetings: int) -> DataFrame:
    """Holds all meetings, about ``MEETINGS_AT_ONCE`` in one task."""
    hall = F.pmod(F.xxhash64("meeting"), F.lit(-(-meetings // MEETINGS_AT_ONCE) or 1))
    return guests.groupBy(hall.alias("hall")).applyInPandas(_introduced, EDGES)


def first_graph(vectors: DataFrame, keep: int, effort: int, seed: int) -> DataFrame:
    """Candidate edges between vectors whose projections have the same signs.

    ``effort`` multiplies the number of projections.
    """
    bits = F.greatest(F.lit(PROJECTION_BITS), F.ceil(F.log2(2 * F.col("n") / MEETING))).cast("int")
    needed = F.ceil(math.log(MISSED) / F.log(1 - F.pow(F.lit(SAME_SIGN), F.col("bits"))))
    turns = (effort * F.greatest(F.lit(PROJECTIONS), needed)).cast("int")
    spaces = vectors.groupBy("space").agg(F.count("*").alias("n")).withColumn("bits", bits)
    spaces = stored(spaces.withColumn("turns", turns))

    def signs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (_, bits, turns), some in batch.groupby(["space", "bits", "turns"]):
                matrix = _matrix(some["unit"])
                random = np.random.default_rng(seed)
                planes = random.standard_normal((matrix.shape[1], turns * bits))
                positive = (matrix @ planes > 0).reshape(len(some), turns, bits)
                codes = positive @ (1 << np.arange(bits))
                yield some[["vec_id", "space", "unit"]].assign(codes=list(codes.astype(np.int64)))

    coded = vectors.join(F.broadcast(spaces.drop("n")), "space").mapInPandas(
        signs, "vec_id long, space string, unit binary, codes array<long>"
    )
    coded = coded.select("vec_id", "space", "unit", F.posexplode("codes").alias("turn", "code"))
    place = ["space", "turn", "code"]
    sizes = coded.groupBy(place).agg(F.ceil(F.count("*") / MEETING).alias("meetings"))
    table = F.pmod(F.xxhash64("vec_id", "turn"), F.col("meetings")).alias("table")
    seated = coded.join(sizes, place).select("vec_id", "unit", *place, table)
    guests = seated.select(
        "vec_id",
        "unit",
        F.xxhash64(*place, "table").alias("meeting"),
        F.lit(keep).alias("keep"),
        F.lit(-1.0).alias("worst"),
    )
    seats = spaces.agg(F.sum(F.col("n") * F.col("turns"))).first()[0] or 0
    return _meet(guests, seats // MEETING)


def _nearest(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` nearest neighbours of each vector."""
    nearest = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    ranked = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    return ranked.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= keep)


def refine(vectors: DataFrame, graph: DataFrame, keep: int) -> DataFrame:
    """Rounds of introductions between neighbours' neighbours, until few lists change."""
    for _ in range(MOST_ROUNDS):
        worst = graph.groupBy("a").agg(
            F.when(F.count("*") >= keep, F.min("cosine")).otherwise(-1.0).alias("worst")
        )
        known = vectors.join(worst, vectors["vec_id"] == worst["a"], "left").select(
            "vec_id", "unit", F.coalesce("worst", F.lit(-1.0)).alias("worst")
        )
        back = _nearest(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"), keep)
        hosts = graph.select("a", "b").unionAll(back.select("a", "b")).distinct().toDF("host", "guest")
        own = vectors.select(F.col("vec_id").alias("host"), F.col("vec_id").alias("guest"))
        guests = hosts.unionAll(own).join(known, F.col("guest") == known["vec_id"])
        guests = guests.select(
            F.col("host").alias("meeting"), "vec_id", "unit", "worst", F.lit(keep).alias("keep")
        )
        met = _meet(guests, vectors.count())
        new = stored(_nearest(graph.select("a", "b", "cosine").unionAll(met), keep))
        changed = new.join(graph, ["a", "b"], "left_anti").count()
        graph = new
        if changed <= LEAST_CHANGE * graph.count():
            break
    return graph


def _compared(pair: pd.DataFrame) -> pd.DataFrame:
    """Links of the asking vectors in one pair of blocks: a count each, and connecting links."""
    asking, others = pair[pair["asks"]], pair[~pair["asks"]]
    if asking.empty or others.empty:
        return pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")
    rows, cols = asking["vec_id"].to_numpy(), others["vec_id"].to_numpy()
    linked = _matrix(asking["unit"]) @ _matrix(others["unit"]).T >= THRESHOLD
    same = rows[:, None] == cols
    counts = (linked & ~same).sum(axis=1)
    n = len(rows)
    both = np.zeros((n + len(cols),) * 2, bool)
    both[:n, n:] = linked | same
    both |= both.T
    ids = np.concatenate([rows, cols])
    ties = [(ids[a], ids[b], 0) for a, b in spanning_links(both) if ids[a] != ids[b]]
    return pd.DataFrame([*zip(rows, rows, counts), *ties], columns=["a", "b", "links"], dtype="int64")


def compare_with_all(vectors: DataFrame, asking: DataFrame) -> DataFrame:
    """All links of some vectors within their label: counts as (a, a, links), ties as (a, b, 0)."""
    sizes = vectors.groupBy("space").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = vectors.join(F.broadcast(sizes), "space")
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    asks = placed.join(asking, "vec_id").select(
        "space", "vec_id", "unit", F.lit(True).alias("asks"), block.alias("row"), every.alias("col")
    )
    others = placed.select(
        "space", "vec_id", "unit", F.lit(False).alias("asks"), every.alias("row"), block.alias("col")
    )
    pairs = asks.unionAll(others).groupBy("space", "row", "col")
    return pairs.applyInPandas(_compared, "a long, b long, links long")


def twins(vectors: DataFrame) -> DataFrame:
    """Vectors just above the threshold from ``AUDITED`` of the given ones, as ``twin_of``."""

    def turned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = []
            for vec_id, unit in zip(batch["vec_id"], batch["unit"]):
                v = np.frombuffer(unit, np.float64)
                away = np.random.default_rng(abs(vec_id)).standard_normal(len(v))
                away -= (away @ v) * v
                away *= math.sqrt(1 - TWIN_COSINE**2) / max(math.sqrt(away @ away), 1e-9)
                units.append(_unit(TWIN_COSINE * v + away))
            yield batch.assign(unit=units)

    some = vectors.orderBy(F.xxhash64("vec_id", F.lit("twin"))).limit(AUDITED)
    made = some.withColumn("twin_of", F.col("vec_id")).mapInPandas(
        turned, "vec_id long, space string, unit binary, twin_of long"
    )
    made = made.withColumn("vec_id", F.xxhash64(F.lit("twin"), "vec_id"))
    return stored(made.join(vectors.select("vec_id"), "vec_id", "left_anti"))


def _recall(met: int | None, true: int | None) -> float:
    return (met or 0) / true if true else 1.0


def embedding_links(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id, kept and the audited recall of the search.

    Rows that repeat a ``vec_id`` count as one vector.
    """
    ready = stored(unit_vectors(vectors).dropDuplicates(["vec_id"]))
    planted = twins(ready)
    searched = stored(ready.unionByName(planted.drop("twin_of")))
    twin_ids = F.broadcast(planted.select(F.col("vec_id").alias("twin"), "twin_of"))
    keep = NEIGHBOURS
    for attempt in range(MOST_ATTEMPTS):
        start = first_graph(searched, keep, 1 << attempt, seed=attempt)
        graph = refine(searched, stored(_nearest(start, keep)), keep)
        close = graph.where(F.col("cosine") >= THRESHOLD).select("a", "b")
        near = stored(close.unionAll(close.select("b", "a")).distinct())
        crowded = near.groupBy("a").agg(F.count("*").alias("n")).where(F.col("n") >= keep)
        full = stored(crowded.select(F.col("a").alias("vec_id")).join(ready.select("vec_id"), "vec_id"))
        met = near.join(twin_ids, (F.col("a") == F.col("twin_of")) & (F.col("b") == F.col("twin")))
        compared = full.join(twin_ids, F.col("vec_id") == F.col("twin_of"))
        met = met.select("twin_of").unionAll(compared.select("twin_of"))
        twins_met = _recall(met.distinct().count(), planted.count())
        links = near.join(twin_ids, F.col("a") == F.col("twin"), "left_anti")
        links = stored(links.join(twin_ids, F.col("b") == F.col("twin"), "left_anti"))
        counts = links.groupBy("a").agg(F.count("*").alias("n"))
        audited = ready.select("vec_id").join(full, "vec_id", "left_anti")
        audited = stored(audited.orderBy(F.xxhash64("vec_id")).limit(AUDITED))
        found = stored(compare_with_all(ready, full.unionAll(audited)))
        exact = found.where("a = b").groupBy("a").agg(F.sum("links").alias("exact"))
        checked = exact.join(audited, exact["a"] == audited["vec_id"]).join(counts, "a", "left")
        true, known = checked.agg(F.sum("exact"), F.sum(F.least("exact", "n"))).first()
        recall = min(twins_met, _recall(known, true))
        if recall >= LEAST_RECALL:
            break
        keep *= 2
    else:
        found = stored(compare_with_all(ready, ready.select("vec_id")))
        exact = found.where("a = b").groupBy("a").agg(F.sum("links").alias("exact"))
        recall = 1.0
    ties = connected_components(links.unionAll(found.where("a <> b").select("a", "b")))
    exact = exact.withColumnRenamed("a", "vec_id")
    counts = counts.withColumnRenamed("a", "vec_id")
    joined = (
        vectors.select("vec_id")
        .join(exact, "vec_id", "left")
        .join(counts, "vec_id", "left")
        .join(ties.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    )
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("exact", "n", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def embedding_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links, component and representative of every vector."""
    return embedding_links(read_corpus_table(spark, folder, "embeddings"))
