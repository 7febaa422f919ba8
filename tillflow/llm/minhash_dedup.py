"""Near-duplicate documents: MinHash candidates, confirmed on whole shingle sets.

A document is the set of its shingles, runs of four words unless told otherwise. One hash per shingle fills 256
bins with their least value; an empty bin borrows from the first full one in a
random order of its own. Documents that agree on all bins of a band share a
bucket. Every bucket ties its members to its first document only, so a bucket
of n documents gives n - 1 candidate edges. Documents tied together, directly
or not, form a candidate group, and within it all links of similarity 0.8 or
more are found on the full sets. Groups are cut into blocks and compared block
by block, so no task holds more than two blocks of a group.

Equal sets are compared once. A pair at the threshold shares no bucket with a
probability of 3 in a million; more similar pairs are missed more rarely.

Documents without words or text link with nothing. Rows that repeat a
``doc_id`` count as one document. A row without an id is never the one kept
when it copies a row that has one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components, equal_runs, spanning_links
from tillflow.llm.corpus import keyed_rows, read_corpus_table, stored

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 80

BINS = 256
BAND_ROWS = 6
BANDS = BINS // BAND_ROWS

# Documents in a block of a candidate group, and shingles compared at a time.
BLOCK = 512
COLUMNS = 4096

# Words whose hashes a worker remembers.
KNOWN_WORDS = 500_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                 0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD], dtype=np.uint64)
_BORROW = np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1).T.copy()


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < KNOWN_WORDS:
            self[word] = value
        return value


_word_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[5]
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are parted by ASCII white space and compared without ASCII case; a
    text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = total * _ODD[0] + _mixed(hashes[k : k + count] + _ODD[1])
    return np.unique(_mixed(total))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key per band, from the least hash in each bin."""
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(bins, prepend=-1))
    least, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    least[bins[firsts]], full[bins[firsts]] = shingles[firsts], True
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _BORROW[:, empty]
        least[empty] = least[order[full[order].argmax(axis=0), np.arange(len(empty))]]
    rows = least[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = _mixed(keys * _ODD[0] + rows[:, k])
    return keys.view(np.int64)


def _forget_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same batches; once a task is done, its worker gives back the memory of word hashes."""
    try:
        yield from batches
    finally:
        _word_hashes.clear()


def _signatures(batches: Iterator[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            shingles = shingle_hashes(text, shingle_words)
            if len(shingles):
                same = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                rows.append((len(shingles), same, band_keys(shingles)))
            else:
                rows.append((0, None, None))
        out = pd.DataFrame(rows, columns=["n_shingles", "shingle_set", "bands"])
        yield out.assign(doc_id=batch["doc_id"].to_numpy())


def _shingle_sets(batches: Iterator[pd.DataFrame], shingle_words: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_hashes(text, shingle_words).tobytes() for text in batch["text"]]
        yield batch.drop(columns="text").assign(shingles=sets)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sets share."""
    sizes = [len(s) for s in sets]
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = times[column] > 1
    owner, column = owner[often], (np.cumsum(times > 1) - 1)[column[often]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        shared += held @ held.T
    np.fill_diagonal(shared, sizes)
    return shared


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within each comparison that keep its linked documents together."""
    ids, sets = rows["doc_id"].to_numpy(), rows["shingles"].to_numpy()
    found = []
    for at in equal_runs(rows["comparison"].to_numpy()):
        shared = shared_counts([np.frombuffer(s, np.uint64) for s in sets[at]])
        sizes = shared.diagonal()
        linked = 100 * shared >= SIMILARITY_PERCENT * (sizes[:, None] + sizes - shared)
        found += [(ids[at[a]], ids[at[b]]) for a, b in spanning_links(linked)]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def candidate_groups(distinct: DataFrame) -> DataFrame:
    """(doc_id, group): documents tied by shared buckets, through each bucket's first document."""
    members = distinct.select("doc_id", F.explode("bands").alias("key"))
    firsts = members.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    edges = members.join(firsts.where("n > 1").select("key", "first"), "key")
    groups = connected_components(edges.where("doc_id <> first").select("doc_id", "first"))
    return groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))


def confirmed_links(docs: DataFrame, groups: DataFrame, shingle_words: int) -> DataFrame:
    """(a, b): links of sufficient similarity that connect each group's linked documents."""
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "group").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sets = texts.join(placed, "doc_id").mapInPandas(
        lambda batches: _forget_words(_shingle_sets(batches, shingle_words)),
        "doc_id long, group long, blocks int, block int, shingles binary",
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sides = F.least("block", "other"), F.greatest("block", "other")
    pairs = sets.withColumn("other", other).select(
        "blocks", F.xxhash64("group", *sides).alias("comparison"), "doc_id", "shingles"
    )
    # Small groups are compared several to a task; a large one has a task for each two blocks.
    tasks = F.lit(-(-groups.count() // BLOCK) or 1)
    task = F.when(F.col("blocks") == 1, F.pmod("comparison", tasks)).otherwise(F.col("comparison"))
    return pairs.groupBy(task.alias("task")).applyInPandas(_links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id (least linked id) and kept (one per component)."""
    docs = docs.select("doc_id", "text")
    signed = stored(
        docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
            lambda batches: _forget_words(_signatures(batches, shingle_words)),
            "n_shingles long, shingle_set binary, bands array<long>, doc_id long",
        )
    )
    distinct = (
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("shingle_set")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    )
    distinct = stored(distinct)
    groups = stored(candidate_groups(distinct))
    linked = connected_components(confirmed_links(docs, groups, shingle_words))
    classes = distinct.join(linked, distinct["doc_id"] == linked["node"], "left").select(
        "shingle_set", F.coalesce("component", "doc_id").alias("class")
    )
    component = F.coalesce("class", "doc_id")
    return signed.join(classes, "shingle_set", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The one with the least ``doc_id`` stays. Every row is judged by its own
    text, also if its id is missing or repeats.
    """
    rows = keyed_rows(docs)
    found = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle_words)
    found = stored(found.select(F.col("doc_id").alias("key"), "component_id"))
    copied = found.where("key <> component_id").select("component_id").distinct()
    groups = found.join(copied, "component_id").join(rows.select("key", "row.doc_id"), "key")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    first = groups.groupBy("component_id").agg(F.min(order)["key"].alias("first"))
    copies = groups.join(first, "component_id").where("key <> first").select("key")
    return rows.join(copies, "key", "left_anti").select("row.*")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_corpus_table(spark, folder, "documents"))
