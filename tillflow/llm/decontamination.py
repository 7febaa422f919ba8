"""Benchmark passages in training documents, found with a positional inverted index.

The benchmark is cut into windows of consecutive words. For each window the two
words that are rarest in the training documents are looked up in an index of
their postings: document, position and the words around it. Both lists are
shifted by the word's offset in the window and intersected; what is left is
confirmed on the surrounding words. Windows whose words stand close to each
other, but not in order or not all, are near matches. Since a fifth of the words
may be missing, those are looked up by one rare word more than may be missing.

Everything is made of Spark's own functions. Words are runs of a-z, 0-9 and
non-ASCII characters after A-Z became lower case. NULL text has no words. Rows
are judged each by its own text, also if ids are missing or repeat. Without
documents there are no rows, and without benchmark items no hits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.corpus import join_small, keyed_rows, read_corpus_table, stored
from tillflow.session import run_folder

BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# Near matches may be spread over this many further words, and may lack a fifth of the window's.
SLOP = 3
NEAR_PERCENT = 80


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, everything else unchanged."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _pieces(text: Column) -> Column:
    """Words of a text in their own case; the first and last may be empty."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), BREAK, -1)


def word_count(text: Column) -> Column:
    """Number of words of a text."""
    pieces = _pieces(text)
    return F.size(F.array_remove(pieces, "")).cast("long")


def benchmark_windows(items: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """The distinct windows, and which items hold them.

    Returns (window, terms) and (window, item_id). An item with fewer words is
    one window; one without words has none.
    """
    terms = F.array_remove(_pieces(ascii_lower(F.col("text"))), "")
    cut = items.select("item_id", terms.alias("terms")).where(F.size("terms") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - words + 1, F.lit(1)))
    held = cut.select("item_id", F.explode(starts).alias("at"), "terms").select(
        "item_id", F.slice("terms", F.col("at"), words).alias("terms")
    )
    held = held.select(F.array_join("terms", " ").alias("window"), "terms", "item_id").distinct()
    return held.select("window", "terms").distinct(), held.select("window", "item_id")


def _postings(docs: DataFrame, around: int) -> DataFrame:
    """Every word of every document with its position and the words around it."""
    cut = docs.select("doc_id", _pieces(F.col("text")).alias("pieces"))
    spread = cut.select("doc_id", "pieces", F.posexplode("pieces").alias("pos", "piece"))
    first = F.greatest(F.col("pos") - around, F.lit(0))
    return spread.where(F.col("piece") != "").select(
        ascii_lower(F.col("piece")).alias("word"),
        "doc_id",
        "pos",
        first.alias("first"),
        F.slice("pieces", first + 1, 2 * around + 1).alias("around"),
    )


def rarest_words(docs: DataFrame, windows: DataFrame, near: bool) -> DataFrame:
    """Each window that may occur with its rarest words: (window, rarest, leads).

    Words are counted over all documents. ``rarest`` has word and offset, rarest
    first; the first ``leads`` of them are such that every match holds one. Windows
    that lack too many words in all documents are dropped.
    """
    places = windows.select("window", F.posexplode("terms").alias("offset", "word"))
    places = places.groupBy("window", "word").agg(F.min("offset").alias("offset"))
    vocabulary = stored(places.select("word").distinct())
    counts = join_small(_postings(docs, 0).select("word"), vocabulary, "word")
    counts = stored(counts.groupBy("word").count())
    seen = F.when(F.col("count").isNotNull(), F.struct("count", "offset", "word"))
    may_lack = F.floor(F.count("*") * (100 - NEAR_PERCENT) / 100) if near else F.lit(0)
    ranked = places.join(counts, "word", "left").groupBy("window").agg(
        F.sort_array(F.collect_list(seen)).alias("ranked"),
        (may_lack - F.count("*") + F.count("count") + 1).cast("int").alias("leads"),
    )
    words = F.transform("ranked", lambda w: F.struct(w["word"].alias("word"), w["offset"].alias("offset")))
    rarest = F.slice(words, 1, F.col("leads") + 1)
    return ranked.where("leads > 0").select("window", rarest.alias("rarest"), "leads")


def build_index(docs: DataFrame, words: DataFrame, around: int) -> DataFrame:
    """The stored postings of the given words (word, leads) over all documents.

    Only words that lead to some window keep what is around them.
    """
    index = join_small(_postings(docs, around), words, "word")
    near = F.when(F.col("leads"), ascii_lower(F.array_join("around", " "))).alias("around")
    path = run_folder(docs.sparkSession, "postings")
    index.select("word", "leads", "doc_id", "pos", "first", near).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _shifted(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where each window would start, judged by its ``term``."""
    wanted = wanted.select("*", "term.word", "term.offset").drop("term")
    return join_small(index, wanted, "word").withColumn("start", F.col("pos") - F.col("offset"))


def find_windows(index: DataFrame, windows: DataFrame, near: bool) -> DataFrame:
    """Windows in documents: (doc_id, window, start, length, exact).

    ``windows`` has window, terms, rarest and leads. Exact matches hold the window's
    words in order; the others, if asked for, hold most of them close together.
    """
    leading = F.slice("rarest", 1, F.col("leads"))
    wanted = windows.select("*", F.posexplode(leading).alias("rank", "term"))
    # Where the rarer words are missing, one of the next must be there.
    following = F.slice("rarest.word", F.col("rank") + 2, F.col("leads") - F.col("rank"))
    wanted = wanted.select(
        "window", "terms", F.array_distinct("terms").alias("distinct"), "rank", "term",
        following.alias("following"),
    )
    leads = index.where("leads").withColumn("around", F.split("around", " ", -1))
    led = _shifted(leads, stored(wanted))
    length = F.size("terms")
    skipped = F.col("start") - F.col("first")
    there = F.slice("around", F.greatest(skipped, F.lit(0)) + 1, length)
    same = (F.col("rank") == 0) & (skipped >= 0) & (there == F.col("terms"))
    shared = F.size(F.array_intersect("distinct", "around"))
    most = (F.size("following") == 0) | F.arrays_overlap("following", "around")
    most &= 100 * shared >= NEAR_PERCENT * F.size("distinct")
    close = led.where(most if near else same).select(
        "doc_id", "window", "start", length.alias("length"), same.alias("same")
    )
    plain = index.select("word", "doc_id", "pos")
    second = F.coalesce(F.get("rarest", F.lit(1)), F.col("rarest")[0])
    next_rarest = _shifted(plain, windows.select("window", second.alias("term")))
    next_rarest = next_rarest.select("doc_id", "window", "start").distinct()
    agreed = next_rarest.withColumn("agreed", F.lit(True))
    exact = F.col("same") & F.coalesce(F.col("agreed"), F.lit(False))
    return close.join(agreed, ["doc_id", "window", "start"], "left").select(
        "doc_id", "window", "start", "length", exact.alias("exact")
    )


def _covered(spans: Column) -> Column:
    """Number of positions that sorted (start, length) spans cover."""

    def step(acc: Column, s: Column) -> Column:
        end = s["start"] + s["length"]
        fresh = F.greatest(end - F.greatest(s["start"], acc["end"]), F.lit(0))
        return F.struct(
            F.greatest(end, acc["end"]).alias("end"), (acc["n"] + fresh).alias("n")
        )

    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(spans, none, step, lambda acc: acc["n"]).cast("long")


def contaminated_words(
    docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS, near: bool = True
) -> DataFrame:
    """Documents that share windows with the benchmark.

    ``docs`` has text and a ``doc_id`` of its own for each row, as from ``keyed_rows``.
    Returns doc_id, n_hit (words inside any window), items (sorted ids, as
    text, of items with an exact window) and near_items (those with a near
    match only; none unless ``near``). Documents without a match are absent.
    """
    docs = docs.select("doc_id", "text")
    windows, holders = benchmark_windows(benchmark, words)
    windows, holders = stored(windows), stored(holders)
    windows = stored(windows.join(rarest_words(docs, windows, near), "window"))
    ranked = windows.select("leads", F.posexplode("rarest.word").alias("rank", "word"))
    ranked = ranked.where(F.col("rank") < F.greatest("leads", F.lit(2)))
    wanted = stored(ranked.groupBy("word").agg(F.max(F.col("rank") < F.col("leads")).alias("leads")))
    found = find_windows(build_index(docs, wanted, words + SLOP), windows, near)
    held = holders.groupBy("window").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items")
    )
    exact = F.col("exact")
    hits = found.join(held, "window").groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(exact, F.struct("start", "length")))).alias("spans"),
        F.flatten(F.collect_set(F.when(exact, F.col("items")))).alias("exact_items"),
        F.flatten(F.collect_set("items")).alias("all_items"),
    )
    return hits.select(
        "doc_id",
        _covered(F.col("spans")).alias("n_hit"),
        F.array_sort(F.array_distinct("exact_items")).alias("items"),
        F.array_sort(F.array_except("all_items", "exact_items")).alias("near_items"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns.

    Every row is judged by its own text, also if its id is missing or repeats.
    """
    rows = keyed_rows(docs)
    texts = rows.select(F.col("key").alias("doc_id"), "row.text")
    found = contaminated_words(texts, benchmark, near=False)
    dirty = found.where("n_hit > 0").select(F.col("doc_id").alias("key"))
    return rows.join(dirty, "key", "left_anti").select("row.*")


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of every document with the benchmark, in windows of ten words."""
    rows = keyed_rows(read_corpus_table(spark, folder, "documents").select("doc_id", "text"))
    texts = rows.select(F.col("key").alias("doc_id"), "row.text")
    hits = contaminated_words(texts, read_corpus_table(spark, folder, "benchmark"))
    counted = rows.select("key", F.col("row.doc_id").alias("id"), word_count(F.col("row.text")).alias("n_words"))
    none = F.array().cast("array<string>")
    items = F.coalesce(F.col("items"), none)
    n_hit = F.coalesce(F.col("n_hit"), F.lit(0).cast("long"))
    return counted.join(hits, F.col("key") == hits["doc_id"], "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.size(F.coalesce(F.col("near_items"), none)).cast("long").alias("n_near_items"),
    )
