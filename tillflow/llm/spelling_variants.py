"""Spelling variants of words, grouped through pivotal grams.

Two words are near if they differ by one inserted, deleted or replaced letter. To
find them without comparing all, the pairs of neighbouring letters (grams) of each
word are ranked by how many words have them. The three rarest, with all that tie
with the last, are the word's gram prefix. Of these, a small dynamic program
chooses two that share no letter and are rarest together: the pivots.

One edit spoils at most one of two pivots. If the other is not in the near word's
gram prefix, all grams of that prefix are rarer, and then a pivot of the near word is
in the first word's prefix. So it is enough to look up pivots among prefixes. The
edit moves a gram by one place at most, and it touches one quarter of the word only;
so a gram is looked up together with the word but for a quarter, and its places are
compared. Every pair found is then compared letter by letter.

NULL and empty texts have no words. Repeated rows count each time; documents' ids and
other columns are not read; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import stored

# Letters of a word, once A to Z are in lower case; at most 90 letters, hence 8100 grams.
LETTERS = r"[a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Grams in a word's prefix: with one edit and grams of two letters, one more than it can spoil.
PREFIX = 3


def count_words(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """word, n: how often each long and frequent enough word stands in all texts."""
    text = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


def gram_frequencies(words: DataFrame) -> dict[str, int]:
    """How many words have each gram; no more grams than pairs of letters."""
    grams = F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")
    counted = words.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    return {r["gram"]: r["count"] for r in counted.collect()}


def gram_prefix(word: str, frequency: dict[str, int]) -> list[int]:
    """Places of the rarest grams of a word, with all that equal the last of them."""
    ranks = [(frequency[word[k : k + 2]], word[k : k + 2]) for k in range(len(word) - 1)]
    last = sorted(ranks)[PREFIX - 1]
    return [k for k, rank in enumerate(ranks) if rank <= last]


def pivots(word: str, prefix: list[int], frequency: dict[str, int]) -> tuple[int, int]:
    """Places of the two grams of the prefix that share no letter and are rarest together."""
    # one[k]: the rarest gram before place k; two: the best pair so far.
    one: list[tuple[int, int] | None] = [None]
    two = None
    for k in range(len(word) - 1):
        rarest = one[k]
        if k in prefix:
            cost = frequency[word[k : k + 2]]
            if k and (before := one[k - 1]) is not None:
                pair = (before[0] + cost, before[1], k)
                two = pair if two is None else min(two, pair)
            rarest = min(rarest, (cost, k)) if rarest else (cost, k)
        one.append(rarest)
    return two[1], two[2]


def without_a_quarter(word: str) -> list[str]:
    """What is left of a word without each quarter; each near word shares one of these.

    Quarters are cut by the length of the shorter word of a pair, which is this one or
    one letter shorter, and what follows the quarter is counted from the end.
    """
    left = []
    for size in (len(word) - 1, len(word)):
        cuts = 0, size // 4, size // 2, size * 3 // 4, size
        left += [f"{size}{word[:a]}.{word[len(word) - size + b :]}" for a, b in zip(cuts, cuts[1:])]
    return left


GRAM_KEYS = "word string, key string, place int, pivot boolean"


def gram_keys(words: DataFrame, frequency: dict[str, int]) -> DataFrame:
    """What each word is found by, and what it looks up (``pivot``)."""
    shared = words.sparkSession.sparkContext.broadcast(frequency)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch["word"]:
                prefix = gram_prefix(word, shared.value)
                chosen = pivots(word, prefix, shared.value)
                rest = without_a_quarter(word)
                rows += [(word, word[k : k + 2] + r, k, k in chosen) for k in prefix for r in rest]
            yield pd.DataFrame(rows, columns=["word", "key", "place", "pivot"])

    return words.select("word").mapInPandas(keys, GRAM_KEYS)


def near_words(words: DataFrame) -> DataFrame:
    """word, other: every pair of near words, in both directions.

    ``words`` has distinct words of at least four letters.
    """
    # Hashes of the keys take less room; what they bring together is compared anyway.
    keys = gram_keys(words, gram_frequencies(words)).withColumn("key", F.xxhash64("key"))
    keys = stored(keys)
    found_by = keys.select("key", F.col("word").alias("other"), F.col("place").alias("other_place"))
    close = (F.abs(F.col("place") - F.col("other_place")) <= 1) & (F.col("word") != F.col("other"))
    near = F.levenshtein("word", "other", 1) == 1
    pairs = keys.where("pivot").join(found_by, "key").where(close & near)
    pairs = pairs.select(F.least("word", "other").alias("word"), F.greatest("word", "other").alias("other"))
    pairs = stored(pairs.distinct())
    return pairs.unionAll(pairs.select(F.col("other").alias("word"), F.col("word").alias("other")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word, root: where each word ends when forms are followed to the last.

    A form is at least twice as frequent as its word, so chains are short, and
    each pass doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        if not moved.where("next is not null").limit(1).count():
            return roots
        roots = stored(moved.select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3,
                      times: int = 2) -> DataFrame:
    """Each word of all texts with the word that it is likely a variant of.

    ``form`` is the most frequent near word (of several, the first in code-point order)
    if it is at least ``times`` as frequent, else NULL; ``root`` is the last form of the
    chain, or the word itself; ``n``, ``n_near`` and ``form_n`` count the word, its near
    words and its form.
    """
    words = stored(count_words(docs, least_letters, least_count))
    counts = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rarity"), F.col("other").alias("form")))
    near = near_words(words).join(counts, "other").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.rarity")
    taken = form_n >= times * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(taken, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(taken, form_n).alias("form_n"),
        )
    )
    roots = follow_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
