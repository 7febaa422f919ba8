"""Secrets in text: fixed credential patterns, and values that are hard to guess.

Three patterns find credentials by their shape: values assigned to names such
as ``password`` or ``api_key``, cloud access keys, and long hexadecimal runs.
A value that follows a credential name but has no such shape (symbols, or too
short) is judged by how many guesses it would take: the cheapest way to cut it
into common words, dates, repeats, keyboard walks and random characters. Easy
values such as ``password: changeme`` are placeholders and stay unreported. The
common words are those of the documents themselves, so prose in any of their
languages is easy.

NULL text counts as empty and gives no spans; an empty table gives no rows. Every
row is judged by its own text, also if it repeats another. Positions are code
points, the end exclusive.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.corpus import bound_text_batches, count_kind, joined_spans, read_corpus_table

SHAPES = ("assign", "access", "hex")
KINDS = (*SHAPES, "guess")

ASSIGNED = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
# Longer forms of "AKIA[A-Z0-9]+" and "[0-9a-f]+": a run too short never matches.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
SHORTEST_ASSIGNED = 12

# Names that announce a credential, and the value after them.
CREDENTIAL = re.compile(
    r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private)[_-]?key|credentials?)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"'<>,;]{8,})""",
    re.ASCII,
)

# Words that people and documentation put into passwords, most common first.
COMMON_WORDS = """
    password the and you that this secret admin love example qwerty welcome dragon monkey login
    master test user root guest changeme letmein sunshine princess football baseball shadow
    superman batman trustno summer winter spring autumn monday friday january december hello
    world your here token value string none null true false placeholder default sample dummy
    redacted hidden company server database service account access private public key my for with
    not from have are was is in of to it be
""".split()
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")

# Size of the list of common words, and the letters that such a word may have.
LISTED_WORDS = 50_000
FEWEST_LETTERS, MOST_LETTERS = 3, 24

# Values that take fewer guesses than ten to this power count as placeholders.
HARD_GUESSES = 10.0

SPANS = "array<struct<kind:string,start:int,end:int,log10_guesses:double>>"

_NEXT_KEYS = {a + b for r in KEYBOARD_ROWS for s in (r, r[::-1]) for a, b in zip(s, s[1:])}
_DATE = re.compile(
    r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])[-./]?(?:0[1-9]|[12]\d|3[01]))?"
    r"|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)\d\d"
)


def _alphabet(char: str) -> int:
    if char.isdigit():
        return 10
    if char.isalpha() and char.isascii():
        return 26
    return 33 if char.isascii() else 100


class WordList:
    """Common words and the guesses that each takes, as a power of ten, by its rank."""

    def __init__(self, ranked: list[str]):
        """``ranked`` has the most common word first; words usual in passwords are added."""
        self.cost: dict[str, float] = {}
        for words in (COMMON_WORDS, ranked):
            for rank, word in enumerate(words):
                cost = math.log10(rank + 2)
                self.cost[word] = min(cost, self.cost.get(word, cost))
        self.lengths: dict[str, list[int]] = {}
        for word in self.cost:
            lengths = self.lengths.setdefault(word[:FEWEST_LETTERS], [])
            if len(word) not in lengths:
                lengths.append(len(word))

    def starting(self, lower: str, start: int) -> Iterator[tuple[int, float]]:
        """End and cost of every word that starts at this place."""
        for length in self.lengths.get(lower[start : start + FEWEST_LETTERS], ()):
            word = lower[start : start + length]
            if len(word) == length and word in self.cost:
                yield start + length, self.cost[word]


USUAL_WORDS = WordList([])


def log10_guesses(value: str, words: WordList = USUAL_WORDS) -> float:
    """Fewest guesses that find ``value``, as a power of ten.

    Dynamic programming over prefixes: the cost of a prefix is the least sum
    of its last span's cost and the cost of what lies before it. Repeats and
    keyboard walks are read once, from where they start.
    """
    lower = value.lower() if len(value.lower()) == len(value) else value
    best = [0.0] + [math.inf] * len(value)
    for i, char in enumerate(value):
        here = best[i]
        spans = [(i + 1, math.log10(_alphabet(char)) + 0.3 * char.isupper())]
        for end, cost in words.starting(lower, i):
            spans.append((end, cost + 0.3 * (value[i:end] != lower[i:end])))
        if date := _DATE.match(value, i):
            spans.append((date.end(), 2.1 if len(date[0]) == 4 else 4.6))
        if i == 0 or value[i - 1] != char:
            end = i + 1
            while end < len(value) and value[end] == char:
                end += 1
            if end - i >= 3:
                spans.append((end, math.log10(_alphabet(char) * (end - i))))
        if i == 0 or lower[i - 1 : i + 1] not in _NEXT_KEYS:
            end = i + 1
            while end < len(value) and lower[end - 1 : end + 1] in _NEXT_KEYS:
                end += 1
            if end - i >= 3:
                spans.append((end, math.log10(50 * (end - i))))
        for end, cost in spans:
            best[end] = min(best[end], here + cost)
    return best[-1]


def secret_spans(
    text: str | None, words: WordList = USUAL_WORDS
) -> list[tuple[str, int, int, float | None]]:
    """All secrets of one text, ordered by start, then kind."""
    if not text:
        return []
    found = [("hex", *m.span(), None) for m in HEX_RUN.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in ACCESS_KEY.finditer(text)]
    if "=" in text or ":" in text:
        assigned = [m for m in ASSIGNED.finditer(text) if len(m[2]) >= SHORTEST_ASSIGNED]
        found += [("assign", *m.span(), log10_guesses(m[2], words)) for m in assigned]
        covered = sorted((start, end) for _, start, end, _ in found)
        starts = [start for start, _ in covered]
        reached = [0, *accumulate((end for _, end in covered), max)]
        for m in CREDENTIAL.finditer(text):
            start, end = m.span(1)
            if reached[bisect_right(starts, start)] < end:
                if (cost := log10_guesses(m[1], words)) >= HARD_GUESSES:
                    found.append(("guess", start, end, cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def common_words(docs: DataFrame, size: int = LISTED_WORDS) -> WordList:
    """The ``size`` most frequent words of all texts.

    Values after credential names do not count, so a secret that many copies of a
    document repeat does not become a common word.
    """
    text = F.regexp_replace(F.col("text").cast("string"), CREDENTIAL.pattern, " ")
    words = docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word"))
    words = words.where(F.length("word").between(FEWEST_LETTERS, MOST_LETTERS))
    ranked = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size)
    return WordList([r["word"] for r in ranked.collect()])


def find_secrets(docs: DataFrame, words: WordList) -> DataFrame:
    """``doc_id`` and ``secrets``: every span with its kind, place and guess cost."""
    bound_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(words)
    names = ("kind", "start", "end", "log10_guesses")

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(names, s)) for s in secret_spans(t, shared.value)] for t in texts])

    spans = F.pandas_udf(found, SPANS)
    return docs.select("doc_id", spans(F.col("text").cast("string")).alias("secrets"))


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by shape, all spans, and the hardest value's guess cost."""
    docs = read_corpus_table(spark, folder, "documents")
    found = find_secrets(docs, common_words(docs))
    spans = F.col("secrets")
    shaped = F.filter(spans, lambda s: s["kind"].isin(*SHAPES))
    return found.select(
        "doc_id",
        *(count_kind(spans, k).alias(f"n_{k}") for k in SHAPES),
        F.sha2(joined_spans(shaped).cast("binary"), 256).alias("base_sha256"),
        joined_spans(spans).alias("spans"),
        F.array_max(F.transform(spans, lambda s: s["log10_guesses"])).alias("log10_guesses"),
    )
