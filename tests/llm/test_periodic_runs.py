"""Block convolution against a plain search for runs."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from tillflow.llm import periodic_runs


def plain_runs(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, period by period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        low = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                low = i if low is None else low
            elif low is not None:
                if i - low >= q and i - low + q >= shortest:
                    found.setdefault((low, i + q), q)
                low = None
    return sorted((a, b - a, q) for (a, b), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {k for a, n, q in runs for k in range(a + q, a + n)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def repeating_words(rng: random.Random) -> list[str]:
    """Words invented for the test, with stretches that repeat, also within each other."""
    words = []
    for _ in range(rng.randrange(1, 7)):
        letters = rng.choice(["ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 45))]
        if rng.random() < 0.3:
            part = part[: rng.randrange(1, 5)] * rng.randrange(1, 14) + part
        words += (part * rng.randrange(1, 6))[: rng.randrange(1, 200)]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    texts = [repeating_words(rng) for _ in range(300)]
    for k in range(0, len(texts), 40):
        some = texts[k : k + 40]
        runs, counts, rest = periodic_runs.runs_of_texts([" ".join(t) for t in some])
        parts = np.split(runs, np.cumsum(counts)[:-1])
        for words, found, left in zip(some, parts, rest):
            expected = plain_runs(words)
            assert [tuple(map(int, r)) for r in found] == expected
            assert left == collapsed(words, expected)


def test_transform_counts_mismatches_exactly():
    rng = np.random.default_rng(4)
    blocks, windows = rng.integers(0, 3, (50, 8)), rng.integers(0, 3, (50, 23))
    found = periodic_runs._mismatch(blocks, windows)
    for d in range(16):
        assert (found[:, d] == ((blocks - windows[:, d : d + 8]) ** 2).sum(axis=1)).all()


def test_very_long_texts():
    assert periodic_runs.runs_of_texts(["a " * 300_000])[0].tolist() == [[0, 300_000, 1]]
    found = periodic_runs.runs_of_texts(["a " * 100_000 + "b " + "a " * 100_000 + "b"])[0]
    assert found.tolist() == [[0, 100_000, 1], [0, 200_002, 100_001], [100_001, 100_000, 1]]
    words = [f"w{k}" for k in range(70_000)]
    runs, _, rest = periodic_runs.runs_of_texts([" ".join(["x", *words, *words, *words[:5]])])
    assert runs.tolist() == [[1, 140_005, 70_000]]
    assert rest == [" ".join(["x", *words])]


def test_report_of_odd_tables(spark):
    cycle = "a b c d\te\nf  g " * 3
    rows = [(1, cycle, "r"), (1, cycle, "s"), (None, None, "t"), (3, "", "u"), (4, "x " * 12 + cycle, "v")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.run_report(docs).collect()
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        top = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        start, length, period = top or (None,) * 3
        digests = ("".join(f"{a},{n},{q}\n" for a, n, q in runs), collapsed(words, runs))
        digests = [hashlib.sha256(d.encode()).hexdigest() for d in digests]
        milli = 1000 * length // period if top else None
        assert (doc_id, len(runs), start, length, period, milli, *digests) in [tuple(r) for r in found]
    assert periodic_runs.run_report(docs.where(F.lit(False))).count() == 0
