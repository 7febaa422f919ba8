"""Pivotal grams against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tillflow.llm import spelling_variants as variants


def is_near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a != b and (a[k:] == b[k + 1 :] or (len(a) == len(b) and a[k + 1 :] == b[k + 1 :]))


def plain_variants(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans(variants.UPPER, variants.LOWER)
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in found.items() if len(w) >= 5 and c >= 3}
    near = {w: [o for o in n if abs(len(w) - len(o)) < 2 and is_near(w, o)] for w in n}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-n[o], o), default=None)
        form[word] = best if best and n[best] >= 2 * n[word] else None
    rows = set()
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return rows


def made_up_text(rng: random.Random) -> str:
    """Words of few letters, so that many are near each other; invented for the test."""
    words = ["".join(rng.choice("aabbcé") for _ in range(rng.randrange(3, 9))) for _ in range(60)]
    return " ".join(rng.choices(words, range(1, 61), k=400)).replace("bb", "B")


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    texts = [made_up_text(rng) for _ in range(40)] + [None, "", "bababab " * 500 + "abababa " * 300]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = variants.spelling_variants(docs).collect()
    assert len(found) == len(plain_variants(texts)) > 500
    assert {tuple(r) for r in found} == plain_variants(texts)


def test_an_empty_table_has_no_words(spark):
    docs = spark.createDataFrame([("some words " * 5,)], "text string").where(F.lit(False))
    assert variants.spelling_variants(docs).count() == 0
