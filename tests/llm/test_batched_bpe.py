"""Batched merge rounds against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm import batched_bpe


@pytest.fixture(scope="module")
def definition():
    return batched_bpe.tokenizer_definition()


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def made_up_texts() -> list[str]:
    """Texts invented for the test: odd white space, special tokens, endless words."""
    rng = random.Random(5)
    return [
        "",
        " ",
        "a",
        "It's we'll  'tis\n\n  so.\n",
        "before<|endoftext|> after <|endoftext|>",
        "՘a b࢏ <|endoftext|>՘ ՘",
        "\x85\xa0\x1c\x1d x\t",
        "éè 日本語 \U0001f642\U0001f642",
        "a" * 5001,
        "ab" * 3000 + " " + "=-" * 400,
        "".join(rng.choice("abcdefgh") for _ in range(20_000)),
        "".join(rng.choice("ab") for _ in range(9_000)),
        "".join(chr(rng.randrange(1, 0xD000)) for _ in range(5_000)),
        *("".join(rng.choice("ab c'\n.1") for _ in range(rng.randrange(40))) for _ in range(500)),
    ]


def test_ids_and_decoded_text_equal_the_library(definition, library):
    texts = made_up_texts()
    coder = batched_bpe.BatchedBpe(definition)
    for _ in range(2):  # the second time from memory
        ids, ends = coder.encode(texts)
        parts = np.split(ids, ends[:-1])
        expected = library.encode_batch(texts, add_special_tokens=False)
        assert [p.tolist() for p in parts] == [e.ids for e in expected]
        assert [coder.decode(p) for p in parts] == texts


def test_memory_is_dropped_without_changing_ids(definition, library, monkeypatch):
    monkeypatch.setattr(batched_bpe, "KNOWN_PARTS", 3)
    coder = batched_bpe.BatchedBpe(definition)
    for text in ["one two three four five", "", "two  spaces", "five four three two one"]:
        assert coder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_one_endless_word_takes_few_rounds(definition, library):
    word = "ab" * 200_000 + "a" * 600_000
    coder = batched_bpe.BatchedBpe(definition)
    ids, _ = coder.encode([word])
    assert coder.decode(ids) == word
    assert len(ids) == len(library.encode(word, add_special_tokens=False).ids)


def test_digests_of_odd_tables(spark, definition, library):
    rows = [(1, "some words", "x"), (1, "some words", "y"), (None, None, "z"), (4, "", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = sorted(map(tuple, batched_bpe.id_digests(docs, definition).collect()), key=str)

    def expected(doc_id, text):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), text))
        return (doc_id, len(ids), *digests)

    assert found == sorted((expected(i, t or "") for i, t, _ in rows), key=str)
    assert batched_bpe.id_digests(docs.where(F.lit(False)), definition).count() == 0


def test_job_over_all_documents(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = {r.doc_id: r for r in batched_bpe.batched_bpe_job(spark, small_dir).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
