"""Duplicates, shards, languages, tokens and vectors on small built tables."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillflow.llm import byte_bpe, embedding_dedup, language_id, minhash_dedup, sharding, token_files
from tillflow.llm.components import connected_components

from . import brute

ODD_TEXTS = [None, "", " ", "a", "a  b", " a", "b ", "a \n b", "\x1c a\x85b", "don't İß",
             "日本 \U0001f600\U0001f600", "ab" * 4000, "x " * 5000]


def _varied_texts() -> dict[int, str | None]:
    """Texts with copies, near copies at and around the threshold, and odd ones."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(10**6)}"
    texts: list[str | None] = list(ODD_TEXTS)
    for length in (5, 40, 120):
        base = [word() for _ in range(length)]
        texts += [" ".join(base), " ".join(base).upper()]
        for changes in range(1, 9):
            copy = list(base)
            for k in rng.sample(range(length), min(changes, length)):
                copy[k] = word()
            texts.append("\n".join(copy))
    return dict(enumerate(texts))


@pytest.mark.parametrize("block", [minhash_dedup.BLOCK, 4])
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK", block)
    texts = _varied_texts()
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").withColumn("a", F.lit(1))
    expected = brute.near_classes(texts)
    for r in minhash_dedup.near_duplicates(docs).collect():
        assert (r.n_shingles, r.component_id) == expected[r.doc_id]
        assert r.kept == (r.doc_id == r.component_id)
    kept = minhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (_, c) in expected.items() if c == d}


def test_near_duplicates_are_dropped_row_by_row(spark):
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcd"]
    rows = [(7, texts[0]), (3, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[2]),
            (None, texts[0]), (None, texts[3]), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = minhash_dedup.drop_near_duplicates(docs).collect()
    expected = [(3, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (None, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_the_pipeline_keeps_texts_that_differ_in_runs_of_five_words(spark):
    # One changed word of 44: similarity 0.82 by runs of four words, 0.78 by runs of five.
    words = [f"w{k}" for k in range(44)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:20], "new", *words[21:]])), (3, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {1, 2}


def test_connected_components(spark):
    edges = [(k, k + 1) for k in range(20)] + [(50, 40), (40, 50), (60, 60)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long"))
    expected = {k: 0 for k in range(21)} | {40: 40, 50: 40}
    assert {r.node: r.component for r in found.collect()} == expected
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    tree = sharding.EIGHT_SHARDS
    rows = sharding.assign_shards(docs, tree, sharding.add_shard(tree, 8)).collect()
    assert len(rows) == 4000 and {r.size for r in rows} == {3}
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 350 < len(slots) < 650
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {8} and 300 < len(moved) < 600


def test_languages(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    filters = language_id.train(docs)
    found = language_id.identify_languages(docs.where(language_id.is_held_out()), filters)
    right = found.agg(F.avg((F.col("row.lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert [filters.predict(t) for t in (None, "", "12 !")] == [("und", 0.0)] * 3
    assert language_id.train(docs.where("false")).predict("a text") == ("und", 0.0)


def test_more_languages_than_bits_of_a_word(spark):
    # Made-up languages, each with an alphabet of its own.
    texts = [(k, "".join(chr(0x4E00 + 20 * k + j % 20) for j in range(60)), f"l{k:03}") for k in range(150)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    filters = language_id.LanguageFilters.learned(rows)
    assert [filters.predict(text)[0] for _, text, _ in texts] == [lang for _, _, lang in texts]


def test_byte_bpe_equals_the_public_encoder():
    coder = byte_bpe.ByteBpe(byte_bpe.rank_file_bytes())
    public = tiktoken.Encoding(
        "same", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=coder.ranks, special_tokens={}
    )
    rng = random.Random(5)
    letters = "ab cd\n\t éö12.,'s \x1c\x85 日\U0001f600-  "
    texts = [t or "" for t in ODD_TEXTS]
    texts += ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]
    for text in texts:
        ids = np.frombuffer(coder.encode(text), "<u4").tolist()
        assert ids == public.encode_ordinary(text)
        assert "".join(coder.decode(ids)) == text


def test_token_files_round_trip(spark, tmp_path):
    texts = dict(enumerate(ODD_TEXTS))
    docs = spark.createDataFrame([*texts.items()][::-1], "doc_id long, text string")
    folder = f"file://{tmp_path}"
    manifest = token_files.write_token_files(docs, folder, token_files.tokenizer_definition())
    read = {r.doc_id: r for r in token_files.read_token_files(manifest, folder).collect()}
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    start = 0
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert np.frombuffer(read[doc_id].ids, "<u4").tolist() == ids and read[doc_id].start == start
        start += len(ids)


def test_words_are_encoded_alike_once_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_CHUNKS", 3)
    definition = token_files.tokenizer_definition()
    coder, whole = token_files.WordTokenizer(definition), Tokenizer.from_str(definition)
    for texts in (["", "a b c"], ["a  new\n\nword", "", "b new"]):
        expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == expected


def test_a_damaged_frame_is_noticed():
    file = io.BytesIO()
    writer = token_files.FrameWriter(file)
    for content in (b"one" * 50, b"two" * 50):
        writer.add(content)
    writer.finish()

    class Sized(io.BytesIO):
        def size(self) -> int:
            return len(self.getvalue())

    reader = token_files.FrameReader(Sized(file.getvalue()))
    assert reader.frame(1) == b"two" * 50
    reader.checksums = reader.checksums ^ np.uint32(1)
    with pytest.raises(ValueError):
        reader.frame(0)
    assert zlib.crc32(b"") == 0


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    near = base[:20] + 0.02 * rng.standard_normal((20, 16))
    crowd = base[30] + 0.02 * rng.standard_normal((40, 16))
    vectors = np.vstack([base, near, crowd]).astype(np.float32)
    rows = [(k, v.tolist(), k % 2 if 60 <= k < 80 else 0) for k, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, []]
    rows += [(200 + k, v, 0) for k, v in enumerate(odd)] + [(300, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in embedding_dedup.embedding_links(table).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    labels = np.array([r[2] for r in rows[: len(vectors)]])
    linked = (unit @ unit.T >= embedding_dedup.THRESHOLD) & (labels[:, None] == labels)
    for k in range(len(vectors)):
        assert found[k].n_links == linked[k].sum() - 1
        assert found[k].component_id == np.flatnonzero(linked[k])[0]
    assert all(found[k].n_links == 0 and found[k].kept for k in (200, 201, 202, 203, 204, 300))


def test_lone_pairs_meet_in_a_large_label(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MEETING", 4)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((4000, 32))
    vectors[:200] = vectors[200:400] + 0.3 * rng.standard_normal((200, 32))
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    graph = embedding_dedup.first_graph(embedding_dedup.unit_vectors(table), 3, 1, seed=0)
    met = graph.where("a < 200 and b = a + 200").select("a").distinct().count()
    assert met >= 190
