"""A corpus made ready for training: five stages, each over all the one before kept.

Language identification drops texts without a language; of near duplicates one
document stays; documents with benchmark passages go; personal data is masked;
the rest becomes token ids. Every stage but the last returns the columns of
``documents``; the last returns ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.llm import byte_bpe, decontamination, language_id, minhash_dedup, personal_data
from tillflow.llm.corpus import read_corpus_table
from tillflow.session import join_path, run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language, which replaces the one they claim."""
    return language_id.label_languages(docs, language_id.train(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, judged by runs of five words."""
    return minhash_dedup.drop_near_duplicates(docs, shingle_words=5)


def keep_unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.decontaminate(docs, read_corpus_table(spark, folder, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return byte_bpe.encode_and_decode(docs, byte_bpe.rank_file_bytes(), keep_encoder=False)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", keep_unseen_by_benchmarks),
    ("personal data masking", mask_people),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read by the next."""
    out = run_folder(spark, "corpus")
    docs = read_corpus_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = join_path(out, f"stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
