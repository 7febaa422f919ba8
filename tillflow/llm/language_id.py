"""Language of a text, from Bloom filters that hold all languages at once.

For each language the character n-grams that are frequent in its training texts
are put into a Bloom filter. The filters of all languages share their slots: a
slot is a bitmask with one bit per language, in as many words of 64 bits as it
takes, and the AND of an n-gram's slots
names every language that has it. A text's n-grams vote: per language the set
bits are counted, the share expected from false positives is taken off, and the
language with the most left wins. Its part of all votes is the score.

A text that is NULL or has no letter is ``und`` with score 0. So is every text
when there was nothing to learn from. Of languages with equal votes the first by
name wins. Rows that repeat are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.corpus import bound_text_batches, read_corpus_table, stored

UNDETERMINED = "und"
NGRAM = 4
SLOTS = 1 << 18
HASHES = 3

# An n-gram belongs to a language that has it this often, and this often against the language
# that has it most.
LEAST_FREQUENCY = 2e-5
LEAST_RATIO = 0.2

# N-grams kept per language bound the filter.
NGRAMS_PER_LANGUAGE = 20_000

# Characters whose n-grams are counted at a time.
PIECE = 1 << 18

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_SPACE = ord(" ")


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Codes of a text's n-grams over lower-case letters, with runs of others as one space."""
    for start in range(0, len(text), PIECE):
        piece = f" {text[start : start + PIECE + NGRAM - 1].lower()} "
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        small = chars < 0x80
        other = small & ((chars < 97) | (chars > 122))
        if not small.all():
            rare = np.unique(chars[~small])
            marks = rare[[not chr(c).isalpha() for c in rare]]
            other |= np.isin(chars, marks)
        chars = np.where(other, _SPACE, chars)
        chars = chars[~(other & np.roll(other, 1))] if other.any() else chars
        code = np.zeros(max(0, len(chars) - NGRAM + 1), np.uint64)
        for k in range(NGRAM):
            code = code * _ODD[0] + chars[k : k + len(code)].astype(np.uint64)
        yield code


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each n-gram occurs per language, summed over many texts at a time."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            ends = texts.str.len().cumsum() // PIECE
            for _, some in texts.groupby(ends):
                for codes in ngrams("\n".join(some)):
                    code, n = np.unique(codes, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "code": code.view(np.int64), "n": n})


def ngram_frequencies(labelled: DataFrame) -> DataFrame:
    """The n-grams that characterise each language: (lang, code).

    Counts cover all labelled texts with a text and a language.
    """
    bound_text_batches(labelled.sparkSession)
    texts = labelled.where("text is not null and lang is not null").select(
        F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")
    )
    counts = texts.mapInPandas(_counted, "lang string, code long, n long")
    counts = stored(counts.groupBy("lang", "code").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang")
    shares = shares.select("lang", "code", (F.col("n") / F.col("total")).alias("share"))
    shares = shares.where(F.col("share") >= LEAST_FREQUENCY)
    most = shares.groupBy("code").agg(F.max("share").alias("most"))
    return shares.join(most, "code").where(F.col("share") >= LEAST_RATIO * F.col("most"))


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters.

    ``slots[i // 64, k]`` has bit ``i % 64`` set if language ``i`` uses slot ``k``.
    """

    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray

    @staticmethod
    def _places(codes: np.ndarray) -> list[np.ndarray]:
        mixed = (codes ^ (codes >> np.uint64(29))) * _ODD[1]
        step = ((codes * _ODD[2]) >> np.uint64(40)) | np.uint64(1)
        first = mixed >> np.uint64(20)
        return [((first + np.uint64(k) * step) % np.uint64(SLOTS)).astype(np.int64) for k in range(HASHES)]

    @classmethod
    def learned(cls, labelled: DataFrame) -> LanguageFilters:
        """Filters over the most frequent n-grams of each language of the labelled texts."""
        best = Window.partitionBy("lang").orderBy(F.desc("share"), "code")
        rows = ngram_frequencies(labelled).withColumn("rank", F.row_number().over(best))
        rows = rows.where(F.col("rank") <= NGRAMS_PER_LANGUAGE).select("lang", "code").toPandas()
        by_language = dict(iter(rows.groupby("lang")["code"]))
        languages = sorted(by_language)
        slots = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
        false_rate = np.zeros(len(languages))
        for k, lang in enumerate(languages):
            word, bit = slots[k // 64], np.uint64(1 << k % 64)
            for place in cls._places(by_language[lang].to_numpy(np.int64).view(np.uint64)):
                word[place] |= bit
            false_rate[k] = (np.count_nonzero(word & bit) / SLOTS) ** HASHES
        return cls(languages, slots, false_rate)

    def votes(self, text: str) -> np.ndarray:
        """Per language, how many n-grams of the text it has, false positives taken off."""
        held, total = np.zeros(len(self.languages)), 0
        for codes in ngrams(text):
            places = self._places(codes)
            for first, word in zip(range(0, len(held), 64), self.slots):
                masks = np.bitwise_and.reduce([word[p] for p in places])
                for bit in range(min(64, len(held) - first)):
                    held[first + bit] += np.count_nonzero(masks & np.uint64(1 << bit))
            total += len(codes)
        return np.maximum(0, (held - total * self.false_rate) / (1 - self.false_rate))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text, and its part of all votes."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        votes = self.votes(text)
        best = int(votes.argmax())
        return self.languages[best], float(votes[best] / votes.sum()) if votes[best] else 0.0


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The rows as ``row``, with ``lang_pred`` and ``score``; only the text is looked at."""
    bound_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.predict(t) for t in texts]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # Else a filter on the language would run the prediction a second time, in workers of its own.
    udf = F.pandas_udf(predicted, "lang_pred string, score double").asNondeterministic()
    rows = docs.select(F.struct("*").alias("row"), udf(F.col("text").cast("string")).alias("found"))
    return rows.select("row", "found.lang_pred", "found.score")


def label_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Documents whose language is known, with it in a column ``lang`` if they have one."""
    found = identify_languages(docs, filters).where(F.col("lang_pred") != UNDETERMINED)
    new = {"lang": F.col("lang_pred")}
    return found.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def is_held_out() -> Column:
    """A quarter of all documents, by checksum of the id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame) -> LanguageFilters:
    """Filters learned from the labelled documents that are not held out."""
    return LanguageFilters.learned(docs.where(~F.coalesce(is_held_out(), F.lit(False))))


def language_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_corpus_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), train(docs))
    return found.select("row.doc_id", "lang_pred", "score").select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
