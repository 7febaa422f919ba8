"""Byte-level BPE for many words at once, in rounds of numpy merges.

The distinct words of a batch of texts lie one after the other in one flat array
of symbols. Each round finds the rank of every pair of neighbours by binary
search over the sorted keys of all merges, takes the lowest rank of each word and
joins all pairs that have it. A word whose pairs have no merge leaves the array.

A long word is judged in blocks as long as the longest token: a pair is joined
when neither its block nor the blocks beside it hold a lower rank, since no
merge further away can reach it first. So one endless word needs few rounds.

Ids and decoded text equal those of the ``tokenizers`` library with the same
file. NULL text counts as empty and has no ids; bytes that are not UTF-8 are read
as U+FFFD. Every row is encoded by itself, so repeated rows and ids give repeated
results, an empty table gives an empty one, and other columns are not read.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.corpus import bound_text_batches, read_corpus_table

TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level files expect text to be split; each match is encoded by itself.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Parts of text that a worker remembers before it starts anew.
KNOWN_PARTS = 500_000

# A pair without a merge.
NEVER = np.int64(1) << 40
# The number of a part that only its whole text tells how to split.
UNSURE = -1


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    letters = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}
    return [letters[b] for b in range(256)]


def _first_of_runs(changes: np.ndarray) -> np.ndarray:
    """For each position the last one at or before it where ``changes`` holds."""
    return np.maximum.accumulate(np.where(changes, np.arange(len(changes)), 0))


class _Numbered(dict):
    """Numbers each key when it is first asked for."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number


class BatchedBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        vocabulary = content["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        joined = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in pairs], np.int64)
        self.width = max(vocabulary.values()) + 1
        keys = joined[:, 0] * self.width + joined[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.products = keys[order], order, joined[:, 2]
        born = np.full(self.width, -1)
        born[joined[:, 2]] = np.arange(len(joined))
        if (born[joined[:, :2]].max(axis=1, initial=-1) >= np.arange(len(joined))).any():
            raise ValueError("a merge uses a token that a later merge makes")

        letters = byte_letters()
        self.byte_ids = np.array([vocabulary[c] for c in letters], np.int64)
        as_bytes = {ord(c): b for b, c in enumerate(letters)}
        tokens = {i: bytes(map(as_bytes.__getitem__, map(ord, t))) for t, i in vocabulary.items()}
        self.block = max(map(len, tokens.values()))
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        self.forget()

    def forget(self) -> None:
        """Drop all remembered parts; special tokens stay, as parts of one id."""
        self.known = _Numbered({(t, None, None): n for n, t in enumerate(self.special)})
        self.ids = np.array(list(self.special.values()), np.int32)
        self.ends = np.arange(len(self.special) + 1)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of symbols."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and how many each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        block = np.cumsum(place % self.block == 0)
        rank = np.full(len(symbols), NEVER)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
        done_words, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            going = np.minimum.reduceat(rank, starts) < NEVER
            going = np.repeat(going, np.diff(starts, append=len(word)))
            done_words.append(word[~going])
            done_symbols.append(symbols[~going])
            word, symbols, block, rank = word[going], symbols[going], block[going], rank[going]
            if len(symbols):
                word, symbols, block, rank = self._round(word, symbols, block, rank)
        word, symbols = np.concatenate(done_words or [word]), np.concatenate(done_symbols or [symbols])
        order = np.argsort(word, kind="stable")
        return symbols[order].astype(np.int32), np.bincount(word, minlength=len(words))

    def _round(self, word, symbols, block, rank):
        """Join the pairs of lowest rank, each where nothing near it comes first."""
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        lowest, of_word = np.minimum.reduceat(rank, starts), word[starts]
        beside = of_word[1:] == of_word[:-1]
        bound = lowest.copy()
        bound[1:] = np.where(beside, np.minimum(bound[1:], lowest[:-1]), bound[1:])
        bound[:-1] = np.where(beside, np.minimum(bound[:-1], lowest[1:]), bound[:-1])
        first = np.where((lowest == bound) & (lowest < NEVER), lowest, -1)
        chosen = rank == np.repeat(first, np.diff(starts, append=len(block)))
        # Equal neighbours overlap, as in 'aaa': every other pair counts, from the left.
        run = _first_of_runs(np.diff(rank, prepend=-1) != 0)
        chosen &= chosen[run] & ((np.arange(len(rank)) - run) % 2 == 0)

        left = np.flatnonzero(chosen)
        symbols[left] = self.products[rank[left]]
        kept = np.ones(len(symbols), bool)
        kept[left + 1] = False
        new_left = (np.cumsum(kept) - 1)[left]
        word, symbols, block, rank = word[kept], symbols[kept], block[kept], rank[kept]
        near = np.zeros(len(word) + 1, bool)
        near[new_left] = near[new_left - 1] = True
        changed = np.flatnonzero(near[:-1])
        rank[changed] = NEVER
        changed = changed[changed + 1 < len(word)]
        changed = changed[word[changed] == word[changed + 1]]
        rank[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
        return word, symbols, block, rank

    def _learn(self, names: list[str | tuple]) -> None:
        """Encode what is not remembered yet.

        A text names what follows a space, ``(text,)`` a text without that space, and
        ``(word, None)`` a word that must not be split.
        """
        letters = set("".join(n if isinstance(n, str) else n[0] for n in names))
        newer = {c for c in letters if unicodedata.category(c) == "Cn"}
        words, sizes = [], []
        for name in names:
            if isinstance(name, str):
                # White space at an edge, or newer letters than the tokenizer knows:
                # the whole text decides how this part is split.
                if not name or name[0].isspace() or name[-1].isspace() or not newer.isdisjoint(name):
                    self.known[name] = UNSURE
                    sizes.append(0)
                    continue
                cut = SPLIT.findall(f" {name}")
            else:
                cut = SPLIT.findall(name[0]) if len(name) == 1 else name[:1]
            words += cut
            sizes.append(len(cut))
        ids, counts = self.merge([w.encode() for w in words])
        until = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)]
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + until])

    def _whole(self, text: str) -> list[tuple]:
        """The words of a text that can't be looked up space by space."""
        newer = any(unicodedata.category(c) == "Cn" for c in set(text))
        out, at = [], 0
        for match in [*self.specials.finditer(text), None]:
            part = text[at : match.start()] if match else text[at:]
            if newer:
                out += [(part[a:b], None) for _, (a, b) in self.splitter.pre_tokenize_str(part)]
            elif part:
                out += zip(SPLIT.findall(part))
            if match:
                out.append((match[0], None, None))
                at = match.end()
        return out

    def _numbers(self, names: list) -> np.ndarray:
        """Where the ids of each name stand in the table; new names are encoded first."""
        first = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        if len(self.known) > first:
            new = list(islice(self.known, first, None))
            self._learn(new)
            if unsure := [first + k for k, n in enumerate(new) if self.known[n] == UNSURE]:
                numbers[np.isin(numbers, unsure)] = UNSURE
        return numbers

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text ends.

        A space between two other characters starts a new word, so texts are cut there
        and repeated parts looked up; texts with other white space at a cut are split
        as a whole.
        """
        if len(self.known) > KNOWN_PARTS:
            self.forget()
        names, sizes = [], []
        for text in texts:
            first, *rest = text.split(" ")
            if self.specials.search(text) or (rest and (not first or first[-1].isspace())):
                parts = self._whole(text)
            else:
                parts = [(first,), *rest] if text else rest
            names += parts
            sizes.append(len(parts))
        numbers = self._numbers(names)
        if (numbers == UNSURE).any():
            ends = np.cumsum(sizes)
            again = np.unique(np.searchsorted(ends, np.flatnonzero(numbers == UNSURE), side="right"))
            parts = np.split(numbers, ends[:-1])
            whole = [self._whole(texts[k]) for k in again]
            cut = np.split(self._numbers([n for w in whole for n in w]), np.cumsum([*map(len, whole)])[:-1])
            for k, words in zip(again, cut):
                parts[k] = words
            numbers, sizes = np.concatenate(parts), [*map(len, parts)]
        starts = self.ends[numbers]
        counts = self.ends[numbers + 1] - starts
        until = np.concatenate([[0], np.cumsum(counts)])
        from_table = np.repeat(starts - until[:-1], counts) + np.arange(until[-1])
        return self.ids[from_table], until[np.cumsum(sizes)]

    def decode(self, ids: np.ndarray) -> str:
        """Text of a row of ids; bytes that do not form characters become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


_coders: dict[str, BatchedBpe] = {}


def _coder(definition: str) -> BatchedBpe:
    if definition not in _coders:
        _coders.clear()
        _coders[definition] = BatchedBpe(definition)
    return _coders[definition]


def tokenizer_definition(tokenizers: str | None = None) -> str:
    """The tokenizer's file in a folder of tokenizers, by default the one in TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, ids (array of integers) and the text decoded from them."""
    bound_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        try:
            for batch in batches:
                ids, ends = coder.encode(batch["text"].to_pylist())
                starts = np.concatenate([[0], ends])
                texts = [coder.decode(ids[a:b]) for a, b in zip(starts, ends)]
                lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], lists, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"]
                )
        finally:
            coder.forget()

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text.alias("text")).mapInArrow(
        coded, f"doc_id {kind}, ids array<int>, decoded string"
    )


def id_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Number and checksum of each document's ids, and the checksum of the decoded text."""
    return encode_and_decode(docs, definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def batched_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by batched merges and decoded again."""
    return id_digests(read_corpus_table(spark, folder, "documents"), tokenizer_definition())
