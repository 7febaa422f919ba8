"""Byte-level BPE through a transducer that is determinised as it reads.

The merges are compiled into a machine that reads a piece byte by byte. Every
prefix of a piece ends in exactly one last token, so the machine follows all
tokens that the next bytes may complete: each hypothesis holds the tokens before
it that are not yet certain, and the bytes of the token it is reading. A token
is emitted when all hypotheses agree on it. The sets of hypotheses are states;
a transition is worked out when first needed, and the first ones are remembered.

Decoding turns ids into bytes and runs them through an incremental UTF-8
decoder, so characters may be cut anywhere between tokens.

NULL text counts as empty and has no tokens.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.corpus import bound_text_batches, read_corpus_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# How the rank files expect text to be split; each match is encoded by itself.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# What a worker remembers: the first transitions and chunks that it meets, the latest
# chunks besides, and which tokens may follow each other.
KNOWN_TRANSITIONS = 150_000
KNOWN_CHUNKS = 200_000
LATEST_CHUNKS = 100_000
KNOWN_NEIGHBOURS = 200_000
# Ids decoded at a time.
DECODE_IDS = 65_536

# A hypothesis: tokens not yet emitted, the last token before the current one, bytes read of it.
Hypothesis = tuple[tuple[int, ...], int, bytes]

# Later than any merge.
NEVER = 1 << 32


class _State(dict[int, "tuple[tuple[int, ...], _State]"]):
    """Hypotheses, and per next byte the tokens that become certain and the state after it."""

    __slots__ = ("hypotheses",)

    def __init__(self, hypotheses: tuple[Hypothesis, ...]):
        self.hypotheses = hypotheses


class _Chunks(dict[str, "bytes | None"]):
    """Ids of the text after a space; None if white space at an edge joins it to its neighbours.

    The first chunks seen are remembered, since frequent ones come early, and so are
    the latest.
    """

    def __init__(self, coder: ByteBpe):
        self.coder = coder
        self.latest: dict[str, bytes | None] = {}

    def __missing__(self, chunk: str) -> bytes | None:
        if chunk in self.latest:
            return self.latest[chunk]
        apart = chunk and not (chunk[0].isspace() or chunk[-1].isspace())
        ids = self.coder.encode_whole(f" {chunk}") if apart else None
        if len(self) < KNOWN_CHUNKS:
            self[chunk] = ids
        else:
            if len(self.latest) >= LATEST_CHUNKS:
                self.latest.clear()
            self.latest[chunk] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.prefixes = {t[:n]: t[:n] for t in self.ranks for n in range(1, len(t) + 1)}
        self.parts: dict[int, tuple[int, ...]] = {}
        self.borders: tuple[dict[int, list[int]], ...] = ({}, {})
        self.chunks = _Chunks(self)
        self.neighbours: dict[int, bool] = {}
        self.start = _State((((), -1, b""),))
        self.states = {self.start.hypotheses: self.start}
        self.known = 0

    def merged(self, piece: bytes, before: int = NEVER) -> list[bytes]:
        """Plain BPE: join the neighbours of least rank until none can be joined.

        Only merges of a rank under ``before`` are made.
        """
        parts = [piece[k : k + 1] for k in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            if (rank := min(ranks)) >= before:
                break
            k = ranks.index(rank)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _parts(self, rank: int) -> tuple[int, ...]:
        """The two tokens that a token is merged from; none for a byte, others if no merge makes it."""
        if rank not in self.parts:
            token = self.tokens[rank]
            halves = self.merged(token, rank) if len(token) > 1 else []
            self.parts[rank] = tuple(self.ranks[h] for h in halves)
        return self.parts[rank]

    def _border(self, rank: int, side: int) -> list[int]:
        """What stands at one side of a token while it is merged, from a byte to the token."""
        known = self.borders[side]
        if rank not in known:
            parts = self._parts(rank)
            known[rank] = [*self._border(parts[-side], side), rank] if parts else [rank]
        return known[rank]

    def _follows(self, last: int, rank: int) -> bool:
        """Whether the merges leave a token whole after the token ``last``.

        A token's parts have lower ranks than the token, so merges happen in the
        order of rank: what stands left and right of the border grows in that
        order, unless a merge across the border comes first.
        """
        if len(self._parts(rank)) not in (0, 2):
            return False
        if last < 0:
            return True
        left, right = self._border(last, 1), self._border(rank, 0)
        i = j = 0
        while True:
            across = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], NEVER)
            next_left = left[i + 1] if i + 1 < len(left) else NEVER
            next_right = right[j + 1] if j + 1 < len(right) else NEVER
            if across < next_left and across <= next_right and across < NEVER:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _move(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        """Tokens that become certain with the next byte, and the next state."""
        after: list[Hypothesis] = []
        for pending, last, read in state.hypotheses:
            read = self.prefixes.get(read + bytes((byte,)))
            if read is None:
                continue
            after.append((pending, last, read))
            rank = self.ranks.get(read)
            if rank is None:
                continue
            pair = last << 32 | rank
            follows = self.neighbours.get(pair)
            if follows is None:
                follows = self._follows(last, rank)
                if len(self.neighbours) < KNOWN_NEIGHBOURS:
                    self.neighbours[pair] = follows
            if follows:
                after.append(((*pending, rank), rank, b""))
        certain = after[0][0]
        for pending, _, _ in after:
            while pending[: len(certain)] != certain:
                certain = certain[:-1]
        cut = len(certain)
        key = tuple((h[0][cut:], h[1], h[2]) for h in after) if cut else tuple(after)
        following = self.states.get(key) or _State(key)
        if self.known < KNOWN_TRANSITIONS:
            self.known += 1
            self.states[key] = following
            state[byte] = certain, following
        return certain, following

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if (rank := self.ranks.get(piece)) is not None:
            return [rank]
        out: list[int] = []
        state = self.start
        for byte in piece:
            certain, state = state.get(byte) or self._move(state, byte)
            if certain:
                out += certain
        return out + next(list(h[0]) for h in state.hypotheses if not h[2])

    def encode_whole(self, text: str) -> bytes:
        """Ids of a text, split as a whole."""
        ids: list[int] = []
        for piece in SPLIT.findall(text):
            ids += self.encode_piece(piece.encode("utf-8", "surrogatepass"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers.

        A space between two other characters starts a new match, so the text is
        encoded chunk by chunk and repeated chunks are looked up. Other white
        space at a chunk's edge is part of a longer match; such a text is split
        as a whole.
        """
        first, *rest = text.split(" ")
        known = list(map(self.chunks.__getitem__, rest))
        if None in known or first[-1:].isspace() or (rest and not first):
            return self.encode_whole(text)
        return self.encode_whole(first) + b"".join(known)

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of a stream of ids, as soon as its characters are complete."""
        decoder = codecs.getincrementaldecoder("utf-8")("surrogatepass")
        tokens = map(self.tokens.__getitem__, ids)
        while batch := b"".join(islice(tokens, DECODE_IDS)):
            yield decoder.decode(batch)
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def _coder(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def rank_file_bytes(tokenizers: str | None = None) -> bytes:
    """The rank file in a folder of tokenizers, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, rank_file: bytes, keep_encoder: bool = True) -> DataFrame:
    """doc_id, ids (binary, little-endian 32-bit) and the text decoded from them.

    Workers keep what the encoder has learned for their next task. Where they go on to
    other work that needs the memory, ``keep_encoder=False`` lets them drop it after each task.
    """
    bound_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _coder(shared.value)
        try:
            for batch in batches:
                ids = [coder.encode(t or "") for t in batch["text"]]
                texts = ["".join(coder.decode(np.frombuffer(i, "<u4").tolist())) for i in ids]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": ids, "decoded": texts})
        finally:
            if not keep_encoder:
                _coder.cache_clear()

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInPandas(coded, f"doc_id {kind}, ids binary, decoded string")


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Number and checksum of each document's ids, and the checksum of the decoded text."""
    return encode_and_decode(docs, rank_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def byte_bpe_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again."""
    return token_digests(read_corpus_table(spark, folder, "documents"), rank_file_bytes())
