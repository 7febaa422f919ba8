"""Token ids in files of independent zstandard frames, one frame per document.

A file is a row of frames followed by a seek table, itself a skippable frame in
zstandard's seekable format: per frame its compressed size, its full size and a
checksum of its content, then the number of frames. Any zstandard tool can read
the file; a reader that wants some documents opens only their frames. The last
frame lists the document ids. Files follow each other in the order of document
ids, and so do the documents in them.

Files go to a store that both Spark and pyarrow can reach. A task that runs
again writes a file of its own; only files in the returned manifest count.

NULL text counts as empty and leaves the end id alone. Rows that repeat a
``doc_id`` are stored next to each other.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.corpus import read_corpus_table, stored
from tillflow.session import run_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# zstandard's seekable format.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
ENTRY = struct.Struct("<III")
FOOTER = struct.Struct("<IBI")

# Parts of text whose ids a worker remembers before it starts anew, and texts encoded at a time.
KNOWN_CHUNKS = 600_000
DOCS_AT_ONCE = 256
PARTS_AT_ONCE = 64

MANIFEST = "path string, part int, n_docs long, n_tokens long"


class _Numbered(dict):
    """Numbers each key when it is first asked for."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number


class WordTokenizer:
    """Encodes texts through a tokenizer that treats the parts between spaces alone.

    The ids of all parts seen lie in one array, and each part has a number that tells where.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.chunks = _Numbered()
        self.ids, self.ends = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _coded(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, and how many each has; parts are handed over many to a text."""
        rows = [parts[k : k + PARTS_AT_ONCE] for k in range(0, len(parts), PARTS_AT_ONCE)]
        coded = self.tokenizer.encode_batch([" ".join(row) for row in rows], add_special_tokens=False)
        counts = []
        for row, text in zip(rows, coded):
            ends = np.cumsum(np.fromiter(map(len, row), np.int64, len(row)) + 1)
            starts = np.fromiter((start for start, _ in text.offsets), np.int64, len(text))
            counts.append(np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(row)))
        ids = np.fromiter(chain.from_iterable(text.ids for text in coded), "<u4")
        return ids, np.concatenate(counts)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        if len(self.chunks) > KNOWN_CHUNKS:
            self.forget()
        known = len(self.chunks)
        cut = [t.replace("\n", " ").split(" ") for t in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        numbers = np.fromiter(
            map(self.chunks.__getitem__, chain.from_iterable(cut)), np.int64, int(sizes.sum())
        )
        if len(self.chunks) > known:
            new = [*islice(reversed(self.chunks), len(self.chunks) - known)][::-1]
            fresh, counts = self._coded(new)
            self.ids = np.concatenate([self.ids, fresh])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        starts = self.ends[numbers]
        counts = self.ends[numbers + 1] - starts
        until = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(starts - until[:-1], counts) + np.arange(until[-1])]
        bounds = until[np.concatenate([[0], np.cumsum(sizes)])]
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    if definition not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


class FrameWriter:
    """Writes frames to an open file, then the seek table."""

    def __init__(self, file):
        self.file, self.entries = file, []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def add(self, content: bytes) -> None:
        frame = self.compressor.compress(content)
        checksum = xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
        self.entries.append(ENTRY.pack(len(frame), len(content), checksum))
        self.file.write(frame)

    def finish(self) -> None:
        table = b"".join(self.entries) + FOOTER.pack(len(self.entries), WITH_CHECKSUMS, SEEKABLE_MAGIC)
        self.file.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads single frames of a file by their number."""

    def __init__(self, file):
        self.file, size = file, file.size()
        file.seek(size - FOOTER.size)
        count, _, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file has no seek table")
        file.seek(size - FOOTER.size - count * ENTRY.size)
        table = np.frombuffer(file.read(count * ENTRY.size), "<u4").reshape(count, 3)
        self.sizes, self.checksums = table[:, 0].astype(np.int64), table[:, 2]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.decompressor = zstandard.ZstdDecompressor()

    def frame(self, number: int) -> bytes:
        self.file.seek(int(self.starts[number]))
        content = self.decompressor.decompress(self.file.read(int(self.sizes[number])))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.checksums[number]:
            raise ValueError(f"frame {number} is damaged")
        return content

    def doc_ids(self) -> np.ndarray:
        return np.frombuffer(self.frame(len(self.sizes) - 1), "<i8")

    def ids(self, position: int) -> bytes:
        """Ids of the document at this position of the file."""
        return self.frame(position)


def tokenizer_definition(tokenizers: str | None = None) -> str:
    """The tokenizer's file in a folder of tokenizers, by default the one in TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = END_ID) -> DataFrame:
    """Writes the ids of all documents below ``folder``; returns the stored manifest of files.

    Documents without an id get -1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = struct.pack("<I", end_id)

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shared.value)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        for batch in batches:
            if len(batch):
                break
        else:
            return
        part, n_tokens, doc_ids = int(batch["part"].iloc[0]), 0, []
        path = f"{root}/{part:06d}-{uuid.uuid4().hex}.zst"
        with store.open_output_stream(path, compression=None) as file:
            writer = FrameWriter(file)
            for batch in chain([batch], batches):
                for k in range(0, len(batch), DOCS_AT_ONCE):
                    some = batch.iloc[k : k + DOCS_AT_ONCE]
                    doc_ids.append(some["doc_id"].to_numpy("<i8"))
                    for ids in tokenizer.encode(some["text"].tolist()):
                        writer.add(ids + end)
                        n_tokens += len(ids) // 4 + 1
            writer.add(np.concatenate(doc_ids).tobytes())
            writer.finish()
        row = {"path": path, "part": part, "n_docs": sum(map(len, doc_ids)), "n_tokens": n_tokens}
        yield pd.DataFrame([row])

    ordered = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    return stored(ordered.withColumn("part", F.spark_partition_id()).mapInPandas(written, MANIFEST))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (binary), from the files."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["path"], batch["first"]):
                with store.open_input_file(path) as file:
                    reader = FrameReader(file)
                    doc_ids = reader.doc_ids()
                    for k in range(0, len(doc_ids), DOCS_AT_ONCE):
                        some = doc_ids[k : k + DOCS_AT_ONCE]
                        ids = [reader.ids(k + n) for n in range(len(some))]
                        sizes = np.array([len(i) // 4 for i in ids])
                        starts = start + np.cumsum(sizes) - sizes
                        start += int(sizes.sum())
                        yield pd.DataFrame({"doc_id": some, "start": starts, "ids": ids})

    spread = files.select("path", "first").repartition(max(1, manifest.count()), "path")
    return spread.mapInPandas(read, "doc_id long, start long, ids binary")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the ids of all documents to token files and reports each from the files."""
    out = run_folder(spark, "token-files")
    docs = read_corpus_table(spark, folder, "documents")
    manifest = write_token_files(docs, out, tokenizer_definition())
    return read_token_files(manifest, out).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
