"""Stretches of a text that repeat with a fixed period, found by block convolution.

Texts are rows of words, numbered so that equal words have equal numbers. For
periods of 2B up to 4B words, the row is cut into blocks of B words, B a power of
two. Every run of such a period holds a whole block within its first period, and
that block stands again one period later. So each block is slid over the words
2B to 4B further on: the sums of squared differences of the numbers, computed for
all shifts at once by a number-theoretic transform, are zero where the block
stands again. Those distances are then extended word by word in both directions.
The sums are taken modulo a prime, so a block is compared once more before it counts.

Two kinds of blocks need no transform: those with a word that does not come
again within 4B words, and those deep inside a run of a period up to B, where no
other period can begin. Periods under 8 words are compared directly.

A run is a stretch with a smallest period, at least twice as long as that period
and at least ``shortest`` words long, that no word beside it continues. NULL and
empty texts have no words and no runs. Rows are judged one by one, so repeated
rows and ids give repeated results; an empty table gives an empty one; other
columns are not read. Work grows with a text's length times the square of its
logarithm, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus import bound_text_batches

# A prime of the form k * 2^27 + 1 below 2^31, and a generator of its multiplicative group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31

# Words of the smallest block; periods under twice as many are compared directly.
SMALLEST_BLOCK = 4
# Numbers that one transform or comparison holds at a time, unless a single block is larger.
CELLS = 1 << 20

FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the result is in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.empty_like(pairs)
        rows[:, :, 0] = (left + right) % PRIME
        rows[:, :, 1] = (left + PRIME - right) * _roots(half, False) % PRIME
        half //= 2
    return rows.reshape(count, size)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Inverse of :func:`transform`."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % PRIME
        rows = np.empty_like(pairs)
        rows[:, :, 0] = (left + right) % PRIME
        rows[:, :, 1] = (left + PRIME - right) % PRIME
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % PRIME


def _mismatch(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo the prime, of each block at each place of its window."""
    count, size = blocks.shape
    padded = np.zeros((2, count, 4 * size), np.uint64)
    padded[0, :, :size] = blocks[:, ::-1]
    padded[1, :, : windows.shape[1]] = windows
    product = transform(padded[0]) * transform(padded[1]) % PRIME
    together = transform_back(product)[:, size - 1 : 3 * size - 1]
    squares = np.cumsum(padded[1] * padded[1] % PRIME, axis=1)
    squares = np.concatenate([np.zeros((count, 1), np.uint64), squares], axis=1)
    there = squares[:, size : 3 * size] - squares[:, : 2 * size]
    own = (padded[0] * padded[0] % PRIME).sum(axis=1, keepdims=True)
    return (own + there + 2 * (PRIME - together)) % PRIME


def _leads_out(row, starts, distances, size, around) -> np.ndarray:
    """Whether a block and its repetition may belong to a run that is not known yet.

    ``around`` has the start and end of a known run, of a period up to ``size``, at each
    word. A new run around such a block either goes past the known run's start or end,
    or begins anew right at its end; three words tell whether it can.
    """
    first, end = around[0][starts], around[1][starts]
    free = end < starts + size
    same = end >= starts + size + distances
    past_end = row.take(end, mode="clip") == row.take(end + distances, mode="clip")
    past_start = row[first - 1] == row.take(first - 1 + distances, mode="clip")
    anew = row.take(end, mode="clip") == row.take(end - distances, mode="clip")
    return free | (~same & (past_end | past_start | anew))


def _stands_again(row, starts, size, around) -> tuple[np.ndarray, np.ndarray]:
    """(block start, distance) wherever a block stands again 2 to 4 of its sizes further on."""
    at_once = max(1, CELLS // (4 * size))
    found_starts, found_distances = [starts[:0]], [starts[:0]]
    for k in range(0, len(starts), at_once):
        some = starts[k : k + at_once]
        blocks = row[some[:, None] + np.arange(size)]
        windows = row.take(some[:, None] + 2 * size + np.arange(3 * size - 1), mode="clip")
        which, shift = np.nonzero(_mismatch(blocks, windows) == 0)
        new = _leads_out(row, some[which], shift + 2 * size, size, around)
        which, shift = which[new], shift[new]
        step = max(1, CELLS // size)
        for n in range(0, len(which), step):
            block, place = which[n : n + step], shift[n : n + step]
            equal = (blocks[block] == windows[block[:, None], place[:, None] + np.arange(size)]).all(axis=1)
            found_starts.append(some[block[equal]])
            found_distances.append(place[equal] + 2 * size)
    return np.concatenate(found_starts), np.concatenate(found_distances)


def _equal_words(row: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal those ``distance`` further on."""
    count = np.zeros(len(at), np.int64)
    going, width = np.arange(len(at)), 8
    while len(going):
        here = (at[going] + count[going] * step)[:, None] + np.arange(width) * step
        there = here + distance[going, None]
        equal = row.take(here, mode="clip") == row.take(there, mode="clip")
        equal &= (here >= 0) & (there < len(row))
        whole = equal.all(axis=1)
        count[going] += np.where(whole, width, equal.argmin(axis=1))
        going = going[whole]
        width = max(8, min(2 * width, CELLS // max(1, len(going))))
    return count


def _extended(row: np.ndarray, starts: np.ndarray, distances: np.ndarray, size: int) -> np.ndarray:
    """(start, end, period) of the stretches around blocks that stand again."""
    order = np.lexsort((starts, distances))
    starts, distances = starts[order], distances[order]
    new = np.ones(len(starts), bool)
    new[1:] = (distances[1:] != distances[:-1]) | (starts[1:] != starts[:-1] + size)
    last = np.append(new[1:], True)[: len(new)]
    low, high, period = starts[new], starts[last] + size, distances[new]
    low = low - _equal_words(row, low - 1, period, -1)
    high = high + _equal_words(row, high, period, 1)
    return np.stack([low, high + period, period], axis=1)


def _short_periods(row: np.ndarray, shortest: int) -> list[np.ndarray]:
    """(start, end, period) of stretches with a period too short for blocks."""
    found = []
    for period in range(1, min(2 * SMALLEST_BLOCK, len(row))):
        equal = np.zeros(len(row) - period + 2, np.int8)
        equal[1:-1] = row[period:] == row[:-period]
        edges = np.diff(equal)
        low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long = high - low >= max(period, shortest - period)
        found.append(np.stack([low[long], high[long] + period, np.full(long.sum(), period)], axis=1))
    return found


def _longest_enough(stretches: np.ndarray, shortest: int) -> np.ndarray:
    """Each stretch once, by start, end and period, if it is long enough to be a run."""
    length = stretches[:, 1] - stretches[:, 0]
    return np.unique(stretches[length >= np.maximum(shortest, 2 * stretches[:, 2])], axis=0)


def runs_of(row: np.ndarray, longest: int, shortest: int = 12) -> np.ndarray:
    """(start, end, period) of all runs of a row of numbers from 0 up, by start, then period.

    No run is longer than ``longest``. A number that stands once is part of no run,
    so texts parted by such numbers can share a row.
    """
    found = _short_periods(row, shortest)
    order = np.argsort(row, kind="stable")
    again = np.full(len(row), len(row) + 4 * longest)
    same = row[order[1:]] == row[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    around = np.zeros((2, len(row)), np.int64)
    waiting = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    size = SMALLEST_BLOCK
    while 4 * size <= longest:
        # Runs whose period fits a block: nothing new begins deep inside them.
        known = (waiting[:, 2] <= size) & (waiting[:, 1] - waiting[:, 0] >= size)
        for start, end, _ in waiting[known]:
            nearer = around[1, start:end] < end
            around[0, start:end][nearer], around[1, start:end][nearer] = start, end
        waiting = waiting[waiting[:, 2] > size]
        whole = len(row) // size * size
        starts = np.flatnonzero((again[:whole] < 4 * size).reshape(-1, size).all(axis=1)) * size
        starts = starts[around[1][starts] < starts + 5 * size]
        if len(starts):
            stretches = _extended(row, *_stands_again(row, starts, size, around), size)
            found.append(_longest_enough(stretches, shortest))
            waiting = np.concatenate([waiting, found[-1]])
        size *= 2
    runs = _longest_enough(np.concatenate(found), shortest) if found else waiting
    # A stretch has the multiples of its period, too; the smallest comes first.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class _Numbered(dict):
    """Numbers each key when it is first asked for."""

    def __missing__(self, key) -> int:
        number = self[key] = len(self)
        return number


def runs_of_texts(texts: list[str], shortest: int = 12) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Runs (start, length, period) of all texts, how many each text has, and the collapsed texts."""
    words, ends = [], []
    for number, text in enumerate(texts):
        words += text.encode().split()
        ends.append(len(words))
        words.append(number)
    row = np.fromiter(map(_Numbered().__getitem__, words), np.int64, len(words))
    starts = np.concatenate([[0], np.array(ends, np.int64) + 1])[:-1]
    longest = int((np.array(ends) - starts).max(initial=0))
    runs = runs_of(row, longest, shortest)
    dropped = np.zeros(len(row), bool)
    for start, end, period in runs:
        dropped[start + period : end] = True
    of_text = np.searchsorted(ends, runs[:, 0])
    counts = np.bincount(of_text, minlength=len(texts))
    collapsed = []
    for start, end, count in zip(starts, ends, counts):
        kept = words[start:end]
        if count:
            kept = [w for w, drop in zip(kept, dropped[start:end]) if not drop]
        collapsed.append(b" ".join(kept).decode())
    start = runs[:, 0] - starts[of_text]
    return np.stack([start, runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1), counts, collapsed


def find_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """doc_id, runs by start then period, and the text with each run's first period only.

    Words are what stands between ASCII white space; the collapsed text joins those
    it keeps by single spaces.
    """
    bound_text_batches(docs.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, counts, collapsed = runs_of_texts(batch["text"].to_pylist(), shortest)
            fields = [pa.array(runs[:, k], pa.int64()) for k in range(3)]
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], lists, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"]
            )

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text.alias("text")).mapInArrow(found, f"doc_id {kind}, {FOUND}")


def run_report(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Per document the number of runs, its longest run, and checksums of all runs and the rest.

    Of equally long runs the first counts, then the one of smallest period;
    ``exponent_milli`` tells how often it repeats, in thousandths.
    """
    line = "concat_ws(',', r.start, r.length, r.period) || '\n'"
    lines = F.expr(f"array_join(transform(runs, r -> {line}), '')")
    # The greatest of these is the longest run, the first of several, with the smallest period.
    top = F.array_max(
        F.transform(
            "runs", lambda r: F.struct(r["length"], (-r["start"]).alias("sooner"), (-r["period"]).alias("finer"))
        )
    )
    return find_runs(docs, shortest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-top["sooner"]).alias("start"),
        top["length"].alias("length"),
        (-top["finer"]).alias("period"),
        F.floor(1000 * top["length"] / -top["finer"]).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
