"""Seeded sampling of the source table.

Exact draws with replacement need a dense row index 0..N-1. A window over the
whole table would run in one task, so the index is built from a range
partitioning instead: rows are range-partitioned and sorted by a unique
column, each row gets its position within its partition, and each partition
gets the number of rows before it (one small count per partition). The
indexed table is materialised once in the checkpoint folder, so both passes see
the same partitions, and a draw is a join on the index.

Bernoulli samples keep a row when a seeded hash of its key falls below the
fraction, so they do not depend on how the table is split into tasks.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import ensure_checkpoint_dir

_POSITION_BITS = 33
_UNIT_BITS = 53


def dense_index(df: DataFrame, order_col: str, index_col: str = "idx",
                partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``index_col`` = rank of ``order_col`` from 0, and return the row count.

    ``order_col`` must be unique and non-NULL. The result is the same whatever
    the number of partitions; it is materialised with ``checkpoint()``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n_parts, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_mid", _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: small and bounded by the partition count.
    total, before = 0, []
    for row in sorted(counts.collect()):
        before.append((row["_part"], total))
        total += row["_rows"]
    starts = spark.createDataFrame(before, "_part long, _start long")
    local = F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    indexed = (
        tagged.join(F.broadcast(starts), part == F.col("_part"))
        .withColumn(index_col, F.col("_start") + local)
        .drop("_mid", "_part", "_start")
    )
    return indexed, total


def index_name(path: str) -> str:
    """Catalog name of the index stored at ``path``; drop it when its readers have stopped."""
    return "default.tillflow_draw_index_" + hashlib.sha1(path.encode("utf-8")).hexdigest()


def bucketed_index(rows: DataFrame, path: str, order_col: str, buckets: int | None = None) -> DataFrame:
    """Store ``rows`` with an index ``idx``, bucketed by it, at ``path``; read them back.

    ``idx`` grows with ``order_col`` and has gaps: its high bits are the number of a range
    of rows and its low bits a row's position there, so the rows are written in one pass,
    before the ranges are counted. :func:`index_of_rank` leads from ranks to ``idx``.

    A stream of draws is joined with the index once per micro-batch. Read from
    a bucketed table, the index side is already partitioned by ``idx``, so each
    micro-batch shuffles only its draws and never the source table. The rows are
    dealt out by bucket first, so that each bucket is one file and not one per task.
    """
    spark = rows.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = index_name(path)
    indexed = (
        rows.repartitionByRange(n, order_col)
        .sortWithinPartitions(order_col)
        .withColumn("idx", F.monotonically_increasing_id())
    )
    (
        indexed.repartition(n, "idx").write.bucketBy(n, "idx").sortBy("idx")
        .option("path", path).format("parquet").saveAsTable(name)
    )
    return spark.table(name)


def range_sizes(indexed: DataFrame) -> list[tuple[int, int]]:
    """Number and row count of each range of a :func:`bucketed_index`, in order."""
    part = F.shiftright("idx", _POSITION_BITS)
    # One row per range: small and bounded by the partition count.
    counts = indexed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    return sorted((r["part"], r["rows"]) for r in counts.collect())


def index_of_rank(rank: Column, sizes: list[tuple[int, int]]) -> Column:
    """``idx`` of the row with this rank (from 0) in a :func:`bucketed_index`.

    Ranks are cut into equal steps, about as long as a range. Each step lists the few
    ranges that it meets: their first rank, and what leads from a rank there to ``idx``.
    """
    total = sum(rows for _, rows in sizes)
    bits = (total // len(sizes)).bit_length() - 1
    steps: list[list[str]] = [[] for _ in range(((total - 1) >> bits) + 1)]
    first = 0
    for part, rows in sizes:
        for step in range(first >> bits, ((first + rows - 1) >> bits) + 1):
            steps[step].append(f"array({first}L, {(part << _POSITION_BITS) - first}L)")
        first += rows
    table = F.expr("array(" + ", ".join(f"array({', '.join(step)})" for step in steps) + ")")
    ranges = F.get(table, F.shiftright(rank, bits).cast("int"))
    # What is added grows from range to range, so the last one begun has the largest.
    return rank + F.array_max(F.transform(ranges, lambda r: F.when(r[0] <= rank, r[1])))


def draw_index(seed: int, draw: Column | str, rows: int) -> Column:
    """Row index picked by ``draw``: a seeded 64-bit hash reduced modulo ``rows``."""
    d = F.col(draw) if isinstance(draw, str) else draw
    return F.pmod(F.xxhash64(F.lit(int(seed)), d), F.lit(int(rows)))


def draws_with_replacement(
    spark: SparkSession,
    source: DataFrame,
    n: int,
    seed: int,
    order_col: str = "row_no",
    draw_col: str = "draw",
    indexed: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """Exactly ``n`` independent uniform draws of ``source`` rows, with replacement.

    Draw ``d`` picks row ``hash(seed, d) mod N`` in ``order_col`` order, so the
    same seed and input give the same rows, and more draws begin with the same
    ones. An empty source is an error.
    """
    table, rows = indexed if indexed is not None else dense_index(source, order_col)
    if rows == 0:
        raise ValueError("cannot draw from an empty source table")
    draws = spark.range(0, int(n)).withColumnRenamed("id", draw_col)
    picks = draws.withColumn("idx", draw_index(seed, draw_col, rows))
    return picks.join(table, "idx").drop("idx")


def unit_hash(seed: int, key: Column | str) -> Column:
    """A uniform value in [0, 1) from a seeded 64-bit hash of ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    bits = F.xxhash64(F.lit(int(seed)), k).bitwiseAND((1 << _UNIT_BITS) - 1)
    return bits.cast("double") / F.lit(float(1 << _UNIT_BITS))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "row_no") -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision is a hash of the seed and the row's unique ``key``, so the
    same seed keeps the same rows however the table is split into tasks.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must lie in (0, 1]")
    return df.where(unit_hash(seed, key) < F.lit(float(fraction)))
