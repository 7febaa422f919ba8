"""Reading the corpus tables and joining small tables to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import ensure_checkpoint_dir, join_path, run_folder

# A joined table of at most this many rows is sent whole to every executor.
BROADCAST_ROWS = 200_000

# Whole texts are large rows, so Python workers take fewer at a time than Spark's default.
TEXTS_PER_BATCH = "1000"
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the corpus, stored as a Parquet file or a folder of part files."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def bound_text_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches, unless the session sets a size itself."""
    if spark.conf.get(BATCH_SETTING) == "10000":
        spark.conf.set(BATCH_SETTING, TEXTS_PER_BATCH)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Cuts the lineage: a lost executor costs a read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def keyed_rows(df: DataFrame) -> DataFrame:
    """(key, row): every row with a long key of its own, where ids may be missing or repeat.

    Keys follow from how rows lie in partitions, so they are stored once.
    """
    path = run_folder(df.sparkSession, "keyed-rows")
    keyed = df.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row"))
    keyed.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def join_small(df: DataFrame, small: DataFrame, on: str, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Inner join of a large table with one that is expected to be small.

    ``small`` should be stored. It is sent to the executors in parts of about
    ``rows`` rows, so their memory stays bounded and ``df`` is never shuffled;
    each part costs one more pass over ``df``.
    """
    parts = -(-small.count() // rows) or 1
    if parts == 1:
        return df.join(F.broadcast(small), on)
    part = F.pmod(F.xxhash64(on), F.lit(parts))
    joined = [df.join(F.broadcast(small.where(part == k)), on) for k in range(parts)]
    return reduce(DataFrame.unionAll, joined)


def joined_spans(spans: Column) -> Column:
    """An array of (kind, start, end) as the text ``kind:start:end,...``, in array order."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(
                ":", s["kind"], s["start"].cast("string"), s["end"].cast("string")
            ),
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans of the array have this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
