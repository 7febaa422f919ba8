"""Replaying the source table as an endless, paced stream of random draws.

For load tests of the consumer: a ``rate-micro-batch`` source numbers the
draws and emits ``rate`` of them per trigger; draw ``d`` picks the source row
of rank ``hash(seed, d) mod N``, joined from an index table stored bucketed by
index, so each micro-batch shuffles only its draws. They are looked up by hash, so
the index is read once per micro-batch and never sorted. The rate changes the
timing only, never which row a draw picks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.sampling import bucketed_index, draw_index, index_name, index_of_rank, range_sizes
from tillflow.session import join_path


def replay_draws(rows: DataFrame, index_path: str, rate: int, seed: int,
                 order_col: str = "row_no") -> DataFrame:
    """The streaming DataFrame of draws: ``draw`` and every column of the drawn row.

    An index that this session has stored at ``index_path`` before is used again, so
    streams share a path only if they draw from the same rows.
    """
    spark = rows.sparkSession
    if spark.catalog.tableExists(index_name(index_path)):
        indexed = spark.table(index_name(index_path))
    elif rows.isEmpty():
        raise ValueError("cannot replay an empty source table")
    else:
        indexed = bucketed_index(rows, index_path, order_col)
    sizes = range_sizes(indexed)
    rank = draw_index(seed, "draw", sum(n for _, n in sizes))
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(int(rate)))
        .option("numPartitions", str(max(1, spark.sparkContext.defaultParallelism)))
        .load()
        .select(F.col("value").alias("draw"))
    )
    picks = ticks.withColumn("idx", index_of_rank(rank, sizes))
    picked = picks.hint("shuffle_hash").join(indexed, "idx")
    return picked.select("draw", *rows.columns)


def start_replay(rows: DataFrame, folder: str, rate: int, seed: int,
                 interval: str = "1 second") -> StreamingQuery:
    """Start replaying ``rows`` into Parquet files under ``folder`` until stopped.

    ``rate`` draws are emitted per ``interval``; progress is checkpointed under
    ``folder`` so a restart continues with the next draw number.
    """
    draws = replay_draws(rows, join_path(folder, "index"), rate, seed)
    return (
        draws.writeStream.format("parquet")
        .option("path", join_path(folder, "draws"))
        .option("checkpointLocation", join_path(folder, "checkpoint"))
        .trigger(processingTime=interval)
        .start()
    )
