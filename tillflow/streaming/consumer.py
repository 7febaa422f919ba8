"""The consumer job as a Structured Streaming query.

Topic -> parse, repair, id and line total -> keyed result table, one
micro-batch at a time through ``foreachBatch``. Progress is recorded in the
checkpoint, each batch is written to its own folder of the keyed table (so a
batch replayed after a stop between write and commit replaces itself), and
ids come from message positions (so a replay re-creates the same ids). A
restart therefore neither loses nor repeats a row.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.enrich import messages_to_results
from tillflow.sinks.keyed_table import KeyedTable, writer_name
from tillflow.sources.topic import TopicSource, read_topic_stream

# Room for batch numbers below the start time in a row's version.
BATCH_BITS = 20


def start_stream(df: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame, int], None],
                 trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a batch writer, checkpointed; ``trigger`` as ``DataStreamWriter.trigger`` takes."""
    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def keyed_batch_writer(table: KeyedTable, checkpoint: str,
                       after_write: Callable[[int], None] | None = None,
                       version_col: str | None = None,
                       transform: Callable[[DataFrame], DataFrame] | None = None,
                       ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch to ``table``.

    ``transform`` turns the micro-batch into table rows. ``version_col`` names a
    column holding the row version; by default versions grow with the time the
    writer was started, then with the batch number, so a writer with a new
    checkpoint, whose batches count from 0 again, still overwrites older rows.
    ``after_write`` runs after the write and before the batch is committed.
    """
    writer = writer_name(checkpoint)
    started = int(time.time() * 1000) << BATCH_BITS

    def write(batch: DataFrame, batch_id: int) -> None:
        if transform is not None:
            batch = transform(batch)
        version = batch[version_col] if version_col else F.lit(started + batch_id)
        table.write(batch, writer, batch_id, version=version)
        if after_write is not None:
            after_write(batch_id)

    return write


def start_consumer(
    spark: SparkSession,
    source: TopicSource,
    table: KeyedTable,
    checkpoint: str,
    trigger: dict | None = None,
    id_mode: str = "position",
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the consumer: topic stream -> stored rows -> keyed table."""
    writer = keyed_batch_writer(
        table, checkpoint, after_write,
        transform=lambda batch: messages_to_results(batch, id_mode=id_mode),
    )
    return start_stream(read_topic_stream(spark, source), checkpoint, writer, trigger)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait until a query has processed everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_bounded(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
