"""The producer as a running job: draws of source rows, published until stopped.

A ``rate-micro-batch`` source numbers the draws; each picks a source row at random and
becomes one message, whose offset is the draw's number. The stream's checkpoint lies in
the topic folder, so a later run goes on after the highest offset, and the file sink's
log counts each micro-batch once: readers of the folder never see a batch that was
interrupted and written again twice. The consumer may read along.

The rate changes the timing only. With a broker, messages go through Spark's Kafka
sink, which assigns the offsets itself and may send an interrupted batch again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.text import delimited_line
from tillflow.operators.producer import to_envelope
from tillflow.schemas import SOURCE_FIELDS, TOPIC
from tillflow.session import join_path, run_folder
from tillflow.sinks.files import matching_files
from tillflow.streaming.replay import replay_draws

# Where the file sink keeps the log of its files, and this job its own progress.
SINK_LOG, PROGRESS = "_spark_metadata", "_producer"


def start_producer(rows: DataFrame, rate: int, seed: int, path: str | None = None,
                   bootstrap_servers: str | None = None, topic: str = TOPIC,
                   checkpoint: str | None = None, interval: str = "1 second",
                   index_path: str | None = None) -> StreamingQuery:
    """Start publishing ``rate`` messages per ``interval`` until the query is stopped.

    The topic is a folder (``path``) or lives on a broker, which needs a
    ``checkpoint``. An empty source is an error, and so is a folder that holds messages
    of another writer, since readers would no longer see those. Runs of one session over
    the same rows can share the stored index of the rows by naming one ``index_path``.
    """
    spark = rows.sparkSession
    if not path and not (bootstrap_servers and checkpoint):
        raise ValueError("the producer needs a path, or bootstrap servers and a checkpoint")
    if path and matching_files(spark, join_path(path, "*.parquet")) and not matching_files(
        spark, join_path(path, SINK_LOG, "*")
    ):
        raise ValueError(f"{path} holds messages of another writer")
    index_path = index_path or join_path(run_folder(spark, "producer"), "index")
    draws = replay_draws(rows, index_path, rate, seed)
    lines = draws.select("draw", delimited_line(rows.schema, SOURCE_FIELDS).alias("line"))
    messages = to_envelope(lines, offset="draw", topic=topic)
    if path:
        writer = messages.writeStream.format("parquet").option("path", path)
        checkpoint = checkpoint or join_path(path, PROGRESS)
    else:
        writer = messages.select("key", "value").writeStream.format("kafka").option("topic", topic)
        writer = writer.option("kafka.bootstrap.servers", bootstrap_servers)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
