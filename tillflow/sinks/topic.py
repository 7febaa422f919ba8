"""Publishing messages: to a message log, or as envelope files of a topic folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schemas import TOPIC
from tillflow.session import join_path
from tillflow.sinks.files import matching_files


def next_offset(spark: SparkSession, path: str) -> int:
    """The offset after the highest in a topic folder; 0 if it holds no messages."""
    if not matching_files(spark, join_path(path, "*.parquet")):
        return 0
    highest = spark.read.parquet(path).agg(F.max("offset")).first()[0]
    return 0 if highest is None else highest + 1


def publish(messages: DataFrame, path: str | None = None, bootstrap_servers: str | None = None,
            topic: str = TOPIC, max_records_per_file: int | None = None,
            mode: str = "append") -> None:
    """Write envelope rows to the topic.

    With ``bootstrap_servers`` the key and value go to the broker through
    Spark's Kafka sink, which assigns partitions and offsets. Otherwise the
    envelopes are appended as Parquet files under ``path``; with
    ``max_records_per_file`` no file holds more than that many messages, so a
    file-source reader capped at one file per micro-batch takes at most that
    many messages per batch.
    """
    if bootstrap_servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if not path:
        raise ValueError("publish needs a path or bootstrap servers")
    writer = messages.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(int(max_records_per_file)))
    writer.parquet(path)
