"""The producer side as jobs: draw source rows, render them, publish them."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import delimited_line
from tillflow.operators.producer import encode_payload, to_envelope
from tillflow.operators.sampling import dense_index, draws_with_replacement
from tillflow.schemas import ENVELOPE_SCHEMA, SOURCE_FIELDS, TOPIC
from tillflow.session import join_path, run_folder
from tillflow.sinks.topic import publish
from tillflow.sources.tables import csv_lines, source_rows
from tillflow.streaming.producer import start_producer
from tillflow.streaming.replay import start_replay


def source_to_topic_job(spark: SparkSession, folder: str, n: int | None = None,
                        seed: int = 42) -> DataFrame:
    """Draw ``n`` rows with replacement (default: the row count) and publish each as a message.

    The messages are written to a topic folder and read back; offsets are the
    draw numbers 0..n-1, all in partition 0.
    """
    rows = source_rows(spark, folder)
    indexed = dense_index(rows, "row_no")
    draws = draws_with_replacement(spark, rows, n if n is not None else indexed[1], seed,
                                   indexed=indexed)
    lines = draws.select("draw", delimited_line(rows.schema, SOURCE_FIELDS).alias("line"))
    messages = to_envelope(lines, offset="draw")
    target = join_path(run_folder(spark, "source_to_topic"), "topic")
    publish(messages, path=target)
    return spark.read.parquet(target)


def source_preview_job(spark: SparkSession, folder: str, n: int = 20, seed: int = 42) -> DataFrame:
    """``n`` random draws rendered as the lines the producer would send."""
    rows = source_rows(spark, folder)
    draws = draws_with_replacement(spark, rows, n, seed)
    return draws.select("draw", delimited_line(rows.schema, SOURCE_FIELDS).alias("line"))


def topic_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every source row as a keyless message at offset row_no of partition 0."""
    rows = source_rows(spark, folder)
    lines = rows.select("row_no", delimited_line(rows.schema, SOURCE_FIELDS).alias("line"))
    target = join_path(run_folder(spark, "topic_publish"), "topic")
    publish(to_envelope(lines, offset="row_no", partition=0, topic=TOPIC), path=target)
    return spark.read.parquet(target)


def encode_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV line as UTF-8 payload bytes."""
    return csv_lines(spark, folder).select("file_name", "line_no", encode_payload("line").alias("value"))


ENCODE_PAYLOAD_SQL = "SELECT file_name, line_no, encode(line) AS value FROM txn_csv_lines"


def continuous_producer_job(spark: SparkSession, folder: str, rate: int | None = None,
                            seed: int = 42, runs: int = 2) -> DataFrame:
    """The producer as a running job, stopped and started again; returns the topic.

    Each run publishes ``rate`` messages a second (default: an eighth of the source table)
    until it is stopped, here after its first micro-batches, and continues the offsets.
    The runs draw from one index of the source table, stored once.
    """
    rows = source_rows(spark, folder)
    rate = rate or max(1, -(-rows.count() // 8))
    run = run_folder(spark, "continuous_producer")
    topic = join_path(run, "topic")
    for _ in range(runs):
        query = start_producer(rows, rate, seed, path=topic, index_path=join_path(run, "index"))
        while query.isActive and not any(p["numInputRows"] for p in query.recentProgress):
            query.awaitTermination(0.2)
        query.stop()
        if query.exception() is not None:
            raise RuntimeError(f"the producer failed: {query.exception()}")
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(topic)


def source_replay_stream_job(spark: SparkSession, folder: str, rate: int | None = None,
                             batches: int = 4, seed: int = 42) -> DataFrame:
    """Replay the source table as a paced stream of seeded random draws.

    Emits ``rate`` draws per one-second trigger (default: a quarter of the
    table) and stops after ``batches`` micro-batches, so the result holds the
    draws 0..N-1 of that run with every column of each drawn row.
    """
    rows = source_rows(spark, folder)
    per_batch = rate if rate is not None else max(1, -(-rows.count() // batches))
    run = run_folder(spark, "source_replay_stream")
    query = start_replay(rows, run, per_batch, seed)
    while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] < batches - 1):
        time.sleep(0.2)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"replay failed: {query.exception()}")
    schema = rows.select(F.lit(0).cast("bigint").alias("draw"), *rows.columns).schema
    return spark.read.schema(schema).parquet(join_path(run, "draws"))
