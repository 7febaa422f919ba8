"""The running producer, the store sink and deduplication by ranges."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillflow.operators.producer import encode_delimited
from tillflow.operators.sampling import draws_with_replacement, index_of_rank
from tillflow.plans import producer_jobs
from tillflow.schemas import RESULT_SCHEMA
from tillflow.sinks.keyed_table import KeyedTable
from tillflow.sinks.topic import publish
from tillflow.sources.topic import TopicSource
from tillflow.streaming.consumer import run_bounded, start_consumer
from tillflow.streaming.producer import start_producer


def test_several_runs_number_messages_without_gaps(spark, small_dir):
    messages = producer_jobs.continuous_producer_job(spark, small_dir, rate=50, runs=3)
    offsets = sorted(r.offset for r in messages.select("offset").collect())
    assert offsets == list(range(len(offsets))) and len(offsets) >= 150
    rows = spark.read.parquet(f"{small_dir}/txn_rows.parquet")
    known = {r.line for r in encode_delimited(rows).collect()}
    drawn = {bytes(r.value).decode() for r in messages.collect()}
    assert drawn <= known and len(drawn) > 100


def source_folder(spark, folder):
    """A folder with 1000 source rows made up for the test, their numbers out of order and with gaps."""
    spark.range(1000).selectExpr(
        "(id * 7919) % 1000 * 3 AS row_no", "id AS userid", "id div 4 AS transactionid",
        "'Sun Feb 01 00:20:44 IST 2026' AS transactiontime", "id % 50 AS itemcode",
        "concat('ITEM ', id % 50) AS itemdescription", "id % 9 - 1 AS numberofitemspurchased",
        "id / 4 AS costperitem", "if(id % 10 = 0, NULL, 'France') AS country",
    ).repartition(3).write.parquet(f"{folder}/txn_rows.parquet")
    return folder


def test_runs_share_one_index_with_one_file_per_bucket(spark, scratch_dir):
    def indexes():
        return {t.name for t in spark.catalog.listTables("default") if t.name.startswith("tillflow_draw_index_")}

    before = indexes()
    producer_jobs.continuous_producer_job(spark, source_folder(spark, scratch_dir), rate=50, runs=2)
    (index,) = indexes() - before
    stored = spark.table(f"default.{index}")
    assert len(stored.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert stored.count() == 1000


def test_the_producer_draws_the_rows_that_a_batch_draws(spark, scratch_dir):
    rows = spark.read.parquet(f"{source_folder(spark, scratch_dir)}/txn_rows.parquet")
    messages = producer_jobs.continuous_producer_job(spark, scratch_dir, rate=50, seed=3)
    draws = encode_delimited(draws_with_replacement(spark, rows, messages.count(), 3), keep=["draw"])
    sent = {r.offset: bytes(r.value).decode() for r in messages.collect()}
    assert sent == {r.draw: r.line for r in draws.collect()}


def test_ranks_lead_to_the_rows_of_uneven_ranges(spark):
    sizes = [(0, 1), (2, 700), (3, 2), (4, 1), (7, 90), (8, 1)]
    expected = [(part << 33) + k for part, rows in sizes for k in range(rows)]
    found = spark.range(len(expected)).select("id", index_of_rank(F.col("id"), sizes).alias("idx")).collect()
    assert [r.idx for r in sorted(found)] == expected


def test_the_consumer_reads_along(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(f"{small_dir}/txn_rows.parquet")
    topic = f"{scratch_dir}/topic"
    producer = start_producer(rows, 20, 1, path=topic)
    try:
        while not any(p["numInputRows"] for p in producer.recentProgress):
            producer.awaitTermination(0.2)
        table = KeyedTable(f"{scratch_dir}/table", RESULT_SCHEMA, immutable=True)
        for _ in range(2):
            seen = spark.read.parquet(topic).count()
            run_bounded(start_consumer(spark, TopicSource(path=topic), table, f"{scratch_dir}/consumer",
                                       trigger={"availableNow": True}))
            assert table.read(spark).count() >= seen > 0
    finally:
        producer.stop()


def test_a_topic_of_another_writer_and_an_empty_source_are_errors(spark, small_dir, scratch_dir):
    rows = spark.read.parquet(f"{small_dir}/txn_rows.parquet")
    publish(spark.read.parquet(f"{small_dir}/txn_messages.parquet").limit(5), path=f"{scratch_dir}/other")
    with pytest.raises(ValueError, match="another writer"):
        start_producer(rows, 10, 1, path=f"{scratch_dir}/other")
    with pytest.raises(ValueError, match="empty"):
        start_producer(rows.where("false"), 10, 1, path=f"{scratch_dir}/topic")


class Stop(Exception):
    pass
