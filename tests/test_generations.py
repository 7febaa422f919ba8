"""Compaction of the keyed table: same rows throughout, one stored row per key after it."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tillflow.plans import stream_jobs, table_jobs
from tillflow.schemas import RESULT_SCHEMA
from tillflow.sinks.keyed_table import KeyedTable, ensure_table, scan_table

from .helpers import assert_same, duck, rows_of

SCHEMA = "id string, price double, note string"


def write(table, spark, batch, rows, writer="w"):
    table.write(spark.createDataFrame(rows, SCHEMA), writer, batch)


@pytest.fixture()
def table(spark, scratch_dir):
    """A table adopted from plain files, with two batches of writes."""
    base = [("a", 1.0, None), ("b", -0.0, ""), ("c", math.nan, " x ")]
    spark.createDataFrame(base, SCHEMA).write.parquet(f"{scratch_dir}/base")
    table = KeyedTable(f"{scratch_dir}/table", spark.createDataFrame([], SCHEMA).schema)
    table.adopt(spark, f"{scratch_dir}/base")
    write(table, spark, 1, [("a", 2.0, "one"), ("d", None, "one")])
    write(table, spark, 3, [("a", 3.0, "three")])
    return table


EXPECTED = [("a", 3.0, "three"), ("b", -0.0, ""), ("c", math.nan, " x "), ("d", None, "one")]


def same_rows(found, spark, expected=EXPECTED):
    assert rows_of(found) == rows_of(spark.createDataFrame(expected, SCHEMA))


def test_readers_see_the_same_rows_before_and_after(spark, table):
    before = table.read(spark)
    same_rows(before, spark)
    generation = table.compact(spark)
    same_rows(before, spark)
    same_rows(table.read(spark), spark)
    same_rows(table.generation_rows(spark, generation), spark)
    assert table.compact(spark) == generation


def test_writes_after_compaction(spark, table):
    table.compact(spark)
    write(table, spark, 1, [("a", 2.0, "one"), ("d", None, "one")])  # replayed
    write(table, spark, 2, [("a", 9.0, "late"), ("e", 1.0, "late")])  # older than what is stored of a
    same_rows(table.read(spark), spark, [*EXPECTED, ("e", 1.0, "late")])
    write(table, spark, 4, [("a", 4.0, "four")])
    write(table, spark, 1, [("a", 2.0, "one")], writer="restarted")  # the same batch by another writer
    expected = [("a", 4.0, "four"), *EXPECTED[1:], ("e", 1.0, "late")]
    same_rows(table.read(spark), spark, expected)
    assert table.compact(spark).number == 3
    same_rows(table.read(spark), spark, expected)


def test_a_failed_rewrite_leaves_the_old_table(spark, table, monkeypatch):
    generation = table.generation(spark)

    def fail(*_):
        raise RuntimeError("stopped before the new generation is in force")

    monkeypatch.setattr(KeyedTable, "_put_in_force", fail)
    with pytest.raises(RuntimeError):
        table.compact(spark)
    monkeypatch.undo()
    assert table.generation(spark) == generation
    same_rows(table.read(spark), spark)
    assert table.compact(spark).number == 2


def test_of_two_compactions_one_wins(spark, table):
    generation = table.compact(spark)
    with pytest.raises(Exception, match="exist"):
        table._put_in_force(spark, generation)


def test_catalog_readers_follow_the_generation(spark, scratch_dir, small_dir):
    stored = spark.read.parquet(f"{small_dir}/stored_txns.parquet")
    table = KeyedTable(f"{scratch_dir}/listed", RESULT_SCHEMA)
    name = ensure_table(spark, table, "tillflow_test_ns", "compacted", namespace_location=f"{scratch_dir}/ns")
    table.write(stored, "w", 1)
    table.write(stored.limit(3).withColumn("country", F.lit("moved")), "w", 2)
    spark.catalog.refreshTable(name)
    before = rows_of(scan_table(spark, name))
    table.compact(spark)
    assert rows_of(scan_table(spark, name)) == before
    assert sum(r[8] == "moved" for r in before) == 3


def test_jobs_keep_one_row_per_id(spark, small_dir):
    con = duck(small_dir)
    assert_same(stream_jobs.compact_result_table_job(spark, small_dir), con, table_jobs.KEYED_APPEND_SQL)
    assert_same(stream_jobs.stream_upsert_table_job(spark, small_dir), con, table_jobs.KEYED_APPEND_SQL)


def test_the_consumer_writes_to_a_table_that_was_only_described(spark, small_dir):
    spark.sql("DROP TABLE IF EXISTS transaction_data.transaction_data_table")
    assert table_jobs.describe_namespace_job(spark, small_dir).count() == 1
    stored = spark.read.parquet(f"{small_dir}/stored_txns.parquet").count()
    rows = stream_jobs.feed_to_table_job(spark, small_dir).count()
    assert scan_table(spark, "transaction_data.transaction_data_table").count() == stored + rows
    spark.sql("USE default")
