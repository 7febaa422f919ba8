"""Batch reads of the feed's tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import join_path

FEED_TABLES = ("txn_rows", "txn_csv_lines", "txn_messages", "stored_txns", "txn_upserts")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return join_path(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; a missing table is an error, not an empty result."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a file stream finds all of one table; a missing table is an error.

    The file source accepts a single file only as a pattern, so the table's own
    path is written as one. It matches a single file and a folder of part files.
    """
    path = table_path(folder, name)
    spark.read.parquet(path)
    return f"{path[:-1]}[{path[-1]}]"


def source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The source table the producer draws from."""
    return read_table(spark, folder, "txn_rows")


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's retained messages, in the message-log envelope."""
    return read_table(spark, folder, "txn_messages")


def stored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed result table as written by earlier runs."""
    return read_table(spark, folder, "stored_txns")


def upsert_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed micro-batch writes aimed at the result table."""
    return read_table(spark, folder, "txn_upserts")


def csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the landing CSV files."""
    return read_table(spark, folder, "txn_csv_lines")
