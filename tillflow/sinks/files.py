"""Small records next to a table's data, in any store that Spark reaches."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files that match a pattern; none if their folder is missing."""
    store, location = _located(spark, pattern)
    return [str(found.getPath()) for found in store.globStatus(location) or []]


def read_record(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    store, location = _located(spark, path)
    stream = store.open(location)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that must not exist yet; of two writers one gets an error."""
    store, location = _located(spark, path)
    stream = store.create(location, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
