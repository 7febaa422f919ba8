"""Laying lines down as the CSV files of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_landing_files(lines: DataFrame, landing: str) -> None:
    """Write ``lines`` (file_name, line_no, line) below ``landing``, each file in line order.

    Spark writes the files, so they may go to any store. A file is a folder that carries its
    name and holds parts with consecutive lines: a very long file is the work of many tasks.
    """
    ordered = lines.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
    ordered.select("file_name", "line").write.partitionBy("file_name").text(landing)
