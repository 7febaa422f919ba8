"""A bounded look at a live stream: the first rows of each micro-batch as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_console_preview(stream: DataFrame, rows: int = 20, checkpoint: str | None = None,
                          trigger: dict | None = None, truncate: bool = False) -> StreamingQuery:
    """Print up to ``rows`` rows of every micro-batch to the driver's console.

    For a quick look while a stream runs; nothing is stored. A checkpoint is
    optional, since a preview that restarts from the latest position loses
    nothing of value.
    """
    writer = (
        stream.writeStream.format("console")
        .option("numRows", str(int(rows)))
        .option("truncate", "true" if truncate else "false")
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
