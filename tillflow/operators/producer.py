"""The producer side: source rows to comma-joined lines to topic messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import delimited_line
from tillflow.schemas import SOURCE_FIELDS, TOPIC


def encode_delimited(df: DataFrame, keep: Sequence[str] = ("row_no",),
                     fields: Sequence[str] = SOURCE_FIELDS, line_col: str = "line") -> DataFrame:
    """Each row as the unquoted comma-joined line the producer sends."""
    return df.select(*keep, delimited_line(df.schema, fields).alias(line_col))


def encode_payload(line: Column | str) -> Column:
    """Text line -> UTF-8 bytes, no byte order mark or terminator."""
    c = F.col(line) if isinstance(line, str) else line
    return F.encode(c, "UTF-8")


def to_envelope(
    lines: DataFrame,
    offset: Column | str,
    line_col: str = "line",
    partition: Column | int = 0,
    topic: str = TOPIC,
    timestamp: Column | None = None,
) -> DataFrame:
    """Wrap lines as keyless messages in the message-log envelope."""
    off = F.col(offset) if isinstance(offset, str) else offset
    part = partition if isinstance(partition, Column) else F.lit(int(partition))
    ts = timestamp if timestamp is not None else F.current_timestamp()
    return lines.select(
        F.lit(None).cast("binary").alias("key"),
        encode_payload(line_col).alias("value"),
        F.lit(topic).alias("topic"),
        part.cast("int").alias("partition"),
        off.cast("bigint").alias("offset"),
        ts.cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
