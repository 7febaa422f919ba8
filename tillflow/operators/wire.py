"""From message bytes to typed records.

A message payload is one UTF-8 line of comma-joined fields. These operators
turn the envelope into text, the text into tokens, and the tokens into the
typed record by position. Every message yields exactly one record: a short
line fills the missing fields with NULL, a long line drops the extra tokens,
and a NULL payload gives a record of NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.casts import is_number, lenient_int, strip_edges
from tillflow.schemas import CSV_HEADER, INTEGER_FIELDS, MISSING_TOKEN, SOURCE_FIELDS


def payload_text(value: Column | str = "value") -> Column:
    """Payload bytes as text. A cast never fails, whatever the bytes hold."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def split_tokens(line: Column | str, sep: str = ",") -> Column:
    """Split at every ``sep``, ignoring quotes, keeping empty tokens."""
    c = F.col(line) if isinstance(line, str) else line
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(c, pattern, -1)


def decode_payload(messages: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Keep the position columns and the payload as ``line`` text."""
    return messages.select(*keep, payload_text("value").alias("line"))


def split_fields(
    lines: DataFrame, line: str = "line", keep: Sequence[str] = ("partition", "offset")
) -> DataFrame:
    """Tokens of each line; NULL stays NULL, ``''`` gives ``['']``."""
    return lines.select(*keep, split_tokens(line).alias("tokens"))


def token(tokens: Column | str, i: int) -> Column:
    """Token ``i`` (0-based), NULL past the end of the array."""
    c = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.get(c, i)


def apply_schema(tokens: Column | str, fields: Sequence[str] = SOURCE_FIELDS) -> list[Column]:
    """Typed fields by position: integer fields read leniently, others verbatim."""
    out = []
    for i, name in enumerate(fields):
        t = token(tokens, i)
        out.append((lenient_int(t) if name in INTEGER_FIELDS else t).alias(name))
    return out


def parse_messages(messages: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Envelope -> typed record, by position and with no repair.

    ``costperitem`` stays text here; it is read as a double when stored.
    """
    tokens = split_tokens(payload_text("value"))
    return messages.select(*keep, *apply_schema(tokens))


def rejection_reason(value: Column | str = "value", header_first_token: str | None = None) -> Column:
    """Why a payload would not load cleanly, or NULL when it passes.

    The first reason that applies: ``null`` (NULL payload), ``encoding``
    (invalid UTF-8), ``empty`` (zero bytes), ``header`` (first token is the
    header's first name), ``fields`` (not exactly eight tokens), ``number``
    (an integer field is neither an integer nor ``nan``, or the price is no number
    that the consumer reads; spaces around either do not matter).
    """
    v = F.col(value) if isinstance(value, str) else value
    head = header_first_token if header_first_token is not None else CSV_HEADER.split(",")[0]
    text = payload_text(v)
    tokens = split_tokens(text)

    int_checks = [
        (strip_edges(token(tokens, i)) == MISSING_TOKEN) | lenient_int(token(tokens, i)).isNotNull()
        for i, name in enumerate(SOURCE_FIELDS)
        if name in INTEGER_FIELDS
    ]
    numbers_ok = is_number(token(tokens, SOURCE_FIELDS.index("costperitem")))
    for check in int_checks:
        numbers_ok = numbers_ok & check
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(~F.is_valid_utf8(text), F.lit("encoding"))
        .when(F.length(v) == 0, F.lit("empty"))
        .when(token(tokens, 0) == F.lit(head), F.lit("header"))
        .when(F.size(tokens) != len(SOURCE_FIELDS), F.lit("fields"))
        .when(~numbers_ok, F.lit("number"))
    )


__all__ = [
    "apply_schema",
    "decode_payload",
    "parse_messages",
    "payload_text",
    "rejection_reason",
    "split_fields",
    "split_tokens",
    "strip_edges",
    "token",
]
