"""A quoted comma dialect that survives commas, quotes and line breaks.

The producer's plain format loses information when text holds a comma. This
dialect quotes such text, so a line decodes back to the exact values:

* NULL is an empty, unquoted field;
* text holding a comma, a double quote or a line break, starting or ending
  with a space, or empty, is wrapped in double quotes with inner quotes
  doubled; other text is written as it is;
* integers are plain decimals and doubles the shortest exact text.

Decoding consumes the line field by field with one regular expression, so it
runs inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.text import double_text

# One field preceded by its comma: a quoted field or an unquoted run.
_FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_text(c: Column | str) -> Column:
    """Text field of the dialect; NULL becomes an empty unquoted field."""
    x = _col(c)
    needs_quotes = (
        (F.length(x) == 0)
        | x.rlike(r'[,"\r\n]')
        | x.startswith(" ")
        | x.endswith(" ")
    )
    quoted = F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(x.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(x)


def quoted_field(c: Column | str, data_type: T.DataType) -> Column:
    """One value in the dialect, by its type."""
    x = _col(c)
    if isinstance(data_type, T.StringType):
        return quote_text(x)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.coalesce(double_text(x.cast("double")), F.lit(""))
    return F.coalesce(x.cast("string"), F.lit(""))


def quoted_line(schema: T.StructType, fields: Sequence[str]) -> Column:
    """Encode ``fields`` of a row as one line of the dialect."""
    types = {f.name: f.dataType for f in schema.fields}
    return F.concat_ws(",", *[quoted_field(n, types[n]) for n in fields])


def quoted_raw_fields(line: Column | str) -> Column:
    """The fields of a line as written, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_FIELD), 1)


def quoted_line_is_whole(line: Column | str) -> Column:
    """True when the fields found cover the whole line, with nothing left over."""
    x = _col(line)
    raw = quoted_raw_fields(x)
    rebuilt = F.concat_ws(",", raw)
    return rebuilt == x


def unquote(raw: Column) -> Column:
    """A raw field back to its value: '' -> NULL, quoted -> inner text."""
    inner = F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return (
        F.when(raw == F.lit(""), F.lit(None).cast("string"))
        .when(raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2), inner)
        .otherwise(raw)
    )


def typed_value(text: Column, data_type: T.DataType) -> Column:
    """A decoded field text read back into its column type."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return (
            F.when(text == F.lit("nan"), F.lit(float("nan")))
            .when(text == F.lit("inf"), F.lit(float("inf")))
            .when(text == F.lit("-inf"), F.lit(float("-inf")))
            .otherwise(text.try_cast("double"))
            .cast(data_type)
        )
    return text.try_cast(data_type)


def decode_quoted(line: Column | str, schema: T.StructType, fields: Sequence[str]) -> list[Column]:
    """Decode a line of the dialect into the typed ``fields``."""
    types = {f.name: f.dataType for f in schema.fields}
    raw = quoted_raw_fields(line)
    return [typed_value(unquote(F.get(raw, i)), types[n]).alias(n) for i, n in enumerate(fields)]


def same_value(a: Column, b: Column, data_type: T.DataType) -> Column:
    """Exact equality: NULL equals NULL, doubles compared bit for bit."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # Java's double text is unique per value and tells -0.0 from 0.0.
        return a.cast("string").eqNullSafe(b.cast("string"))
    return a.eqNullSafe(b)
