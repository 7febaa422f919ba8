"""Rendering values as the producer writes them.

The producer joins a row's fields with commas and no quoting; a missing value
becomes ``nan``, integers are plain decimals and doubles use the shortest text
that reads back exactly, with at least one fraction digit (``2.5``, ``3.0``,
``-0.0``), ``nan``, ``inf`` and ``-inf``. Spark prints doubles in Java's style
(``1.0E7``, ``NaN``, ``Infinity``), so :func:`double_text` rewrites that text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.schemas import MISSING_TOKEN



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exponent_style(java: Column) -> Column:
    """Java's ``1.5E-5`` / ``1.0E16`` as ``1.5e-05`` / ``1e+16``."""
    t = F.regexp_replace(java, r"\.0E", "E")
    t = F.regexp_replace(t, r"E([0-9])", "E+$1")
    t = F.regexp_replace(t, r"E([+-])([0-9])\z", r"E$1\0$2")
    return F.replace(t, F.lit("E"), F.lit("e"))


def _java_from_exponent_text(cand: Column) -> Column:
    """``%e`` text (``1.230000e+17``) back to Java's style (``1.23E17``)."""
    t = F.regexp_replace(cand, r"(\.[0-9]*?)0*e", "$1e")
    t = F.regexp_replace(t, r"\.e", ".0e")
    return F.regexp_replace(t, r"e\+?(-?)0*([0-9])", "E$1$2")


def _shorter_java_text(x: Column, java: Column) -> Column:
    """Java's exponent text with fewer digits when that still reads back exactly.

    Java 17's ``Double.toString`` can print a digit more than needed for large
    magnitudes (``2.40667807223641632E17``); the 16- or 17-digit rendering is
    used instead when it reads back as the same double.
    """
    c16 = F.format_string("%.15e", x)
    c17 = F.format_string("%.16e", x)
    long_text = F.length(java) >= 18
    return (
        F.when(long_text & (c16.try_cast("double") == x), _java_from_exponent_text(c16))
        .when(long_text & (c17.try_cast("double") == x), _java_from_exponent_text(c17))
        .otherwise(java)
    )


def double_text(c: Column | str) -> Column:
    """Shortest round-trip text of a double in the common scripting style.

    Positional between 1e-4 and 1e16 (``10000000.0``, ``0.00012``), exponent
    form outside (``1e+16``, ``1.5e-05``); NaN as ``nan``, infinities as
    ``inf``/``-inf``. NULL stays NULL. Java prints positional text only
    between 1e-3 and 1e7; inside the wider range its exponent text is laid
    out again through an exact decimal.
    """
    x = _col(c)
    java = x.cast("string")
    exponent = F.substring_index(java, "E", -1).try_cast("int")
    plain = F.regexp_replace(x.try_cast("decimal(38,20)").cast("string"), r"0+\z", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .when(~java.contains("E"), java)
        .when((exponent >= -4) & (exponent < 16), plain)
        .otherwise(_exponent_style(_shorter_java_text(x, java)))
    )


def field_text(c: Column | str, data_type: T.DataType) -> Column:
    """One field as the producer writes it; NULL becomes ``nan``."""
    x = _col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = double_text(x.cast("double"))
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit(MISSING_TOKEN))


def delimited_line(df_schema: T.StructType, fields: Sequence[str], sep: str = ",") -> Column:
    """Join ``fields`` of a row with ``sep``, unquoted, as the producer does.

    Commas and quotes inside text are left as they are, so such a line splits
    into more fields than it was made from.
    """
    types = {f.name: f.dataType for f in df_schema.fields}
    return F.concat_ws(sep, *[field_text(name, types[name]) for name in fields])
