"""Reading the landing CSV files into the typed source table.

Lines are parsed with built-in expressions, not a per-row parser: a field
starting with a double quote runs to the next lone quote (doubled quotes mean
one), any other field runs to the next comma. Missing-value markers become
NULL, numbers are read leniently, and a line that does not hold exactly eight
fields or holds an unreadable number is flagged ``malformed`` (and still loaded).
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.schemas import CSV_HEADER, CSV_NA_TOKENS, CSV_TYPED_SCHEMA, SOURCE_FIELDS

# One field with the comma before it: a quoted run (perhaps unterminated, perhaps
# followed by more text) or an unquoted run.
_CSV_FIELD = r',("(?:[^"]++|"")*+(?:"[^,]*+)?|[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"?(.*)\z'

_WHOLE = r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*\z"
_NUMBER = r"(?i)^\s*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf|infinity)\s*\z"


def csv_fields(line: Column | str) -> Column:
    """The raw fields of a CSV line, quotes still on."""
    x = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), x), F.lit(_CSV_FIELD), 1)


def csv_value(raw: Column) -> Column:
    """A raw field's value: quotes removed and doubled quotes undone."""
    inner = F.regexp_extract(raw, _QUOTED, 1)
    rest = F.regexp_extract(raw, _QUOTED, 2)
    unquoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)
    return F.when(raw.startswith('"'), unquoted).otherwise(raw)


def missing_as_null(value: Column) -> Column:
    """Missing-value markers ('', NA, N/A, NULL, nan, ...) -> NULL."""
    return F.when(~value.isin(*CSV_NA_TOKENS), value)


def whole_number(text: Column) -> Column:
    """A whole number, also written with a zero fraction ('12.0'); else NULL."""
    return F.when(text.rlike(_WHOLE), F.regexp_extract(text, _WHOLE, 1).try_cast("bigint"))


def csv_double(text: Column) -> Column:
    """A decimal or exponent number, or inf/infinity; else NULL."""
    t = F.lower(F.trim(text))
    return (
        F.when(~text.rlike(_NUMBER), F.lit(None).cast("double"))
        .when(t.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(t.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .otherwise(t.try_cast("double"))
    )


def parse_csv_lines(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("file_name",),
                    header: str = CSV_HEADER) -> DataFrame:
    """Typed rows of the data lines (blank and header lines dropped), with ``malformed``."""
    data = lines.where((F.col(line) != F.lit("")) & (F.col(line) != F.lit(header)))
    raw = csv_fields(line)
    types = {f.name: f.dataType for f in CSV_TYPED_SCHEMA.fields}
    values, unreadable = [], []
    for i, name in enumerate(SOURCE_FIELDS):
        text = missing_as_null(csv_value(F.get(raw, i)))
        if isinstance(types[name], T.LongType):
            v = whole_number(text)
        elif isinstance(types[name], T.DoubleType):
            v = csv_double(text)
        else:
            v = text
        values.append(v.alias(name))
        if not isinstance(types[name], T.StringType):
            unreadable.append(text.isNotNull() & v.isNull())
    bad = F.size(raw) != len(SOURCE_FIELDS)
    for u in unreadable:
        bad = bad | u
    return data.select(*keep, *values, bad.alias("malformed"))


# Names of landed files: whole ones, and parts of a file that Spark wrote.
LANDED = "*.{csv,txt}"
PART_OF = r"^file_name=(.*)/[^/]*\z"


def read_csv_folder(spark: SparkSession, root: str, glob: str = LANDED) -> DataFrame:
    """Lines of every CSV file under ``root`` with each file's path relative to ``root``.

    A missing folder is an error, not an empty table.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
        .text(root)
        .select(F.col("_metadata.file_path").alias("_path"), F.col("value").alias("line"))
    )
    return with_relative_name(lines, root)


def with_relative_name(lines: DataFrame, root: str) -> DataFrame:
    """Replace the absolute file path with the path relative to ``root``.

    Parts of a file (see :func:`tillflow.sinks.landing.write_landing_files`) get the name of the file.
    """
    path = urlparse(root).path if "://" in root or root.startswith("file:") else root
    marker = path.rstrip("/") + "/"
    # Spark gives the path URL-encoded, where a plus sign stands for itself.
    plain = F.url_decode(F.replace("_path", F.lit("+"), F.lit("%2B")))
    start = F.instr(plain, F.lit(marker)) + F.lit(len(marker))
    name = F.substring(plain, start, F.length(plain))
    # Names of folders are encoded once more.
    whole = F.url_decode(F.replace(F.regexp_extract(name, PART_OF, 1), F.lit("+"), F.lit("%2B")))
    return lines.select(F.when(name.rlike(PART_OF), whole).otherwise(name).alias("file_name"), "line")


def csv_file_summary(lines: DataFrame, header: str = CSV_HEADER) -> DataFrame:
    """Per file: lines, blank lines, header lines, data lines and repeated data lines.

    A data line is repeated when it equals the line numbered just before it.
    That pairing is an equi-join on (file, line number), which spreads even one
    huge file over all tasks, where a window per file would not.
    """
    is_data = (F.col("line") != F.lit("")) & (F.col("line") != F.lit(header))
    prev = lines.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_prev")
    )
    paired = lines.join(prev, ["file_name", "line_no"], "left")
    return paired.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line") == F.lit("")).alias("blank_lines"),
        F.count_if(F.col("line") == F.lit(header)).alias("header_lines"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & (F.col("line") == F.col("_prev"))).alias("repeated_lines"),
    )


def scan_csv(spark: SparkSession, path: str, header: str = CSV_HEADER, mode: str = "PERMISSIVE",
             multi_line: bool = False) -> DataFrame:
    """Read CSV files with Spark's CSV reader and type them by the landing rules.

    Header skipped, doubled quotes read as one, every field taken as text and
    then missing-value markers nulled and numbers read leniently, as
    :func:`parse_csv_lines` does. The reader pads short lines and drops extra
    fields without flagging them, so use :func:`parse_csv_lines` where
    malformed lines must be found; ``multi_line`` lets quoted fields span
    lines (a file is then read by one task).
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_FIELDS])
    raw = (
        spark.read.option("header", "true").option("escape", '"').option("mode", mode)
        .option("multiLine", "true" if multi_line else "false")
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
        .schema(text).csv(path)
    )
    # A repeated header inside a file reads as a data row: drop it.
    names = header.split(",")
    is_header = F.lit(True)
    for c, name in zip(SOURCE_FIELDS, names):
        is_header = is_header & (F.col(c) == F.lit(name))
    types = {f.name: f.dataType for f in CSV_TYPED_SCHEMA.fields}
    values = []
    for c in SOURCE_FIELDS:
        v = missing_as_null(F.col(c))
        if isinstance(types[c], T.LongType):
            v = whole_number(v)
        elif isinstance(types[c], T.DoubleType):
            v = csv_double(v)
        values.append(v.alias(c))
    return raw.where(~F.coalesce(is_header, F.lit(False))).select(*values)
