"""The landing CSV reader against a brute-force reading, and the quoted dialect's round trip."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.quoted import decode_quoted, quoted_line, same_value
from tillflow.operators.csv_landing import parse_csv_lines
from tillflow.schemas import CSV_HEADER, CSV_NA_TOKENS, SOURCE_FIELDS

INT_COLS = {0, 1, 3, 5}


def _fields(line: str) -> list[str]:
    """Split a line: a field starting with a quote runs to the next lone quote."""
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            k = line.find(",", j)
            rest = line[j:] if k < 0 else line[j:k]
            out.append("".join(buf) + rest)
            if k < 0:
                return out
            i = k + 1
        else:
            k = line.find(",", i)
            if k < 0:
                out.append(line[i:])
                return out
            out.append(line[i:k])
            i = k + 1


def _whole(t: str):
    s = t.strip(" \t\n\r\x0b\x0c")
    body = s.split(".", 1)
    if len(body) == 2 and set(body[1]) - {"0"}:
        return None
    head = body[0]
    digits = head[1:] if head[:1] in "+-" else head
    if not digits.isdigit() or not digits.isascii():
        return None
    v = int(head)
    return v if -(2**63) <= v < 2**63 else None


def _double(t: str):
    s = t.strip(" \t\n\r\x0b\x0c")
    low = s.lower()
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return float("inf")
    if low in ("-inf", "-infinity"):
        return float("-inf")
    import re

    if re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", s):
        return float(s)
    return None


def _expected(line: str):
    raw = _fields(line)
    values, bad = [], len(raw) != 8
    for i in range(8):
        text = raw[i] if i < len(raw) else None
        if text is not None and text in CSV_NA_TOKENS:
            text = None
        if i in INT_COLS:
            v = None if text is None else _whole(text)
            bad = bad or (text is not None and v is None)
        elif i == 6:
            v = None if text is None else _double(text)
            bad = bad or (text is not None and v is None)
        else:
            v = text
        values.append(v)
    return (*values, bad)


CELL = st.sampled_from(["1", "-2", "12.0", "12.5", " 7 ", "NA", "", "nan", '"A, B"', '"He said ""hi"""',
                        '"open', "x", "1e3", "inf", "-Infinity", "£2.10", "9999999999999999999",
                        "CAFÉ", '"quoted"tail', "N/A", "#NA", " "])


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(CELL, min_size=0, max_size=10).map(",".join), min_size=1, max_size=25))
def test_landing_lines_match_brute_force(spark, lines):
    # Lines made up for the test, with quoted commas, doubled quotes and bad numbers.
    data = [line for line in lines if line not in ("", CSV_HEADER)]
    df = spark.createDataFrame([("f.csv", i, line) for i, line in enumerate(lines)],
                               "file_name STRING, line_no LONG, line STRING")
    got = parse_csv_lines(df, keep=("line_no",)).orderBy("line_no").collect()
    assert len(got) == len(data)
    for r, line in zip(got, data):
        exp = _expected(line)
        row = tuple(r)[1:]
        for g, e in zip(row, exp):
            if isinstance(e, float) and isinstance(g, float) and math.isinf(e):
                assert g == e, line
            else:
                assert g == e, (line, row, exp)


TEXT = st.lists(st.sampled_from(list('ab ,"\n\r\t\'éü日') + ["nan", "NULL"]), max_size=8).map("".join)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), st.floats()),
                          st.one_of(st.none(), st.integers(-2**63, 2**63 - 1))),
                min_size=1, max_size=20))
def test_quoted_dialect_round_trips(spark, rows):
    schema = T.StructType([
        T.StructField("userid", T.LongType()), T.StructField("transactionid", T.LongType()),
        T.StructField("transactiontime", T.StringType()), T.StructField("itemcode", T.LongType()),
        T.StructField("itemdescription", T.StringType()),
        T.StructField("numberofitemspurchased", T.LongType()),
        T.StructField("costperitem", T.DoubleType()), T.StructField("country", T.StringType()),
    ])
    data = [(n, n, t, n, t, n, d, t) for t, d, n in rows]
    df = spark.createDataFrame(data, schema)
    enc = df.select(*SOURCE_FIELDS, quoted_line(schema, SOURCE_FIELDS).alias("line"))
    dec = enc.select(
        *[F.col(c).alias(f"s_{c}") for c in SOURCE_FIELDS],
        *[c.alias(f"d_{n}") for c, n in zip(decode_quoted("line", schema, SOURCE_FIELDS), SOURCE_FIELDS)],
    )
    types = {f.name: f.dataType for f in schema.fields}
    same = F.lit(True)
    for c in SOURCE_FIELDS:
        same = same & same_value(F.col(f"s_{c}"), F.col(f"d_{c}"), types[c])
    assert all(r[0] for r in dec.select(same).collect())


def test_spark_csv_scan_agrees_with_the_line_parser_on_well_formed_files(spark, scratch_dir):
    from tillflow.operators.csv_landing import scan_csv

    # A landing file made up for the test: quoted commas and quotes, NA markers, a
    # repeated header, zero fractions and padded numbers; every line has eight fields.
    lines = [
        CSV_HEADER,
        '101,9001,Sat Feb 02 12:50:00 IST 2019,501,BLUE MUG,6,1.5,France',
        '-1,9002,Sat Feb 02 12:51:00 IST 2019,502,"MUG, RED",-3,2.25,Spain',
        '103,9003,NA,N/A,,2.0, 7 ,Japan',
        CSV_HEADER,
        '104,9004,T,505,"""GLASS"" TIN",1,inf,United Kingdom',
        '105,9005,T,506,X,six,free,#N/A',
    ]
    folder = f"{scratch_dir}/landing"
    import os

    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    scanned = sorted(tuple(r) for r in scan_csv(spark, folder).collect())
    df = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(lines)],
                               "file_name STRING, line_no LONG, line STRING")
    parsed = sorted(tuple(r)[:-1] for r in parse_csv_lines(df, keep=()).collect())
    assert scanned == parsed and len(scanned) == 5


def test_spark_csv_scan_reads_quoted_line_breaks_in_multi_line_mode(spark, scratch_dir):
    import os

    from tillflow.operators.csv_landing import scan_csv

    folder = f"{scratch_dir}/multi"
    os.makedirs(folder)
    # A file made up for the test: the description holds a line break inside quotes.
    with open(f"{folder}/b.csv", "w", encoding="utf-8") as fh:
        fh.write(CSV_HEADER + "\n" + '1,2,T,3,"TWO\nLINES",4,1.25,France\n')
    (row,) = scan_csv(spark, folder, multi_line=True).collect()
    assert row.itemdescription == "TWO\nLINES" and row.costperitem == 1.25 and row.country == "France"


def test_parsers_handle_very_long_fields(spark):
    from tillflow.functions.quoted import decode_quoted, quoted_line

    # A description made up for the test: 50,000 characters with commas and quotes.
    long_text = ('AB, "C" ' * 6250)[:50000]
    line = '1,2,T,3,"' + long_text.replace('"', '""') + '",4,1.5,France'
    df = spark.createDataFrame([("f.csv", 0, line)], "file_name STRING, line_no LONG, line STRING")
    (row,) = parse_csv_lines(df, keep=()).collect()
    assert row.itemdescription == long_text and row.country == "France" and not row.malformed

    schema = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_FIELDS])
    rows = spark.createDataFrame([tuple([long_text] * 8)], schema)
    enc = rows.select(quoted_line(schema, SOURCE_FIELDS).alias("line"))
    (back,) = enc.select(*decode_quoted("line", schema, SOURCE_FIELDS)).collect()
    assert all(v == long_text for v in back)
