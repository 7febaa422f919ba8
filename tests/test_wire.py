"""Golden lines and properties of message parsing, repair and rendering."""

from __future__ import annotations

import datetime
import math
import re

import pytest
from hypothesis import strategies as st
from tillflow.functions.text import double_text
from tillflow.operators.wire import rejection_reason
from tillflow.schemas import ENVELOPE_SCHEMA, SENTINEL_TIME

S = SENTINEL_TIME
NAN = float("nan")

# Payloads made up for the test, one per rule of the consumer, with the row it must store.
GOLDEN = [
    ("1,2,T,3,MUG,6,1.5,France", (1, 2, "T", 3, "MUG", 6, 1.5, "France", 9.0)),
    ("nan,2,nan,nan,nan,6,nan,nan", (0, 2, "nan", 0, "nan", 6, NAN, "nan", NAN)),
    ("1.0,2.9,T,-3.9,MUG,6.0,1.5,France", (1, 2, "T", 3, "MUG", 6, 1.5, "France", 9.0)),
    ("1,2,T,3,MUG, RED,6,1.38,France", (1, 2, "T", 3, "MUG", 0, 6.0, "1.38", 0.0)),
    ('1,2,T,3,"MUG, RED",6,1.38,France', (1, 2, "T", 3, '"MUG', 0, 6.0, "1.38", 0.0)),
    (" 1 ,+2,T,3, MUG ,6, 1.5 ,France ", (1, 2, "T", 3, " MUG ", 6, 1.5, "France ", 9.0)),
    ("1,2", (1, 2, S, 0, "unknown", 0, None, "unknown", None)),
    ("1,2,T,3,MUG,6,1.5,France,x", (1, 2, "T", 3, "MUG", 6, 1.5, "France", 9.0)),
    ("", (0, 0, S, 0, "unknown", 0, None, "unknown", None)),
    (None, (0, 0, S, 0, "unknown", 0, None, "unknown", None)),
    ("u,t,time,i,desc,n,cost,country", (0, 0, "time", 0, "desc", 0, None, "country", None)),
    ("2147483648,1e3,T,0x1F,MUG,six,1.5,France", (0, 0, "T", 0, "MUG", 0, 1.5, "France", 0.0)),
    (",,,,,,,", (0, 0, "", 0, "", 0, None, "", None)),
    ("-1,-2,T,-3,MUG,-6,1.5,France", (1, 2, "T", 3, "MUG", 6, 1.5, "France", 9.0)),
    ("-2147483648,2,T,3,MUG,6,1.5,France", (-2147483648, 2, "T", 3, "MUG", 6, 1.5, "France", 9.0)),
    ("1,2,T,3,MUG,6,-1.5,France", (1, 2, "T", 3, "MUG", 6, -1.5, "France", -9.0)),
    ("1,2,T,3,MUG,0,-1.5,France", (1, 2, "T", 3, "MUG", 0, -1.5, "France", -0.0)),
    ("1,2,T,3,MUG,6,free,France", (1, 2, "T", 3, "MUG", 6, None, "France", None)),
    ("1,2,T,3,MUG,3,0.1,France", (1, 2, "T", 3, "MUG", 3, 0.1, "France", 0.30000000000000004)),
    ("1,2,T,3,CAFÉ,6,1.5,日本", (1, 2, "T", 3, "CAFÉ", 6, 1.5, "日本", 9.0)),
]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b and math.copysign(1, a) == math.copysign(1, b)
    return a == b


def _envelopes(spark, payloads):
    ts = datetime.datetime(2026, 2, 1)
    rows = [(None, None if p is None else p.encode("utf-8"), "transaction_data", 0, i, ts, 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _int_reference(token: str):
    s = re.sub(r"^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$", "", token)
    m = re.fullmatch(r"([+-]?)(?:([0-9]+)|([0-9]*)\.[0-9]*)", s)
    if not m:
        return None
    v = int((m.group(1) or "") + "0" + (m.group(2) or m.group(3) or ""))
    return v if -(2**31) <= v < 2**31 else None


def _double_reference(token: str):
    s = re.sub(r"^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$", "", token)
    if re.fullmatch(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[dDfF]?", s):
        return float(s.rstrip("dDfF"))
    m = re.fullmatch(r"([+-]?)(nan|inf|infinity)[df]?", s, flags=re.IGNORECASE)
    if m:
        if m.group(2).lower() == "nan":
            return NAN
        return float("-inf") if m.group(1) == "-" else float("inf")
    return None


TOKEN = st.text(alphabet=st.sampled_from(list("0123456789+-.eEdfnaiNFI x\t\x00\x7f,")), max_size=12)
# Tokens made up for the test: odd number texts the producer or a bad file may send.
ODD_TOKENS = ["", " ", "nan", "NaN", "-0", "+7", "007", ".", "-.", "+.5", "12.", "-12.9", " 42 ",
              "\x00 5\x7f", "1e3", "0x1F", "1_000", "2147483647", "2147483648", "-2147483648",
              "-2147483649", "99999999999999999999", "1.5d", "1.5F", "inf", "-Infinity", "+nan",
              "infd", "1e400", "-1e-400", "£2.10", "1,50", "six", "١٢"]


def test_double_text_is_shortest_round_trip(spark):
    import random

    rng = random.Random(7)
    values = [0.0, -0.0, 1.0, 2.5, 3.0, 0.1, 0.30000000000000004, 1e7, 12345678.9, 1e15, 1e16,
              1.5e16, 1e-4, 1.5e-4, 1e-5, 1.234e-5, 123456.789, -22.98, 59.78, NAN,
              float("inf"), float("-inf")]
    values += [round(rng.uniform(-100, 100), 2) for _ in range(2000)]
    values += [rng.uniform(-1e9, 1e9) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v DOUBLE")
    for r in df.select("i", double_text("v").alias("t")).collect():
        assert r.t == repr(values[r.i]), values[r.i]


def test_rejection_reasons(spark):
    # Payloads made up for the test, one per reason, first reason winning.
    cases = [
        (None, "null"),
        (b"\xff\xfe1,2,T,3,MUG,6,1.5,France", "encoding"),
        (b"", "empty"),
        (b"UserId,TransactionId,TransactionTime,ItemCode,ItemDescription,N,C,Country", "header"),
        (b"1,2,T,3,MUG, RED,6,1.5,France", "fields"),
        (b"1,2,T,x,MUG,6,1.5,France", "number"),
        (b"1,2,T,3,MUG,6,free,France", "number"),
        (b"1,2,T,3,MUG,1e3,1.5,France", "number"),
        (b"NaN,2,T,3,MUG,6,1.5,France", "number"),
        (b"1,2,T,3,MUG,6,1.5d,France", None),
        (b"1,2,T,3,MUG,6,1.5f,France", None),
        (b"1,2,T,3,MUG,6,NAN,France", None),
        (b"1,2,T,3,MUG,6,-nan,France", None),
        (b" nan ,2,T,3,MUG,\tnan, nan ,France", None),
        (b"1,2,T,3,MUG,6,-Infinity,France", None),
        (b"nan,nan,T,nan,MUG,nan,nan,France", None),
        (b"1.0,2,T,3,MUG,6,1e3,France", None),
    ]
    ts = datetime.datetime(2026, 2, 1)
    df = spark.createDataFrame([(None, v, "t", 0, i, ts, 0) for i, (v, _) in enumerate(cases)],
                               ENVELOPE_SCHEMA)
    got = [r.reason for r in df.select(rejection_reason("value").alias("reason"), "offset")
           .orderBy("offset").collect()]
    assert got == [reason for _, reason in cases]
