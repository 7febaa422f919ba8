"""Properties of the consumer transform over arbitrary payloads and tokens."""

from __future__ import annotations

import datetime
from hypothesis import strategies as st
from tillflow.operators.cleaning import clean_categorical, clean_numeric, fill_missing_time

# Payload bytes made up for the test: commas, quotes, digits, signs, control and invalid bytes.
PAYLOAD_BYTES = st.binary(max_size=60) | st.lists(
    st.sampled_from([b",", b'"', b"1", b"-", b".", b"nan", b" ", b"\x00", b"\xff", b"\xc3\xa9",
                     b"MUG", b"1e3", b"2147483648"]),
    max_size=20,
).map(b"".join)


def test_repairs_are_idempotent(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/txn_rows.parquet")

    def repair(df):
        return fill_missing_time(clean_numeric(clean_categorical(df)))

    once = repair(rows)
    twice = repair(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


INT_TOKEN = st.text(alphabet=st.sampled_from(list("0123456789+-. \t")), max_size=14)
