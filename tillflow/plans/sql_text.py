"""DuckDB expressions shared by the reference SQL of the jobs.

Each job that has an exact answer carries that answer as DuckDB SQL over the
same tables, and the test suite compares the Spark job with it. These helpers
spell the feed's reading rules once, in DuckDB's dialect (lists start at 1,
RE2 regular expressions).
"""

from __future__ import annotations

from tillflow.functions.ids import POSITION_NAMESPACE

# Payload bytes as text; bytes that never occur in UTF-8 read as U+FFFD.
PAYLOAD_TEXT = (
    "decode(unhex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), "
    "lambda x: CASE WHEN x >= 'F5' OR x IN ('C0', 'C1') THEN 'EFBFBD' ELSE x END), '')))"
)


def strip_edges(expr: str) -> str:
    """Remove U+0000-U+0020 and U+007F from both ends."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20\\x7f]+|[\\x00-\\x20\\x7f]+$', '', 'g')"


def lenient_int(expr: str) -> str:
    """Optional sign then digits, or digits around one dot; truncated; 32 bits."""
    s = strip_edges(expr)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+|[0-9]*\\.[0-9]*)') "
        f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?)', 1) || '0' || "
        f"regexp_extract({s}, '^[+-]?([0-9]*)', 1) AS INTEGER) END"
    )


def lenient_double(expr: str) -> str:
    """Decimal/exponent number, or nan/inf/infinity, optional sign and d/f suffix."""
    s = strip_edges(expr)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') "
        f"THEN TRY_CAST(regexp_replace({s}, '[dDfF]$', '') AS DOUBLE) "
        f"WHEN regexp_full_match(lower({s}), '[+-]?nan[df]?') THEN 'nan'::DOUBLE "
        f"WHEN regexp_full_match(lower({s}), '-(inf|infinity)[df]?') THEN '-inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({s}), '[+]?(inf|infinity)[df]?') THEN 'inf'::DOUBLE END"
    )


def repair_int(expr: str) -> str:
    """NULL -> 0, otherwise the absolute value; the 32-bit minimum stays."""
    return (
        f"CASE WHEN ({expr}) IS NULL THEN 0 WHEN ({expr}) = -2147483648 THEN ({expr}) "
        f"ELSE abs({expr}) END"
    )


def token(tokens: str, i: int) -> str:
    """Token ``i`` counted from 0."""
    return f"{tokens}[{i + 1}]"


SENTINEL_SQL = "'Sun Jan 00 00:00:00 IST 0000'"


def result_row(tokens: str) -> str:
    """Stored-row columns (without id) from a token list, as the consumer makes them."""
    cost = lenient_double(token(tokens, 6))
    qty = repair_int(lenient_int(token(tokens, 5)))
    return f"""
        {repair_int(lenient_int(token(tokens, 0)))}::INTEGER AS user_id,
        {repair_int(lenient_int(token(tokens, 1)))}::INTEGER AS transaction_id,
        coalesce({token(tokens, 2)}, {SENTINEL_SQL}) AS transaction_time,
        {repair_int(lenient_int(token(tokens, 3)))}::INTEGER AS item_code,
        coalesce({token(tokens, 4)}, 'unknown') AS item_description,
        {qty}::INTEGER AS number_of_items_purchased,
        {cost} AS cost_per_item,
        coalesce({token(tokens, 7)}, 'unknown') AS country,
        ({qty})::DOUBLE * ({cost}) AS total_cost"""


def double_text(expr: str) -> str:
    """A double as the producer writes it (DuckDB's cast already matches)."""
    return f"CAST({expr} AS VARCHAR)"


def producer_line(prefix: str = "") -> str:
    """The unquoted comma-joined line of a source row; NULL as 'nan'."""
    p = prefix
    parts = [
        f"coalesce(CAST({p}userid AS VARCHAR), 'nan')",
        f"coalesce(CAST({p}transactionid AS VARCHAR), 'nan')",
        f"coalesce({p}transactiontime, 'nan')",
        f"coalesce(CAST({p}itemcode AS VARCHAR), 'nan')",
        f"coalesce({p}itemdescription, 'nan')",
        f"coalesce(CAST({p}numberofitemspurchased AS VARCHAR), 'nan')",
        f"coalesce({double_text(p + 'costperitem')}, 'nan')",
        f"coalesce({p}country, 'nan')",
    ]
    return " || ',' || ".join(parts)


def position_uuid(topic: str = "topic", partition: str = "partition", offset: str = "\"offset\"") -> str:
    """Name-based (version 3) UUID of a message position, as the jobs compute it."""
    h = (
        f"md5(unhex('{POSITION_NAMESPACE.hex}') || encode({topic} || '/' || "
        f"CAST({partition} AS VARCHAR) || '/' || CAST({offset} AS VARCHAR)))"
    )
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-3' || substr({h}, 14, 3) || '-' || "
        f"lower(hex(((('0x' || substr({h}, 17, 1))::INTEGER) & 3) | 8)) || substr({h}, 18, 3) || '-' || "
        f"substr({h}, 21, 12))"
    )


# Messages once per position: re-landed copies at one position are identical.
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM txn_messages)"
