"""Jobs over the source table the producer draws from (``txn_rows``).

Each job takes the session and the folder holding the feed's tables and
returns a DataFrame. Where the answer is exact, a DuckDB query beside the job
states it; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.quoted import decode_quoted, quoted_line, same_value
from tillflow.operators.cleaning import clean_categorical, clean_numeric, fill_missing_time
from tillflow.operators.enrich import lines_to_results, repaired_line_total, sink_projection
from tillflow.operators.producer import encode_delimited
from tillflow.operators.profiles import (
    encoding_shift_check,
    null_profile,
    returns_by_country,
    top_values,
)
from tillflow.operators.sampling import bernoulli_sample, dense_index, draws_with_replacement
from tillflow.plans import sql_text as q
from tillflow.schemas import SOURCE_FIELDS
from tillflow.session import join_path, run_folder
from tillflow.sources.tables import source_rows


def clean_categorical_job(spark: SparkSession, folder: str) -> DataFrame:
    """Description and country with NULL replaced by 'unknown'."""
    rows = source_rows(spark, folder).select("row_no", "itemdescription", "country")
    return clean_categorical(rows)


CLEAN_CATEGORICAL_SQL = """
SELECT row_no, coalesce(itemdescription, 'unknown') AS itemdescription,
       coalesce(country, 'unknown') AS country
FROM txn_rows
"""


def clean_numeric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and quantity: NULL -> 0, negatives made positive, BIGINT kept."""
    rows = source_rows(spark, folder).select(
        "row_no", "userid", "transactionid", "itemcode", "numberofitemspurchased"
    )
    return clean_numeric(rows)


def _abs_or_zero(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 0 WHEN {c} = -9223372036854775808 THEN {c} "
        f"WHEN {c} < 0 THEN -{c} ELSE {c} END AS {c}"
    )


CLEAN_NUMERIC_SQL = f"""
SELECT row_no, {_abs_or_zero('userid')}, {_abs_or_zero('transactionid')},
       {_abs_or_zero('itemcode')}, {_abs_or_zero('numberofitemspurchased')}
FROM txn_rows
"""


def fill_missing_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction time with NULL replaced by the sentinel text."""
    return fill_missing_time(source_rows(spark, folder).select("row_no", "transactiontime"))


FILL_MISSING_TIME_SQL = f"""
SELECT row_no, coalesce(transactiontime, {q.SENTINEL_SQL}) AS transactiontime FROM txn_rows
"""


def sink_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows under the result table's names, with the line total."""
    return sink_projection(source_rows(spark, folder), keep=("row_no",))


SINK_PROJECTION_SQL = """
SELECT row_no, userid AS user_id, transactionid AS transaction_id,
       transactiontime AS transaction_time, itemcode AS item_code,
       itemdescription AS item_description, numberofitemspurchased AS number_of_items_purchased,
       costperitem AS cost_per_item, country,
       numberofitemspurchased::DOUBLE * costperitem AS total_cost
FROM txn_rows
"""


def line_total_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired quantity x unrepaired unit price, unrounded."""
    return repaired_line_total(source_rows(spark, folder))


LINE_TOTAL_SQL = """
SELECT row_no,
       (CASE WHEN numberofitemspurchased IS NULL THEN 0
             WHEN numberofitemspurchased < 0 THEN -numberofitemspurchased
             ELSE numberofitemspurchased END)::DOUBLE * costperitem AS total_cost
FROM txn_rows
"""


def encode_delimited_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each source row as the producer's unquoted comma-joined line."""
    return encode_delimited(source_rows(spark, folder))


ENCODE_DELIMITED_SQL = f"SELECT row_no, {q.producer_line()} AS line FROM txn_rows"


def source_to_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Producer and consumer without the broker: encode, parse, repair, store."""
    lines = encode_delimited(source_rows(spark, folder))
    table = join_path(run_folder(spark, "source_to_table"), "stored")
    lines_to_results(lines, "line", keep=("row_no",)).write.parquet(table)
    return spark.read.parquet(table)


SOURCE_TO_TABLE_SQL = f"""
WITH lines AS (SELECT row_no, string_split({q.producer_line()}, ',') AS t FROM txn_rows)
SELECT row_no, {q.result_row('t')} FROM lines
"""


def source_null_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the source table."""
    return null_profile(source_rows(spark, folder))


SOURCE_NULL_PROFILE_SQL = """
SELECT "column", nulls, rows FROM (
  SELECT unnest(['row_no', 'userid', 'transactionid', 'transactiontime', 'itemcode',
                 'itemdescription', 'numberofitemspurchased', 'costperitem', 'country']) AS "column",
         unnest([count(*) - count(row_no), count(*) - count(userid),
                 count(*) - count(transactionid), count(*) - count(transactiontime),
                 count(*) - count(itemcode), count(*) - count(itemdescription),
                 count(*) - count(numberofitemspurchased), count(*) - count(costperitem),
                 count(*) - count(country)]) AS nulls,
         count(*) AS rows
  FROM txn_rows)
"""


def encoding_shift_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose unquoted line will split into more than eight fields."""
    return encoding_shift_check(source_rows(spark, folder))


def _commas(c: str) -> str:
    return f"coalesce(length({c}) - length(replace({c}, ',', '')), 0)"


ENCODING_SHIFT_CHECK_SQL = f"""
SELECT row_no, tokens, tokens > 8 AS shifted FROM (
  SELECT row_no, (8 + {_commas('transactiontime')} + {_commas('itemdescription')}
                  + {_commas('country')})::INTEGER AS tokens
  FROM txn_rows)
"""


def returns_by_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sale and return lines per country, before repair turns returns into sales."""
    return returns_by_country(source_rows(spark, folder))


RETURNS_BY_COUNTRY_SQL = """
SELECT country,
       count(*) FILTER (WHERE numberofitemspurchased > 0) AS sale_lines,
       count(*) FILTER (WHERE numberofitemspurchased < 0) AS return_lines,
       coalesce(-sum(numberofitemspurchased) FILTER (WHERE numberofitemspurchased < 0), 0)::BIGINT
         AS returned_items
FROM txn_rows GROUP BY country
"""


def quoted_roundtrip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode rows in the quoted dialect, decode them, and check nothing changed."""
    rows = source_rows(spark, folder)
    schema = rows.schema
    encoded = rows.select("row_no", *SOURCE_FIELDS, quoted_line(schema, SOURCE_FIELDS).alias("line"))
    decoded = encoded.select(
        "row_no", "line", *[F.col(c).alias(f"_src_{c}") for c in SOURCE_FIELDS],
        *[c.alias(f"_dec_{n}") for c, n in zip(decode_quoted("line", schema, SOURCE_FIELDS), SOURCE_FIELDS)],
    )
    types = {f.name: f.dataType for f in schema.fields}
    same = F.lit(True)
    for c in SOURCE_FIELDS:
        same = same & same_value(F.col(f"_src_{c}"), F.col(f"_dec_{c}"), types[c])
    return decoded.select("row_no", "line", same.alias("same"))


def _quoted_text(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN '' "
        f"WHEN {c} = '' OR regexp_matches({c}, '[,\"\\r\\n]') OR {c} LIKE ' %' OR {c} LIKE '% ' "
        f"THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END"
    )


def _plain(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), '')"


QUOTED_ROUNDTRIP_SQL = f"""
SELECT row_no,
       {_plain('userid')} || ',' || {_plain('transactionid')} || ',' || {_quoted_text('transactiontime')}
       || ',' || {_plain('itemcode')} || ',' || {_quoted_text('itemdescription')} || ','
       || {_plain('numberofitemspurchased')} || ',' || {_plain('costperitem')} || ','
       || {_quoted_text('country')} AS line,
       true AS same
FROM txn_rows
"""


def approx_top_items_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The most frequent item codes of the source feed with their line counts."""
    rows = source_rows(spark, folder).where(F.col("itemcode").isNotNull())
    return top_values(rows, "itemcode", k=k, count_col="lines")


APPROX_TOP_ITEMS_SQL = """
SELECT itemcode, count(*) AS lines FROM txn_rows WHERE itemcode IS NOT NULL
GROUP BY itemcode ORDER BY lines DESC, itemcode ASC LIMIT 20
"""


def bernoulli_sample_job(spark: SparkSession, folder: str, fraction: float = 0.1,
                         seed: int = 42) -> DataFrame:
    """Each source row kept independently with probability ``fraction``."""
    return bernoulli_sample(source_rows(spark, folder), fraction, seed)


def source_sample_job(spark: SparkSession, folder: str, n: int | None = None,
                      seed: int = 42) -> DataFrame:
    """Exactly ``n`` seeded draws with replacement (default: the row count)."""
    rows = source_rows(spark, folder)
    indexed = dense_index(rows, "row_no")
    draws = n if n is not None else indexed[1]
    return draws_with_replacement(spark, rows, draws, seed, indexed=indexed).select(
        "draw", *rows.columns
    )
