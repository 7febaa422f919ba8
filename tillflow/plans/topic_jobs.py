"""Jobs over the topic's retained messages (``txn_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.casts import lenient_double, lenient_int
from tillflow.functions.ids import position_id
from tillflow.operators.profiles import field_counts
from tillflow.operators.topic_health import (
    distinct_positions,
    hourly_counts,
    late_messages,
    partition_offset_gaps,
    repeated_payloads,
)
from tillflow.operators.wire import (
    decode_payload,
    parse_messages,
    payload_text,
    rejection_reason,
    split_fields,
    split_tokens,
)
from tillflow.plans import sql_text as q
from tillflow.operators.enrich import messages_to_results
from tillflow.session import join_path, run_folder
from tillflow.sources.tables import topic_messages

MSG = q.DISTINCT_MESSAGES


def decode_payload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Position and payload text of every message row, copies included."""
    return decode_payload(topic_messages(spark, folder))


DECODE_PAYLOAD_SQL = f'SELECT partition, "offset", {q.PAYLOAD_TEXT} AS line FROM txn_messages'


def split_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Position and the payload's comma-separated tokens, quotes ignored."""
    return split_fields(decode_payload(topic_messages(spark, folder)))


SPLIT_FIELDS_SQL = f"""
SELECT partition, "offset", string_split({q.PAYLOAD_TEXT}, ',') AS tokens FROM txn_messages
"""


def parse_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging records by position, without repair, once per position, written to a staging table."""
    staging = join_path(run_folder(spark, "parse_messages"), "staging")
    parse_messages(distinct_positions(topic_messages(spark, folder))).write.parquet(staging)
    return spark.read.parquet(staging)


PARSE_MESSAGES_SQL = f"""
WITH m AS (SELECT topic, partition, "offset", string_split({q.PAYLOAD_TEXT}, ',') AS t FROM {MSG})
SELECT topic, partition, "offset",
       {q.lenient_int('t[1]')} AS userid, {q.lenient_int('t[2]')} AS transactionid,
       t[3] AS transactiontime, {q.lenient_int('t[4]')} AS itemcode, t[5] AS itemdescription,
       {q.lenient_int('t[6]')} AS numberofitemspurchased, t[7] AS costperitem, t[8] AS country
FROM m
"""


def _tokens_at(spark: SparkSession, folder: str, positions: tuple[int, ...]) -> DataFrame:
    tokens = split_tokens(payload_text("value"))
    msgs = topic_messages(spark, folder).where(F.col("value").isNotNull())
    picked = msgs.select(F.explode(F.array(*[F.get(tokens, i) for i in positions])).alias("token"))
    return picked.where(F.col("token").isNotNull()).distinct()


def int_token_casts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct token of the integer fields with its lenient integer reading."""
    return _tokens_at(spark, folder, (0, 1, 3, 5)).select("token", lenient_int("token").alias("value"))


INT_TOKEN_CASTS_SQL = f"""
WITH t AS (SELECT string_split({q.PAYLOAD_TEXT}, ',') AS t FROM txn_messages WHERE value IS NOT NULL),
     tok AS (SELECT DISTINCT unnest([t[1], t[2], t[4], t[6]]) AS token FROM t)
SELECT token, {q.lenient_int('token')} AS value FROM tok WHERE token IS NOT NULL
"""


def cost_token_casts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct unit-price token with its lenient double reading."""
    return _tokens_at(spark, folder, (6,)).select("token", lenient_double("token").alias("value"))


COST_TOKEN_CASTS_SQL = f"""
WITH t AS (SELECT DISTINCT string_split({q.PAYLOAD_TEXT}, ',')[7] AS token
           FROM txn_messages WHERE value IS NOT NULL)
SELECT token, {q.lenient_double('token')} AS value FROM t WHERE token IS NOT NULL
"""


def surrogate_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """A replay-stable row id per message position."""
    once = distinct_positions(topic_messages(spark, folder).select("topic", "partition", "offset"))
    return once.select("topic", "partition", "offset", position_id().alias("id"))


SURROGATE_ID_SQL = f"""
SELECT topic, partition, "offset", {q.position_uuid()} AS id
FROM (SELECT DISTINCT topic, partition, "offset" FROM txn_messages)
"""


def field_count_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per number of comma-separated fields."""
    sized = topic_messages(spark, folder).select(
        "topic", "partition", "offset", F.size(split_tokens(payload_text("value"))).alias("_n")
    )
    return field_counts(distinct_positions(sized), F.col("_n"))


FIELD_COUNT_PROFILE_SQL = f"""
SELECT len(string_split({q.PAYLOAD_TEXT}, ','))::INTEGER AS fields,
       count(*) AS messages
FROM {MSG} GROUP BY 1
"""


def drop_redelivered_job(spark: SparkSession, folder: str) -> DataFrame:
    """One envelope per position: copies re-landed at one position dropped."""
    return distinct_positions(topic_messages(spark, folder))


DROP_REDELIVERED_SQL = f"SELECT * FROM {MSG}"


def repeated_payloads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads sent at more than one position."""
    return repeated_payloads(topic_messages(spark, folder))


REPEATED_PAYLOADS_SQL = f"""
SELECT value, count(*) AS positions, count(DISTINCT partition)::INTEGER AS partitions
FROM {MSG} WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""


def partition_offset_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, messages held and offsets missing per partition."""
    return partition_offset_gaps(topic_messages(spark, folder))


PARTITION_OFFSET_GAPS_SQL = """
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM txn_messages GROUP BY topic, partition
"""


def hourly_message_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and NULL payloads per UTC hour of producer time."""
    return hourly_counts(topic_messages(spark, folder))


HOURLY_MESSAGE_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS hour,
       count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_payloads
FROM {MSG} GROUP BY 1
"""


def late_message_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages earlier than a message at a lower offset of their partition."""
    return late_messages(topic_messages(spark, folder))


LATE_MESSAGE_REPORT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM txn_messages),
     r AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m)
SELECT topic, partition, "offset", "timestamp",
       epoch_us(prior) - epoch_us("timestamp") AS lag_us
FROM r WHERE "timestamp" < prior
"""


def quarantine_bad_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate messages: clean ones go on to the result table, failing ones to a quarantine table.

    Each position is validated once; the checked messages are kept for the
    two writes, clean messages are parsed and repaired into result rows, and
    the quarantine table holds position and the first reason that applies.
    """
    run = run_folder(spark, "quarantine_bad_messages")
    checked = distinct_positions(topic_messages(spark, folder)) \
        .withColumn("reason", rejection_reason("value")).persist()
    try:
        clean = checked.where(F.col("reason").isNull()).drop("reason")
        messages_to_results(clean).write.parquet(join_path(run, "result_table"))
        quarantine = join_path(run, "quarantine")
        checked.where(F.col("reason").isNotNull()) \
            .select("topic", "partition", "offset", "reason").write.parquet(quarantine)
    finally:
        checked.unpersist()
    return spark.read.parquet(quarantine)


def _int_ok(tok: str) -> str:
    return f"({q.strip_edges(tok)} = 'nan' OR ({q.lenient_int(tok)}) IS NOT NULL)"


def _num_ok(tok: str) -> str:
    return f"({q.lenient_double(tok)}) IS NOT NULL"


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH m AS (SELECT topic, partition, "offset", value, {q.PAYLOAD_TEXT} AS line,
                  string_split({q.PAYLOAD_TEXT}, ',') AS t,
                  regexp_matches(hex(value), '^(..)*?(F[5-9A-F]|C[01])') AS bad_bytes
           FROM {MSG}),
     r AS (SELECT topic, partition, "offset", CASE
             WHEN value IS NULL THEN 'null'
             WHEN bad_bytes THEN 'encoding'
             WHEN octet_length(value) = 0 THEN 'empty'
             WHEN t[1] = 'UserId' THEN 'header'
             WHEN len(t) <> 8 THEN 'fields'
             WHEN NOT ({_int_ok('t[1]')} AND {_int_ok('t[2]')} AND {_int_ok('t[4]')}
                       AND {_int_ok('t[6]')} AND {_num_ok('t[7]')}) THEN 'number'
           END AS reason FROM m)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def approx_distinct_payloads_job(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-NULL payloads (HyperLogLog++)."""
    msgs = topic_messages(spark, folder)
    return msgs.agg(F.approx_count_distinct("value", rsd).alias("payloads"))
