"""Streaming jobs over the topic and the keyed writes.

Each job streams from the tables folder (the topic's retained messages are
read by the file source in the envelope schema), runs until it has caught up,
and returns what its sink then holds. State lives in a fresh run folder under
the session's checkpoint folder, so a rerun starts clean while a restart of
the same run folder resumes.
"""

from __future__ import annotations

import json

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.operators.enrich import messages_to_results
from tillflow.operators.shifted import recover_shifted
from tillflow.operators.topic_health import distinct_positions, utc_day_text, utc_hour
from tillflow.operators.wire import payload_text, rejection_reason
from tillflow.plans import sql_text as q
from tillflow.schemas import (
    ENVELOPE_SCHEMA,
    POSITION_COLUMNS,
    RESULT_KEY,
    RESULT_NAMESPACE,
    RESULT_SCHEMA,
    RESULT_TABLE,
)
from tillflow.session import join_path, run_folder
from tillflow.sinks.files import matching_files, read_record, write_record
from tillflow.sinks.keyed_table import (
    VERSION_COLUMN,
    KeyedTable,
    catalog_keyed_table,
    ensure_table,
    writer_name,
)
from tillflow.sinks.store import append_once, read_store
from tillflow.sinks.topic import publish
from tillflow.sources.tables import read_table, stream_path, table_path
from tillflow.sources.topic import TopicSource, read_topic_stream
from tillflow.streaming.consumer import (
    keyed_batch_writer,
    run_bounded,
    run_until_caught_up,
    start_consumer,
    start_stream,
)
from tillflow.streaming.running import (
    BLOCK_SCHEMA,
    LATE_SCHEMA,
    SEEN_SCHEMA,
    dedupe_positions,
    late_alert_writer,
    start_update_aggregate,
)


def topic_source(folder: str, **kw) -> TopicSource:
    """The retained topic of a tables folder as a file-backed topic source."""
    return TopicSource(path=stream_path(SparkSession.active(), folder, "txn_messages"), **kw)


def _result_table(run: str) -> KeyedTable:
    # Ids come from message positions and rows from the messages: copies only.
    return KeyedTable(join_path(run, "result_table"), RESULT_SCHEMA, key=RESULT_KEY, immutable=True)


def feed_to_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer job: stream the topic into the keyed result table until caught up.

    Rows go to the table that the catalog names, next to those of earlier runs;
    the rows of this run are returned.
    """
    run = run_folder(spark, "feed_to_table")
    name = ensure_table(spark, _result_table(run), RESULT_NAMESPACE, RESULT_TABLE,
                        namespace_location=join_path(run, f"{RESULT_NAMESPACE}.db"))
    table = catalog_keyed_table(spark, name, RESULT_SCHEMA, RESULT_KEY, immutable=True)
    checkpoint = join_path(run, "checkpoint")
    query = start_consumer(spark, topic_source(folder), table, checkpoint,
                           trigger={"processingTime": "1 second"})
    run_until_caught_up(query)
    spark.catalog.refreshTable(name)
    return table.read(spark, writer=writer_name(checkpoint))


def topic_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """A bounded consumer run over everything the topic retains, then stop."""
    run = run_folder(spark, "topic_backfill")
    table = _result_table(run)
    table.create(spark)
    query = start_consumer(spark, topic_source(folder), table, join_path(run, "checkpoint"),
                           trigger={"availableNow": True})
    run_bounded(query)
    return table.read(spark)


class _StopAfterWrite(Exception):
    """Raised to stop a stream after a batch is written but before it is committed."""


def land_topic(spark: SparkSession, folder: str, target: str, max_per_file: int | None = None) -> str:
    """Copy the retained topic into a topic folder, at most ``max_per_file`` messages a file.

    The copy keeps every envelope unchanged; spreading it over files lets a
    file-source reader take it in capped micro-batches, as a broker's
    ``maxOffsetsPerTrigger`` would.
    """
    messages = read_table(spark, folder, "txn_messages")
    publish(messages, path=target, max_records_per_file=max_per_file)
    return target


def resume_after_stop_job(spark: SparkSession, folder: str, rounds: int = 3) -> DataFrame:
    """The consumer stopped at several points, one of them between write and commit,
    and restarted from its checkpoint each time; the table equals one clean run."""
    run = run_folder(spark, "resume_after_stop")
    count = read_table(spark, folder, "txn_messages").count()
    topic_dir = land_topic(spark, folder, join_path(run, "topic"),
                           max_per_file=max(1, -(-count // (rounds * 2))))
    source = TopicSource(path=topic_dir, max_files_per_trigger=1)
    table = _result_table(run)
    table.create(spark)
    checkpoint = join_path(run, "checkpoint")

    def crash(batch_id: int) -> None:
        raise _StopAfterWrite(f"stopped after writing batch {batch_id}")

    # First run: stop after the first batch is written, before its commit.
    query = start_consumer(spark, source, table, checkpoint, after_write=crash)
    try:
        query.awaitTermination()
    except StreamingQueryException as stopped:
        if _StopAfterWrite.__name__ not in str(stopped):
            raise
    # Further runs: process one batch each, then stop.
    for _ in range(rounds - 1):
        query = start_consumer(spark, source, table, checkpoint, trigger={"processingTime": "1 second"})
        while query.isActive and query.lastProgress is None:
            query.awaitTermination(0.2)
        query.stop()
    # Last run: catch up and stop.
    query = start_consumer(spark, source, table, checkpoint, trigger={"availableNow": True})
    run_bounded(query)
    return table.read(spark)


def offset_rounds(messages: DataFrame, k: int) -> list[list[tuple[int, int, int]]]:
    """Rounds of at most ``k`` messages each, as (partition, first offset, last offset) ranges.

    Offsets are cut into blocks of at most ``k``; only the blocks' counts reach
    the driver, at most a few per round. Rounds take each partition in offset order.
    """
    width = 1 << max(0, k.bit_length() - 2)
    block = F.floor(F.col("offset") / width)
    counts = messages.groupBy("partition", block.alias("block")).agg(
        F.count_distinct("topic", "offset").alias("n"),
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
    )
    rounds, held = [], k
    for r in counts.orderBy("partition", "block").collect():
        if held + r.n > k:
            rounds.append([])
            held = 0
        rounds[-1].append((r.partition, r.first, r["last"]))
        held += r.n
    return rounds


def chunked_backfill_job(spark: SparkSession, folder: str, k: int | None = None,
                         rounds: int = 8) -> DataFrame:
    """Load the retained topic in rounds of at most ``k`` messages until caught up.

    Each round reads its offset ranges in place, on all cores, and writes a batch
    of its own. By default ``k`` is an eighth of the retained messages.
    """
    table = _result_table(run_folder(spark, "chunked_backfill"))
    table.create(spark)
    messages = read_table(spark, folder, "txn_messages")
    k = k or max(1, -(-messages.count() // rounds))
    load_rounds(table, messages, k)
    return table.read(spark)


def load_rounds(table: KeyedTable, messages: DataFrame, k: int, writer: str = "backfill") -> int:
    """Load what ``table`` does not hold yet, at most ``k`` messages a round; returns the number of rounds.

    After each round a record tells how far each topic partition is loaded, so a later
    run continues there, whatever ``k`` it has and however the topic grew. A round that
    was written but not recorded is loaded again into the same batch.
    """
    spark = messages.sparkSession
    records = join_path(table.path, "rounds", writer)
    done = sorted(matching_files(spark, join_path(records, "*.json")))
    loaded = {int(p): last for p, last in json.loads(read_record(spark, done[-1])).items()} if done else {}
    waiting = messages
    for partition, last in loaded.items():
        waiting = waiting.where((F.col("partition") != partition) | (F.col("offset") > last))
    rounds = offset_rounds(waiting, k)
    for number, ranges in enumerate(rounds, len(done)):
        wanted = F.lit(False)
        for partition, first, last in ranges:
            wanted |= (F.col("partition") == partition) & F.col("offset").between(first, last)
            loaded[partition] = last
        table.write(messages_to_results(messages.where(wanted)), writer, number)
        write_record(spark, join_path(records, f"{number:010d}.json"), json.dumps(loaded))
    return len(rounds)


def feed_to_store_job(spark: SparkSession, folder: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> DataFrame:
    """The consumer into a store of any format: each micro-batch is appended through ``fmt`` and ``options``.

    Without options the store is a new folder. Every message is stored once, also after
    a stop between a write and its commit.
    """
    run = run_folder(spark, "feed_to_store")
    options = options or {"path": join_path(run, "store")}
    stream = dedupe_positions(read_topic_stream(spark, topic_source(folder)))
    append = append_once(fmt, options, RESULT_SCHEMA, transform=messages_to_results)
    run_bounded(start_stream(stream, join_path(run, "checkpoint"), append, trigger={"availableNow": True}))
    return read_store(spark, fmt, options, RESULT_SCHEMA)


def recover_shifted_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored rows that unquoted commas corrupted, from the retained messages.

    The result table gets one more batch, which overwrites the corrupted rows under their
    ids and leaves all others; the repaired fields are returned with their positions.
    """
    run = run_folder(spark, "recover_shifted_messages")
    messages = read_table(spark, folder, "txn_messages")
    table = KeyedTable(join_path(run, "result_table"), RESULT_SCHEMA, key=RESULT_KEY)
    table.write(messages_to_results(distinct_positions(messages)), "consumer", 0)
    return repair_shifted(table, messages, join_path(run, "recovered"))


def repair_shifted(table: KeyedTable, messages: DataFrame, recovered: str) -> DataFrame:
    """Overwrite the shifted rows of ``table``; the repairs are kept at the path ``recovered``."""
    spark = messages.sparkSession
    recover_shifted(messages).write.parquet(recovered)
    repaired = spark.read.parquet(recovered)
    newest = table.read_versions(spark).agg(F.max(VERSION_COLUMN)).first()[0] or 0
    table.write(repaired, "repair", newest + 1)
    return repaired.select(*POSITION_COLUMNS, "item_description", "number_of_items_purchased",
                           "cost_per_item", "country", "total_cost")


def topic_read_job(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribe from the earliest position and deliver every message unchanged."""
    run = run_folder(spark, "topic_read")
    out = join_path(run, "delivered")
    query = (
        read_topic_stream(spark, topic_source(folder)).writeStream.format("parquet")
        .option("path", out).option("checkpointLocation", join_path(run, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    run_bounded(query)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out)


def microbatch_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hand each micro-batch to a batch writer that appends it to a folder table.

    Each batch lands in its own folder, replaced if the batch is replayed, and
    the checkpoint records progress, so restarts neither lose nor repeat rows.
    """
    run = run_folder(spark, "microbatch_append")
    table = KeyedTable(join_path(run, "folder_table"), ENVELOPE_SCHEMA, key=list(POSITION_COLUMNS),
                       immutable=True)
    table.create(spark)
    checkpoint = join_path(run, "checkpoint")
    # The table is keyed by position, so copies need no memory in the stream.
    stream = read_topic_stream(spark, topic_source(folder))
    query = start_stream(stream, checkpoint, keyed_batch_writer(table, checkpoint),
                         trigger={"availableNow": True})
    run_bounded(query)
    return table.read(spark)


def stream_dedupe_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop re-delivered copies from the stream before the sink."""
    run = run_folder(spark, "stream_dedupe_positions")
    out = join_path(run, "deduplicated")
    query = (
        dedupe_positions(read_topic_stream(spark, topic_source(folder))).writeStream.format("parquet")
        .option("path", out).option("checkpointLocation", join_path(run, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    run_bounded(query)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out)


def run_running_aggregate(spark: SparkSession, job: str, agg: DataFrame, key: list[str],
                          schema: T.StructType) -> DataFrame:
    """Run an update-mode aggregation into a keyed table until caught up; read the table."""
    run = run_folder(spark, job)
    table = KeyedTable(join_path(run, "result"), schema, key=key)
    table.create(spark)
    checkpoint = join_path(run, "checkpoint")
    query = start_update_aggregate(agg, checkpoint, keyed_batch_writer(table, checkpoint),
                                   trigger={"availableNow": True})
    run_bounded(query)
    return table.read(spark)


def stream_message_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of distinct messages and of NULL payloads."""
    stream = dedupe_positions(read_topic_stream(spark, topic_source(folder)))
    agg = stream.groupBy(F.lit(0).alias("_one")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_payloads"),
    )
    schema = T.StructType([T.StructField("_one", T.IntegerType()),
                           T.StructField("messages", T.LongType()),
                           T.StructField("null_payloads", T.LongType())])
    counts = run_running_aggregate(spark, "stream_message_count", agg, ["_one"], schema)
    # One row even if no message ever came.
    return counts.agg(*(F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("messages", "null_payloads")))


def stream_country_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running lines and revenue per country over the parsed, repaired stream."""
    stream = dedupe_positions(read_topic_stream(spark, topic_source(folder)))
    rows = messages_to_results(stream)
    agg = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_cost").alias("revenue")
    )
    schema = T.StructType([T.StructField("country", T.StringType()),
                           T.StructField("lines", T.LongType()),
                           T.StructField("revenue", T.DoubleType())])
    return run_running_aggregate(spark, "stream_country_totals", agg, ["country"], schema)


def stream_hourly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running messages per UTC hour; late arrivals count in their own hour."""
    stream = dedupe_positions(read_topic_stream(spark, topic_source(folder)))
    agg = stream.groupBy(utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("messages"))
    schema = T.StructType([T.StructField("hour", T.TimestampType()),
                           T.StructField("messages", T.LongType())])
    return run_running_aggregate(spark, "stream_hourly_counts", agg, ["hour"], schema)


def stream_daily_distinct_users_job(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Running estimate of distinct user tokens per UTC day (HyperLogLog++)."""
    # Copies do not change the estimate; days with NULL payloads only count no user.
    users = read_topic_stream(spark, topic_source(folder)).select(
        utc_day_text("timestamp").alias("day"),
        F.substring_index(payload_text("value"), ",", 1).alias("user"),
    )
    agg = users.groupBy("day").agg(F.approx_count_distinct("user", rsd).alias("users"))
    schema = T.StructType([T.StructField("day", T.StringType()),
                           T.StructField("users", T.LongType())])
    return run_running_aggregate(spark, "stream_daily_distinct_users", agg, ["day"], schema)


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def stream_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stream: clean messages to the result table, failing ones with a reason aside."""
    run = run_folder(spark, "stream_quarantine")
    results = _result_table(run)
    quarantine = KeyedTable(join_path(run, "quarantine"), QUARANTINE_SCHEMA,
                            key=list(POSITION_COLUMNS), immutable=True)
    results.create(spark)
    quarantine.create(spark)
    checkpoint = join_path(run, "checkpoint")
    writer = writer_name(checkpoint)

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reason", rejection_reason("value")).persist()
        try:
            quarantine.write(checked.where(F.col("reason").isNotNull()), writer, batch_id)
            results.write(messages_to_results(checked.where(F.col("reason").isNull())), writer, batch_id)
        finally:
            checked.unpersist()

    # Both tables are keyed by position, so copies need no memory in the stream.
    stream = read_topic_stream(spark, topic_source(folder))
    query = start_stream(stream, checkpoint, route, trigger={"availableNow": True})
    run_bounded(query)
    return quarantine.read(spark)


def stream_late_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flag, as the stream runs, messages behind the newest time seen in their partition."""
    run = run_folder(spark, "stream_late_alerts")
    alerts = KeyedTable(join_path(run, "alerts"), LATE_SCHEMA, key=list(POSITION_COLUMNS))
    seen = KeyedTable(join_path(run, "seen"), SEEN_SCHEMA, key=list(POSITION_COLUMNS), immutable=True)
    blocks = KeyedTable(join_path(run, "blocks"), BLOCK_SCHEMA, key=["topic", "partition", "block"])
    for table in (alerts, seen, blocks):
        table.create(spark)
    checkpoint = join_path(run, "checkpoint")
    query = start_stream(read_topic_stream(spark, topic_source(folder)), checkpoint,
                         late_alert_writer(alerts, seen, blocks, checkpoint),
                         trigger={"availableNow": True})
    run_bounded(query)
    return alerts.read(spark)


PREVIEW_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def stream_preview_job(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A bounded preview of the live topic: at most ``n`` distinct messages as text."""
    run = run_folder(spark, "stream_preview")
    preview = KeyedTable(join_path(run, "preview"), PREVIEW_SCHEMA, key=["partition", "offset"])
    preview.create(spark)
    checkpoint = join_path(run, "checkpoint")
    writer = writer_name(checkpoint)

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch starts from what the batches before it showed.
        earlier = preview.versions(spark).where(F.col(VERSION_COLUMN) < batch_id)
        shown = earlier.select("partition", "offset").distinct()
        room = n - shown.count()
        if room <= 0:
            return
        position = ["partition", "offset"]
        fresh = batch.select(position).distinct().join(shown, position, "left_anti").limit(room)
        lines = batch.join(F.broadcast(fresh), position).dropDuplicates(position)
        preview.write(lines.select(*position, payload_text("value").alias("line")), writer, batch_id)

    query = start_stream(read_topic_stream(spark, topic_source(folder)), checkpoint, keep_first,
                         trigger={"availableNow": True})
    run_bounded(query)
    return preview.read(spark)


def _upserted_table(spark: SparkSession, folder: str, job: str) -> KeyedTable:
    """The result table with all keyed write batches streamed into it; the highest batch id wins.

    The table starts as the rows stored by earlier runs, read where they lie; each
    micro-batch adds a batch of versions, and reads apply the latest of each id.
    """
    run = run_folder(spark, job)
    table = KeyedTable(join_path(run, "result_table"), RESULT_SCHEMA, key=RESULT_KEY)
    table.adopt(spark, table_path(folder, "stored_txns"))
    upsert_schema = read_table(spark, folder, "txn_upserts").schema
    stream = (
        spark.readStream.schema(upsert_schema)
        .parquet(stream_path(spark, folder, "txn_upserts"))
    )
    checkpoint = join_path(run, "checkpoint")
    query = start_stream(stream, checkpoint,
                         keyed_batch_writer(table, checkpoint, version_col="batch_id"),
                         trigger={"availableNow": True})
    run_bounded(query)
    return table


def stream_upsert_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream keyed write batches into the result table; the highest batch id wins."""
    return _upserted_table(spark, folder, "stream_upsert_table").read(spark)


def compact_result_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the result table, with all its keyed writes, as one row per id; returns the stored rows.

    Later reads no longer resolve the versions written so far.
    """
    table = _upserted_table(spark, folder, "compact_result_table")
    return table.generation_rows(spark, table.compact(spark))


# Reference results of the streaming jobs, in DuckDB SQL over the same tables.

CONSUMER_SQL = f"""
WITH m AS (SELECT topic, partition, "offset", string_split({q.PAYLOAD_TEXT}, ',') AS t
           FROM {q.DISTINCT_MESSAGES})
SELECT {q.position_uuid()} AS id, {q.result_row('t')} FROM m
"""

TOPIC_READ_SQL = "SELECT * FROM txn_messages"

DEDUPED_TOPIC_SQL = f"SELECT * FROM {q.DISTINCT_MESSAGES}"

STREAM_MESSAGE_COUNT_SQL = f"""
SELECT count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS null_payloads
FROM {q.DISTINCT_MESSAGES}
"""

STREAM_COUNTRY_TOTALS_SQL = f"""
WITH m AS (SELECT string_split({q.PAYLOAD_TEXT}, ',') AS t FROM {q.DISTINCT_MESSAGES}),
     r AS (SELECT {q.result_row('t')} FROM m)
SELECT country, count(*) AS lines, sum(total_cost) AS revenue FROM r GROUP BY country
"""

STREAM_HOURLY_COUNTS_SQL = f"""
SELECT make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS hour,
       count(*) AS messages
FROM {q.DISTINCT_MESSAGES} GROUP BY 1
"""

_INTEGER_AT = f"({q.strip_edges('t[i + 1]')} = 'nan' OR ({q.lenient_int('t[i + 1]')}) IS NOT NULL)"

RECOVER_SHIFTED_MESSAGES_SQL = f"""
WITH m AS (SELECT topic, partition, "offset", string_split(decode(value), ',') AS t
           FROM {q.DISTINCT_MESSAGES} WHERE NOT regexp_matches(hex(value), '^(..)*?(F[5-9A-F]|C[01])')),
     s AS (SELECT *, list_filter(range(5, len(t) - 1), lambda i: {_INTEGER_AT}
                       AND ({q.lenient_double('t[i + 2]')}) IS NOT NULL)[1] AS i FROM m),
     c AS (SELECT *, list_position(list_transform(t[i + 4:], lambda x: starts_with(x, ' ')), false) AS stop
           FROM s WHERE i IS NOT NULL),
     r AS (SELECT topic, partition, "offset", array_to_string(t[5:i], ',') AS item_description,
                  coalesce(array_to_string(CASE WHEN i + 3 <= len(t) THEN
                    CASE WHEN stop > 0 THEN t[i + 3:i + 2 + stop] ELSE t[i + 3:] END END, ','), 'unknown') AS country,
                  ({q.repair_int(q.lenient_int('t[i + 1]'))})::INTEGER AS number_of_items_purchased,
                  {q.lenient_double('t[i + 2]')} AS cost_per_item FROM c)
SELECT topic, partition, "offset", item_description, number_of_items_purchased, cost_per_item, country,
       number_of_items_purchased::DOUBLE * cost_per_item AS total_cost
FROM r WHERE contains(item_description, ',') OR contains(country, ',')
"""

STREAM_LATE_ALERTS_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM txn_messages),
     r AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m)
SELECT topic, partition, "offset", epoch_us(prior) - epoch_us("timestamp") AS lag_us
FROM r WHERE "timestamp" < prior
"""
