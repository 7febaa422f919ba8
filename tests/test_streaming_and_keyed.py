"""Streams equal batches, restarts lose and repeat nothing, keyed writes are idempotent."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F
from tillflow.operators.keyed import apply_keyed_writes, latest_per_key
from tillflow.plans.stream_jobs import land_topic
from tillflow.schemas import RESULT_SCHEMA
from tillflow.sinks.keyed_table import KeyedTable, describe_table, ensure_table, scan_table
from tillflow.sources.topic import TopicSource
from tillflow.streaming.consumer import run_bounded, start_consumer

from .helpers import rows_of


@pytest.fixture()
def landed(spark, small_dir, scratch_dir):
    """The small topic spread over files of at most 150 messages."""
    return land_topic(spark, small_dir, f"{scratch_dir}/topic", max_per_file=150)


class Stop(Exception):
    pass


def _copies(spark, landed):
    m = spark.read.parquet(landed)
    return m.count() - m.dropDuplicates(["topic", "partition", "offset"]).count()


def test_ids_are_identical_on_rerun(spark, small_dir, landed, scratch_dir):
    ids = []
    for run in ("a", "b"):
        table = KeyedTable(f"{scratch_dir}/{run}", RESULT_SCHEMA, immutable=True)
        table.create(spark)
        q = start_consumer(spark, TopicSource(path=landed, max_files_per_trigger=2), table,
                           f"{scratch_dir}/ckpt-{run}", trigger={"availableNow": True})
        run_bounded(q)
        ids.append(sorted(r.id for r in table.read(spark).select("id").collect()))
    assert ids[0] == ids[1]


def _result_rows(spark, rows):
    return spark.createDataFrame(rows, RESULT_SCHEMA)


# Rows made up for the test, with NULL, NaN and -0.0 values that must survive unchanged.
BASE = [
    ("a", 1, 10, "T", 5, "MUG", 2, 1.5, "France", 3.0),
    ("b", 1, 11, "T", 6, "nan", 0, -1.5, "", -0.0),
    ("c", 0, 0, "Sun Jan 00 00:00:00 IST 0000", 0, "unknown", 0, None, "unknown", None),
]
WRITES = [
    (0, "b", 2, 12, "T", 6, "CUP", 1, float("nan"), "Spain", float("nan")),
    (1, "b", 3, 13, "T", 6, "CUP", 1, 2.0, "Spain", 2.0),
    (0, "d", 4, 14, "T", 7, "BOWL", 3, 1.0, "Japan", 3.0),
    (0, "d", 4, 14, "T", 7, "BOWL", 3, 1.0, "Japan", 3.0),
]


def _writes(spark, rows):
    return spark.createDataFrame(rows, "batch_id LONG, " + RESULT_SCHEMA.simpleString()[7:-1].replace(":", " "))


def test_keyed_writes_latest_batch_wins_and_values_survive(spark):
    out = {r.id: r for r in apply_keyed_writes(_result_rows(spark, BASE), _writes(spark, WRITES),
                                                "id", "batch_id").collect()}
    assert set(out) == {"a", "b", "c", "d"}
    assert out["b"].user_id == 3 and out["b"].total_cost == 2.0
    assert out["c"].cost_per_item is None and out["c"].total_cost is None
    assert out["a"].total_cost == 3.0 and out["d"].item_description == "BOWL"


def test_replaying_a_batch_changes_nothing(spark):
    once = apply_keyed_writes(_result_rows(spark, BASE), _writes(spark, WRITES), "id", "batch_id")
    twice = apply_keyed_writes(_result_rows(spark, BASE), _writes(spark, WRITES + WRITES), "id", "batch_id")
    assert rows_of(once) == rows_of(twice)


def test_latest_per_key_keeps_nan_and_negative_zero(spark):
    rows = [(0, "x", 1, 1, "T", 1, "A", 0, -1.5, "C", -0.0), (0, "y", 1, 1, "T", 1, "A", 1,
            float("nan"), "C", float("nan"))]
    got = {r.id: r for r in latest_per_key(_writes(spark, rows), "id", "batch_id").collect()}
    assert math.copysign(1, got["x"].total_cost) == -1
    assert math.isnan(got["y"].total_cost)


def test_keyed_table_replay_and_catalog(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/kt", RESULT_SCHEMA)
    name = ensure_table(spark, table, "tillflow_test_ns", "kt_table")
    ensure_table(spark, table, "tillflow_test_ns", "kt_table")
    base = _result_rows(spark, BASE)
    table.write(base, "w", 0)
    table.write(base, "w", 0)
    changed = _result_rows(spark, [("a", 9, 10, "T", 5, "MUG", 2, 1.5, "France", 3.0)])
    table.write(changed, "w", 1)
    got = {r.id: r for r in table.read(spark).collect()}
    assert len(got) == 3 and got["a"].user_id == 9
    via_catalog = {r.id: r for r in scan_table(spark, name).collect()}
    assert via_catalog.keys() == got.keys() and via_catalog["a"].user_id == 9
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    assert props["primary_key"] == "id"
    described = describe_table(spark, name).collect()
    assert [r.col_name for r in described] == [f.name for f in RESULT_SCHEMA.fields]
    assert [r.data_type for r in described][:3] == ["string", "int", "int"]
    assert [r.is_key for r in described] == [True] + [False] * 9


def test_console_preview_runs(spark, small_dir, scratch_dir, capsys):
    from tillflow.sinks.preview import start_console_preview
    from tillflow.sources.topic import read_topic_stream

    stream = read_topic_stream(spark, TopicSource(path=small_dir, glob="txn_messages.parquet"))
    q = start_console_preview(stream.select("partition", "offset"), rows=3,
                              checkpoint=f"{scratch_dir}/preview", trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None and q.recentProgress


def test_topic_landing_keeps_every_envelope(spark, small_dir, landed):
    src = spark.read.parquet(f"{small_dir}/txn_messages.parquet")
    copy = spark.read.parquet(landed)
    assert src.exceptAll(copy).count() == 0 and copy.exceptAll(src).count() == 0
    per_file = copy.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert per_file <= 150


def test_batch_read_of_a_topic_folder(spark, small_dir, landed):
    from tillflow.sources.topic import read_topic

    whole = read_topic(spark, TopicSource(path=landed))
    one_file = read_topic(spark, TopicSource(path=small_dir, glob="txn_messages.parquet"))
    assert whole.count() == one_file.count() == spark.read.parquet(f"{small_dir}/txn_messages.parquet").count()


def test_rewriting_a_batch_folder_leaves_the_merge_unchanged(spark, small_dir, scratch_dir):
    from tillflow.plans.table_jobs import write_keyed_batches

    writes = spark.read.parquet(f"{small_dir}/txn_upserts.parquet")
    base = spark.read.parquet(f"{small_dir}/stored_txns.parquet")
    path = f"{scratch_dir}/batches"
    write_keyed_batches(writes, path)
    before = rows_of(apply_keyed_writes(base, spark.read.parquet(path), "id", "batch_id"))
    first = writes.agg(F.min("batch_id")).first()[0]
    write_keyed_batches(writes.where(F.col("batch_id") == first), path)
    stored = spark.read.parquet(path)
    assert stored.count() == writes.count()
    assert rows_of(apply_keyed_writes(base, stored, "id", "batch_id")) == before


def test_consumer_job_creates_namespace_and_table(spark, small_dir):
    from tillflow.plans.stream_jobs import feed_to_table_job

    rows = feed_to_table_job(spark, small_dir)
    assert rows.count() > 0
    assert spark.catalog.databaseExists("transaction_data")
    assert spark.catalog.tableExists("transaction_data.transaction_data_table")


def test_exact_distinct_keeps_negative_zero_nan_and_infinities(spark):
    from tillflow.operators.keyed import exact_distinct

    vals = [-0.0, 0.0, float("nan"), float("inf"), float("-inf"), 0.30000000000000004, None]
    rows = [(i, v) for i, v in enumerate(vals)] * 2
    got = sorted(exact_distinct(spark.createDataFrame(rows, "k INT, v DOUBLE")).collect())
    assert len(got) == len(vals)
    for r in got:
        v = vals[r.k]
        if v is None:
            assert r.v is None
        elif math.isnan(v):
            assert math.isnan(r.v)
        else:
            assert r.v == v and math.copysign(1, r.v) == math.copysign(1, v)
    plan = exact_distinct(spark.createDataFrame(rows, "k INT, v DOUBLE"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "SortAggregate" not in plan


def test_broker_source_asks_spark_for_the_kafka_source(spark):
    from tillflow.sources.topic import read_topic_stream

    source = TopicSource(bootstrap_servers="broker.invalid:9092", max_offsets_per_trigger=1000,
                         min_partitions=12)
    try:
        read_topic_stream(spark, source)
    except Exception as e:  # without the connector package Spark cannot find the source
        assert "kafka" in str(e).lower()
    else:
        # With the connector on the classpath the stream is defined lazily.
        pass


def test_catalog_scan_of_a_copies_only_table(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/copies", RESULT_SCHEMA, immutable=True)
    name = ensure_table(spark, table, "tillflow_test_ns", "copies_table")
    base = _result_rows(spark, BASE)
    table.write(base, "w", 0)
    table.write(base, "w", 1)
    got = scan_table(spark, name)
    assert rows_of(got) == rows_of(base)


def test_publish_then_read_keeps_every_envelope(spark, small_dir, scratch_dir):
    from tillflow.plans.producer_jobs import topic_publish_job
    from tillflow.sinks.topic import publish
    from tillflow.sources.topic import read_topic

    messages = topic_publish_job(spark, small_dir)
    target = f"{scratch_dir}/published"
    publish(messages, path=target, max_records_per_file=400)
    back = read_topic(spark, TopicSource(path=target))
    cols = ["key", "value", "topic", "partition", "offset", "timestampType"]
    assert back.select(*cols).exceptAll(messages.select(*cols)).count() == 0
    assert messages.select(*cols).exceptAll(back.select(*cols)).count() == 0


@pytest.fixture()
def as_folders(spark, small_dir, scratch_dir):
    """The streamed tables stored as folders of several part files."""
    for name in ("txn_messages", "txn_upserts", "stored_txns"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        rows.repartition(5).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_streams_read_tables_stored_as_folders(spark, small_dir, as_folders):
    from tillflow.plans import stream_jobs

    for job in (stream_jobs.topic_backfill_job, stream_jobs.stream_upsert_table_job,
                stream_jobs.stream_late_alerts_job, stream_jobs.stream_message_count_job):
        assert rows_of(job(spark, as_folders)) == rows_of(job(spark, small_dir))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_jobs.topic_backfill_job(spark, f"{as_folders}/missing")


def test_later_write_wins_under_a_new_checkpoint(spark, scratch_dir):
    from pyspark.sql import types as T

    from tillflow.streaming.consumer import keyed_batch_writer

    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    table = KeyedTable(f"{scratch_dir}/keyed", schema)
    first = keyed_batch_writer(table, "first-checkpoint")
    for batch_id in range(3):
        first(spark.createDataFrame([("a", batch_id)], schema), batch_id)
    keyed_batch_writer(table, "second-checkpoint")(spark.createDataFrame([("a", 9)], schema), 0)
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 9)]


def test_catalog_table_holds_the_rows_of_every_run(spark, small_dir):
    from tillflow.plans.stream_jobs import feed_to_table_job

    rows = rows_of(feed_to_table_job(spark, small_dir))
    assert rows_of(feed_to_table_job(spark, small_dir)) == rows
    stored = scan_table(spark, "transaction_data.transaction_data_table")
    assert not set(rows) - set(rows_of(stored))


def test_file_names_keep_spaces_percent_and_plus(spark, tmp_path):
    from tillflow.operators.csv_landing import read_csv_folder

    root = tmp_path / "landing root"
    names = {"a b.csv", "50%.csv", "x+y.csv", "sub dir/c.csv"}
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("1,2\n")
    assert {r.file_name for r in read_csv_folder(spark, str(root)).collect()} == names


def test_one_landing_file_is_written_by_many_tasks(spark, scratch_dir, request):
    from tillflow.operators.csv_landing import read_csv_folder
    from tillflow.sinks.landing import write_landing_files

    # Spark would join the few rows of this test in fewer tasks.
    joined = "spark.sql.adaptive.coalescePartitions.enabled"
    request.addfinalizer(lambda: spark.conf.unset(joined))
    spark.conf.set(joined, "false")
    names = ["sub dir/a+b 50%.csv", "x=1:2.csv"]
    lines = spark.range(5000).selectExpr("id line_no", "concat('line ', id) line")
    lines = lines.withColumn("file_name", F.when(F.col("line_no") == 7, names[1]).otherwise(names[0]))
    write_landing_files(lines, f"{scratch_dir}/landing root")
    landed = read_csv_folder(spark, f"{scratch_dir}/landing root")
    assert sorted(map(tuple, landed.collect())) == sorted(
        map(tuple, lines.select("file_name", "line").collect())
    )
    assert landed.select(F.input_file_name()).distinct().count() > 3
