"""Command line for the feed's jobs, for ``spark-submit`` or ``python -m tillflow``.

``consume``  run the consumer stream into the keyed result table until stopped
             (or, with ``--once``, until everything retained is processed);
``produce``  draw source rows and publish them to the topic, once, or with ``--rate``
             so many a second until stopped; offsets go on after the highest;
``compact``  rewrite the result table with one stored row per id;
``preview``  print the first messages of each micro-batch of the topic as text;
``jobs``     list the jobs that ``job`` runs;
``job``      run one named job over a tables folder and write its result.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster,
checkpoint folder and Kafka package are set the usual way (``spark-submit``
options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tillflow.schemas import RESULT_KEY, RESULT_NAMESPACE, RESULT_SCHEMA, RESULT_TABLE, TOPIC
from tillflow.session import join_path
from tillflow.sinks.keyed_table import KeyedTable, ensure_table
from tillflow.sources.topic import TopicSource
from tillflow.streaming.consumer import run_bounded, start_consumer

_JOB_MODULES = ("source_jobs", "topic_jobs", "table_jobs", "stream_jobs", "producer_jobs",
                "csv_jobs", "analytics_jobs", "sales_jobs")


def _topic(args) -> TopicSource:
    return TopicSource(
        path=args.topic_path,
        glob=args.topic_glob,
        bootstrap_servers=args.bootstrap_servers,
        topic=args.topic,
        max_offsets_per_trigger=args.max_per_trigger,
        max_files_per_trigger=args.max_files_per_trigger,
    )


def job_names() -> dict[str, str]:
    """Every job's name with the first line of its description."""
    names = {}
    for module in _JOB_MODULES:
        mod = importlib.import_module(f"tillflow.plans.{module}")
        for attr in sorted(dir(mod)):
            fn = getattr(mod, attr)
            if attr.endswith("_job") and callable(fn):
                names[attr[: -len("_job")]] = (fn.__doc__ or "").strip().split("\n")[0]
    return names


def find_job(name: str):
    """The job function named ``name`` (as registered, without the ``_job`` suffix)."""
    for module in _JOB_MODULES:
        mod = importlib.import_module(f"tillflow.plans.{module}")
        fn = getattr(mod, f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no job named {name!r}")


def consume(spark: SparkSession, args) -> None:
    table = KeyedTable(args.table_path, RESULT_SCHEMA, key=RESULT_KEY, immutable=args.id_mode == "position")
    ensure_table(spark, table, RESULT_NAMESPACE, RESULT_TABLE)
    checkpoint = args.checkpoint or join_path(args.table_path, "_checkpoint")
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    query = start_consumer(spark, _topic(args), table, checkpoint, trigger=trigger, id_mode=args.id_mode)
    if args.once:
        run_bounded(query)
    else:
        query.awaitTermination()


def produce(spark: SparkSession, args) -> None:
    from tillflow.functions.text import delimited_line
    from tillflow.operators.producer import to_envelope
    from tillflow.operators.sampling import dense_index, draws_with_replacement
    from tillflow.schemas import SOURCE_FIELDS
    from tillflow.sinks.topic import next_offset, publish
    from tillflow.sources.tables import source_rows
    from tillflow.streaming.producer import start_producer

    rows = source_rows(spark, args.tables)
    if args.rate:
        start_producer(rows, args.rate, args.seed, path=args.topic_path, topic=args.topic,
                       bootstrap_servers=args.bootstrap_servers, checkpoint=args.checkpoint).awaitTermination()
        return
    indexed = dense_index(rows, "row_no")
    n = args.n if args.n is not None else indexed[1]
    draws = draws_with_replacement(spark, rows, n, args.seed, indexed=indexed)
    lines = draws.select("draw", delimited_line(rows.schema, SOURCE_FIELDS).alias("line"))
    first = next_offset(spark, args.topic_path) if args.topic_path else 0
    messages = to_envelope(lines, offset=lines["draw"] + first, topic=args.topic)
    publish(messages, path=args.topic_path, bootstrap_servers=args.bootstrap_servers, topic=args.topic)


def compact(spark: SparkSession, args) -> None:
    KeyedTable(args.table_path, RESULT_SCHEMA, key=RESULT_KEY).compact(spark)


def preview(spark: SparkSession, args):

    from tillflow.operators.wire import payload_text
    from tillflow.sinks.preview import start_console_preview
    from tillflow.sources.topic import read_topic_stream

    lines = read_topic_stream(spark, _topic(args)).select(
        "partition", "offset", payload_text("value").alias("line")
    )
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    query = start_console_preview(lines, rows=args.n, trigger=trigger)
    query.awaitTermination()
    return query


def job(spark: SparkSession, args) -> None:
    result = find_job(args.name)(spark, args.tables)
    result.write.mode("overwrite").format(args.format).save(args.output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillflow")
    sub = parser.add_subparsers(dest="command", required=True)

    def topic_args(p):
        p.add_argument("--bootstrap-servers")
        p.add_argument("--topic", default=TOPIC)
        p.add_argument("--topic-path", help="folder of envelope Parquet files when there is no broker")
        p.add_argument("--topic-glob")
        p.add_argument("--max-per-trigger", type=int)
        p.add_argument("--max-files-per-trigger", type=int)

    c = sub.add_parser("consume", help="topic -> keyed result table")
    topic_args(c)
    c.add_argument("--table-path", required=True)
    c.add_argument("--checkpoint")
    c.add_argument("--interval", default="10 seconds")
    c.add_argument("--once", action="store_true")
    c.add_argument("--id-mode", choices=("position", "random"), default="position")

    p = sub.add_parser("produce", help="source rows -> topic")
    topic_args(p)
    p.add_argument("--tables", required=True)
    p.add_argument("-n", type=int)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--rate", type=int, help="messages a second, until stopped")
    p.add_argument("--checkpoint", help="progress of --rate; needed with a broker")

    t = sub.add_parser("compact", help="rewrite the result table with one row per id")
    t.add_argument("--table-path", required=True)

    v = sub.add_parser("preview", help="print live topic messages as text")
    topic_args(v)
    v.add_argument("-n", type=int, default=20)
    v.add_argument("--interval", default="5 seconds")
    v.add_argument("--once", action="store_true")

    sub.add_parser("jobs", help="list the jobs that `job` can run")

    j = sub.add_parser("job", help="run one job over a tables folder")
    j.add_argument("name")
    j.add_argument("--tables", required=True)
    j.add_argument("--output", required=True)
    j.add_argument("--format", default="parquet")

    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, about in sorted(job_names().items()):
            print(f"{name:32s} {about}")
        return
    spark = SparkSession.builder.appName(f"tillflow-{args.command}").getOrCreate()
    {"consume": consume, "produce": produce, "compact": compact, "preview": preview, "job": job}[args.command](spark, args)
