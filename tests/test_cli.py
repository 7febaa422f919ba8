"""The command line runs the consumer, the producer and named jobs."""

from __future__ import annotations

from tillflow.cli import consume, find_job, job, main, produce
from tillflow.plans import table_jobs


def test_find_job():
    assert find_job("country_totals") is table_jobs.country_totals_job


def test_produce_then_consume_once(spark, small_dir, scratch_dir):
    import argparse

    topic = f"{scratch_dir}/topic"
    for n in (300, 200):  # the second run continues the offsets
        produce(spark, argparse.Namespace(tables=small_dir, n=n, seed=3, topic_path=topic, rate=None,
                                          bootstrap_servers=None, topic="transaction_data"))
    args = argparse.Namespace(
        topic_path=topic, topic_glob=None, bootstrap_servers=None, topic="transaction_data",
        max_per_trigger=None, max_files_per_trigger=None, table_path=f"{scratch_dir}/table",
        checkpoint=None, once=True, interval="1 second", id_mode="position",
    )
    consume(spark, args)
    from tillflow.schemas import RESULT_SCHEMA
    from tillflow.sinks.keyed_table import KeyedTable

    rows = KeyedTable(f"{scratch_dir}/table", RESULT_SCHEMA, immutable=True).read(spark)
    assert rows.count() == 500 and rows.select("id").distinct().count() == 500
    main(["compact", "--table-path", f"{scratch_dir}/table"])
    assert KeyedTable(f"{scratch_dir}/table", RESULT_SCHEMA).read(spark).count() == 500


def test_job_writes_result(spark, small_dir, scratch_dir):
    import argparse

    job(spark, argparse.Namespace(name="count_result_table", tables=small_dir,
                                  output=f"{scratch_dir}/out", format="parquet"))
    assert spark.read.parquet(f"{scratch_dir}/out").first().row_count > 0
    assert callable(main)


def test_preview_once_reads_the_topic(spark, small_dir):
    import argparse

    from tillflow.cli import preview

    query = preview(spark, argparse.Namespace(topic_path=small_dir, topic_glob="txn_messages.parquet",
                                      bootstrap_servers=None, topic="transaction_data",
                                      max_per_trigger=None, max_files_per_trigger=None,
                                      n=3, interval="1 second", once=True))
    assert query.exception() is None
    assert sum(p["numInputRows"] for p in query.recentProgress) > 0


def test_main_parses_arguments_and_runs_a_job(spark, small_dir, scratch_dir):
    main(["job", "country_totals", "--tables", small_dir, "--output", f"{scratch_dir}/ct"])
    out = spark.read.parquet(f"{scratch_dir}/ct")
    assert out.columns == ["country", "lines", "items", "revenue"] and out.count() > 0


def test_jobs_lists_every_job_with_a_description():
    from tillflow.cli import job_names

    names = job_names()
    assert "feed_to_table" in names and "country_totals" in names and len(names) >= 70
    assert all(about for about in names.values())
