"""Sampling laws, approximate estimates within their error, and open-ended jobs."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tillflow.operators.sampling import dense_index, draws_with_replacement
from tillflow.plans import analytics_jobs, producer_jobs, source_jobs, stream_jobs, table_jobs, topic_jobs


def test_dense_index_is_rank_whatever_the_partitions(spark):
    # Sparse, unordered keys made up for the test.
    keys = [7, 3, 1000, 42, -5, 11, 12, 13, 999999, 8]
    df = spark.createDataFrame([(k, f"r{k}") for k in keys], "row_no LONG, tag STRING")
    for parts in (1, 3, 8):
        indexed, n = dense_index(df, "row_no", partitions=parts)
        got = sorted((r.idx, r.row_no) for r in indexed.collect())
        assert n == len(keys)
        assert got == list(enumerate(sorted(keys)))


def test_draws_are_exact_repeatable_and_from_the_source(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/txn_rows.parquet")
    n = 20000
    a = draws_with_replacement(spark, rows, n, seed=5)
    b = draws_with_replacement(spark, rows, n, seed=5)
    c = draws_with_replacement(spark, rows, n, seed=6)
    assert a.count() == n
    assert a.select("draw").distinct().count() == n
    assert sorted(a.select("draw", "row_no").collect()) == sorted(b.select("draw", "row_no").collect())
    assert sorted(a.select("draw", "row_no").collect()) != sorted(c.select("draw", "row_no").collect())
    # Every drawn row is a source row, all nine columns equal.
    assert a.drop("draw").subtract(rows).count() == 0
    # Uniform: the most drawn row is not far above n / rows.
    per_row = a.groupBy("row_no").count().agg(F.max("count")).first()[0]
    assert per_row < 15


def test_draws_from_empty_source_fail(spark):
    empty = spark.createDataFrame([], "row_no LONG, x STRING")
    with pytest.raises(ValueError):
        draws_with_replacement(spark, empty, 3, seed=1)


def test_source_sample_default_size(spark, small_dir):
    out = source_jobs.source_sample_job(spark, small_dir)
    assert out.count() == spark.read.parquet(f"{small_dir}/txn_rows.parquet").count()
    assert out.columns[0] == "draw" and len(out.columns) == 10


def test_preview_lines_are_renderings_of_source_rows(spark, small_dir):
    preview = producer_jobs.source_preview_job(spark, small_dir, n=50, seed=3)
    lines = set(r.line for r in source_jobs.encode_delimited_job(spark, small_dir).collect())
    got = preview.collect()
    assert sorted(r.draw for r in got) == list(range(50))
    assert all(r.line in lines for r in got)


def test_source_to_topic_envelopes(spark, small_dir):
    msgs = producer_jobs.source_to_topic_job(spark, small_dir, n=300, seed=1)
    rows = msgs.collect()
    assert sorted(r.offset for r in rows) == list(range(300))
    assert all(r.key is None and r.topic == "transaction_data" and r.timestampType == 0 for r in rows)
    lines = set(r.line for r in source_jobs.encode_delimited_job(spark, small_dir).collect())
    assert all(bytes(r.value).decode("utf-8") in lines for r in rows)


def test_topic_publish_uses_row_numbers_as_offsets(spark, small_dir):
    msgs = producer_jobs.topic_publish_job(spark, small_dir)
    src = spark.read.parquet(f"{small_dir}/txn_rows.parquet")
    assert msgs.count() == src.count()
    assert msgs.select("offset").subtract(src.select(F.col("row_no").alias("offset"))).count() == 0


def test_bernoulli_sample_bounds_and_repeatability(spark, sf_dir):
    n = spark.read.parquet(f"{sf_dir}/txn_rows.parquet").count()
    for f in (0.05, 0.5, 1.0):
        a = source_jobs.bernoulli_sample_job(spark, sf_dir, fraction=f, seed=9)
        k = a.count()
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
        assert a.select("row_no").distinct().count() == k
    a = source_jobs.bernoulli_sample_job(spark, sf_dir, fraction=0.2, seed=9)
    b = source_jobs.bernoulli_sample_job(spark, sf_dir, fraction=0.2, seed=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_within_five_percent(spark, odd_dir):
    con = duckdb.connect()
    exact_users = con.sql(f"SELECT count(DISTINCT user_id) FROM '{odd_dir}/stored_txns.parquet'").fetchall()[0][0]
    est = table_jobs.approx_distinct_users_job(spark, odd_dir).first().users
    assert abs(est - exact_users) <= 0.05 * exact_users
    exact_payloads = con.sql(
        f"SELECT count(DISTINCT value) FROM '{odd_dir}/txn_messages.parquet'").fetchall()[0][0]
    est = topic_jobs.approx_distinct_payloads_job(spark, odd_dir).first().payloads
    assert abs(est - exact_payloads) <= 0.05 * exact_payloads


def test_quantiles_within_rank_window(spark, odd_dir):
    con = duckdb.connect()
    values = sorted(v + 0.0 for (v,) in con.sql(
        f"SELECT total_cost FROM '{odd_dir}/stored_txns.parquet' "
        "WHERE total_cost IS NOT NULL AND NOT isnan(total_cost)").fetchall())
    n = len(values)
    for r in table_jobs.approx_total_cost_quantiles_job(spark, odd_dir).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_top_items_error_bounds(spark, odd_dir):
    con = duckdb.connect()
    exact = dict(con.sql(f"SELECT itemcode, count(*) FROM '{odd_dir}/txn_rows.parquet' "
                         "WHERE itemcode IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    top = {r.itemcode: r.lines for r in source_jobs.approx_top_items_job(spark, odd_dir).collect()}
    assert len(top) <= 20
    assert all(abs(top[k] - exact[k]) <= 0.001 * n for k in top)
    twentieth = sorted(exact.values(), reverse=True)[19]
    assert all(k in top for k, c in exact.items() if c > twentieth + 0.002 * n)


def test_daily_distinct_users_stream_within_five_percent(spark, small_dir):
    con = duckdb.connect()
    exact = dict(con.sql(
        "SELECT strftime(\"timestamp\" AT TIME ZONE 'UTC', '%Y-%m-%d'), "
        "count(DISTINCT split_part(decode(value), ',', 1)) "
        f"FROM (SELECT DISTINCT * FROM '{small_dir}/txn_messages.parquet') "
        "WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day: r.users for r in stream_jobs.stream_daily_distinct_users_job(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= max(1, 0.05 * exact[d]) + 1 for d in exact)


def test_stream_preview_is_bounded_and_distinct(spark, small_dir):
    rows = stream_jobs.stream_preview_job(spark, small_dir, n=20).collect()
    assert len(rows) == 20
    assert len({(r.partition, r.offset) for r in rows}) == 20


def test_replay_stream_rows_are_draws_of_source_rows(spark, small_dir):
    out = producer_jobs.source_replay_stream_job(spark, small_dir, rate=100, batches=3)
    src = spark.read.parquet(f"{small_dir}/txn_rows.parquet")
    draws = sorted(r.draw for r in out.select("draw").collect())
    assert draws[:300] == list(range(300))
    assert out.drop("draw").subtract(src).count() == 0


def test_user_segments_cover_every_user(spark, small_dir):
    seg = analytics_jobs.user_spend_segments_job(spark, small_dir)
    users = spark.read.parquet(f"{small_dir}/stored_txns.parquet").select("user_id").distinct().count()
    assert seg.count() == users
    assert seg.select("segment").distinct().count() <= 4


def test_demand_forecast_holds_next_week(spark, small_dir):
    fc = analytics_jobs.item_demand_forecast_job(spark, small_dir)
    per_item = {r["count"] for r in fc.groupBy("item_code").count().collect()}
    assert per_item == {7}
    items = spark.read.parquet(f"{small_dir}/stored_txns.parquet").select("item_code")
    assert fc.select("item_code").subtract(items).count() == 0
    assert fc.select("item_code", "forecast_day").distinct().count() == fc.count()


def test_more_draws_begin_with_the_same_ones(spark, small_dir):
    from tillflow.operators.sampling import draws_with_replacement

    rows = spark.read.parquet(f"{small_dir}/txn_rows.parquet").select("row_no")
    few = {r.draw: r.row_no for r in draws_with_replacement(spark, rows, 20, 42).collect()}
    many = {r.draw: r.row_no for r in draws_with_replacement(spark, rows, 1000, 42).collect()}
    assert len(few) == 20 and few == {d: many[d] for d in range(20)}
    with pytest.raises(ValueError):
        draws_with_replacement(spark, rows.where("false"), 3, 1)

