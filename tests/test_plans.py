"""Physical plan shapes the jobs rely on to scale: pruning, partial aggregation, no sort-based dedupe."""

from __future__ import annotations

import re

from tillflow.plans import source_jobs, table_jobs, topic_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_aggregate_partially_and_read_only_their_columns(spark, sf_dir):
    plan = _plan(table_jobs.country_totals_job(spark, sf_dir))
    assert "partial_sum" in plan and "partial_count" in plan
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "id:" not in schema and "item_description" not in schema


def test_position_dedupe_is_hash_based(spark, sf_dir):
    plan = _plan(topic_jobs.drop_redelivered_job(spark, sf_dir))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_keyed_merge_filters_the_base_with_an_anti_join(spark, sf_dir):
    from tillflow.operators.keyed import apply_keyed_writes

    base = spark.read.parquet(f"{sf_dir}/stored_txns.parquet")
    writes = spark.read.parquet(f"{sf_dir}/txn_upserts.parquet")
    plan = _plan(apply_keyed_writes(base, writes, "id", "batch_id"))
    assert "LeftAnti" in plan
    # Only the writes are resolved per key: one max_by aggregation, partial and final.
    assert plan.count("max_by") == 2


def test_late_messages_window_is_partitioned_by_offset_block(spark, sf_dir):
    plan = _plan(topic_jobs.late_message_report_job(spark, sf_dir))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and any("_block" in w.split("windowspecdefinition(")[1].split(",")[2] for w in windows)


def test_sampling_index_avoids_single_partition_window(spark, sf_dir):
    plan = _plan(source_jobs.source_sample_job(spark, sf_dir, n=10))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_replay_join_shuffles_only_the_draws(spark, small_dir, scratch_dir):
    from tillflow.streaming.replay import replay_draws

    # A small index would be broadcast; switch broadcasts off to see the plan a large one gets.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        rows = spark.read.parquet(f"{small_dir}/txn_rows.parquet")
        draws = replay_draws(rows, f"{scratch_dir}/index", rate=50, seed=1)
        q = (draws.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/ckpt")
             .trigger(availableNow=True).start())
        q.awaitTermination()
        plan = q._jsq.explainInternal(False)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    lines = plan.splitlines()
    exchanged = {re.search(r"Exchange hashpartitioning\((\S+?)#", line).group(1)
                 for line in lines if "Exchange hashpartitioning" in line}
    # One shuffle, of the draws by index; the bucketed index is read as it lies.
    assert exchanged == {"idx"}
    for i, line in enumerate(lines):
        if "FileScan" in line and "tillflow_draw_index" in line:
            assert "Exchange" not in lines[i - 1] and "Exchange" not in lines[i - 2]
        if "Exchange hashpartitioning" in line:
            assert "MicroBatchScan" in "\n".join(lines[i:i + 4])
