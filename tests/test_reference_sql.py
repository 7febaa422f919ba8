"""Every job with an exact answer against its reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from tillflow.plans import (
    csv_jobs,
    producer_jobs,
    sales_jobs,
    source_jobs,
    stream_jobs,
    table_jobs,
    topic_jobs,
)

from .helpers import assert_same, duck

CASES = [
    (source_jobs.clean_categorical_job, source_jobs.CLEAN_CATEGORICAL_SQL),
    (source_jobs.clean_numeric_job, source_jobs.CLEAN_NUMERIC_SQL),
    (source_jobs.fill_missing_time_job, source_jobs.FILL_MISSING_TIME_SQL),
    (source_jobs.sink_projection_job, source_jobs.SINK_PROJECTION_SQL),
    (source_jobs.line_total_job, source_jobs.LINE_TOTAL_SQL),
    (source_jobs.encode_delimited_job, source_jobs.ENCODE_DELIMITED_SQL),
    (source_jobs.source_to_table_job, source_jobs.SOURCE_TO_TABLE_SQL),
    (source_jobs.source_null_profile_job, source_jobs.SOURCE_NULL_PROFILE_SQL),
    (source_jobs.encoding_shift_check_job, source_jobs.ENCODING_SHIFT_CHECK_SQL),
    (source_jobs.returns_by_country_job, source_jobs.RETURNS_BY_COUNTRY_SQL),
    (source_jobs.quoted_roundtrip_job, source_jobs.QUOTED_ROUNDTRIP_SQL),
    (source_jobs.approx_top_items_job, source_jobs.APPROX_TOP_ITEMS_SQL),
    (producer_jobs.encode_payload_job, producer_jobs.ENCODE_PAYLOAD_SQL),
    (topic_jobs.decode_payload_job, topic_jobs.DECODE_PAYLOAD_SQL),
    (topic_jobs.split_fields_job, topic_jobs.SPLIT_FIELDS_SQL),
    (topic_jobs.parse_messages_job, topic_jobs.PARSE_MESSAGES_SQL),
    (topic_jobs.int_token_casts_job, topic_jobs.INT_TOKEN_CASTS_SQL),
    (topic_jobs.cost_token_casts_job, topic_jobs.COST_TOKEN_CASTS_SQL),
    (topic_jobs.surrogate_id_job, topic_jobs.SURROGATE_ID_SQL),
    (topic_jobs.field_count_profile_job, topic_jobs.FIELD_COUNT_PROFILE_SQL),
    (topic_jobs.drop_redelivered_job, topic_jobs.DROP_REDELIVERED_SQL),
    (topic_jobs.repeated_payloads_job, topic_jobs.REPEATED_PAYLOADS_SQL),
    (topic_jobs.partition_offset_gaps_job, topic_jobs.PARTITION_OFFSET_GAPS_SQL),
    (topic_jobs.hourly_message_counts_job, topic_jobs.HOURLY_MESSAGE_COUNTS_SQL),
    (topic_jobs.late_message_report_job, topic_jobs.LATE_MESSAGE_REPORT_SQL),
    (topic_jobs.quarantine_bad_messages_job, topic_jobs.QUARANTINE_BAD_MESSAGES_SQL),
    (table_jobs.describe_result_table_job, table_jobs.DESCRIBE_RESULT_TABLE_SQL),
    (table_jobs.scan_result_table_job, table_jobs.SCAN_RESULT_TABLE_SQL),
    (table_jobs.count_result_table_job, table_jobs.COUNT_RESULT_TABLE_SQL),
    (table_jobs.keyed_append_job, table_jobs.KEYED_APPEND_SQL),
    (table_jobs.latest_per_id_job, table_jobs.LATEST_PER_ID_SQL),
    (table_jobs.dedupe_stored_rows_job, table_jobs.DEDUPE_STORED_ROWS_SQL),
    (table_jobs.numeric_country_rows_job, table_jobs.NUMERIC_COUNTRY_ROWS_SQL),
    (table_jobs.stored_quality_report_job, table_jobs.STORED_QUALITY_REPORT_SQL),
    (table_jobs.country_totals_job, table_jobs.COUNTRY_TOTALS_SQL),
    (table_jobs.item_totals_job, table_jobs.ITEM_TOTALS_SQL),
    (table_jobs.user_totals_job, table_jobs.USER_TOTALS_SQL),
    (table_jobs.basket_totals_job, table_jobs.BASKET_TOTALS_SQL),
    (table_jobs.upsert_batch_summary_job, table_jobs.UPSERT_BATCH_SUMMARY_SQL),
    (table_jobs.unit_price_outliers_job, table_jobs.UNIT_PRICE_OUTLIERS_SQL),
    (csv_jobs.csv_landing_load_job, csv_jobs.CSV_LOAD_SQL),
    (csv_jobs.csv_folder_stream_job, csv_jobs.CSV_LOAD_SQL),
    (csv_jobs.csv_file_summary_job, csv_jobs.CSV_FILE_SUMMARY_SQL),
    (stream_jobs.topic_backfill_job, stream_jobs.CONSUMER_SQL),
    (stream_jobs.feed_to_table_job, stream_jobs.CONSUMER_SQL),
    (stream_jobs.chunked_backfill_job, stream_jobs.CONSUMER_SQL),
    (stream_jobs.resume_after_stop_job, stream_jobs.CONSUMER_SQL),
    (stream_jobs.topic_read_job, stream_jobs.TOPIC_READ_SQL),
    (stream_jobs.microbatch_append_job, stream_jobs.DEDUPED_TOPIC_SQL),
    (stream_jobs.stream_dedupe_positions_job, stream_jobs.DEDUPED_TOPIC_SQL),
    (stream_jobs.stream_message_count_job, stream_jobs.STREAM_MESSAGE_COUNT_SQL),
    (stream_jobs.stream_country_totals_job, stream_jobs.STREAM_COUNTRY_TOTALS_SQL),
    (stream_jobs.stream_hourly_counts_job, stream_jobs.STREAM_HOURLY_COUNTS_SQL),
    (stream_jobs.stream_quarantine_job, topic_jobs.QUARANTINE_BAD_MESSAGES_SQL),
    (stream_jobs.stream_late_alerts_job, stream_jobs.STREAM_LATE_ALERTS_SQL),
    (stream_jobs.recover_shifted_messages_job, stream_jobs.RECOVER_SHIFTED_MESSAGES_SQL),
    (stream_jobs.feed_to_store_job, stream_jobs.CONSUMER_SQL),
    (stream_jobs.compact_result_table_job, table_jobs.KEYED_APPEND_SQL),
    (table_jobs.describe_namespace_job, table_jobs.DESCRIBE_NAMESPACE_SQL),
    (sales_jobs.match_returns_job, sales_jobs.MATCH_RETURNS_SQL),
    (sales_jobs.items_bought_together_job, sales_jobs.ITEMS_BOUGHT_TOGETHER_SQL),
    (stream_jobs.stream_upsert_table_job, table_jobs.KEYED_APPEND_SQL),
    (sales_jobs.basket_size_distribution_job, sales_jobs.BASKET_SIZE_DISTRIBUTION_SQL),
    (sales_jobs.country_daily_revenue_job, sales_jobs.COUNTRY_DAILY_REVENUE_SQL),
    (sales_jobs.curated_sales_job, sales_jobs.CURATED_SALES_SQL),
    (sales_jobs.stream_item_totals_job, sales_jobs.STREAM_ITEM_TOTALS_SQL),
    (sales_jobs.returns_by_item_job, sales_jobs.RETURNS_BY_ITEM_SQL),
    (sales_jobs.repeat_buyer_share_job, sales_jobs.REPEAT_BUYER_SHARE_SQL),
    (sales_jobs.stream_country_hourly_revenue_job, sales_jobs.STREAM_COUNTRY_HOURLY_REVENUE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)
