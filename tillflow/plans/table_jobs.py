"""Jobs over the keyed result table (``stored_txns``) and its keyed writes (``txn_upserts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.keyed import apply_keyed_writes, distinct_content, latest_per_key
from tillflow.operators.reports import (
    basket_totals,
    country_totals,
    item_totals,
    numeric_country_rows,
    quality_report,
    unit_price_outliers,
    user_totals,
)
from tillflow.operators.upserts import upsert_batch_summary
from tillflow.schemas import RESULT_COLUMNS, RESULT_KEY, RESULT_NAMESPACE, RESULT_SCHEMA, RESULT_TABLE
from tillflow.session import checkpoint_root, join_path, run_folder
from tillflow.sinks.keyed_table import (
    KeyedTable,
    describe_namespace,
    describe_table,
    ensure_table,
    register_table,
)
from tillflow.sources.tables import stored_rows, table_path, upsert_batches


def describe_result_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the result table with position, type and whether they are the key.

    The stored table is declared in the catalog (namespace and table created if
    missing, the key kept as a table property) and described from there.
    """
    name = register_table(
        spark, table_path(folder, "stored_txns"), f"{RESULT_NAMESPACE}_stores", RESULT_KEY,
        namespace_location=join_path(checkpoint_root(spark), "catalog", f"{RESULT_NAMESPACE}_stores.db"),
    )
    return describe_table(spark, name)


DESCRIBE_RESULT_TABLE_SQL = """
SELECT * FROM (VALUES
  (1, 'id', 'string', true), (2, 'user_id', 'int', false), (3, 'transaction_id', 'int', false),
  (4, 'transaction_time', 'string', false), (5, 'item_code', 'int', false),
  (6, 'item_description', 'string', false), (7, 'number_of_items_purchased', 'int', false),
  (8, 'cost_per_item', 'double', false), (9, 'country', 'string', false),
  (10, 'total_cost', 'double', false)) AS t(position, col_name, data_type, is_key)
"""


def describe_namespace_job(spark: SparkSession, folder: str) -> DataFrame:
    """Select the result table's namespace and list the tables it holds.

    If the catalog does not have the result table yet, it is made, with the stored rows as
    its first generation; the consumer may write to it afterwards.
    """
    if not spark.catalog.tableExists(f"{RESULT_NAMESPACE}.{RESULT_TABLE}"):
        run = run_folder(spark, "describe_namespace")
        table = KeyedTable(join_path(run, "result_table"), RESULT_SCHEMA, key=RESULT_KEY)
        ensure_table(spark, table, RESULT_NAMESPACE, RESULT_TABLE,
                     namespace_location=join_path(run, f"{RESULT_NAMESPACE}.db"))
        table.adopt(spark, table_path(folder, "stored_txns"))
    return describe_namespace(spark, RESULT_NAMESPACE)


DESCRIBE_NAMESPACE_SQL = """
SELECT 'transaction_data' AS namespace, 'transaction_data_table' AS table_name, 10 AS column_count,
       'id' AS key_column
"""


def scan_result_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row, all ten columns unchanged."""
    return stored_rows(spark, folder).select(*RESULT_COLUMNS)


SCAN_RESULT_TABLE_SQL = "SELECT * FROM stored_txns"


def count_result_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored rows."""
    return stored_rows(spark, folder).agg(F.count(F.lit(1)).alias("row_count"))


COUNT_RESULT_TABLE_SQL = "SELECT count(*) AS row_count FROM stored_txns"


def write_keyed_batches(writes: DataFrame, path: str, batch: str = "batch_id") -> None:
    """Store keyed write batches in ``path``, one folder per batch.

    Dynamic partition overwrite replaces exactly the folders of the batches
    being written, so writing a batch again leaves the others alone and puts
    the same rows back: a replay changes nothing.
    """
    (
        writes.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch)
        .parquet(path)
    )


def keyed_append_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every keyed write batch to the result table (latest batch wins) and write the merged table.

    The merge is a function of the stored rows and the batches, so applying a
    batch again, or any batch twice, writes the same table.
    """
    run = run_folder(spark, "keyed_append")
    merged = apply_keyed_writes(
        stored_rows(spark, folder).select(*RESULT_COLUMNS),
        upsert_batches(spark, folder),
        key=RESULT_KEY,
        version="batch_id",
    )
    table = join_path(run, "result_table")
    merged.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


_RESULT_LIST = ", ".join(RESULT_COLUMNS)

KEYED_APPEND_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM txn_upserts),
     latest AS (SELECT * EXCLUDE (rn) FROM (
       SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS rn FROM w) WHERE rn = 1)
SELECT {_RESULT_LIST} FROM latest
UNION ALL
SELECT {_RESULT_LIST} FROM stored_txns s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = s.id)
"""


def latest_per_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each id of the keyed writes with its highest batch and the row written there."""
    return latest_per_key(upsert_batches(spark, folder), RESULT_KEY, "batch_id")


LATEST_PER_ID_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM txn_upserts)) WHERE rn = 1
"""


def dedupe_stored_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per identical stored content; the smallest id is kept."""
    return distinct_content(stored_rows(spark, folder).select(*RESULT_COLUMNS), RESULT_KEY)


def numeric_country_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose country holds a number."""
    return numeric_country_rows(stored_rows(spark, folder).select(*RESULT_COLUMNS))


NUMERIC_COUNTRY_ROWS_SQL = """
SELECT * FROM stored_txns WHERE regexp_full_match(trim(country, ' '), '-?[0-9]+(\\.[0-9]+)?')
"""


def stored_quality_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """One-row count of each known defect in the stored table."""
    return quality_report(stored_rows(spark, folder))


STORED_QUALITY_REPORT_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE country = 'unknown') AS unknown_country,
       count(*) FILTER (WHERE country = '') AS empty_country,
       count(*) FILTER (WHERE item_description = 'nan') AS nan_description,
       count(*) FILTER (WHERE transaction_time = 'Sun Jan 00 00:00:00 IST 0000') AS sentinel_time,
       count(*) FILTER (WHERE total_cost IS NULL) AS null_total,
       count(*) FILTER (WHERE isnan(total_cost)) AS nan_total,
       count(*) FILTER (WHERE total_cost < 0) AS negative_total,
       count(*) FILTER (WHERE number_of_items_purchased = 0) AS zero_quantity
FROM stored_txns
"""


def country_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, items and revenue per country."""
    return country_totals(stored_rows(spark, folder))


COUNTRY_TOTALS_SQL = """
SELECT country, count(*) AS lines, sum(number_of_items_purchased)::BIGINT AS items,
       sum(total_cost) AS revenue
FROM stored_txns GROUP BY country
"""


def item_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, quantity, revenue and descriptions per item code."""
    return item_totals(stored_rows(spark, folder))


ITEM_TOTALS_SQL = """
SELECT item_code, count(*) AS lines, sum(number_of_items_purchased)::BIGINT AS items,
       sum(total_cost) AS revenue, count(DISTINCT item_description) AS descriptions
FROM stored_txns GROUP BY item_code
"""


def user_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, baskets and revenue per user."""
    return user_totals(stored_rows(spark, folder))


USER_TOTALS_SQL = """
SELECT user_id, count(*) AS lines, count(DISTINCT transaction_id) AS baskets,
       sum(total_cost) AS revenue
FROM stored_txns GROUP BY user_id
"""


def basket_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, items, revenue and buyers per basket."""
    return basket_totals(stored_rows(spark, folder))


BASKET_TOTALS_SQL = """
SELECT transaction_id, count(*) AS lines, sum(number_of_items_purchased)::BIGINT AS items,
       sum(total_cost) AS revenue, count(DISTINCT user_id) AS users
FROM stored_txns GROUP BY transaction_id
"""


def upsert_batch_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per write batch: ids, rows written, ids created and ids overwritten."""
    return upsert_batch_summary(stored_rows(spark, folder), upsert_batches(spark, folder))


UPSERT_BATCH_SUMMARY_SQL = """
WITH firsts AS (SELECT id, min(batch_id) AS first_batch FROM txn_upserts GROUP BY id),
     per AS (SELECT batch_id, count(DISTINCT id) AS ids, count(*) AS writes FROM txn_upserts
             GROUP BY batch_id),
     created AS (SELECT f.first_batch AS batch_id, count(*) AS new_ids FROM firsts f
                 WHERE NOT EXISTS (SELECT 1 FROM stored_txns s WHERE s.id = f.id)
                 GROUP BY f.first_batch)
SELECT p.batch_id, p.ids, p.writes, coalesce(c.new_ids, 0) AS new_ids,
       p.ids - coalesce(c.new_ids, 0) AS updated_ids
FROM per p LEFT JOIN created c USING (batch_id)
"""


def approx_distinct_users_job(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users (HyperLogLog++), cheap at any scale."""
    return stored_rows(spark, folder).agg(F.approx_count_distinct("user_id", rsd).alias("users"))


QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_total_cost_quantiles_job(spark: SparkSession, folder: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Estimated quantiles of line totals, NULL and NaN left out.

    ``percentile_approx`` keeps a bounded sketch per task; relative rank error
    is 1/``accuracy``.
    """
    totals = stored_rows(spark, folder).select(
        (F.col("total_cost") + F.lit(0.0)).alias("t")  # -0.0 + 0.0 is 0.0
    ).where(F.col("t").isNotNull() & ~F.isnan("t"))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    one = totals.agg(F.percentile_approx("t", probs, accuracy).alias("v"))
    return one.select(
        F.explode(F.arrays_zip(probs.alias("p"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def unit_price_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines far from their item's typical unit price."""
    return unit_price_outliers(stored_rows(spark, folder))


UNIT_PRICE_OUTLIERS_SQL = """
WITH p AS (SELECT * FROM stored_txns
           WHERE cost_per_item > 0 AND isfinite(cost_per_item)),
     ranked AS (SELECT item_code, cost_per_item,
                       row_number() OVER (PARTITION BY item_code ORDER BY cost_per_item) AS rk,
                       count(*) OVER (PARTITION BY item_code) AS m FROM p),
     typ AS (SELECT item_code, cost_per_item AS typical FROM ranked WHERE rk = (m + 1) // 2)
SELECT p.id, p.item_code, p.cost_per_item, t.typical
FROM p JOIN typ t USING (item_code)
WHERE p.cost_per_item > 3 * t.typical OR p.cost_per_item < t.typical / 3
"""


DEDUPE_STORED_ROWS_SQL = """
SELECT arg_min(id, id) AS id, user_id, transaction_id, transaction_time, item_code,
       item_description, number_of_items_purchased, cost_per_item, country, total_cost
FROM stored_txns
GROUP BY user_id, transaction_id, transaction_time, item_code, item_description,
         number_of_items_purchased, cost_per_item, country, total_cost
"""
