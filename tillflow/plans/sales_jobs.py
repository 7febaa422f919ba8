"""Sales reports on the stored table and the topic stream: basket sizes, daily revenue, item totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.operators.enrich import messages_to_results
from tillflow.operators.keyed import distinct_content
from tillflow.plans import sql_text as q
from tillflow.operators.dates import sale_date
from tillflow.operators.topic_health import utc_hour
from tillflow.plans.stream_jobs import run_running_aggregate, topic_source
from tillflow.schemas import RESULT_COLUMNS, RESULT_KEY
from tillflow.session import join_path, run_folder
from tillflow.operators.baskets import items_bought_together
from tillflow.operators.returns import match_returns
from tillflow.sources.tables import source_rows, stored_rows
from tillflow.sources.topic import read_topic_stream
from tillflow.streaming.running import dedupe_positions


def basket_size_distribution(stored: DataFrame) -> DataFrame:
    """How many baskets have each number of lines, with their items and revenue.

    Two aggregations: lines per basket (partial aggregation absorbs a huge
    basket), then baskets per size, which is a small table.
    """
    per_basket = stored.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("number_of_items_purchased").alias("items"),
    )
    return per_basket.groupBy("lines").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("items").cast("bigint").alias("items"),
    )


def basket_size_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets by number of lines in the stored table."""
    return basket_size_distribution(stored_rows(spark, folder))


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT lines, count(*) AS baskets, sum(items)::BIGINT AS items FROM (
  SELECT transaction_id, count(*) AS lines, sum(number_of_items_purchased) AS items
  FROM stored_txns GROUP BY transaction_id) GROUP BY lines
"""


def country_daily_revenue(stored: DataFrame) -> DataFrame:
    """Lines and revenue per country and sale date (the date in the time text).

    Times without a readable date (missing, sentinel) form the NULL date of
    their country. Revenue sums non-NULL totals (NULL if none, NaN if any NaN).
    """
    return stored.groupBy("country", sale_date().alias("sale_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_cost").alias("revenue"),
    )


def country_daily_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per country from the stored table."""
    return country_daily_revenue(stored_rows(spark, folder))


COUNTRY_DAILY_REVENUE_SQL = """
SELECT country,
       CAST(try_strptime(regexp_extract(transaction_time, '^\\s*\\S+\\s+\\S+\\s+\\S+\\s+\\S+\\s+\\S+\\s+(\\d{4})\\s*$', 1)
            || ' ' || regexp_extract(transaction_time, '^\\s*\\S+\\s+(\\S+)\\s+', 1)
            || ' ' || regexp_extract(transaction_time, '^\\s*\\S+\\s+\\S+\\s+(\\d{1,2})\\s+', 1),
            '%Y %b %d') AS DATE) AS sale_date,
       count(*) AS lines, sum(total_cost) AS revenue
FROM stored_txns GROUP BY 1, 2
"""

ITEM_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("item_code", T.IntegerType()),
        T.StructField("lines", T.LongType()),
        T.StructField("items", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def stream_item_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running lines, quantity and revenue per item code over the parsed topic stream."""
    rows = messages_to_results(dedupe_positions(read_topic_stream(spark, topic_source(folder))))
    agg = rows.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("number_of_items_purchased").alias("items"),
        F.sum("total_cost").alias("revenue"),
    )
    return run_running_aggregate(spark, "stream_item_totals", agg, ["item_code"], ITEM_TOTALS_SCHEMA)


STREAM_ITEM_TOTALS_SQL = f"""
WITH m AS (SELECT string_split({q.PAYLOAD_TEXT}, ',') AS t FROM {q.DISTINCT_MESSAGES}),
     r AS (SELECT {q.result_row('t')} FROM m)
SELECT item_code, count(*) AS lines, sum(number_of_items_purchased)::BIGINT AS items,
       sum(total_cost) AS revenue
FROM r GROUP BY item_code
"""


def returns_by_item(source: DataFrame) -> DataFrame:
    """Sale and return lines per item code of the source table, before repair.

    One row per item code (NULL is a group): sale_lines (quantity > 0),
    return_lines (quantity < 0), returned_items (minus the negative quantities)
    and return_share = return_lines / (sale_lines + return_lines), NULL when
    the item has neither.
    """
    q = F.col("numberofitemspurchased")
    agg = source.groupBy("itemcode").agg(
        F.count_if(q > 0).alias("sale_lines"),
        F.count_if(q < 0).alias("return_lines"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("returned_items"),
    )
    moved = F.col("sale_lines") + F.col("return_lines")
    return agg.withColumn(
        "return_share", F.when(moved > 0, F.col("return_lines") / moved)
    )


def returns_by_item_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines and return share per item code of the source table."""
    return returns_by_item(source_rows(spark, folder))


RETURNS_BY_ITEM_SQL = """
SELECT itemcode,
       count(*) FILTER (WHERE numberofitemspurchased > 0) AS sale_lines,
       count(*) FILTER (WHERE numberofitemspurchased < 0) AS return_lines,
       coalesce(-sum(numberofitemspurchased) FILTER (WHERE numberofitemspurchased < 0), 0)::BIGINT
         AS returned_items,
       CASE WHEN count(*) FILTER (WHERE numberofitemspurchased <> 0) > 0
            THEN (count(*) FILTER (WHERE numberofitemspurchased < 0))::DOUBLE
                 / count(*) FILTER (WHERE numberofitemspurchased <> 0) END AS return_share
FROM txn_rows GROUP BY itemcode
"""


def repeat_buyer_share(stored: DataFrame) -> DataFrame:
    """Per sale month: buyers, buyers with two or more baskets, and their share.

    The month comes from the time text; rows without a readable date are left
    out. Buyers are user ids as stored (guests are one id, as the table keeps
    them). Two aggregations: baskets per (month, user), then users per month.
    """
    dated = stored.select(
        F.date_trunc("month", sale_date()).cast("date").alias("month"), "user_id", "transaction_id"
    ).where(F.col("month").isNotNull())
    per_user = dated.groupBy("month", "user_id").agg(F.count_distinct("transaction_id").alias("baskets"))
    monthly = per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("baskets") >= 2).alias("repeat_buyers"),
    )
    return monthly.withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))


def repeat_buyer_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of buyers with more than one basket, from the stored table."""
    return repeat_buyer_share(stored_rows(spark, folder))


REPEAT_BUYER_SHARE_SQL = """
WITH d AS (
  SELECT CAST(date_trunc('month', try_strptime(
           regexp_extract(transaction_time, '^\\s*\\S+\\s+\\S+\\s+\\S+\\s+\\S+\\s+\\S+\\s+(\\d{4})\\s*$', 1)
           || ' ' || regexp_extract(transaction_time, '^\\s*\\S+\\s+(\\S+)\\s+', 1)
           || ' ' || regexp_extract(transaction_time, '^\\s*\\S+\\s+\\S+\\s+(\\d{1,2})\\s+', 1),
           '%Y %b %d')) AS DATE) AS month, user_id, transaction_id
  FROM stored_txns),
     u AS (SELECT month, user_id, count(DISTINCT transaction_id) AS baskets FROM d
           WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT month, count(*) AS buyers, count(*) FILTER (WHERE baskets >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE baskets >= 2))::DOUBLE / count(*) AS repeat_share
FROM u GROUP BY month
"""


COUNTRY_HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)


def stream_country_hourly_revenue_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running lines and revenue per country and UTC hour of producer time, on the topic stream.

    Each position counts once; a late message counts in the hour of its own
    timestamp, however late it arrives (no watermark, nothing dropped).
    """
    stream = dedupe_positions(read_topic_stream(spark, topic_source(folder)))
    rows = messages_to_results(stream, keep=("timestamp",))
    agg = rows.groupBy("country", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("total_cost").alias("revenue"),
    )
    return run_running_aggregate(spark, "stream_country_hourly_revenue", agg, ["country", "hour"],
                                 COUNTRY_HOURLY_SCHEMA)


STREAM_COUNTRY_HOURLY_REVENUE_SQL = f"""
WITH m AS (SELECT "timestamp", string_split({q.PAYLOAD_TEXT}, ',') AS t FROM {q.DISTINCT_MESSAGES}),
     r AS (SELECT "timestamp", {q.result_row('t')} FROM m)
SELECT country, make_timestamp(epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) AS hour,
       count(*) AS lines, sum(total_cost) AS revenue
FROM r GROUP BY 1, 2
"""


def curated_sales(stored: DataFrame) -> DataFrame:
    """Stored rows as analysts need them: each sale once, with real times and real NULLs.

    Rows with a number as country are left out, since a comma shifted their
    fields. Clock times are taken as UTC.
    """
    country = F.btrim("country", F.lit(" "))
    whole = stored.where(~F.coalesce(country.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), F.lit(False)))
    clock = r"^[A-Za-z]{3} ([A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}) [A-Z]+ ([0-9]{4})\z"
    parts = [F.regexp_extract("transaction_time", clock, k) for k in (1, 2)]
    sold_at = F.try_to_timestamp(
        F.concat_ws(" ", *parts, F.lit("+00:00")), F.lit("MMM dd HH:mm:ss yyyy XXX")
    )

    def known(text: Column) -> Column:
        return F.when(~text.isin("nan", "unknown", ""), text)

    def number(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name)).alias(name)

    return distinct_content(whole, RESULT_KEY).withColumn("sold_at", sold_at).select(
        "id",
        F.date_from_unix_date(F.floor(F.unix_seconds("sold_at") / 86400).cast("int")).alias("sale_date"),
        "sold_at",
        *(F.nullif(F.col(c), F.lit(0)).alias(c) for c in ("user_id", "transaction_id", "item_code")),
        known(F.col("item_description")).alias("item_description"),
        "number_of_items_purchased",
        number("cost_per_item"),
        known(country).alias("country"),
        number("total_cost"),
    )


def curated_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated sales to a table of their own and read it."""
    table = join_path(run_folder(spark, "curated_sales"), "sales")
    curated_sales(stored_rows(spark, folder).select(*RESULT_COLUMNS)).write.parquet(table)
    return spark.read.parquet(table)


CURATED_SALES_SQL = """
WITH whole AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, transaction_id, transaction_time, item_code, item_description,
                 number_of_items_purchased, cost_per_item + 0.0, country, total_cost + 0.0
    ORDER BY id) AS copy
  FROM stored_txns WHERE NOT regexp_full_match(trim(country, ' '), '-?[0-9]+([.][0-9]+)?')),
timed AS (
  SELECT *, try_strptime(substr(transaction_time, 5, 15) || substr(transaction_time, -5),
                         '%b %d %H:%M:%S %Y') AS sold_at
  FROM whole WHERE copy = 1)
SELECT id, sold_at::DATE AS sale_date, sold_at, nullif(user_id, 0) AS user_id,
       nullif(transaction_id, 0) AS transaction_id, nullif(item_code, 0) AS item_code,
       CASE WHEN item_description NOT IN ('nan', 'unknown', '') THEN item_description END AS item_description,
       number_of_items_purchased,
       CASE WHEN NOT isnan(cost_per_item) THEN cost_per_item END AS cost_per_item,
       CASE WHEN trim(country, ' ') NOT IN ('nan', 'unknown', '') THEN trim(country, ' ') END AS country,
       CASE WHEN NOT isnan(total_cost) THEN total_cost END AS total_cost
FROM timed
"""


def match_returns_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each return line of the source with the purchase it reverses and the refund it is worth."""
    return match_returns(source_rows(spark, folder))


MATCH_RETURNS_SQL = """
WITH l AS (SELECT *, CASE WHEN regexp_full_match(transactiontime,
                       '[A-Za-z]{3} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [^ ]+ [0-9]{4}')
             THEN try_strptime(substr(transactiontime, 5, 15) || right(transactiontime, 5),
                               '%b %d %H:%M:%S %Y') END AS at
           FROM txn_rows),
     m AS (SELECT r.row_no, max(struct_pack(at := s.at, row_no := s.row_no, price := s.costperitem)) AS sale
           FROM l r JOIN l s ON r.userid = s.userid AND r.itemcode = s.itemcode AND s.at <= r.at
           WHERE r.numberofitemspurchased < 0 AND s.numberofitemspurchased > 0 AND r.userid <> -1
           GROUP BY r.row_no)
SELECT row_no, sale.row_no AS sale_row_no, abs(numberofitemspurchased)::DOUBLE * sale.price AS refund
FROM txn_rows LEFT JOIN m USING (row_no) WHERE numberofitemspurchased < 0
"""


def items_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of items that share at least two baskets, with their lift."""
    return items_bought_together(stored_rows(spark, folder))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT transaction_id AS basket, item_code FROM stored_txns
           WHERE transaction_id <> 0 AND item_code <> 0),
     h AS (SELECT item_code, count(*) AS held FROM b GROUP BY item_code),
     p AS (SELECT x.item_code, y.item_code AS other_item_code, count(*) AS baskets
           FROM b x JOIN b y ON x.basket = y.basket AND x.item_code < y.item_code GROUP BY ALL)
SELECT p.*, baskets * (SELECT count(DISTINCT basket) FROM b) / (x.held * y.held) AS lift
FROM p JOIN h x ON x.item_code = p.item_code JOIN h y ON y.item_code = p.other_item_code
WHERE baskets >= 2
"""
